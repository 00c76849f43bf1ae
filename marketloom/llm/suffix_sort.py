"""Blockwise suffix sorting with a difference cover, for the text of one shard.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). For any two positions there is a
shift below ``PERIOD`` that moves both onto the cover's sample. With the sampled suffixes ranked in advance, two
suffixes that share their first ``PERIOD`` bytes are ordered by one lookup each, however long their common prefix.
Each bucket of suffixes can therefore be sorted independently, with memory usage that depends on the bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from marketloom.llm.batches import run_start_mask

PERIOD = 32
# Every residue modulo PERIOD is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_IS_SAMPLED_AT_SHIFT = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (_IS_SAMPLED_AT_SHIFT[:, None] & _IS_SAMPLED_AT_SHIFT[None, :]).argmax(
    axis=2
)


def sliding_uint64_view(
    text: np.ndarray, byte_order: str, padding: int = 0
) -> np.ndarray:
    """Return the eight bytes at each position as a uint64, zero-padded and with ``padding`` extra positions."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding, f"{byte_order}u8", padded, strides=(1,))


class SuffixSorter:
    """Sorts any subset of the suffixes of the byte array ``text``."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        self._words = sliding_uint64_view(text, ">", PERIOD)
        self._rank_cover_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield indices into ``suffixes`` in lexicographic order, one bucket at a time."""
        prefixes = self._word(suffixes)
        stride = max(bucket_size // 64, 1)
        splitters = np.unique(
            np.sort(prefixes[::stride])[bucket_size // stride :: bucket_size // stride]
        )
        buckets = np.searchsorted(splitters, prefixes).astype(np.int32)
        for bucket in range(len(splitters) + 1):
            suffix_idx = np.flatnonzero(buckets == bucket)
            order = self._by_first_period(suffixes[suffix_idx])
            self._break_ties(order)
            yield suffix_idx[order.indices]

    def prefix_changes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffixes whose first ``length`` bytes differ from those of the previous suffix."""
        has_changed = np.zeros(len(suffixes), bool)
        for offset in range(0, length, 8):
            has_changed |= run_start_mask(
                self._word(suffixes + offset) >> 8 * max(offset + 8 - length, 0)
            )
        return has_changed

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _by_first_period(self, suffixes: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(suffixes)
        for offset in range(0, PERIOD, 8):
            order.refine(self._word(order.tied_suffixes() + offset))
        return order

    def _rank_cover_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling; shifting by a multiple of ``PERIOD`` stays in the sample."""
        sample = np.add.outer(
            np.arange(0, self._length, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order = self._by_first_period(sample[sample < self._length])
        self._ranks = order.ranks()
        step = PERIOD
        while len(order.tied):
            order.refine(self._rank(order.tied_suffixes() + step))
            self._ranks = order.ranks()
            step *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Positions past the end get decreasing negative ranks so shorter suffixes sort first."""
        ranks = self._ranks.take(
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD],
            mode="clip",
        )
        return np.where(positions < self._length, ranks, self._length - 1 - positions)

    def _break_ties(self, order: _PartialOrder) -> None:
        """Quicksort all tied groups at once, comparing each suffix with its group's pivot by sample ranks."""
        rng = np.random.default_rng(0)
        while len(order.tied):
            suffixes = order.tied_suffixes()
            group_starts = np.flatnonzero(order.heads[order.tied])
            sizes = np.diff(group_starts, append=len(suffixes))
            pivots = np.repeat(suffixes[group_starts + rng.integers(sizes)], sizes)
            shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
            order.refine(
                np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift))
            )


class _PartialOrder:
    """Partially sorted suffixes. ``heads`` marks group starts; ``tied`` lists the positions with unresolved ties."""

    def __init__(self, suffixes: np.ndarray):
        self._suffixes = suffixes
        self.indices = np.arange(len(suffixes))
        self.heads = self.indices == 0
        self.tied = self.indices.copy()

    def tied_suffixes(self) -> np.ndarray:
        return self._suffixes[self.indices[self.tied]]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tied group by an additional key per suffix, skipping groups whose keys are all equal."""
        is_group_start = self.heads[self.tied]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(keys) + 1, bool)
        needs_split[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        active_idx = np.flatnonzero(needs_split[group_ids])
        by_key = active_idx[np.argsort(keys[active_idx])]
        by_group_and_key = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(active_idx))) & 0xFFFFFFFF
        ]
        positions = self.tied[active_idx]
        self.indices[positions] = self.indices[self.tied[by_group_and_key]]
        self.heads[positions] |= run_start_mask(keys[by_group_and_key])
        is_group_start = self.heads[self.tied]
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]

    def ranks(self) -> np.ndarray:
        ranks = np.empty(len(self.indices), np.int32)
        ranks[self.indices] = np.cumsum(self.heads, dtype=np.int32)
        return ranks
