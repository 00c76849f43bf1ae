"""Exact substring deduplication: remove long substrings that also occur in an earlier document.

The suffix array of the corpus is built in shards that Spark sorts independently:

1. The *anchor* (minimizer) of a window is the minimum hash of its short substrings, so equal windows have equal
   anchors. Anchors are counted across the corpus. A window whose anchor occurs once is unique and can be skipped.
2. Adjacent windows usually share an anchor and are shuffled to its shard as one *piece* of text. Pieces are
   deduplicated map-side. To avoid skew, windows with a hot anchor are partitioned individually by their own hash.
3. Each shard sorts its suffixes blockwise (see ``suffix_sort``), which makes all occurrences of a window adjacent.
   Occurrences outside the earliest document are marked as duplicates.
4. The marks are shuffled back to their blocks, where the marked bytes are removed.

Hashes only determine where a suffix is sorted. Duplicates are detected by exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from marketloom.llm.batches import (
    to_binary_array,
    to_byte_strings,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    mix64,
    find_true_runs,
)
from marketloom.llm.blocks import (
    BLOCK_BYTES,
    BUCKET_BYTES,
    Block,
    BlockedCorpus,
    KeyCounts,
    unpack_arrays,
)
from marketloom.llm.documents import MAX_DOC_ID
from marketloom.llm.suffix_sort import SuffixSorter, sliding_uint64_view

_PIECE_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4"), ("doc_id", "<i8")])
# A mark flags a run of windows as duplicates, or as inheriting the status of the identical run at ``source``.
_MARK_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4"), ("source", "<i4")])
_DUPLICATE_SENTINEL = -1
_SHUFFLE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block_id": pa.int64(),
        "text": pa.binary(),
        "pieces": pa.binary(),
        "marks": pa.binary(),
    }
)
_WINDOW_BATCH_SIZE = 2**16
_PIECE_BATCH_SIZE = 2**18


def remove_repeated_substrings(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = BUCKET_BYTES,
    hot_anchor: int = 20_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans (``start``, ``end``) and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``width``-byte substring that also occurs in a document with
    a smaller id. Substrings never span documents and are matched against the original input. A span boundary may
    split a character, so ``kept`` is binary. Null text is treated as empty, rows with the same id are not
    deduplicated against each other, and null ids sort last. Empty input returns no rows; other columns are ignored.
    The remaining parameters only affect partitioning.
    """
    if width < 1:
        raise ValueError("the width must be positive")
    corpus = BlockedCorpus.of(docs, block_bytes, shard_bytes)
    job = _SubstringDedupJob(width, corpus.n_buckets, hot_anchor)
    shuffle_df = corpus.with_key_counts(
        job.anchors,
        job.send_pieces,
        "shard long, block_id long, text binary, pieces binary, marks binary",
    )
    marks_df = corpus.per_bucket(
        shuffle_df, "shard", job.mark_repeats, "block_id long, marks binary"
    )
    return corpus.deliver(
        marks_df,
        job.cut,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


@dataclass(frozen=True)
class _SubstringDedupJob:
    width: int
    n_shards: int
    hot_anchor: int

    @property
    def anchor_bytes(self) -> int:
        return min(24, (self.width + 1) // 2)

    @property
    def max_windows(self) -> int:
        """Maximum windows per piece: the number of adjacent windows that contain a given anchor substring."""
        return self.width - self.anchor_bytes + 1

    def anchors(self, block: Block) -> np.ndarray:
        return self._pieces(block)[2]

    def send_pieces(self, block: Block, counts: KeyCounts) -> pa.Table:
        """Build shuffle rows, keyed by shard, for the block's pieces whose anchor occurs more than once."""
        starts, window_counts, anchors = self._pieces(block)
        occurrences = counts.of(anchors)
        is_hot = occurrences > self.hot_anchor
        route_by_anchor = (occurrences > 1) & ~is_hot
        data = np.frombuffer(block.data, np.uint8)
        hot_starts = concat_ranges(starts[is_hot], window_counts[is_hot])
        partition_keys = np.append(
            anchors[route_by_anchor],
            mix64(
                _hash_windows(sliding_uint64_view(data, "<"), hot_starts, self.width)
            ),
        )
        shards = (partition_keys % self.n_shards).astype(np.int64)

        starts = np.append(starts[route_by_anchor], hot_starts)
        doc_ids = block.doc_ids.fill_null(MAX_DOC_ID).to_numpy()[
            np.searchsorted(block.offsets, starts, "right") - 1
        ]
        pieces = _build_structured_array(
            _PIECE_DTYPE,
            starts,
            np.append(window_counts[route_by_anchor], np.ones(len(hot_starts), int)),
            doc_ids,
        )
        max_piece_bytes = self.width + self.max_windows - 1
        sliding_view = sliding_window_view(
            np.append(data, np.zeros(max_piece_bytes, np.uint8)), max_piece_bytes
        )
        shuffle_rows = []
        for batch_start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PIECE_BATCH_SIZE)
            shuffle_rows.extend(
                self._parcels(
                    block.block_id, sliding_view, pieces[batch], shards[batch]
                )
            )
        return pa.Table.from_pylist(shuffle_rows, _SHUFFLE_SCHEMA)

    def mark_repeats(self, shuffle_rows: pa.Table) -> pa.Table:
        """Sort one shard's suffixes and return the duplicate marks for each shuffle row, keyed by block."""
        pieces, row_offsets = unpack_arrays(shuffle_rows["pieces"], _PIECE_DTYPE)
        text, offsets, group_ids = _deduplicate_strings(
            np.frombuffer(
                b"".join(
                    map(
                        zstandard.decompress,
                        filter(None, to_byte_strings(shuffle_rows["text"])),
                    )
                ),
                np.uint8,
            ),
            pieces["windows"] + self.width - 1,
        )
        min_doc_ids = _min_per_group(pieces["doc_id"], group_ids, len(offsets) - 1)
        window_counts = np.diff(offsets) - self.width + 1
        is_duplicate = self._has_earlier_equal(
            text,
            concat_ranges(offsets[:-1], window_counts),
            np.repeat(min_doc_ids, window_counts),
        )

        # Identical pieces were sorted once, for their earliest document. In later ones, every window is a duplicate.
        is_later = pieces["doc_id"] > min_doc_ids[group_ids]
        later_idx = np.flatnonzero(is_later)
        earliest_idx = np.flatnonzero(~is_later)
        sizes = pieces["windows"][earliest_idx]
        match_mask = is_duplicate[
            concat_ranges(
                lengths_to_offsets(window_counts)[group_ids[earliest_idx]], sizes
            )
        ]
        marks = np.concatenate(
            [
                _build_structured_array(
                    _MARK_DTYPE,
                    pieces["start"][later_idx],
                    pieces["windows"][later_idx],
                    _DUPLICATE_SENTINEL,
                ),
                _build_structured_array(
                    _MARK_DTYPE,
                    concat_ranges(pieces["start"][earliest_idx], sizes)[match_mask],
                    1,
                    _DUPLICATE_SENTINEL,
                ),
            ]
        )
        marked_pieces = np.append(later_idx, np.repeat(earliest_idx, sizes)[match_mask])
        order = np.argsort(marked_pieces, kind="stable")
        marks_per_row = to_binary_array(
            marks[order], np.searchsorted(marked_pieces[order], row_offsets)
        )
        merged_marks = [
            computed + forwarded
            for computed, forwarded in zip(
                to_byte_strings(marks_per_row), to_byte_strings(shuffle_rows["marks"])
            )
        ]
        return pa.table(
            {
                "block_id": shuffle_rows["block_id"],
                "marks": pa.array(merged_marks, pa.binary()),
            }
        )

    def cut(self, block: Block, mark_rows: pa.Table) -> pa.Table:
        """Merge a block's marks into byte spans and remove those spans from its documents."""
        marks = unpack_arrays(mark_rows["marks"], _MARK_DTYPE)[0]
        direct_marks = marks[marks["source"] == _DUPLICATE_SENTINEL]
        reference_marks = marks[marks["source"] != _DUPLICATE_SENTINEL]
        is_duplicate = np.zeros(len(block.data), bool)
        for batch in map(
            direct_marks.__getitem__,
            slice_by_size(direct_marks["windows"], _WINDOW_BATCH_SIZE),
        ):
            is_duplicate[concat_ranges(batch["start"], batch["windows"])] = True
        for batch in map(
            reference_marks.__getitem__,
            slice_by_size(reference_marks["windows"], _WINDOW_BATCH_SIZE),
        ):
            is_duplicate[concat_ranges(batch["start"], batch["windows"])] = (
                is_duplicate[concat_ranges(batch["source"], batch["windows"])]
            )

        # Insert a separator before each document so that runs do not merge across document boundaries.
        starts, ends = find_true_runs(
            np.insert(is_duplicate, block.offsets[:-1], False)
        )
        doc_idx = (
            np.searchsorted(block.offsets + np.arange(len(block.offsets)), starts) - 1
        )
        starts = starts - doc_idx - 1
        ends = ends - doc_idx - 1 + self.width - 1
        is_span_start = run_start_mask(doc_idx) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_idx = doc_idx[is_span_start]

        retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(block.data)])
        retained_bytes = np.frombuffer(
            b"".join(block.data[start:end] for start, end in retained_ranges), np.uint8
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - block.offsets[doc_idx], ends - block.offsets[doc_idx]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": to_binary_array(
                    retained_bytes,
                    block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows with the same anchor and document."""
        words = sliding_uint64_view(
            np.frombuffer(block.data, np.uint8), "<", self.width
        )
        start_limits = np.maximum(
            block.offsets[1:] - self.width + 1, block.offsets[:-1]
        )
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[block.offsets] = is_boundary[start_limits] = True
        starts = [np.zeros(0, int)]
        anchors = [np.zeros(0, np.uint64)]
        for batch_start in range(0, len(block.data), _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, len(block.data))
            hashes = _hash_windows(
                words,
                slice(batch_start, batch_end + self.max_windows - 1),
                self.anchor_bytes,
            )
            minimizers = _sliding_minimum(hashes, self.max_windows)
            run_starts = np.flatnonzero(
                run_start_mask(minimizers) | is_boundary[batch_start:batch_end]
            )
            starts.append(batch_start + run_starts)
            anchors.append(minimizers[run_starts])
        starts = np.concatenate(starts)
        anchors = mix64(np.concatenate(anchors))
        ends = np.append(starts[1:], len(block.data))

        # Drop runs that cross a document boundary. Periodic text has long same-anchor runs, split into several pieces.
        is_within_doc = (
            starts < start_limits[np.searchsorted(block.offsets, starts, "right") - 1]
        )
        piece_counts = -((starts - ends) // self.max_windows) * is_within_doc
        run_idx = np.repeat(np.arange(len(starts)), piece_counts)
        starts = (
            starts[run_idx]
            + concat_ranges(np.zeros(len(piece_counts), int), piece_counts)
            * self.max_windows
        )
        return (
            starts,
            np.minimum(ends[run_idx] - starts, self.max_windows),
            anchors[run_idx],
        )

    def _parcels(
        self,
        block_id: int,
        sliding_view: np.ndarray,
        pieces: np.ndarray,
        shards: np.ndarray,
    ) -> Iterator[dict]:
        """Yield shuffle rows with each distinct piece from its earliest document, and pass-through marks for copies."""
        order = np.lexsort((pieces["doc_id"], shards))
        pieces, shards = pieces[order], shards[order]
        lengths = pieces["windows"] + self.width - 1
        piece_bytes = sliding_view[pieces["start"]][
            np.arange(sliding_view.shape[1], dtype=np.int32) < lengths[:, None]
        ]
        text, offsets, group_ids = _deduplicate_strings(piece_bytes, lengths)
        unique_idx = _min_per_group(np.arange(len(pieces)), group_ids, len(offsets) - 1)

        is_copy = unique_idx[group_ids] != np.arange(len(pieces))
        copies = pieces[is_copy]
        sources = pieces[unique_idx[group_ids[is_copy]]]
        mark_sources = np.where(
            copies["doc_id"] > sources["doc_id"], _DUPLICATE_SENTINEL, sources["start"]
        )
        marks = _build_structured_array(
            _MARK_DTYPE, copies["start"], copies["windows"], mark_sources
        ).tobytes()
        passthrough_shard = (
            int(mix64(np.array([block_id], np.uint64))[0]) % self.n_shards
        )
        yield {
            "shard": passthrough_shard,
            "block_id": block_id,
            "text": b"",
            "pieces": b"",
            "marks": marks,
        }

        compressor = zstandard.ZstdCompressor()
        bounds = [
            *np.flatnonzero(run_start_mask(shards[unique_idx])).tolist(),
            len(unique_idx),
        ]
        for start, end in zip(bounds, bounds[1:]):
            yield {
                "shard": shards[unique_idx[start]],
                "block_id": block_id,
                "text": compressor.compress(text[offsets[start] : offsets[end]]),
                "pieces": pieces[unique_idx[start:end]].tobytes(),
                "marks": b"",
            }

    def _has_earlier_equal(
        self, text: np.ndarray, suffixes: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the suffixes that share their first ``width`` bytes with one from an earlier document."""
        sorter = SuffixSorter(text)
        order = np.concatenate(list(sorter.sorted_buckets(suffixes)))
        group_starts = np.flatnonzero(
            sorter.prefix_changes(suffixes[order], self.width)
        )
        doc_ids = doc_ids[order]
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order] = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            np.diff(group_starts, append=len(order)),
        )
        return is_duplicate


def _hash_windows(
    words: np.ndarray, positions: slice | np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        word = words[offset:][positions]
        hashes = hashes ^ (
            word << 8 * (offset + 8 - length) if offset + 8 > length else word
        )
        hashes ^= hashes >> 29
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _deduplicate_strings(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct strings concatenated in first-seen order, their offsets and each input's dictionary index."""
    encoded = to_binary_array(data, lengths_to_offsets(lengths)).dictionary_encode()
    return *flatten_bytes(encoded.dictionary), encoded.indices.to_numpy()


def _min_per_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_values = np.full(n_groups, MAX_DOC_ID)
    np.minimum.at(min_values, group_ids, np.ascontiguousarray(values))
    return min_values


def _build_structured_array(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records
