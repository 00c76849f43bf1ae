"""Compute sequence packing patterns and their repeat counts from a length histogram.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). ``histogram[n]`` is the number of
pieces with ``n`` tokens, and the sequence length is ``len(histogram) - 1``. Planning cost scales with the sequence
length, not the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` sequences, each containing one piece per entry in ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int
    from_solver: bool


def plan_patterns(
    histogram: np.ndarray, depth: int = 8, max_cells: int = 512
) -> list[PackingPattern]:
    """Return packing patterns that cover every piece in the histogram exactly once.

    Non-negative least squares fits repeat counts for the length combinations that fill a sequence. The counts are
    rounded and capped by the available pieces, and any remaining pieces are packed greedily.

    The solver rounds lengths up to whole cells, with at most ``max_cells`` per sequence, so its sequences have fewer
    than ``depth`` cells of padding. The greedy pass uses exact lengths, so short pieces incur no rounding overhead.
    """
    remaining = histogram.astype(np.int64)
    window = len(histogram) - 1
    length_to_cells = -(-np.arange(window + 1) * min(window, max_cells) // window)
    cell_histogram = np.bincount(length_to_cells, remaining)
    combinations = find_exact_fit_combinations(cell_histogram > 0, depth)
    counts = nonnegative_least_squares(combinations, cell_histogram)
    patterns = []
    for index in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        sizes = np.trim_zeros(combinations[index]).tolist()
        target_repeats = round(counts[index])
        while target_repeats and (
            lengths := _select_longest_by_size(remaining, sizes, length_to_cells)
        ):
            patterns.append(
                PackingPattern(
                    lengths,
                    _allocate_pieces(remaining, lengths, target_repeats),
                    from_solver=True,
                )
            )
            target_repeats -= patterns[-1].repeats
    while remaining.any():
        lengths = _pack_longest_first(remaining)
        patterns.append(
            PackingPattern(
                lengths,
                _allocate_pieces(remaining, lengths, int(remaining.max())),
                from_solver=False,
            )
        )
    return patterns


def find_exact_fit_combinations(length_mask: np.ndarray, depth: int) -> np.ndarray:
    """Return zero-padded rows of lengths that fill a sequence exactly, using only lengths set in ``length_mask``.

    Each combination has up to three pieces of any length, or up to ``depth`` pieces of two lengths.
    """
    n_cells = len(length_mask) - 1
    width = max(depth, 3)
    short, middle = np.triu_indices(n_cells // 2 + 1)
    triples = np.column_stack([n_cells - short - middle, middle, short])
    candidates = [np.pad(triples[triples[:, 0] >= middle], ((0, 0), (0, width - 3)))]
    for n_long in range(1, depth):
        for n_short in range(max(1, 4 - n_long), depth - n_long + 1):
            short = np.arange(1, n_cells // (n_long + n_short) + 1)
            long, remainder = np.divmod(n_cells - n_short * short, n_long)
            rows = np.column_stack([long] * n_long + [short] * n_short)[remainder == 0]
            candidates.append(np.pad(rows, ((0, 0), (0, width - n_long - n_short))))
    combinations = np.concatenate(candidates)
    return np.unique(
        combinations[(length_mask[combinations] | (combinations == 0)).all(axis=1)],
        axis=0,
    )


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the combination counts ``x >= 0`` that best approximate the histogram.

    Uses the Lawson-Hanson active-set method. The solution has no more combinations than there are lengths,
    so the rounding error is small. The inverse Gram matrix is updated as combinations enter and leave the active set.
    """
    active = np.zeros(0, int)
    counts = np.zeros(0)
    gram_inverse = np.zeros((0, 0))
    lengths_by_position = np.ascontiguousarray(combinations.T)
    tolerance = 1e-7 * max(histogram.max(), 1)

    def count_pieces(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        piece_counts = np.bincount(
            combinations[indices].ravel(),
            np.repeat(repeats, len(lengths_by_position)),
            len(histogram),
        )
        piece_counts[0] = 0
        return piece_counts

    for _ in range(10 * len(histogram) if len(combinations) else 0):
        gradient = (histogram - count_pieces(active, counts))[lengths_by_position].sum(
            axis=0
        )
        gradient[active] = 0
        entering = gradient.argmax()
        column = count_pieces(np.array([entering]), np.ones(1))
        gram_column = column[combinations[active]].sum(axis=1)
        update_vector = np.append(gram_inverse @ gram_column, -1)
        pivot = column @ column - gram_column @ update_vector[:-1]
        if gradient[entering] <= tolerance or pivot < 1e-9:
            break
        gram_inverse = np.pad(gram_inverse, (0, 1)) + np.outer(
            update_vector, update_vector / pivot
        )
        active = np.append(active, entering)
        counts = np.append(counts, 0)
        while True:
            step = gram_inverse @ (histogram - count_pieces(active, counts))[
                combinations[active]
            ].sum(axis=1)
            infeasible = np.flatnonzero(counts + step < 0)
            if not len(infeasible):
                counts = counts + step
                break
            step_limits = counts[infeasible] / -step[infeasible]
            leaving = infeasible[step_limits.argmin()]
            gram_inverse -= np.outer(
                gram_inverse[leaving],
                gram_inverse[leaving] / gram_inverse[leaving, leaving],
            )
            gram_inverse = np.delete(
                np.delete(gram_inverse, leaving, axis=0), leaving, axis=1
            )
            counts = np.delete(
                np.maximum(counts + step_limits.min() * step, 0), leaving
            )
            active = np.delete(active, leaving)
    return np.bincount(active, counts, len(combinations))


def _allocate_pieces(
    remaining: np.ndarray, lengths: tuple[int, ...], max_repeats: int
) -> int:
    """Subtract pieces for up to ``max_repeats`` sequences from ``remaining`` in place and return the sequence count."""
    required_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in required_counts.items()),
    )
    for length, count in required_counts.items():
        remaining[length] -= repeats * count
    return repeats


def _select_longest_by_size(
    remaining: np.ndarray, sizes: list[int], length_to_cells: np.ndarray
) -> tuple[int, ...]:
    """Return the lengths of the longest remaining pieces matching ``sizes`` (in cells), or ``()`` if too few remain."""
    lengths = []
    for size, count in Counter(sizes).items():
        candidates = np.flatnonzero(length_to_cells == size)[::-1]
        lengths += np.repeat(candidates, np.minimum(remaining[candidates], count))[
            :count
        ].tolist()
    return tuple(lengths) if len(lengths) == len(sizes) else ()


def _pack_longest_first(remaining: np.ndarray) -> tuple[int, ...]:
    """Pack one sequence greedily by repeatedly choosing the longest remaining piece that fits."""
    candidates = np.flatnonzero(remaining)
    capacity = len(remaining) - 1
    lengths = []
    while n_fitting := np.searchsorted(candidates, capacity, "right"):
        length = int(candidates[n_fitting - 1])
        candidates = candidates[: n_fitting - 1]
        count = min(capacity // length, int(remaining[length]))
        lengths += [length] * count
        capacity -= length * count
    return tuple(lengths)
