"""Vectorized word tokenization with constant-time substring hashing."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

from marketloom.llm.batches import lengths_to_offsets, find_true_runs

_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """Lowercase word tokens in ``texts``, where a word is a maximal run of letters.

    ``starts`` and ``ends`` are character offsets into the concatenated texts, and ``text_starts`` holds the
    offset of each text. Text ``n`` contains the words in the slice ``offsets[n]:offsets[n + 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        letters = _build_lowercase_table().take(
            np.frombuffer(" ".join(texts).encode("utf-32-le"), "<u4")
        )
        self.starts, self.ends = map(np.ascontiguousarray, find_true_runs(letters != 0))
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(letters)) * letters, out=self._sums[1:])
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(letters))

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
        """Hash each character range, salted with ``kind`` to separate feature types. The upper bits mix best."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ] + (kind << 48)
        hashes ^= hashes >> 32
        hashes *= 0xD6E8FEB86659FD93
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point, or 0 for non-letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.where(np.strings.isalpha(code_points.view("<U1")), code_points, 0)
    letters = np.flatnonzero(table)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table
