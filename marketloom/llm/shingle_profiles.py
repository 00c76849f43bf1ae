"""Shingle sets for a block of documents, with prefix-filter prefixes under several global orderings."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from marketloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from marketloom.llm.blocks import Block, KeyCounts

PROFILE_SCHEMA = """doc_id long, text_key long, n_shingles long, n_shared long,
    set_key binary, prefix array<long>, other_prefixes array<array<int>>, words binary"""


@dataclass(frozen=True)
class Shingler:
    """Builds word shingles, splitting on ASCII whitespace and lowercasing only ASCII letters."""

    width: int
    threshold: Fraction
    n_orders: int

    def words(self, text: bytes) -> list[bytes]:
        """Split text into words, padding a non-empty result with empty strings to at least ``width`` words."""
        words = text.lower().split()
        return (
            words + [b""] * (self.width - len(words))
            if 0 < len(words) < self.width
            else words
        )

    def spelled(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set as word tuples, without hashing."""
        words = self.words(text)
        return set(zip(*(words[offset:] for offset in range(self.width))))

    def hashed(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
        doc_words = (
            self.words(block.text(doc_idx)) for doc_idx in range(len(block.doc_ids))
        )
        doc_hashes = [
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            for words in doc_words
        ]
        n_words = np.array([len(hashes) for hashes in doc_hashes])
        word_hashes = np.concatenate([*doc_hashes, np.zeros(self.width, np.uint64)])
        rolling_hashes = np.zeros(len(word_hashes) - self.width, np.uint64)
        for offset in range(self.width):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]

        sizes = np.maximum(n_words - self.width + 1, 0)
        shingles = mix64(
            rolling_hashes[concat_ranges(lengths_to_offsets(n_words)[:-1], sizes)]
        )
        offsets = lengths_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first_occurrence = run_start_mask(shingles)
        is_first_occurrence[offsets[:-1][sizes > 0]] = True
        return (
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def profiles(self, block: Block, counts: KeyCounts) -> pa.Table:
        """Return each document's shingle count, plus its prefixes and text if it could have a near-duplicate.

        Every ordering starts with the shingles unique to one document. These count toward the prefix length but
        cannot match, so they are omitted, which leaves most documents without a prefix. The first ordering sorts
        the remaining shingles by ascending frequency; each of the others sorts them by a differently seeded hash.
        """
        shingles, offsets = self.hashed(block)
        frequencies = counts.of(shingles)
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        prefix_lengths = np.where(sizes > 0, n_shared - min_overlap + 1, 0)

        set_keys, prefixes, other_prefixes, texts = (
            [None] * len(sizes) for _ in range(4)
        )
        seeds = mix64(np.arange(1, self.n_orders, dtype=np.uint64))[:, None]
        for doc_idx in np.flatnonzero(prefix_lengths > 0):
            doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
            length = prefix_lengths[doc_idx]
            shared_shingles = shingles[doc_slice][
                np.argsort(frequencies[doc_slice], kind="stable")[-n_shared[doc_idx] :]
            ]
            set_keys[doc_idx] = xxh3_128_digest(shingles[doc_slice])
            prefixes[doc_idx] = shared_shingles[:length].view(np.int64)
            other_prefixes[doc_idx] = list(
                np.sort(mix64(shared_shingles ^ seeds).astype(np.int32))[:, :length]
            )
            texts[doc_idx] = block.text(doc_idx)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "text_key": block.text_keys,
                "n_shingles": sizes,
                "n_shared": n_shared,
                "set_key": pa.array(set_keys, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "other_prefixes": pa.array(
                    other_prefixes, pa.list_(pa.list_(pa.int32()))
                ),
                "words": pa.array(texts, pa.binary()),
            }
        )
