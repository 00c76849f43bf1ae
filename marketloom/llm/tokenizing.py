"""Tokenize text using a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketloom.errors import MissingInputError
from marketloom.llm.batches import (
    to_binary_array,
    to_byte_strings,
    flatten_bytes,
    lengths_to_offsets,
)

MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 100
_PROBE_TEXT = "It's a probe,  with 12 words.\n\n Größe... naïve?! end\n".encode()


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The contents are serialized with the job, so executors do not need a copy of the file.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, without adding special tokens.

    Byte-pair tokenizers never merge across word boundaries, so texts are split into words and common words are
    served from a bounded cache. Splitting is disabled if it changes how the tokenizer encodes a probe text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}
        boundaries = [
            0,
            *_find_word_boundaries(np.frombuffer(_PROBE_TEXT, np.uint8)),
            len(_PROBE_TEXT),
        ]
        words = [
            _PROBE_TEXT[start:end] for start, end in zip(boundaries, boundaries[1:])
        ]
        full_text_ids, *per_word_ids = self._encode_apart([_PROBE_TEXT, *words])
        self.cuts_words = full_text_ids == b"".join(
            per_word_ids
        ) and per_word_ids == self._encode_together(words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cuts_words:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._ids_of(to_byte_strings(words.dictionary)), pa.large_binary()
        )
        id_bytes, word_offsets = flatten_bytes(encoded.take(words.indices))
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        ids = np.insert(id_bytes.view(np.uint32), offsets[1:], end_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        per_word_ids = list(map(self._cache.get, words))
        cache_misses = [index for index, ids in enumerate(per_word_ids) if ids is None]
        encode = self._encode_together if self.cuts_words else self._encode_apart
        cache_has_capacity = len(self._cache) < MAX_CACHED_WORDS
        for index, ids in zip(
            cache_misses, encode([words[index] for index in cache_misses]), strict=True
        ):
            per_word_ids[index] = ids
            if cache_has_capacity and len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._cache[words[index]] = ids
        return per_word_ids

    def _encode_apart(self, words: list[bytes]) -> list[bytes]:
        texts = (word.decode(errors="replace") for word in words)
        return [
            array(
                "I", self.tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
            for text in texts
        ]

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode like ``_encode_apart`` in fewer calls: join words at valid boundaries, then split by token offset."""
        data, byte_offsets = flatten_bytes(pa.array(words, pa.large_binary()))
        can_join = np.isin(byte_offsets[:-1], _find_word_boundaries(data)) & (
            np.arange(len(words)) % _WORDS_PER_CALL > 0
        )
        batch_offsets = [*np.flatnonzero(~can_join).tolist(), len(words)]
        texts = [word.decode(errors="replace") for word in words]
        word_starts = lengths_to_offsets(list(map(len, texts)))
        ids, starts, counts = array("I"), array("q"), []
        for batch_start, batch_end in zip(batch_offsets, batch_offsets[1:]):
            encoding = self.tokenizer.encode(
                "".join(texts[batch_start:batch_end]), add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            starts.fromlist([start for start, _ in encoding.offsets])
            counts.append(len(encoding))
        token_starts = np.asarray(starts) + np.repeat(
            word_starts[batch_offsets[:-1]], counts
        )
        bounds = (4 * np.searchsorted(token_starts, word_starts)).tolist()
        encoded = ids.tobytes()
        return [encoded[start:end] for start, end in zip(bounds, bounds[1:])]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where UTF-8 text can be split: at a space or line feed not preceded by whitespace,
    and at a comma or period preceded by an ASCII letter."""
    candidates = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord(","))
        | (data == ord("."))
    )
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3 = padded[candidates]
    prev2 = padded[1:][candidates]
    prev1 = padded[2:][candidates]
    # Non-ASCII whitespace starts with byte C2 (two bytes long) or E1 to E3 (three bytes long).
    may_follow_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    follows_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return candidates[
        np.where(data[candidates] <= ord(" "), ~may_follow_space, follows_letter)
    ]
