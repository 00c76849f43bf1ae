"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, character n-grams and lexicon memberships. Learned transition weights penalise
language switches, so ambiguous words take the language of their neighbours. Corpora only have document-level labels,
so code-switched training sequences are synthesised by concatenating word spans from different documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number

from marketloom.errors import MarketloomError
from marketloom.llm.batches import (
    add_text_columns,
    find_sorted_indices,
    concat_ranges,
    run_start_mask,
)
from marketloom.llm.chain import ChainPosterior
from marketloom.llm.descent import minimize
from marketloom.llm.documents import sample_excerpt
from marketloom.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 64
_FEATURE_BITS = 17
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (2, 3)
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` (single-language character ranges) to each document.

    ``lang_pred`` is the language with the highest expected fraction of words, with ties broken alphabetically, and
    ``score`` is that fraction. Null texts and texts without letters get ``und``, 0 and no spans, as do all texts if
    the model has no languages. Predictions use only the full ``text``, so ids and duplicate rows have no effect.
    """
    return add_text_columns(docs, "text", model.predict, _RESULT_SCHEMA)


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 250, excerpt_chars: int = 500
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling one excerpt from each of up to ``docs_per_language`` rows per language.

    Rows with a null language or no letters are skipped, and duplicate texts count once. Raises ``MarketloomError``
    if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text", "xxhash64(string(text)) AS draw"
    )
    labelled = labelled.where(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    # Spark applies the row_number limit in each task before the shuffle, so frequent languages do not cause skew.
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_keys = (
        labelled.select("lang", "draw")
        .distinct()
        .withColumn("place", sample_rank)
        .where(col("place") <= docs_per_language)
        .orderBy("place")
        .limit(MAX_LANGUAGES * docs_per_language + 1)
    )
    sample = labelled.join(broadcast(sampled_keys), ["lang", "draw"]).withColumn(
        "text", sample_excerpt(excerpt_chars)
    )
    rows = sorted(sample.distinct().collect())
    if len({row.lang for row in rows}) > MAX_LANGUAGES:
        raise MarketloomError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageModel.fit([row.text for row in rows], [row.lang for row in rows])


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: a word-hash lexicon and a row of feature weights per language, plus transition weights."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[str],
        lexicon_size: int = 200,
        steps: int = 30,
        l2_penalty: float = 1.0,
    ) -> LanguageModel:
        """Maximise the conditional log-likelihood of synthetic sequences minus ``l2_penalty * ||weights||^2 / 2``."""
        words = Words(texts)
        if not len(words):
            return cls((), (), np.zeros((0, 0)), np.zeros((1, 1)))
        languages = tuple(sorted(set(labels)))
        n_states = len(languages) + 1
        word_labels = np.array([languages.index(label) for label in labels])[
            words.text_numbers()
        ]
        hashes = words.hashes(words.starts, words.ends)
        lexicons = tuple(
            _most_common(hashes[word_labels == label], lexicon_size)
            for label in range(len(languages))
        )
        features = _WordFeatures(words, lexicons)

        word_indices, offsets = _build_shuffled_sequences(len(words))
        targets = word_labels[word_indices]
        word_types = features.word_types[word_indices]
        state_path = np.insert(targets, offsets, len(languages))
        observed_transitions = np.bincount(
            state_path[:-1] * n_states + state_path[1:], minlength=n_states**2
        )

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return params[n_states**2 :].reshape(len(languages), -1), params[
                : n_states**2
            ].reshape(n_states, n_states)

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            weights, transitions = unpack_params(params)
            posterior = ChainPosterior(
                features.scores(weights).take(word_types, axis=1), transitions, offsets
            )
            errors = posterior.marginals()
            errors[targets, np.arange(len(targets))] -= 1
            transition_grad = (
                posterior.expected_transitions().ravel() - observed_transitions
            )
            return (
                np.concatenate(
                    [
                        transition_grad,
                        *(features.totals(word_types, row) for row in errors),
                    ]
                )
                + l2_penalty * params
            )

        initial_params = np.zeros(n_states**2 + len(languages) * 2**_FEATURE_BITS)
        initial_params[: n_states**2] = np.log(
            (observed_transitions + 1) / len(state_path) * n_states
        )
        weights, transitions = unpack_params(
            minimize(compute_gradient, initial_params, steps, rate=0.05)
        )
        return cls(languages, lexicons, weights.astype(np.float32), transitions)

    def predict(self, texts: Sequence[str]) -> tuple[Sequence, ...]:
        """Return the output columns of ``identify_languages`` for a batch of texts."""
        words = Words(texts)
        if not (len(words) and self.languages):
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
        features = _WordFeatures(words, self.lexicons)
        scores = features.scores(self.weights).take(features.word_types, axis=1)
        marginals = ChainPosterior(scores, self.transitions, words.offsets).marginals()

        language_codes = pa.array([*self.languages, UNDETERMINED])
        text_indices = words.text_numbers()
        n_words = np.diff(words.offsets)
        fractions = np.array(
            [np.bincount(text_indices, row, len(texts)) for row in marginals]
        ) / np.maximum(n_words, 1)
        # Round off floating-point noise so that results do not depend on how texts are batched.
        fractions = fractions.round(9)
        text_labels = np.where(
            n_words > 0, fractions.argmax(axis=0), len(self.languages)
        )

        word_labels = marginals.argmax(axis=0)
        first_words = np.flatnonzero(
            run_start_mask(word_labels) | run_start_mask(text_indices)
        )
        last_words = np.append(first_words[1:], len(words)) - 1
        text_starts = words.text_starts[text_indices[first_words]]
        fields = [
            words.starts[first_words] - text_starts,
            words.ends[last_words] - text_starts,
            language_codes.take(word_labels[first_words]),
        ]
        spans = pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.offsets).astype(np.int32),
            pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
        )
        return language_codes.take(text_labels), fractions.max(axis=0), spans


class _WordFeatures:
    """Sparse matrix of hashed features per word type (distinct word), with a mapping from each word to its type."""

    def __init__(self, words: Words, lexicons: Sequence[np.ndarray]):
        encoded = pa.array(words.hashes(words.starts, words.ends)).dictionary_encode()
        self.word_types = encoded.indices.to_numpy()
        self._n_types = len(encoded.dictionary)
        example_indices = np.empty(self._n_types, int)
        example_indices[self.word_types] = np.arange(len(words))
        starts = words.starts[example_indices]
        ends = words.ends[example_indices]
        type_ids = np.arange(self._n_types)

        entries = []
        for length in _AFFIX_LENGTHS:
            entries.append(
                (
                    type_ids,
                    words.hashes(
                        starts, np.minimum(starts + length, ends), kind=10 + length
                    ),
                )
            )
            entries.append(
                (
                    type_ids,
                    words.hashes(
                        np.maximum(ends - length, starts), ends, kind=20 + length
                    ),
                )
            )
        for length in _NGRAM_LENGTHS:
            counts = np.maximum(ends - starts - length + 1, 0)
            positions = concat_ranges(starts, counts)
            entries.append(
                (
                    np.repeat(type_ids, counts),
                    words.hashes(positions, positions + length, kind=length),
                )
            )
        entries = [
            (rows, (hashes >> 64 - _FEATURE_BITS).view(np.int64))
            for rows, hashes in entries
        ]
        for lexicon_index, lexicon in enumerate(lexicons):
            matched_types = np.flatnonzero(
                find_sorted_indices(lexicon, encoded.dictionary.to_numpy()) >= 0
            )
            entries.append((matched_types, np.full(len(matched_types), lexicon_index)))
        self._rows, self._columns = map(np.concatenate, zip(*entries))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each word type, returning an array of shape (languages, word types)."""
        return np.array(
            [
                np.bincount(self._rows, row.take(self._columns), self._n_types)
                for row in weights
            ]
        )

    def totals(self, word_types: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` by feature, looking up each word's features through ``word_types``."""
        return np.bincount(
            self._columns,
            np.bincount(word_types, values, self._n_types)[self._rows],
            2**_FEATURE_BITS,
        )


def _most_common(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the most frequent hashes, sorted by value. Hashes seen only once are excluded to avoid label leakage."""
    values, counts = np.unique(hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:size]
    return np.sort(values[top_indices[counts[top_indices] > 1]])


def _build_shuffled_sequences(
    n_words: int, mean_span_length: int = 30, sequence_length: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices shuffled in spans of random length, and the offsets that split them into sequences."""
    rng = np.random.default_rng(0)
    bounds = np.unique(
        [0, *rng.integers(n_words, size=n_words // mean_span_length), n_words]
    )
    span_order = rng.permutation(len(bounds) - 1)
    return concat_ranges(bounds[span_order], np.diff(bounds)[span_order]), np.append(
        np.arange(0, n_words, sequence_length), n_words
    )
