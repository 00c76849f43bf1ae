"""Score document toxicity with ordinal regression on word and word-prefix features.

Spark counts the terms in a labelled sample and selects the *markers*: terms that are significantly more common in
toxic documents. The model is fitted on markers only, and scoring covers the full text of every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, log, xxhash64

from marketloom.llm.batches import (
    Batches,
    add_text_columns,
    map_batches,
    find_sorted_indices,
    run_start_mask,
    split_batches,
    to_strings,
)
from marketloom.llm.documents import bounded_sample, select_id_and_text
from marketloom.llm.ordinal import OrdinalModel, SparseMatrix
from marketloom.llm.words import Words
from marketloom.sources.scratch import keeping_last_table, materialize

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# A term ID is the upper 48 bits of a hash. The lower 16 bits hold the text's index within a batch slice.
_TEXT_BITS = 16
_FILTER_BITS = 18


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``toxicity`` (probability of a grade above 0) and a ``toxic`` flag.

    A document is toxic if that probability exceeds ``threshold``. Null or empty text scores the same as text
    without markers. Only ``text`` is read, without truncation, so IDs and duplicate rows do not affect scores.
    """

    def score_batch(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        severity, toxicity = model.predict(texts)
        return severity, toxicity, toxicity > threshold

    return add_text_columns(
        docs, "text", score_batch, "severity double, toxicity double, toxic boolean"
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 30_000,
    max_markers: int = 4096,
    min_evidence: float = 7.0,
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` documents joined to ``labels`` on ``doc_id``. Grades start at 0 (non-toxic).

    Binary labels are refined: toxic documents with more marker occurrences than their median get grade 2.
    Null or negative grades and empty texts are skipped. Texts are deduplicated, keeping the highest grade.
    If no markers are found, e.g. with single-class labels, the model predicts every text as non-toxic.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_column).cast("long").alias("grade")
    ).where("grade >= 0")
    with keeping_last_table():
        sampled_labels = broadcast(bounded_sample(valid_labels, max_rows))
        sample = (
            select_id_and_text(docs).where("text <> ''").join(sampled_labels, "doc_id")
        )
        sample = materialize(sample.groupBy("text").agg(F.max("grade").alias("grade")))
        n_docs, n_toxic = sample.selectExpr("count(*)", "count_if(grade > 0)").first()
        markers = (
            _select_markers(sample, n_toxic / n_docs, max_markers, min_evidence)
            if 0 < n_toxic < n_docs
            else []
        )
        if not len(markers):
            return ToxicityModel(
                np.zeros(0, np.int64),
                OrdinalModel(np.zeros(0), np.zeros(0)),
                np.zeros(1),
            )
        marker_counts = add_text_columns(
            sample,
            "text",
            lambda texts: _build_marker_lists(texts, markers),
            "found array<int>, n array<int>",
        )
        examples = materialize(marker_counts.withColumn("text", xxhash64("text")))
    # One ID can map to several texts, so apply the row limit again.
    return ToxicityModel.fit(markers, bounded_sample(examples, max_rows).toArrow())


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted marker terms, an ordinal regression on the square roots of their counts, and each class's grade."""

    markers: np.ndarray
    regression: OrdinalModel
    grades: np.ndarray

    @classmethod
    def fit(cls, markers: np.ndarray, examples: pa.Table) -> ToxicityModel:
        marker_indices, counts = (
            examples[name].combine_chunks() for name in ("found", "n")
        )
        rows = marker_indices.value_parent_indices().to_numpy()
        counts = counts.flatten().to_numpy()
        grades = examples["grade"].to_numpy()
        if grades.max() == 1:
            n_hits = np.bincount(rows, counts, len(grades))
            grades = grades * (1 + (n_hits > np.median(n_hits[grades == 1])))
        levels, classes = np.unique(grades, return_inverse=True)
        features = SparseMatrix(
            len(grades), rows, marker_indices.flatten().to_numpy(), np.sqrt(counts)
        )
        return cls(markers, OrdinalModel.fit(features, len(markers), classes), levels)

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and the probability that its grade exceeds the lowest one."""
        rows, columns, counts = _count_markers(texts, self.markers)
        exceedances = self.regression.exceedances(
            SparseMatrix(len(texts), rows, columns, np.sqrt(counts))
        )
        return self.grades[0] + exceedances @ np.diff(self.grades), exceedances.max(
            axis=1, initial=0
        )


def _select_markers(
    sample: DataFrame, base_rate: float, max_markers: int, min_evidence: float
) -> np.ndarray:
    """Select terms whose toxic document rate is at least halfway between ``base_rate`` and 1.

    Terms are ranked by evidence: the log-likelihood ratio of their toxic rate against the sample's base rate.
    """

    def count_documents(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            terms, text_indices = _extract_terms(to_strings(batch["text"]))
            pairs = np.sort(terms << _TEXT_BITS | text_indices)
            pairs = pairs[run_start_mask(pairs)]
            term_starts = np.flatnonzero(run_start_mask(pairs >> _TEXT_BITS))
            is_toxic = (batch["grade"].to_numpy() > 0)[pairs & 2**_TEXT_BITS - 1]
            yield pa.record_batch(
                {
                    "term": pairs[term_starts] >> _TEXT_BITS,
                    "n": np.diff(term_starts, append=len(pairs)),
                    "n_toxic": np.add.reduceat(is_toxic, term_starts, dtype=np.int64),
                }
            )

    counts = map_batches(sample, count_documents, "term long, n long, n_toxic long")
    n_docs = F.sum("n")
    toxic_rate = F.sum("n_toxic") / F.sum("n")
    non_toxic_component = coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    evidence = n_docs * (toxic_rate * log(toxic_rate / base_rate) + non_toxic_component)
    rows = (
        counts.groupBy("term")
        .agg(toxic_rate.alias("share"), evidence.alias("evidence"))
        .where(
            (col("share") >= (1 + base_rate) / 2) & (col("evidence") >= min_evidence)
        )
        .orderBy(desc("evidence"), "term")
        .take(max_markers)
    )
    return np.sort(np.array([row.term for row in rows], np.int64))


def _extract_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the term ID and text index of every occurrence of a word or word prefix."""
    words = Words(texts)
    word_text_indices = words.text_numbers()
    lengths = words.ends - words.starts
    hashes = [words.hashes(words.starts, words.ends)]
    text_indices = [word_text_indices]
    for length in _STEM_LENGTHS:
        longer_words = np.flatnonzero(lengths > length)
        hashes.append(
            words.hashes(
                words.starts[longer_words],
                words.starts[longer_words] + length,
                kind=length,
            )
        )
        text_indices.append(word_text_indices[longer_words])
    return np.concatenate(hashes).view(np.int64) >> _TEXT_BITS, np.concatenate(
        text_indices
    )


def _count_markers(
    texts: Sequence[str], markers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the markers in each text, returning sparse (text index, marker index, count) arrays."""
    terms, text_indices = _extract_terms(texts)
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[markers & 2**_FILTER_BITS - 1] = True
    candidates = np.flatnonzero(prefilter[terms & 2**_FILTER_BITS - 1])
    marker_indices = find_sorted_indices(markers, terms[candidates])
    packed_indices, counts = np.unique(
        (text_indices[candidates] << 32 | marker_indices)[marker_indices >= 0],
        return_counts=True,
    )
    return packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts


def _build_marker_lists(texts: Sequence[str], markers: np.ndarray) -> list[pa.Array]:
    rows, *values = _count_markers(texts, markers)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    return [
        pa.ListArray.from_arrays(offsets, column.astype(np.int32)) for column in values
    ]
