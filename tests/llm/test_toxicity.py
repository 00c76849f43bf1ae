from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from marketloom.llm import queries
from marketloom.llm.ordinal import OrdinalModel, SparseMatrix
from marketloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic insults, keyed by severity grade.
INSULTS = {1: ["snorf", "blarg"], 2: ["zonkhead", "quibbox"], 3: ["xyzzorc", "jaxwyrm"]}


def make_graded_toxic_text(seed: int) -> str:
    insults = (
        random.Random(seed).choices(INSULTS[seed % 8], k=2)
        if seed % 8 in INSULTS
        else []
    )
    return " ".join([generate_text(seed, 40), *insults])


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "'extra' AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [
            *((seed, make_graded_toxic_text(seed)) for seed in range(400)),
            *make_edge_case_rows(),
        ],
        "grade",
        "toxic",
    )
    grades = [(seed, seed % 8 if seed % 8 in INSULTS else 0) for seed in range(400)]
    return fit_toxicity_model(
        docs_df,
        create_labels_df(
            spark, [*grades, *grades[:9], (5, None), (None, 3), (9000, 3), (777, 1)]
        ),
    )


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(6)
    weights = np.array([2.0, 0.0, 1.0, 3.0])
    thresholds = np.array([1.0, 2.5, 4.0])
    features = rng.random((8000, 4)) < 0.3
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted_model = OrdinalModel.fit(
        SparseMatrix(8000, *np.nonzero(features), np.ones(features.sum())), 4, grades
    )
    assert fitted_model.weights == pytest.approx(weights, abs=0.15)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicted_severity_matches_grade_on_unseen_texts(spark, model):
    unseen_df = create_documents_df(
        spark,
        [(seed, make_graded_toxic_text(seed).upper()) for seed in range(1000, 1080)],
    )
    for row in score_toxicity(unseen_df, model).collect():
        grade = row.doc_id % 8 if row.doc_id % 8 in INSULTS else 0
        assert (round(row.severity), row.toxic) == (grade, grade > 0)


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text('padding', 200_000)},xyzzorc!"),
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, rows, "toxic", "severity", "row"), model
    )
    assert to_multiset(scored_df.select("doc_id", "toxic")) == to_multiset(
        (doc_id, doc_id == 1) for doc_id, _ in rows
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_flags_nothing_with_empty_or_single_class_labels(spark, labels):
    docs_df = create_documents_df(spark, [(1, "snorf"), (2, "fine"), (3, "123")])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, create_labels_df(spark, labels))
    )
    assert to_multiset(scored_df.select("severity", "toxic")) == {(0.0, False): 3}


def test_flags_nothing_with_too_few_labels_to_learn_features(spark):
    docs_df = create_documents_df(spark, [(1, "!!!"), (2, "???"), (3, "123")])
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, [(1, 1), (2, 1), (3, 0)])
    )
    assert score_toxicity(docs_df, model).where("toxic").isEmpty()


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_dir):
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df = queries.read_corpus_table(spark, corpus_dir)
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS label"),
        "doc_id",
    )
    model = fit_toxicity_model(docs_df, labels_df.where("doc_id % 4 > 0"))
    confusion_matrix = to_multiset(
        score_toxicity(held_out_df, model).select("label", "toxic")
    )
    assert confusion_matrix[True, True] >= 0.9 * (
        confusion_matrix[True, True]
        + max(confusion_matrix[True, False], confusion_matrix[False, True])
    )
