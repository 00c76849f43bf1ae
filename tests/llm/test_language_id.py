from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest

from marketloom.llm import queries
from marketloom.llm.chain import ChainPosterior
from marketloom.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# Synthetic languages. They share some syllables, so that single words are often ambiguous.
SYLLABLES = {
    "north": "sk ål tr øm ka le mi no".split(),
    "south": "za ño lu cci ka le mi no".split(),
    "east": "да ны ко ст ру".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text((lang, seed), 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(25)
    ]
    rows += [(None, generate_text(0, 50)), ("digits", "123"), ("nothing", None)]
    return fit_language_model(
        spark.createDataFrame(rows, "lang string, text string").selectExpr(
            "*", "0 AS draw"
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(3)
    offsets = np.array([0, 6, 6, 7, 12, 16])
    scores = 2 * rng.normal(size=(3, 16))
    transitions = rng.normal(size=(4, 4))
    marginals = np.zeros((3, 16))
    transition_counts = np.zeros((4, 4))
    for positions in map(np.arange, offsets, offsets[1:]):
        paths = [
            np.array([3, *labels, 3])
            for labels in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[p[1:-1], positions].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[path[1:-1], positions] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    posterior = ChainPosterior(scores, transitions, offsets)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_learned_transitions_favor_same_language(model):
    assert model.languages == ("east", "north", "south")
    assert model.transitions[:3, :3].argmax(axis=1).tolist() == [0, 1, 2]


def test_spans_match_language_switches_in_unseen_text(spark, model):
    segments = [("north", 30), ("south", 200), ("east", 5), ("north", 40)]
    parts = [
        generate_text(("unseen", n_words), n_words, SYLLABLES[lang]).upper()
        for lang, n_words in segments
    ]
    row = identify_languages(
        create_documents_df(spark, [(1, " ".join(parts))]), model
    ).first()
    assert [span.lang for span in row.spans] == [lang for lang, _ in segments]
    assert [span.end - span.start for span in row.spans] == pytest.approx(
        [len(part) for part in parts], abs=25
    )
    assert (row.lang_pred, row.score) == ("south", pytest.approx(200 / 275, abs=0.02))


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    result = identify_languages(
        create_documents_df(spark, make_edge_case_rows(), "score", "row", "result"),
        model,
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in result) == to_multiset(
        make_edge_case_rows()
    )
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages)
            == has_letter
            == (0 < row.score <= 1)
            == bool(row.spans)
        )


def test_batch_predictions_match_individual_predictions(model):
    texts = ["kale mino", generate_text(1, 500, SYLLABLES["east"]), "", "lemi"]
    assert list(model.predict(texts)[1]) == pytest.approx(
        [model.predict([text])[1][0] for text in texts], abs=1e-8
    )


def test_duplicate_texts_do_not_skew_training_sample(spark):
    rows = [
        (lang, generate_text(seed, 30, SYLLABLES[lang]))
        for lang in SYLLABLES
        for seed in range(6)
    ]
    baseline_model, model_with_duplicates = (
        fit_language_model(
            spark.createDataFrame(rows * n_copies, "lang string, text string"),
            docs_per_language=4,
        )
        for n_copies in (1, 20)
    )
    assert np.array_equal(baseline_model.weights, model_with_duplicates.weights)


def test_handles_empty_inference_and_training_input(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    untrained_model = fit_language_model(create_documents_df(spark, [], "lang"))
    assert (
        identify_languages(create_documents_df(spark, [(1, "words")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )

    masked_lang_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'secret', lang) AS lang"
    queries.read_corpus_table(spark, sample_dir).selectExpr(
        "doc_id", "text", masked_lang_expr
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        queries.predicted_languages(spark, str(tmp_path))
    ) == to_multiset(predictions)
