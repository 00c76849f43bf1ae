from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm import queries, statements
from marketloom.llm.quality import RULES, fit_label_model, score_quality
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    run_duckdb_query,
    lines,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    non_blank_lines = [
        line for line in (text or "").split("\n") if WORD_PATTERN.search(line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>"))
    return (
        doc_id,
        *counts,
        len(non_blank_lines) - len(set(non_blank_lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "<é>",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
        " ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=3 * doc_id))) for doc_id in range(150)
    ]
    half_repeated_text = (
        f"{generate_text('x', 13)} {generate_text('y', 26)} {generate_text('x', 13)}"
    )
    rows += [
        *make_edge_case_rows(),
        (200, generate_text(0, 49)),
        (201, generate_text(0, 50)),
        (202, half_repeated_text),
        (203, "a a a a"),
    ]
    scored_df = score_quality(
        create_documents_df(spark, rows, "words", "votes", "n_words", "kept")
    )
    assert to_multiset(scored_df.select(BASE_COLUMNS)) == to_multiset(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert scored_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_label_model_recovers_rule_accuracies_from_unlabelled_votes(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.95, 0.9, 0.7, 0.97])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.55, 0.75])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), RULES[:5]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_one_noisy_rule_does_not_reject_but_agreeing_rules_do(spark):
    clean_texts = ["\n".join(lines(seed, 10)) for seed in range(120)]
    unpunctuated_texts = [text.replace(".", "") for text in clean_texts[:20]]
    low_quality_texts = [text.replace(" ", "### ") for text in clean_texts[:10]]
    low_quality_texts += [text.upper().replace(" ", "!! ") for text in clean_texts[:10]]
    scored_rows = sorted(
        score_quality(
            create_documents_df(
                spark,
                list(
                    enumerate([*clean_texts, *unpunctuated_texts, *low_quality_texts])
                ),
            )
        ).collect()
    )
    assert all(-1 in row.votes for row in scored_rows[120:140])
    assert [row.kept for row in scored_rows] == [True] * 140 + [False] * 20


@pytest.mark.parametrize("n_docs", [0, 1, 30])
def test_keeps_all_documents_in_clean_corpus(spark, n_docs):
    rows = [(seed, "\n".join(lines(seed, 7 + seed))) for seed in range(n_docs)]
    assert [
        row.kept for row in score_quality(create_documents_df(spark, rows)).collect()
    ] == [True] * n_docs


def test_sample_corpus_matches_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(verdicts_df.select(BASE_COLUMNS)) == run_duckdb_query(
        statements.QUALITY_BASE_COUNTS, sample_dir
    )
    predictions = {
        row.doc_id: row.kept for row in verdicts_df.where("NOT base_failed").collect()
    }
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        >= 0.98
    )
