from __future__ import annotations

import random

import pytest
import regex

from marketloom.llm import decontamination, queries, statements
from marketloom.llm.decontamination import flag_contaminated
from tests.llm.corpora import (
    Rows,
    to_multiset,
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    generate_text,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force_contamination(rows: Rows, items: Rows, threshold: float, width: int):
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text, width))
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(text, width)
        matches = [
            (score, item_id)
            for item_id, item in shingled_items
            if (score := len(item & doc_shingles) / len(item)) >= threshold
        ]
        item_ids = tuple(sorted({item_id for _, item_id in matches} - {None}))
        yield doc_id, bool(matches), max(
            (score for score, _ in matches), default=0.0
        ), item_ids


def collect_contamination_flags(spark, rows: Rows, items: Rows, *args) -> list[tuple]:
    docs = create_documents_df(
        spark, rows, "containment", "item_id", "shingles", "words"
    )
    flagged = flag_contaminated(
        docs,
        create_documents_df(spark, items, "doc_id", "needed", id_name="item_id"),
        *args,
    )
    return [
        (row.doc_id, row.contaminated, row.containment, tuple(row.item_ids))
        for row in flagged.collect()
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "broadcast"),
    [(0.75, 5, True), (0.75, 5, False), (0.3, 2, True)],
)
def test_matches_brute_force_for_items_of_all_sizes(
    spark, monkeypatch, threshold, width, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
    rng = random.Random(9)
    items = [
        (size, generate_text(("item", size), size))
        for size in (1, 4, 5, 6, 8, 12, 20, 21, 37, 70, 300)
    ]
    items += [
        items[5],
        (8, generate_text("same id", 7)),
        (None, generate_text("no id", 9)),
        (900, None),
        (901, ""),
        (902, "ab " * 9),
    ]
    rows = make_edge_case_rows()
    for doc_id in range(150):
        excerpts = [(text or "").split() for _, text in rng.sample(items, 2)]
        excerpts = [
            " ".join(words[: rng.randint(len(words) // 2, len(words) + 2)])
            for words in excerpts
        ]
        rows.append(
            (
                doc_id,
                f"{excerpts[0].upper()}! {generate_text(doc_id, rng.choice([0, 3, 900]))}\n{excerpts[1]}",
            )
        )
    expected = to_multiset(brute_force_contamination(rows, items, threshold, width))
    assert (
        to_multiset(collect_contamination_flags(spark, rows, items, threshold, width))
        == expected
    )
    assert sum(threshold <= row[2] < 1 for row in expected) > 10


def test_shared_template_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    template = generate_text("template", 24)
    long_template = generate_text("long template", 44)
    items = [
        (item_id, f"{template} {generate_text(item_id, 8)}") for item_id in range(200)
    ]
    items += [
        (item_id, f"{long_template} {generate_text(item_id, item_id - 200)}")
        for item_id in range(200, 220)
    ]
    rows = [
        (doc_id, f"{generate_text(('own', doc_id), 20)} {template}")
        for doc_id in range(200)
    ]
    rows += [
        (200, long_template),
        (201, items[7][1]),
        (202, "\n".join(text for _, text in items)),
    ]
    candidate_counts = []
    original_verify = decontamination._verified

    def verify_spy(texts, candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(texts, candidates, *args)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    actual = sorted(collect_contamination_flags(spark, rows, items))
    assert actual == list(brute_force_contamination(rows, items, 0.75, 5))
    assert [len(item_ids) for *_, item_ids in actual[199:]] == [0, 14, 1, 220]
    assert sum(candidate_counts) < 300


def test_threshold_is_inclusive(spark):
    words = generate_text("item", 12).split()
    rows = [(1, " ".join(words[:10])), (2, " ".join(words[:9] * 3))]
    assert sorted(collect_contamination_flags(spark, rows, [(7, " ".join(words))])) == [
        (1, True, 0.75, (7,)),
        (2, False, 0.0, ()),
    ]


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert collect_contamination_flags(spark, rows, []) == [(1, False, 0.0, ())]
    assert collect_contamination_flags(spark, [], rows) == []


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    actual = to_multiset(queries.benchmark_contamination(spark, sample_dir))
    assert actual == run_duckdb_query(statements.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(contaminated for _, contaminated, *_ in actual)
