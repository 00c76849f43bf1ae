from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import queries
from marketloom.llm.substring_dedup import remove_repeated_substrings
from marketloom.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    Rows,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def brute_force_substring_dedup(rows: Rows, width: int = 50) -> list[tuple]:
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(encoded_docs, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            first_seen_rank.setdefault(data[start : start + width], rank)
    results = []
    for doc_id, rank, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen_rank[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def collect_dedup_results(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.binary(max_size=3) | st.just(b"\0"), st.integers(1, 90)),
        max_size=5,
    ),
    st.integers(1, 200),
)
def test_concatenated_buckets_form_suffix_array(runs, bucket_size):
    text = b"".join(pattern * n_repeats for pattern, n_repeats in runs) * 2
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    suffix_array = np.concatenate(
        list(sorter.sorted_buckets(np.arange(len(text)), bucket_size))
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_removes_only_duplicates_of_at_least_fifty_bytes_from_later_documents(spark):
    passage = generate_text("a", 20)[:50]
    other_passage = generate_text("b", 20)[:50]
    rows = [
        (3, f"<{passage}>"),
        (1, f"({passage})[{other_passage}]"),
        (2, f"#{passage[:49]}#"),
        (4, passage + other_passage),
        (0, "z" * 200),
    ]
    results_by_id = {
        row[0]: row[2:]
        for row in collect_dedup_results(
            remove_repeated_substrings(create_documents_df(spark, rows))
        )
    }
    assert results_by_id[3] == (((1, 51),), b"<>")
    assert results_by_id[4] == (((0, 100),), b"")
    assert results_by_id[0][0] == results_by_id[1][0] == results_by_id[2][0] == ()


@pytest.mark.parametrize(
    ("width", "hot_anchor"), [(50, 20_000), (50, 3), (7, 50), (1, 10**6), (130, 20)]
)
def test_matches_brute_force_over_many_blocks_and_shards(spark, width, hot_anchor):
    rng = random.Random(width)
    passages = [generate_text(seed, 40) for seed in range(12)] + ["a" * 300, "ab " * 90]
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(1000), 120):
        parts = [
            rng.choice(passages)[rng.randrange(60) : rng.randrange(60, 260)]
            for _ in range(3)
        ]
        rows.append(
            (doc_id, generate_text(("between", doc_id), rng.randrange(3)).join(parts))
        )
    docs_df = create_documents_df(spark, rows, "kept", "block_id", "data")
    result_df = remove_repeated_substrings(
        docs_df, width, block_bytes=6000, shard_bytes=20_000, hot_anchor=hot_anchor
    )
    assert to_multiset(collect_dedup_results(result_df)) == to_multiset(
        brute_force_substring_dedup(rows, width)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(spark, rows):
    assert to_multiset(
        collect_dedup_results(
            remove_repeated_substrings(create_documents_df(spark, rows))
        )
    ) == to_multiset(brute_force_substring_dedup(rows))


def test_sample_corpus_digests_match_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_substring_dedup(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert to_multiset(
        queries.deduplicated_substrings(spark, sample_dir)
    ) == to_multiset(expected)
