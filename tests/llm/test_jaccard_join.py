from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from marketloom.llm import jaccard_join, queries, statements
from marketloom.llm.batches import map_batches
from marketloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    Rows,
    to_multiset,
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    generate_text,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_similarity(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / max(len(left) + len(right) - intersection_size, 1)


def brute_force_jaccard_clusters(rows: Rows, threshold: float = 0.75, width: int = 5):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if (
            labels[left] != labels[right]
            and jaccard_similarity(shingle_sets[left], shingle_sets[right]) >= threshold
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            rows[index][0]
            for index, other_label in enumerate(labels)
            if other_label == label
        ]
        yield doc_id, len(doc_shingles), min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


def make_mutated_corpus(seed: int) -> Rows:
    """Build a corpus of chained edits, texts that share only a passage, short texts and edge-case rows."""
    rng = random.Random(seed)
    word_lists = [
        generate_text((seed, family), rng.choice([8, 30, 80])).split()
        for family in range(8)
    ]
    for edit_index in range(130):
        words = list(rng.choice(word_lists))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            edit_index % 5, rng.randrange(3)
        ).split()
        word_lists.append(words)
    texts = [" ".join(words) for words in word_lists]
    texts += [
        f"{generate_text('passage', 50)} {generate_text(('own', size), size // 2)}"
        for size in range(40)
    ]
    texts += ["Two words", "two\tWORDS ", "two words more", "É", "é"]
    return [*zip(rng.sample(range(5000), len(texts)), texts), *make_edge_case_rows()]


def components(join: JaccardJoin):
    return to_multiset(
        join.components().select(
            "doc_id", "n_shingles", "component_id", "component_size"
        )
    )


@pytest.mark.parametrize(
    ("threshold", "width", "n_orders"), [(0.75, 5, 3), (0.9, 2, 1)]
)
def test_components_and_pairs_match_brute_force(spark, threshold, width, n_orders):
    rows = make_mutated_corpus(width)
    docs_df = create_documents_df(spark, rows, "node", "size", "text_key")
    join = JaccardJoin(
        docs_df, threshold, width, n_orders, tile_size=2, block_bytes=9000
    )
    assert components(join) == to_multiset(
        brute_force_jaccard_clusters(rows, threshold, width)
    )

    canonical_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        canonical_ids.setdefault(shingles(text, width), doc_id)
    pairs = (
        (canonical_ids[a], canonical_ids[b], jaccard_similarity(a, b))
        for a, b in combinations(canonical_ids, 2)
    )
    assert to_multiset(join.pairs()) == to_multiset(
        pair for pair in pairs if pair[2] >= threshold
    )
    copies = (
        (doc_id, canonical_ids[doc_shingles])
        for doc_id, text in rows
        if (doc_shingles := shingles(text, width))
    )
    assert to_multiset(join.copies()) == to_multiset(
        copy for copy in copies if copy[0] != copy[1]
    )


def test_loose_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    original_words = generate_text("original", 120).split()
    rows = []
    for doc_id in range(600):
        edited_positions = set(rng.sample(range(120), 2))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{doc_id}x{i}" if i in edited_positions else word
                    for i, word in enumerate(original_words)
                ),
            )
        )
    comparison_counts = []
    original_links = JaccardJoin._links

    def count_comparisons(join, pairs_df):
        comparison_counts.append(
            pairs_df.select(pairs_df.columns[:2]).distinct().count()
        )
        return original_links(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_links", count_comparisons)
    assert components(
        JaccardJoin(create_documents_df(spark, rows), tile_size=16)
    ) == to_multiset(brute_force_jaccard_clusters(rows))
    assert sum(comparison_counts) < 10 * len(rows)


@pytest.mark.usefixtures("many_partitions", "no_broadcasts")
def test_skewed_candidate_pairs_are_verified_across_partitions(spark, monkeypatch):
    rows = [
        (doc_id, f"{generate_text('original', 60)} {doc_id}") for doc_id in range(400)
    ]
    partition_sizes = []

    def record_partition_sizes(pairs_df, *args):
        partition_sizes.extend(
            row["count"]
            for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        )
        return map_batches(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "map_batches", record_partition_sizes)
    assert components(
        JaccardJoin(create_documents_df(spark, rows), tile_size=8)
    ) == to_multiset(brute_force_jaccard_clusters(rows))
    assert (
        sum(partition_sizes) == len(rows) - 1 and max(partition_sizes) < len(rows) / 2
    )


def test_threshold_is_inclusive(spark):
    words = generate_text("a", 104).split()
    other_words = generate_text("b", 104).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:79])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:78])),
    ]
    expected = [(1, 100, 1, 2), (2, 75, 1, 2), (3, 100, 3, 1), (4, 74, 4, 1)]
    assert components(JaccardJoin(create_documents_df(spark, rows))) == to_multiset(
        expected
    )


def test_keeps_one_row_per_component(spark):
    text = generate_text("kept", 60)
    rows = [
        (5, text),
        *[(2, f"{text} more")] * 2,
        (None, text),
        (7, "own"),
        (7, text),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, "count", "is_first")
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, "extra", "extra") for row in [rows[1], rows[4], *rows[6:]]
    )


def test_empty_input_returns_no_components(spark):
    assert not components(JaccardJoin(create_documents_df(spark, [])))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(statements.NEAR_DUPLICATE_COMPONENTS, sample_dir)
    assert to_multiset(queries.near_duplicate_components(spark, sample_dir)) == expected
