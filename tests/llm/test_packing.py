from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import queries
from marketloom.llm.pack_plan import (
    find_exact_fit_combinations,
    nonnegative_least_squares,
    plan_patterns,
)
from marketloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.llm.test_token_store import cached_tokenizer_definition, encode_with_library

histograms = st.lists(st.just(0) | st.integers(0, 5000), min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


def get_validated_sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def expected_pieces(rows, window: int):
    for doc_id, text in rows:
        token_ids = encode_with_library(text, queries.PACKING_TOKENIZER, 2)
        for start in range(0, len(token_ids), window):
            yield doc_id, start, len(token_ids), token_ids[
                start : start + window
            ].tobytes()


@settings(max_examples=100, deadline=None, database=None)
@given(histograms)
def test_nnls_solver_converges_to_optimum(histogram):
    combinations = find_exact_fit_combinations(histogram > 0, depth=5)
    matrix = (combinations[:, :, None] == np.arange(1, len(histogram))).sum(axis=1).T
    counts = nonnegative_least_squares(combinations, histogram.astype(float))
    gradient = matrix.T @ (histogram[1:] - matrix @ counts)
    assert (combinations.sum(axis=1) == len(histogram) - 1).all()
    assert (
        (counts >= 0).all()
        and (gradient < 0.01).all()
        and (abs(gradient[counts > 0]) < 0.01).all()
    )


@settings(max_examples=100, deadline=None, database=None)
@given(histograms, st.just(512) | st.integers(1, 24))
def test_packing_plan_matches_length_histogram(histogram, max_cells):
    planned_counts = np.zeros_like(histogram)
    for pattern in plan_patterns(histogram, max_cells=max_cells):
        assert pattern.repeats > 0 and 0 < sum(pattern.lengths) < len(histogram)
        np.add.at(planned_counts, list(pattern.lengths), pattern.repeats)
    assert planned_counts.tolist() == histogram.tolist()


def test_solver_finds_exact_fit_missed_by_greedy_longest_first():
    histogram = np.bincount([3, 4], [2e9, 1e9], 11)
    assert [
        (p.lengths, p.repeats, p.from_solver) for p in plan_patterns(histogram)
    ] == [((4, 3, 3), 10**9, True)]


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 1), (1, 39), (9, 9), (30, 300), (900, 1800)]
)
def test_padding_is_low_across_length_distributions(shortest, longest):
    lengths = np.random.default_rng(7).integers(shortest, longest + 1, 10**6)
    n_sequences = sum(
        pattern.repeats
        for pattern in plan_patterns(np.bincount(lengths, minlength=4097))
    )
    assert 0.995 < lengths.sum() / (4096 * n_sequences) <= 1


@pytest.mark.parametrize(("window", "max_cells"), [(64, 512), (100, 16)])
def test_each_token_is_packed_once_and_sequences_contain_their_pieces(
    spark, many_partitions, window, max_cells
):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(150)),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows, "length", "offset", "piece_id")
    pieces_df = chunk_documents(
        docs_df, cached_tokenizer_definition(queries.PACKING_TOKENIZER), 2, window
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS cells", "'extra' AS rank"),
        window,
        max_cells,
    )
    pieces = packed_df.collect()
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces
    ) == Counter(expected_pieces(rows, window))
    assert max(get_validated_sequence_lengths(pieces)) <= window

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window, pad_id=9).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else window - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * n_padding


def test_null_texts_pack_into_full_sequences(spark):
    pieces_df = queries.packing_layout(
        create_documents_df(spark, [(doc_id, None) for doc_id in range(5000)])
    )
    assert get_validated_sequence_lengths(pieces_df.collect()) == [4096, 904]


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_layout(create_documents_df(spark, [])).collect() == []


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            spark.sql("SELECT 0 AS piece_id, 0 AS doc_id, 0 AS start, 9 AS length"),
            window=8,
        )


def test_sample_corpus_packs_with_low_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, p.length, p.ids_crc32) for p in pieces
    ) == to_multiset(
        (*piece, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected
    )
    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) <= 4096 and len(lengths) < sum(lengths) / 4096 + 2
