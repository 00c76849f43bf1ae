from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from marketloom.llm import queries
from marketloom.sources.scratch import materialize, get_shared_folder
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    lines,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_packing import get_validated_sequence_lengths

CONFLICTING_COLUMNS = (
    "toxic",
    "row",
    "contaminated",
    "n_chunks_removed",
    "doc_key",
    "a.b",
)
CLEAN_ROWS = [(doc_id, "\n".join(lines(doc_id, 8))) for doc_id in range(40)]
TOXIC_ROWS = [
    (100 + seed, f"{generate_text(seed, 30)} zonkhead snorf") for seed in range(12)
]
BENCHMARK_ITEM = generate_text("benchmark item", 25)
COPY = (200, CLEAN_ROWS[0][1])
NEAR_COPY = (201, CLEAN_ROWS[1][1].replace("\n", " ") + " more")
LEAK = (202, f"So {BENCHMARK_ITEM}, yes.")
ROWS = [*CLEAN_ROWS, *TOXIC_ROWS, COPY, NEAR_COPY, LEAK, *make_edge_case_rows()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = create_documents_df(spark, ROWS, *CONFLICTING_COLUMNS).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labelled_df = docs_df.where("doc_id BETWEEN 0 AND 109")
    labelled_df.selectExpr("doc_id", "int(doc_id >= 100) AS toxic").write.parquet(
        f"{path}/labels.parquet"
    )
    create_documents_df(
        spark, [(0, BENCHMARK_ITEM), (1, None)], id_name="item_id"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    expected_dropped_ids = {
        "toxicity": [doc_id for doc_id, _ in TOXIC_ROWS],
        "line_dedup": [200, None],
        "jaccard_join": [201, 9020],
        "decontamination": [202],
    }
    docs_df = queries.read_corpus_table(spark, folder)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        assert not to_multiset(output_df) - to_multiset(docs_df)
        assert to_multiset(
            row[:1]
            for row in (to_multiset(docs_df) - to_multiset(output_df)).elements()
        ) == to_multiset(zip(expected_dropped_ids[name]))
        docs_df = output_df


def test_line_dedup_updates_n_chars(spark, folder):
    passage = lines("passage", 30)
    docs_df = create_documents_df(
        spark, [(doc_id, "\n".join([*lines(doc_id, 5), *passage])) for doc_id in (1, 2)]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_lines(
        spark, docs_df.selectExpr("*", "length(text) AS n_chars"), folder
    )
    first, second = deduplicated_df.orderBy("doc_id").collect()
    assert first.n_chars == len(first.text) > 2 * len(second.text) == 2 * second.n_chars


def test_line_dedup_keeps_only_first_occurrence_of_shared_passage(spark, folder):
    passages = [
        lines(("shared", n_lines), n_lines, 60 // n_lines) for n_lines in range(1, 6)
    ]
    rows, expected = [], []
    for doc_id, passage in enumerate(passages * 30):
        before = lines(("before", doc_id), 1 + doc_id % 3)
        after = lines(("after", doc_id), 1 + doc_id % 4)
        rows.append((doc_id, "\n".join([*before, *passage, *after])))
        expected_text = (
            rows[-1][1] if doc_id < len(passages) else "\n".join([*before, *after])
        )
        expected.append((doc_id, expected_text, len(expected_text)))
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "length(text) AS n_chars"
    )
    assert to_multiset(
        dict(corpus_pipeline.STAGES)["line_dedup"](spark, docs_df, folder)
    ) == to_multiset(expected)


def test_run_packs_retained_documents_and_leaves_one_table_per_stage(spark, folder):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file://"), "marketloom")
    existing_paths = set(scratch_dir.glob("*"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {
        doc_id for doc_id, _ in [*CLEAN_ROWS, *make_edge_case_rows()]
    }
    assert max(get_validated_sequence_lengths(pieces)) <= 4096
    assert len(set(scratch_dir.glob("*")) - existing_paths) == len(
        corpus_pipeline.STAGES
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_documents_df(spark, []), folder
        ).collect()
        == []
    )
