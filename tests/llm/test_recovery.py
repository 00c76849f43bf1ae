"""Check that results are unaffected by task retries and by tables too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from marketloom.llm import queries
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    lines,
    make_edge_case_rows,
)

PASSAGE = lines("passage", 20)
ROWS = [
    *(
        (doc_id, "\n".join([*lines(doc_id, doc_id % 7), *PASSAGE]))
        for doc_id in range(30)
    ),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.mark.parametrize(
    "name",
    [
        "deduplicated_substrings",
        "stored_token_ids",
        "near_duplicate_components",
        "packed_pieces",
    ],
)
def test_task_retries_are_idempotent(spark, folder, monkeypatch, name):
    query = getattr(queries, name)
    expected = to_multiset(query(spark, folder))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    retry_count = spark.sparkContext.accumulator(0)

    def fail_first_attempt(df, func, schema):
        def run(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")
            retry_count.add(1)

        return original_map_in_arrow(df, run, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", fail_first_attempt)
    assert to_multiset(query(spark, folder)) == expected
    assert retry_count.value > 0


def test_line_dedup_output_is_unchanged_without_broadcast_joins(spark, folder, request):
    expected = queries.deduplicated_lines(spark, folder).collect()
    assert sum(row.n_chunks_removed > 0 for row in expected) >= 29
    request.getfixturevalue("no_broadcasts")
    assert to_multiset(queries.deduplicated_lines(spark, folder)) == to_multiset(
        expected
    )
