"""Tests that compare each query's result with its independent DuckDB reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketloom import statements
from marketloom.catalog import QUERIES
from tests.comparing import assert_same_rows, get_expected_rows, collect_rows
from tests.samples import write_tables

QUERIES_WITH_STATEMENTS = [name for name in QUERIES if name in statements.available()]


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, awkward_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since query planning dominates runtime on small data."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(
            lambda query: collect_rows(query(spark, awkward_dir)), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_reference_sql(name, results, awkward_dir):
    expected = get_expected_rows(name, awkward_dir)
    assert expected, "the data does not exercise this query"
    assert_same_rows(results[name].result(), expected)


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"- `{name}`: " not in readme] == []


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        ("metric_percentiles", 16),
        ("approx_metric_percentiles", 6),
        ("opportunity_backtest", 0),
        ("target_lender_shortlist", 0),
        ("mart_gated_release", 0),
        ("yoy_reconciliation", 1),
        ("size_threshold_sensitivity", 4),
        ("score_distribution_summary", 8),
        ("mart_overview_kpis", 2),
        ("top_opportunities", 0),
    ],
)
def test_fixed_size_outputs_keep_row_count_on_empty_input(spark, tmp_path, query, rows):
    result = collect_rows(
        QUERIES[query](spark, write_tables(tmp_path, qcew_raw=[], loans_raw=[]))
    )
    assert len(result) == rows
    assert not any(isinstance(value, float) for row in result for value in row.values())
    assert all(
        value == 0
        for row in result
        for column, value in row.items()
        if column.endswith("_count")
    )
