"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from marketloom.grain import MARKET_SORT_KEYS
from marketloom.operators.joins import broadcast_if_small, stored_bytes
from marketloom.operators.upsert import filter_by_keys
from marketloom.plans.models.layers import Layers
from marketloom.plans.models.loans import filter_by_approval_range
from marketloom.plans.models.mart import build_mart
from marketloom.plans.models.queries import resolved_lender_concentration
from marketloom.plans.quality.suites import growth_suite
from marketloom.plans.refresh.incremental import diff_mart, score_quarters, store_panel
from marketloom.plans.reports.queries import top_opportunities
from marketloom.sources import lines
from tests.samples import create_df, loan_row, make_mart_row, write_models


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)

    def explain(df) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    yield explain
    for key in settings:
        spark.conf.unset(key)


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and table in line
    ]
    return scan


@pytest.mark.parametrize("whole", [True, False])
def test_mart_scans_each_source_once_and_ranks_in_one_shuffle(
    spark, sample_dir, plan_of, whole
):
    layers = Layers(spark, sample_dir)
    plan = plan_of(build_mart(layers.growth_panel, layers.lending_panel, whole))
    assert (
        plan.count("Exchange hashpartitioning(qcew_industry_code, period_id, 8)") == 1
    )
    assert plan.count("Exchange hashpartitioning(county_fips, qcew_industry_code") <= 5
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)
    assert "EqualTo(own_code,5)" in find_table_scan(
        plan, "qcew_raw"
    ) and "title" not in find_table_scan(plan, "qcew_raw")
    assert not re.search("borrower_|project_", find_table_scan(plan, "loans_raw"))


def test_latest_quarter_filter_is_pushed_down_to_loan_scan(spark, sample_dir, plan_of):
    plan = plan_of(top_opportunities(spark, sample_dir))
    assert "GreaterThanOrEqual(approval_date" in find_table_scan(plan, "loans_raw")
    assert "TakeOrderedAndProject(limit=25" in plan


def test_latest_quarter_filter_prunes_stored_mart_partitions(
    spark, sample_dir, warehouse, plan_of
):
    warehouse.replace(
        "opportunity_mart",
        Layers(spark, sample_dir).opportunity_mart,
        partition_by="period_id",
    )
    scan = find_table_scan(
        plan_of(top_opportunities(spark, warehouse.root.path)), "opportunity_mart"
    )
    assert re.search(r"PartitionFilters: \[[^]]*period_id = \d+", scan)


def test_rescoring_quarter_reads_only_its_loans_and_lookback_panel_rows(
    spark, sample_dir, warehouse, plan_of
):
    layers = Layers(spark, sample_dir)
    panel_df = store_panel(layers.market_panel, warehouse)
    plan = plan_of(
        score_quarters(panel_df, layers.loans_staged, layers.dimensions, {2024 * 4 + 2})
    )
    date_filters = "GreaterThanOrEqual(approval_date,2024-04-01), LessThan(approval_date,2024-07-01)"
    assert date_filters in find_table_scan(plan, "loans_raw")
    recent_scan, *older_scans = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "merged_market_panel" in line
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*period_id IN \(8094,8095,8096,8097,8098\)",
        recent_scan,
    )
    assert all("GreaterThanOrEqual(county_fips" in scan for scan in older_scans)


def test_batch_key_filters_are_pushed_down_to_stored_panel_scan(
    spark, sample_dir, warehouse, plan_of
):
    panel_df = store_panel(Layers(spark, sample_dir).market_panel, warehouse)
    batch_df = spark.sql(
        "VALUES ('23', '07001'), ('72', '07005') AS batch(qcew_industry_code, county_fips)"
    )
    scan = find_table_scan(
        plan_of(filter_by_keys(panel_df, batch_df, MARKET_SORT_KEYS)),
        "merged_market_panel",
    )
    assert (
        "In(qcew_industry_code" in scan and "LessThanOrEqual(county_fips,07005)" in scan
    )


def test_approval_range_filter_converts_quarters_to_date_bounds(spark):
    dates = [date(2023, 9, 30), date(2023, 10, 1), date(2024, 3, 31), date(2024, 4, 1)]
    loans_df = create_df(
        spark, "loans_raw", [loan_row(approval_date=day) for day in dates]
    )
    assert [
        row.approval_date
        for row in filter_by_approval_range(
            loans_df, 2023 * 4 + 4, 2024 * 4 + 1
        ).collect()
    ] == dates[1:3]
    assert filter_by_approval_range(loans_df, 2**30, 2**30).isEmpty()


def test_table_above_size_limit_is_not_broadcast(spark, sample_dir, plan_of):
    layers = Layers(spark, sample_dir)
    for max_bytes, expected_join in (
        (2**20, "BroadcastHashJoin"),
        (100, "SortMergeJoin"),
    ):
        assert expected_join in plan_of(
            layers.loans_raw.join(
                broadcast_if_small(layers.ref_state, max_bytes), "state_fips"
            )
        )


def test_previous_mart_is_not_broadcast_even_when_small(warehouse, capsys):
    write_models(
        warehouse,
        mart=[make_mart_row(60, ongoing_growth_score=50.0, expected_growth_score=50.0)],
    )
    diff_mart(warehouse.read("mart"), warehouse.read("mart")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stored_bytes_sums_all_input_file_sizes(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("a table", "b")]
    for folder in folders:
        spark.range(100, numPartitions=3).write.parquet(folder)
    first_df, second_df = map(spark.read.parquet, folders)
    assert stored_bytes(first_df.union(second_df).distinct()) == sum(
        file.stat().st_size for file in tmp_path.rglob("part-*")
    )
    assert stored_bytes(spark.range(100)) == 0


def test_lender_resolution_reads_totals_without_rescanning_loans(
    spark, sample_dir, plan_of
):
    assert "loans_raw" not in plan_of(resolved_lender_concentration(spark, sample_dir))


def test_growth_suite_reads_only_latest_partition_after_first_pass(
    spark, sample_dir, warehouse, plan_of
):
    scores_df = warehouse.replace(
        "growth_scores",
        Layers(spark, sample_dir).growth_scores,
        partition_by="period_id",
    )
    scan = find_table_scan(plan_of(growth_suite(scores_df).results()), "growth_scores")
    assert re.search(r"PartitionFilters: \[[^]]*period_id = \d+", scan)


@pytest.mark.usefixtures("many_partitions")
def test_single_gzip_file_is_parsed_by_multiple_tasks(spark, warehouse):
    warehouse.export_csv(
        "numbers", spark.range(1000, numPartitions=1), "numbers.csv.gz"
    )
    lines_df = lines.filter_data_lines(
        lines.read_lines(spark, warehouse.export_folder("numbers"))
    )
    tasks = lines_df.groupBy("file_name", spark_partition_id()).count().collect()
    assert {task.file_name for task in tasks} == {"numbers.csv.gz"} and sum(
        task["count"] for task in tasks
    ) == 1000
    assert len(tasks) >= min(2, spark.sparkContext.defaultParallelism)
