"""Tests for refresh execution, failure handling, recovery and idempotency."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from marketloom import cli
from marketloom.catalog import QUERIES
from marketloom.errors import MarketloomError, RefreshError
from marketloom.plans.models.layers import Layers
from marketloom.plans.refresh import incremental, queries
from marketloom.plans.refresh.runs import LAYERS, RUN_LOG, RunOptions, Step, run_steps
from marketloom.plans.reports.queries import top_opportunities
from tests.comparing import assert_same_rows, get_expected_rows, collect_rows
from tests.samples import (
    SECTORS,
    STATES,
    make_census_row,
    make_source_line_rows,
    loan_row,
    write_tables,
)


@pytest.fixture
def steps(spark):
    def raise_disk_full():
        raise OSError("the disk is full")

    return [
        Step("admin", "first", lambda: spark.range(2)),
        Step("raw", "second", raise_disk_full),
        Step("marts", "third", lambda: spark.range(3)),
    ]


@pytest.mark.parametrize(
    ("options", "entries"),
    [
        (RunOptions(), [("first", "SUCCESS", 2), ("second", "FAILED", None)]),
        (
            RunOptions(keep_going=True),
            [
                ("first", "SUCCESS", 2),
                ("second", "FAILED", None),
                ("third", "SUCCESS", 3),
            ],
        ),
        (RunOptions(skip=["raw"]), [("first", "SUCCESS", 2), ("third", "SUCCESS", 3)]),
        (RunOptions(only=["marts"], skip=["marts"]), [("third", "SUCCESS", 3)]),
    ],
    ids=["stops", "keeps going", "skips", "only wins"],
)
def test_run_steps_respects_options_and_writes_run_log(
    steps, warehouse, options, entries
):
    run = run_steps("some-run", steps, warehouse, options)
    log_df = warehouse.read(RUN_LOG).where(
        "run_id = 'some-run' AND started_at <= finished_at"
    )
    assert (
        sorted(log_df.select("object_name", "status", "rows_processed").collect())
        == entries
    )
    if run.failures:
        with pytest.raises(RefreshError, match="raw/second: OSError: the disk is full"):
            run.raise_for_failures()


def test_run_options_reject_unknown_layer():
    with pytest.raises(ValueError, match="mart"):
        RunOptions(only=["mart"])


def test_dry_run_lists_all_layers_without_writing(spark, sample_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "refresh",
                "--data",
                sample_dir,
                "--warehouse",
                str(tmp_path / "new"),
                "--dry-run",
            ]
        )
        == 0
    )
    assert (
        tuple(
            dict.fromkeys(
                line.split()[2] for line in capsys.readouterr().out.splitlines()
            )
        )
        == LAYERS
    )
    assert not (tmp_path / "new").exists()


@pytest.mark.parametrize(
    ("layer", "missing"), [("marts", "growth_scores"), ("upload", "qcew_prepared")]
)
def test_cli_fails_when_layer_input_is_missing(
    spark, sample_dir, tmp_path, capsys, layer, missing
):
    assert (
        cli.main(
            [
                "refresh",
                "--data",
                sample_dir,
                "--warehouse",
                str(tmp_path),
                "--only",
                layer,
            ]
        )
        == 1
    )
    assert f"{missing} is not stored" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "top_opportunities: The best markets" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "loan_match_quality",
                "--data",
                sample_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(output_path)),
        get_expected_rows("loan_match_quality", sample_dir),
    )


def test_cli_runs_sql_on_warehouse_tables(spark, warehouse, capsys):
    warehouse.replace("numbers", spark.range(101))
    assert (
        cli.main(
            ["sql", "SELECT sum(id) FROM numbers", "--warehouse", warehouse.root.path]
        )
        == 0
    )
    assert "5050" in capsys.readouterr().out


def test_full_refresh_is_idempotent_and_reports_read_stored_mart(
    spark, sample_dir, warehouse
):
    for _ in range(2):
        mart_df = queries.warehouse_full_refresh(spark, sample_dir, warehouse.root.path)
    assert_same_rows(
        collect_rows(mart_df), get_expected_rows("warehouse_full_refresh", sample_dir)
    )
    run_counts_df = (
        warehouse.read(RUN_LOG).groupBy("object_name", "rows_processed").count()
    )
    assert {row["count"] for row in run_counts_df.collect()} == {2}
    census_times_df, loan_times_df = (
        warehouse.read(name).select("loaded_at") for name in ("qcew_raw", "loans_raw")
    )
    assert [
        ts is not None
        for (ts,) in census_times_df.union(loan_times_df).distinct().collect()
    ] == [True]

    report_df = top_opportunities(spark, warehouse.root.path)
    assert report_df.count() > 0 and all(
        "/opportunity_mart/" in file for file in report_df.inputFiles()
    )

    score_files = warehouse.read("growth_scores").inputFiles()
    assert (
        cli.main(
            [
                "refresh",
                "--data",
                "/nowhere",
                "--warehouse",
                warehouse.root.path,
                "--only",
                "marts",
            ]
        )
        == 0
    )
    assert warehouse.read("growth_scores").inputFiles() == score_files


@pytest.fixture
def revised_dir(tmp_path) -> str:
    """Write three years of data for three counties, including one late-arriving loan.

    County 07001 is missing 2023 Q4 and has a revision for 2023 Q2.
    """
    census = [
        make_census_row(
            f"0700{county}", year, qtr, 10 * county + (year * qtr * county) % 7
        )
        for county in (1, 2, 3)
        for year in (2023, 2024, 2025)
        for qtr in (1, 2, 3, 4)
        if (county, year, qtr) != (1, 2023, 4)
    ]
    revisions = [
        make_census_row("07001", 2023, 2, 90, loaded_at=datetime(2026, 2, 1)),
        make_census_row("07002", 2025, 1, 90, loaded_at=datetime(2020, 1, 1)),
    ]
    loans = [
        loan_row(),
        loan_row(approval_date=date(2025, 11, 1), loaded_at=datetime(2026, 1, 1)),
    ]
    return write_tables(
        tmp_path,
        ref_state=STATES,
        ref_sector=SECTORS,
        qcew_raw=census,
        qcew_revisions=revisions,
        loans_raw=loans,
    )


def test_revision_merge_is_idempotent(spark, revised_dir, warehouse):
    first_df = queries.panel_revision_merge(spark, revised_dir, warehouse.root.path)
    assert dict(first_df.groupBy("change_kind").count().collect()) == {
        "updated": 1,
        "unchanged": 34,
    }
    files = warehouse.read(incremental.PANEL).inputFiles()
    second_df = queries.panel_revision_merge(spark, revised_dir, warehouse.root.path)
    assert {row.change_kind for row in second_df.collect()} == {"unchanged"}
    assert sorted(warehouse.read(incremental.PANEL).inputFiles()) == sorted(files)


def test_incremental_refresh_rejects_full_refresh_warehouse(
    spark, steps, revised_dir, warehouse
):
    run_steps("some-run", steps[:1], warehouse)
    with pytest.raises(MarketloomError, match="warehouse of its own"):
        queries.mart_incremental_refresh(spark, revised_dir, warehouse.root.path)


def test_incremental_refresh_recovers_after_interruption(
    spark, revised_dir, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental, "score_quarters", raise_connection_error)
        queries.mart_incremental_refresh(spark, revised_dir, warehouse.root.path)
    queries.mart_incremental_refresh(spark, revised_dir, warehouse.root.path)

    layers = Layers(spark, warehouse.root.path)
    assert_same_rows(
        collect_rows(layers.opportunity_mart.drop("scored_at")),
        get_expected_rows("revised_mart", revised_dir),
    )
    assert warehouse.read(incremental.PANEL).where("qtrly_estabs = 90").count() == 1
    unchanged_partitions = {
        Path(file).parent.name
        for file in layers.opportunity_mart.inputFiles()
        if "version=00000001" in file
    }
    # The revision affects its own row and the next four rows, skipping the county's missing quarter.
    unaffected_quarters = [
        (2023, 1),
        (2023, 4),
        (2024, 4),
        (2025, 1),
        (2025, 2),
        (2025, 3),
    ]
    assert unchanged_partitions == {
        f"period_id={4 * year + qtr}" for year, qtr in unaffected_quarters
    }


@pytest.mark.parametrize("merge_first", [True, False])
def test_merge_and_refresh_match_full_build_in_either_order(
    spark, revised_dir, warehouse, merge_first
):
    queries.mart_incremental_refresh(spark, revised_dir, warehouse.root.path)
    revision = make_census_row("07001", 2024, 3, 500, loaded_at=datetime(2026, 3, 1))
    late_loan = loan_row(
        county_fips="07003",
        approval_date=date(2023, 1, 5),
        loaded_at=datetime(2026, 3, 1),
    )
    write_tables(Path(revised_dir), qcew_revisions=[revision], loans_raw=[late_loan])
    jobs = [queries.panel_revision_merge, queries.mart_incremental_refresh]
    for job in jobs if merge_first else reversed(jobs):
        job(spark, revised_dir, warehouse.root.path)
    mart_df = warehouse.read(incremental.MART)
    assert_same_rows(
        collect_rows(mart_df.drop("scored_at")),
        get_expected_rows("revised_mart", revised_dir),
    )

    queries.mart_incremental_refresh(spark, revised_dir, warehouse.root.path)
    assert sorted(warehouse.read(incremental.MART).inputFiles()) == sorted(
        mart_df.inputFiles()
    )


def test_incremental_refresh_includes_late_loan_with_old_load_timestamp(
    spark, revised_dir, warehouse
):
    queries.mart_incremental_refresh(spark, revised_dir, warehouse.root.path)
    write_tables(
        Path(revised_dir),
        loans_raw=[loan_row(county_fips="07002", loaded_at=datetime(2020, 1, 1))],
    )
    mart_df = queries.mart_incremental_refresh(spark, revised_dir, warehouse.root.path)
    assert mart_df.where("sba_loan_count = 1").count() == 3


def test_preparation_and_refreshes_preserve_carriage_returns_in_names(
    spark, tmp_path, warehouse
):
    name = "Alder\rBank"
    slice_header = "area_fips,own_code,industry_code,size_code,year,qtr,area_title"
    loan_header = "BankName,NAICS,ProjectState,ProjectCounty,ApprovalDate"
    data_dir = write_tables(
        tmp_path,
        ref_state=STATES,
        ref_sector=SECTORS,
        gazetteer_lines=make_source_line_rows(
            "g.txt", "GEOID|NAME", "07001|Elm County"
        ),
        qcew_slice_lines=make_source_line_rows(
            "qcew_2024_q1_industry_23.csv",
            slice_header,
            f'07001,5,23,0,2024,1,"{name}"',
        ),
        loan_source_lines=make_source_line_rows(
            "a.csv",
            loan_header,
            *(f"{q}{name}{q},236,BA,Elm,2/3/2024" for q in ("", '"')),
        ),
    )
    assert [
        row.area_title
        for row in QUERIES["qcew_slice_prepare"](spark, data_dir).collect()
    ] == [name]
    assert [
        row.lender_name
        for row in QUERIES["loan_source_prepare"](spark, data_dir).collect()
    ] == [name] * 2
    for refresh in (queries.warehouse_full_refresh, queries.warehouse_state_refresh):
        mart_df = refresh(spark, data_dir, warehouse.root.path)
        assert mart_df.select("top_lender_name", "sba_loan_count").collect() == [
            (name, 2)
        ]


def test_cli_requires_warehouse_for_query_that_writes_tables(sample_dir, capsys):
    assert cli.main(["query", "mart_publish", "--data", sample_dir]) == 1
    assert "--warehouse" in capsys.readouterr().err
