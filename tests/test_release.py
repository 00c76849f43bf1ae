"""Tests that only rows passing the critical data quality checks are published."""

from __future__ import annotations

from marketloom import cli
from marketloom.plans.quality.queries import mart_gated_release
from marketloom.plans.quality.release import QUARANTINE_TABLE
from marketloom.plans.reports.dashboard import EXTRACT_TABLE
from marketloom.plans.reports.queries import mart_publish
from tests.samples import SECTORS, STATES, make_census_row, loan_row, write_tables


def test_quarantines_invalid_rows_and_blocks_release_on_model_check_failure(
    spark, tmp_path, warehouse, capsys
):
    census = [
        make_census_row(county)
        for county in ("07001", "07002", "07002", "07003", "99001")
    ]
    census += [
        make_census_row("07004", total_qtrly_wages=-1),
        make_census_row("07005", qtr=2, estabs=-1),
    ]
    loans = [
        loan_row(),
        loan_row(county_fips="07003", jobs_supported=-2),
        loan_row(amount=-5, county_fips="07009"),
    ]
    tables = {"ref_state": STATES, "ref_sector": SECTORS, "qcew_raw": census}
    data_dir = write_tables(tmp_path / "first", **tables, loans_raw=loans)
    status_df = mart_gated_release(spark, data_dir, warehouse.root.path)
    assert {
        row.county_fips: (row.release_status, row.failed_checks)
        for row in status_df.collect()
    } == {
        "07001": ("published", None),
        "07002": ("quarantined", "qcew_unique_county_industry_quarter_key"),
        "07003": ("quarantined", "sba_counts_non_negative"),
        "07004": ("published", None),
        "07005": (
            "quarantined",
            "opportunity_mart_non_negative_market_values,qcew_establishments_non_negative",
        ),
        "99001": (
            "quarantined",
            "opportunity_mart_key_fields_not_null,qcew_key_fields_not_null",
        ),
    }
    expected_rows = sorted(
        mart_publish(spark, data_dir)
        .where("county_fips IN ('07001', '07004')")
        .collect()
    )
    assert sorted(warehouse.read(EXTRACT_TABLE).collect()) == expected_rows
    assert warehouse.read(QUARANTINE_TABLE).count() == 4
    assert [
        spark.table(f"dq_{model}_checks").count()
        for model in ("growth", "lending", "mart")
    ] == [10, 11, 11]

    no_loans_dir = write_tables(tmp_path / "second", **tables, loans_raw=[])
    status_df = mart_gated_release(spark, no_loans_dir, warehouse.root.path)
    assert dict(status_df.groupBy("release_status").count().collect()) == {
        "held": 3,
        "quarantined": 3,
    }
    assert sorted(warehouse.read(EXTRACT_TABLE).collect()) == expected_rows

    spark.catalog.dropTempView("dq_lending_checks")
    assert (
        cli.main(
            [
                "sql",
                "SELECT 100 + count(*) FROM dq_lending_checks",
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 0
    )
    assert "111" in capsys.readouterr().out
