"""Test that each data quality check passes on valid models and fails on the corruption it targets."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from marketloom.functions.expressions import to_column_map
from marketloom.plans.exploration.queries import raw_missingness_profile
from marketloom.plans.models.layers import Layers
from marketloom.plans.quality import freshness, status
from marketloom.plans.quality.suites import (
    CHECKED_COLUMNS,
    CoverageThresholds,
    growth_suite,
    lending_suite,
    mart_suite,
)
from tests.samples import (
    SECTORS,
    STATES,
    create_arrow_table,
    make_census_row,
    loan_row,
    write_tables,
)

COVERAGE = CoverageThresholds(states=2, counties=2, sectors=2)

CORRUPTION_CASES = {
    "growth_scores": [
        ({"state_name": "NULL"}, "qcew_key_fields_not_null"),
        ({"staged_rows": "2"}, "qcew_unique_county_industry_quarter_key"),
        ({"qtrly_estabs": "-1"}, "qcew_establishments_non_negative"),
        ({"avg_monthly_employment": "-1"}, "qcew_employment_non_negative"),
        ({"total_qtrly_wages": "-1"}, "qcew_wages_non_negative"),
        ({"expected_growth_score": "100.01"}, "qcew_growth_scores_between_0_and_100"),
        ({"state_fips": "'07'"}, "qcew_latest_period_state_coverage"),
        ({"county_fips": "'07001'"}, "qcew_latest_period_county_coverage"),
        ({"qcew_industry_code": "'23'"}, "qcew_latest_period_target_sector_coverage"),
    ],
    "lending_panel": [
        ({"state_abbr": "NULL"}, "sba_key_fields_not_null"),
        ({"quarter": "1"}, "sba_unique_county_industry_quarter_key"),
        ({"sba_loan_count": "0"}, "sba_loan_count_positive_total"),
        (
            {"sba_gross_approval_amount": "0"},
            "sba_gross_approval_amount_positive_total",
        ),
        ({"sba_current_approval_amount": "-1"}, "sba_amounts_non_negative"),
        ({"sba_jobs_supported": "-1"}, "sba_counts_non_negative"),
        ({"lender_hhi_by_count": "1.0001"}, "sba_lender_hhi_between_0_and_1"),
        (
            {"top_lender_share_by_amount": "-0.1"},
            "sba_top_lender_shares_between_0_and_1",
        ),
        ({"state_fips": "'07'"}, "sba_state_coverage_national"),
        ({"qcew_industry_code": "'23'"}, "sba_target_sector_coverage"),
    ],
    "opportunity_mart": [
        ({"scoring_version": "string(NULL)"}, "opportunity_mart_key_fields_not_null"),
        ({"quarter": "1"}, "opportunity_mart_unique_scored_key"),
        ({"lending_momentum_score": "-0.01"}, "opportunity_scores_between_0_and_100"),
        ({"opportunity_tier": "'Stellar'"}, "opportunity_tier_valid_values"),
        (
            {"recommendation": "' '", "opportunity_tier": "string(NULL)"},
            "opportunity_recommendation_present",
        ),
        (
            {"sba_dollars_per_establishment": "-1"},
            "opportunity_mart_non_negative_market_values",
        ),
        ({"state_fips": "'07'"}, "opportunity_mart_latest_period_state_coverage"),
        ({"county_fips": "'07001'"}, "opportunity_mart_latest_period_county_coverage"),
        ({"sba_loan_count": "1"}, "opportunity_mart_preserves_no_sba_markets"),
    ],
}


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("sound"),
        ref_state=STATES,
        ref_sector=SECTORS,
        qcew_raw=[
            make_census_row(qtr=1),
            make_census_row(qtr=2),
            make_census_row("08001", qtr=2, industry_code="72"),
        ],
        loans_raw=[
            loan_row(),
            loan_row(approval_date=date(2024, 5, 1)),
            loan_row(county_fips="08001", qcew_industry_code="72"),
        ],
    )
    return Layers(spark, folder)


@pytest.fixture(scope="module")
def models(layers):
    return {
        name: layers.scannable(name, columns)
        for name, columns in CHECKED_COLUMNS.items()
    }


def failed(results_df) -> set[str]:
    return {row.check_name for row in status.get_failed_checks(results_df).collect()}


@pytest.mark.parametrize(
    ("model", "damage", "check"),
    [
        pytest.param(model, damage, check, id=check)
        for model, cases in CORRUPTION_CASES.items()
        for damage, check in cases
    ],
)
def test_corruption_fails_only_the_expected_check(models, model, damage, check):
    corrupted_df = models[model].withColumns(to_column_map(**damage))
    if model == "opportunity_mart":
        results_df = mart_suite(
            corrupted_df, models["growth_scores"], COVERAGE
        ).results()
    else:
        results_df = (growth_suite if model == "growth_scores" else lending_suite)(
            corrupted_df, COVERAGE
        ).results()
    assert failed(results_df) == {check}


def test_missing_mart_row_fails_base_row_check(models):
    results_df = mart_suite(
        models["opportunity_mart"].where("quarter = 2"),
        models["growth_scores"],
        COVERAGE,
    ).results()
    assert failed(results_df) == {"opportunity_mart_preserves_qcew_base_rows"}


def test_history_keeps_all_runs_and_status_keeps_only_latest(models, warehouse):
    passing_status_df = status.record_status(
        status.run_all_checks(*models.values(), COVERAGE), warehouse, "first"
    )
    assert failed(passing_status_df) == set()
    empty_input_results_df = status.run_all_checks(
        *(model.limit(0) for model in models.values()), CoverageThresholds(0, 0, 0)
    )
    current_status_df = status.record_status(
        empty_input_results_df, warehouse, "second"
    )
    assert [
        row.check_name
        for row in sorted(current_status_df.collect())
        if row.status == "FAIL"
    ] == [
        "opportunity_mart_row_count_positive",
        "qcew_growth_scores_row_count_positive",
        "sba_gross_approval_amount_positive_total",
        "sba_lending_intermediate_row_count_positive",
        "sba_loan_count_positive_total",
        "opportunity_mart_preserves_no_sba_markets",
    ]
    assert current_status_df.count() == 32
    assert dict(
        warehouse.read(status.HISTORY_TABLE).groupBy("run_id").count().collect()
    ) == {"first": 32, "second": 32}


def test_source_becomes_stale_after_usual_lag(layers, warehouse):
    source = freshness.FreshnessSource(
        "sba", layers.loans_raw, layers.loans_staged, layers.lending_panel, usual_lag=2
    )
    for today in (date(2024, 12, 31), date(2025, 1, 1)):
        freshness.record_freshness(
            freshness.measure_freshness(source, today), warehouse
        )
    entries = warehouse.read(freshness.FRESHNESS_LOG).orderBy("checked_at").collect()
    assert [entry.freshness_status for entry in entries] == ["CURRENT", "STALE"]
    assert len({entry.check_id for entry in entries}) == 2


def test_raw_profile_reports_missing_source_column(spark, tmp_path):
    pq.write_table(
        create_arrow_table("qcew_raw", [make_census_row()]).drop_columns(
            "avg_wkly_wage"
        ),
        tmp_path / "qcew_raw.parquet",
    )
    missing_columns_df = raw_missingness_profile(spark, str(tmp_path)).where(
        "NOT column_exists"
    )
    assert missing_columns_df.collect() == [("avg_wkly_wage", False, None, None, None)]
