"""Data quality suites: census staging checks, plus 32 checks on the growth scores, lending panel and mart."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from marketloom.functions.expressions import sql_literal_list, aliased_columns
from marketloom.grain import (
    MARKET_PERIOD_KEYS,
    MARKET_QUARTER_KEYS,
    COVERAGE_AGGREGATES,
)
from marketloom.operators.checks import (
    EXPECT_ZERO,
    EXPECT_POSITIVE,
    Check,
    Expectation,
    CheckSuite,
    at_least,
    at_most,
    column_conditions,
    expect_no_rows,
    expect_no_violations,
)
from marketloom.operators.reshaping import create_literal_df
from marketloom.plans.models.growth import MEASURES
from marketloom.plans.models.layers import filter_by_period
from marketloom.plans.models.mart import PENETRATION_WEIGHTS, RECOMMENDATIONS, SCORES
from marketloom.session import run_concurrently

_IDENTIFIER_COLUMNS = ("state_fips", "state_abbr", "state_name", *MARKET_PERIOD_KEYS)
_SCORE_OUT_OF_RANGE = "NOT BETWEEN 0 AND 100"
_SHARE_OUT_OF_RANGE = "NOT BETWEEN 0 AND 1"

_GROWTH_SCORES = ("ongoing_growth_score", "expected_growth_score")
_AMOUNT_COLUMNS = (
    "sba_gross_approval_amount",
    "sba_initial_approval_amount",
    "sba_current_approval_amount",
)
_COUNT_COLUMNS = ("sba_loan_count", "active_lender_count", "sba_jobs_supported")
_HHI_COLUMNS = ("lender_hhi_by_amount", "lender_hhi_by_count")
_TOP_SHARE_COLUMNS = ("top_lender_share_by_amount", "top_lender_share_by_count")
_MARKET_MEASURES = (
    "qtrly_estabs",
    "sba_loan_count",
    "sba_gross_approval_amount",
    *PENETRATION_WEIGHTS,
)

# Columns required by each model's checks.
CHECKED_COLUMNS = {
    "growth_scores": (
        *_IDENTIFIER_COLUMNS,
        *(measure.column for measure in MEASURES),
        *_GROWTH_SCORES,
        "staged_rows",
    ),
    "lending_panel": (
        *_IDENTIFIER_COLUMNS,
        *_AMOUNT_COLUMNS,
        *_COUNT_COLUMNS,
        *_HHI_COLUMNS,
        *_TOP_SHARE_COLUMNS,
    ),
    "opportunity_mart": (
        *_IDENTIFIER_COLUMNS,
        *SCORES,
        *_MARKET_MEASURES,
        "scoring_version",
        "opportunity_tier",
        "recommendation",
    ),
}


@dataclass(frozen=True)
class CoverageThresholds:
    """Minimum distinct counts of states, counties and sectors. The defaults assume a national build."""

    states: int = 50
    counties: int = 2500
    sectors: int = 6

    def check(self, name: str, dimension: str, scope: str) -> Check:
        """Build a check that warns if ``scope`` has too few distinct ``states``, ``counties`` or ``sectors``."""
        period_label = "the latest quarter" if scope == "latest" else "any quarter"
        expectation = at_least(getattr(self, dimension))
        return Check(
            name,
            "WARN",
            COVERAGE_AGGREGATES[dimension],
            expectation,
            f"Distinct {dimension} in {period_label}.",
            scope,
        )


def _check_not_empty(name: str) -> Check:
    return Check(name, "ERROR", "count(*)", EXPECT_POSITIVE, "Rows in the model.")


def _check_keys_not_null(name: str, *extra_columns: str) -> Check:
    null_conditions = column_conditions(
        (*_IDENTIFIER_COLUMNS, *extra_columns), "IS NULL"
    )
    return expect_no_rows(
        name,
        "ERROR",
        null_conditions,
        "Rows that lack part of their key or their state's name.",
    )


def _check_unique_keys(name: str) -> Check:
    return expect_no_rows(
        name, "ERROR", ["count > 1"], "Keys that have more than one row.", "keys"
    )


def _check_non_negative(name: str, severity: str, *columns: str) -> Check:
    return expect_no_violations(
        name,
        severity,
        column_conditions(columns, "< 0"),
        f"Negative values in {', '.join(columns)}.",
    )


def _check_share_range(name: str, *columns: str) -> Check:
    return expect_no_violations(
        name,
        "ERROR",
        column_conditions(columns, _SHARE_OUT_OF_RANGE),
        f"Values beyond 0 to 1 in {', '.join(columns)}.",
    )


def _check_score_range(name: str, *columns: str) -> Check:
    return expect_no_rows(
        name,
        "ERROR",
        column_conditions(columns, _SCORE_OUT_OF_RANGE),
        "Rows with a score beyond 0 to 100.",
    )


def _with_latest_quarter_scope(suite: CheckSuite) -> CheckSuite:
    """Add the ``latest`` scope. A single scan finds the latest quarter and computes all ``rows`` scope metrics."""
    metrics = suite.observe("rows", latest_period="max(period_id)")
    metrics_row = metrics.first()
    scopes = {
        **suite.scopes,
        "latest": filter_by_period(suite.scopes["rows"], metrics_row.latest_period),
    }
    return replace(
        suite,
        scopes=scopes,
        observed={
            "rows": create_literal_df(
                metrics.sparkSession, [metrics_row], metrics.schema
            )
        },
    )


def build_model_suites(
    scores: DataFrame, lending: DataFrame, mart: DataFrame, coverage: CoverageThresholds
) -> list[CheckSuite]:
    """Build the growth, lending and mart check suites concurrently."""
    builders = (
        partial(growth_suite, scores),
        partial(lending_suite, lending),
        partial(mart_suite, mart, scores),
    )
    return run_concurrently(
        scores.sparkSession, [partial(builder, coverage) for builder in builders]
    )


def check_staging(
    metrics: DataFrame,
    coverage: CoverageThresholds = CoverageThresholds(),
    max_extreme_share: float = 0.01,
) -> DataFrame:
    """Run four checks on the summary metrics of a census load. Intended for use before scoring."""
    checks = [
        Check(
            "qcew_stg_duplicate_grain",
            "ERROR",
            "max(duplicate_grain_keys)",
            EXPECT_ZERO,
            "Market-quarters that were loaded more than once.",
        ),
        Check(
            "qcew_raw_missing_establishments",
            "ERROR",
            "max(raw_missing_establishments)",
            EXPECT_ZERO,
            "Raw rows without an establishment count.",
        ),
        Check(
            "qcew_latest_period_industry_coverage",
            "WARN",
            "max(latest_period_industries)",
            at_least(coverage.sectors),
            "Industries in the latest quarter, mapped or not.",
        ),
        Check(
            "qcew_extreme_growth_share",
            "WARN",
            "CAST(max(extreme_growth_share) AS DECIMAL(7, 6))",
            at_most(max_extreme_share),
            "Share of rows whose establishments changed by more than 100% in a year.",
        ),
    ]
    return CheckSuite("STAGING", "qcew_staged", checks, {"rows": metrics}).results()


def growth_suite(
    scores: DataFrame, coverage: CoverageThresholds = CoverageThresholds()
) -> CheckSuite:
    """Build the suite of ten checks for the scored census panel. ``scores`` should be materialized."""
    checks = [
        _check_not_empty("qcew_growth_scores_row_count_positive"),
        _check_keys_not_null("qcew_key_fields_not_null"),
        expect_no_rows(
            "qcew_unique_county_industry_quarter_key",
            "ERROR",
            ["staged_rows > 1"],
            "Market-quarters that were loaded more than once; the models use the latest load.",
        ),
        _check_non_negative(
            "qcew_establishments_non_negative", "ERROR", "qtrly_estabs"
        ),
        _check_non_negative(
            "qcew_employment_non_negative", "WARN", "avg_monthly_employment"
        ),
        _check_non_negative("qcew_wages_non_negative", "WARN", "total_qtrly_wages"),
        _check_score_range("qcew_growth_scores_between_0_and_100", *_GROWTH_SCORES),
        coverage.check("qcew_latest_period_state_coverage", "states", "latest"),
        coverage.check("qcew_latest_period_county_coverage", "counties", "latest"),
        coverage.check(
            "qcew_latest_period_target_sector_coverage", "sectors", "latest"
        ),
    ]
    return _with_latest_quarter_scope(
        CheckSuite("QCEW", "growth_scores", checks, {"rows": scores})
    )


def lending_suite(
    lending: DataFrame, coverage: CoverageThresholds = CoverageThresholds()
) -> CheckSuite:
    """Build the suite of eleven checks for the lending panel. ``lending`` should be materialized."""
    checks = [
        _check_not_empty("sba_lending_intermediate_row_count_positive"),
        _check_keys_not_null("sba_key_fields_not_null"),
        _check_unique_keys("sba_unique_county_industry_quarter_key"),
        Check(
            "sba_loan_count_positive_total",
            "ERROR",
            "sum(sba_loan_count)",
            EXPECT_POSITIVE,
            "Loans in all markets.",
        ),
        Check(
            "sba_gross_approval_amount_positive_total",
            "ERROR",
            f"sum({_AMOUNT_COLUMNS[0]})",
            EXPECT_POSITIVE,
            "All dollars lent.",
        ),
        _check_non_negative("sba_amounts_non_negative", "ERROR", *_AMOUNT_COLUMNS),
        _check_non_negative("sba_counts_non_negative", "ERROR", *_COUNT_COLUMNS),
        _check_share_range("sba_lender_hhi_between_0_and_1", *_HHI_COLUMNS),
        _check_share_range(
            "sba_top_lender_shares_between_0_and_1", *_TOP_SHARE_COLUMNS
        ),
        coverage.check("sba_state_coverage_national", "states", "rows"),
        coverage.check("sba_target_sector_coverage", "sectors", "rows"),
    ]
    scopes = {"rows": lending, "keys": lending.groupBy(*MARKET_QUARTER_KEYS).count()}
    return CheckSuite("SBA", "lending_panel", checks, scopes)


def mart_suite(
    mart: DataFrame,
    scores: DataFrame,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> CheckSuite:
    """Build the suite of eleven checks for the mart. ``mart`` should be materialized; ``scores`` is its upstream model."""
    # Monitoring pages depend on this exact string.
    row_count_expectation = Expectation(
        "= score_rows",
        "concat('equals INT.INT_QCEW_GROWTH_SCORES row count: ', score_rows)",
    )
    invalid_tier = [f"opportunity_tier NOT IN ({sql_literal_list(RECOMMENDATIONS)})"]
    missing_recommendation = ["recommendation IS NULL", "trim(recommendation) = ''"]
    checks = [
        _check_not_empty("opportunity_mart_row_count_positive"),
        Check(
            "opportunity_mart_preserves_qcew_base_rows",
            "ERROR",
            "count(*)",
            row_count_expectation,
            "Rows in the mart; adding lending must neither lose nor multiply markets.",
        ),
        _check_keys_not_null("opportunity_mart_key_fields_not_null", "scoring_version"),
        _check_unique_keys("opportunity_mart_unique_scored_key"),
        _check_score_range("opportunity_scores_between_0_and_100", *SCORES),
        expect_no_rows(
            "opportunity_tier_valid_values",
            "ERROR",
            invalid_tier,
            "Rows with an unknown tier.",
        ),
        expect_no_rows(
            "opportunity_recommendation_present",
            "WARN",
            missing_recommendation,
            "Rows without a recommendation.",
        ),
        _check_non_negative(
            "opportunity_mart_non_negative_market_values", "ERROR", *_MARKET_MEASURES
        ),
        coverage.check(
            "opportunity_mart_latest_period_state_coverage", "states", "latest"
        ),
        coverage.check(
            "opportunity_mart_latest_period_county_coverage", "counties", "latest"
        ),
        Check(
            "opportunity_mart_preserves_no_sba_markets",
            "INFO",
            "count_if(sba_loan_count = 0)",
            EXPECT_POSITIVE,
            "Market-quarters without loans; finding them is the point of the mart.",
        ),
    ]
    scopes = {
        "rows": mart,
        "keys": mart.groupBy("scoring_version", *MARKET_QUARTER_KEYS).count(),
    }
    context = [scores.agg(*aliased_columns(score_rows="count(*)"))]
    return _with_latest_quarter_scope(
        CheckSuite("MART", "opportunity_mart", checks, scopes, context)
    )
