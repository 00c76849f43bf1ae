"""Validation and profiling reports for the data models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions import codes
from marketloom.functions.arithmetic import exact_mean, exact_sum
from marketloom.functions.expressions import aliased_exprs, sql_literal, aliased_columns
from marketloom.grain import (
    MARKET_PERIOD_KEYS,
    MARKET_QUARTER_KEYS,
    COVERAGE_AGGREGATES,
)
from marketloom.operators.joins import cross_join_summaries, union_by_name
from marketloom.operators.ordering import top_n
from marketloom.plans.models.lending import MONEY_TYPE


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Return the ``row_count`` for each combination of values in ``columns``, including nulls."""
    return df.groupBy(*columns).agg(*aliased_columns(row_count="count(*)"))


def find_duplicate_keys(staged_df: DataFrame) -> DataFrame:
    """Return the market-quarter keys that have more than one row."""
    return count_by(staged_df, *MARKET_QUARTER_KEYS).where("row_count > 1")


def summarize_coverage_by_period(growth: DataFrame) -> DataFrame:
    """Aggregate row counts, coverage and measure totals by quarter."""
    return growth.groupBy(
        "year",
        "quarter",
        "period_id",
        *aliased_columns(period_label=codes.period_label()),
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            **COVERAGE_AGGREGATES,
            establishments="sum(qtrly_estabs)",
            employment=exact_sum("avg_monthly_employment"),
            wages="sum(total_qtrly_wages)",
        )
    )


def find_unmapped_codes(**staged_by_source: DataFrame) -> DataFrame:
    """Count rows with no sector mapping, by source and industry code."""
    unmapped_dfs = (
        staged_df.where("sector_code IS NULL").selectExpr(
            *aliased_exprs(source_name=sql_literal(name)), "qcew_industry_code"
        )
        for name, staged_df in staged_by_source.items()
    )
    return count_by(union_by_name(*unmapped_dfs), "source_name", "qcew_industry_code")


def profile_growth_models(growth: DataFrame, scores: DataFrame) -> DataFrame:
    """Return a one-row profile of the growth models: row counts, null key counts, and measure and score ranges."""
    keys = ("county_fips", "state_fips", "qcew_industry_code", "year", "quarter")
    measures = {
        "establishments": "qtrly_estabs",
        "employment": "avg_monthly_employment",
        "wages": "total_qtrly_wages",
    }
    growth_aggs = {f"null_{key}": f"count_if({key} IS NULL)" for key in keys}
    growth_aggs |= {
        f"{stat}_{name}": f"{stat}({column})"
        for name, column in measures.items()
        for stat in ("min", "max")
    }
    score_aggs = {}
    for score in ("ongoing_growth_score", "expected_growth_score"):
        score_aggs |= {f"{stat}_{score}": f"{stat}({score})" for stat in ("min", "max")}
        score_aggs[f"avg_{score}"] = exact_mean(score)
    return cross_join_summaries(
        growth.agg(*aliased_columns(row_count="count(*)", **growth_aggs)),
        scores.agg(*aliased_columns(score_rows="count(*)", **score_aggs)),
    ).select("row_count", "score_rows", *growth_aggs, *score_aggs)


def preview_growth_rows(growth: DataFrame, count: int = 50) -> DataFrame:
    """Return the first ``count`` rows by market and quarter, with each measure's previous value and percent change."""
    preview = growth.select(
        *MARKET_QUARTER_KEYS,
        *"""
        sector_code sector_name qtrly_estabs estabs_prev_qtr estabs_qoq_pct_chg oty_qtrly_estabs_pct_chg
        avg_monthly_employment employment_prev_qtr employment_qoq_pct_chg total_qtrly_wages wages_prev_qtr
        wages_qoq_pct_chg growth_signal_flag
        """.split(),
    )
    return top_n(
        preview,
        ["county_fips", "sector_code", "qcew_industry_code", "year", "quarter"],
        count,
    )


def summarize_join_coverage(growth: DataFrame, lending: DataFrame) -> DataFrame:
    """Count matched and unmatched markets across both panels and total their lending, by quarter and industry."""
    markets = growth.selectExpr(*MARKET_PERIOD_KEYS, "true AS in_census").join(
        lending.select(
            *MARKET_PERIOD_KEYS, "sba_loan_count", "sba_gross_approval_amount"
        ),
        list(MARKET_PERIOD_KEYS),
        "full",
    )
    presence_expr = "IF(in_census IS NULL, 'lending_only', IF(sba_loan_count IS NULL, 'census_only', 'both'))"
    return markets.groupBy(
        "year",
        "quarter",
        "qcew_industry_code",
        *aliased_columns(presence=presence_expr),
    ).agg(
        *aliased_columns(
            markets="count(*)",
            loans="coalesce(sum(sba_loan_count), 0)",
            gross_approval_amount=f"CAST(coalesce(sum(sba_gross_approval_amount), 0) AS {MONEY_TYPE})",
        )
    )
