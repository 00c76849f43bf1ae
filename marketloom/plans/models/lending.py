"""Lending aggregates per market and quarter.

Loans are aggregated by lender and market first, then by market. Both stages use partial aggregation
before the shuffle, so a dominant lender or county does not cause task skew. The second stage also
computes the top lender and the concentration index without a join or a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from marketloom.functions import codes
from marketloom.functions.arithmetic import (
    raise_on_overflow,
    rounded_ratio,
    truncated_quotient,
)
from marketloom.functions.expressions import (
    aliased_exprs,
    label_by_threshold,
    sql_literal,
    aliased_columns,
)
from marketloom.grain import MARKET_PERIOD_KEYS, MARKET_QUARTER_KEYS
from marketloom.operators.ordering import with_running_totals
from marketloom.plans.models.census import MARKET_COLUMNS
from marketloom.plans.models.dimensions import Dimensions
from marketloom.plans.models.loans import IS_USABLE

LENDING_VERSION = "sba_lending_v1"

# Tier lower bounds for the Herfindahl-Hirschman index (HHI, the sum of squared market shares) by amount.
CONCENTRATION_TIERS = {"high_concentration": 0.25, "moderate_concentration": 0.15}

MONEY_TYPE = "DECIMAL(28, 2)"
LENDER_KEY = (*MARKET_PERIOD_KEYS, "lender_name")

LENDING_MEASURES = tuple("""
    sba_loan_count sba_gross_approval_amount sba_initial_approval_amount sba_current_approval_amount
    sba_jobs_supported active_lender_count loans_missing_lender_name avg_gross_loan_amount top_lender_name
    top_lender_loan_count top_lender_gross_approval_amount top_lender_share_by_count top_lender_share_by_amount
    lender_hhi_by_amount lender_hhi_by_count lender_concentration_tier first_approval_date latest_approval_date
    """.split())
LENDING_COLUMNS = ("model_version", *MARKET_COLUMNS, *LENDING_MEASURES)

# Per-loan input expression for each aggregate.
_LOAN_MEASURE_EXPRS = {
    "sba_loan_count": "1L",
    "sba_gross_approval_amount": "coalesce(gross_approval_amount, 0)",
    "sba_initial_approval_amount": "coalesce(initial_approval_amount, gross_approval_amount, 0)",
    "sba_current_approval_amount": "coalesce(current_approval_amount, gross_approval_amount, 0)",
    "sba_jobs_supported": "coalesce(jobs_supported, 0)",
    "funded_loans": "IF(gross_approval_amount <> 0, 1L, 0L)",
    "first_approval_date": "approval_date",
    "latest_approval_date": "approval_date",
}


def lender_totals(staged_loans_df: DataFrame, **extra_measures: str) -> DataFrame:
    """Aggregate usable loans by market-quarter and lender, treating null lender names as one group.

    ``extra_measures`` maps additional output columns to the per-loan SQL expressions to aggregate.
    """
    loans_df = staged_loans_df.where(IS_USABLE).selectExpr(
        *LENDER_KEY, *aliased_exprs(**_LOAN_MEASURE_EXPRS, **extra_measures)
    )
    return combine_lender_totals(loans_df)


def combine_lender_totals(totals_df: DataFrame) -> DataFrame:
    """Re-aggregate totals by lender and market-quarter, e.g. after appending loans or renaming lenders."""
    return totals_df.groupBy(*LENDER_KEY).agg(*_build_merge_aggregates(totals_df))


def build_lending_panel(totals_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate ``lender_totals`` into totals, top lender and concentration per market-quarter."""
    amount_col = "sba_gross_approval_amount"
    count_col = "sba_loan_count"
    sort_key = f"struct(-{amount_col} AS minus_amount, -{count_col} AS minus_count, lender_name)"
    markets_df = totals_df.groupBy(*MARKET_PERIOD_KEYS).agg(
        *_build_merge_aggregates(totals_df),
        *aliased_columns(
            active_lender_count="count(lender_name)",
            loans_missing_lender_name=f"sum(IF(lender_name IS NULL, {count_col}, 0))",
            leader=f"min({_null_if_no_lender(sort_key)})",
            amount_squares=_sum_squared_hundredths(amount_col),
            count_squares=_sum_squared_hundredths(count_col),
        ),
    )
    hhi_exprs = aliased_exprs(
        amount_hhi=_hhi_expr("amount_squares", amount_col),
        count_hhi=_hhi_expr("count_squares", count_col),
    )
    top_lender_amount = "(-leader.minus_amount)"
    top_lender_share = (
        f"{truncated_quotient(f'({top_lender_amount} * 100000)', amount_col)} / 100000"
    )
    tier = label_by_threshold("amount_hhi", CONCENTRATION_TIERS, "fragmented")
    panel_df = markets_df.selectExpr("*", *hhi_exprs).selectExpr(
        "*",
        *aliased_exprs(
            model_version=sql_literal(LENDING_VERSION),
            modeled_at="localtimestamp()",
            state_fips=codes.extract_state_fips("county_fips"),
            avg_gross_loan_amount=f"CAST(try_divide({amount_col}, funded_loans) AS DECIMAL(18, 2))",
            top_lender_name="leader.lender_name",
            top_lender_loan_count="-leader.minus_count",
            top_lender_gross_approval_amount=top_lender_amount,
            top_lender_share_by_count=rounded_ratio(
                "-leader.minus_count", count_col, 4
            ),
            top_lender_share_by_amount=f"round({top_lender_share}, 4)",
            lender_hhi_by_amount="round(amount_hhi, 4)",
            lender_hhi_by_count="round(count_hhi, 4)",
            lender_concentration_tier=f"IF(amount_hhi IS NULL, 'unknown', {tier})",
        ),
    )
    extra_measures = [
        column
        for column in totals_df.columns
        if column not in (*LENDER_KEY, *_LOAN_MEASURE_EXPRS)
    ]
    return dimensions.with_names(panel_df).selectExpr(
        *LENDING_COLUMNS, *extra_measures, "modeled_at"
    )


def compute_lender_shares(totals_df: DataFrame) -> DataFrame:
    """Return each named lender's loan count, amount, market shares and rank within its market-quarter."""
    lenders_df = totals_df.selectExpr(
        *MARKET_QUARTER_KEYS,
        "lender_name",
        *aliased_exprs(
            lender_loan_count="sba_loan_count",
            lender_gross_approval_amount="sba_gross_approval_amount",
        ),
    )
    ranked_df = with_running_totals(
        lenders_df,
        order=[
            desc("lender_gross_approval_amount"),
            desc("lender_loan_count"),
            "lender_name",
        ],
        totals={
            "lenders": _null_if_no_lender("1"),
            "loans": "lender_loan_count",
            "dollars": "lender_gross_approval_amount",
        },
        groups=MARKET_QUARTER_KEYS,
    )
    return ranked_df.where("lender_name IS NOT NULL").selectExpr(
        *lenders_df.columns,
        *aliased_exprs(
            lender_share_by_count="lender_loan_count / loans_overall",
            lender_share_by_amount="try_divide(double(lender_gross_approval_amount), dollars_overall) + 0D",
            lender_position="int(lenders)",
        ),
    )


def _build_merge_aggregates(totals_df: DataFrame) -> list[Column]:
    def build_agg_expr(column: str) -> str:
        if column.startswith(("first_", "latest_")):
            return f"{'min' if column.startswith('first') else 'max'}({column})"
        return (
            f"CAST(sum({column}) AS {MONEY_TYPE})"
            if column.endswith("_amount")
            else f"sum({column})"
        )

    return aliased_columns(
        **{
            column: build_agg_expr(column)
            for column in totals_df.columns
            if column not in LENDER_KEY
        }
    )


def _null_if_no_lender(expr: str) -> str:
    return f"IF(lender_name IS NULL, NULL, {expr})"


def _sum_squared_hundredths(measure: str) -> str:
    """Return SQL summing the squares of ``measure`` (in hundredths) over named lenders, at full 38-digit precision."""
    hundredths = f"try_cast({measure} * 100 AS DECIMAL(19, 0))"
    square = raise_on_overflow(f"try_multiply({hundredths}, {hundredths})", "false")
    return raise_on_overflow(
        f"try_sum({_null_if_no_lender(square)})", "count(lender_name) = 0"
    )


def _hhi_expr(squared_hundredths: str, total: str) -> str:
    """Return SQL for the sum of squared shares of ``total``, truncated to five decimals to keep rounding and tiers exact."""
    total_decimal = f"try_cast({total} AS DECIMAL(19, 2))"
    total_tenth = f"try_cast({total} * 0.1 AS DECIMAL(19, 3))"
    return f"{truncated_quotient(squared_hundredths, raise_on_overflow(f'try_multiply({total_decimal}, {total_tenth})', 'false'))} / 100000"
