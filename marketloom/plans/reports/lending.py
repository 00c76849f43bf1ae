"""Lending summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from marketloom.functions.arithmetic import exact_mean
from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.grain import COVERAGE_AGGREGATES
from marketloom.operators.ordering import top_n
from marketloom.plans.models.lending import MONEY_TYPE
from marketloom.plans.models.loans import IS_USABLE

_VOLUME_AGGS = {
    "loans": "sum(sba_loan_count)",
    "gross_approval_amount": f"CAST(sum(sba_gross_approval_amount) AS {MONEY_TYPE})",
}
_LENDER_AGGS = {"active_lenders": "sum(active_lender_count)"}
_CONCENTRATION_AGGS = {
    "avg_hhi_amount": exact_mean("lender_hhi_by_amount", 4),
    "avg_top_lender_share_amount": exact_mean("top_lender_share_by_amount", 4),
}

# Each HyperLogLog sketch has 2**13 registers, for a standard error of about 1.2%.
SKETCH_BITS = 13


def summarize_by_period(lending: DataFrame) -> DataFrame:
    """Aggregate lending coverage and volume by quarter. Lenders are counted once per market."""
    return lending.groupBy("year", "quarter", "period_id").agg(
        *aliased_columns(
            row_count="count(*)", **COVERAGE_AGGREGATES, **_VOLUME_AGGS, **_LENDER_AGGS
        )
    )


def summarize_by_sector(lending: DataFrame) -> DataFrame:
    """Aggregate coverage, volume and unweighted mean concentration by sector across all quarters."""
    geography_aggs = {
        "states": COVERAGE_AGGREGATES["states"],
        "counties": COVERAGE_AGGREGATES["counties"],
    }
    return lending.groupBy("qcew_industry_code", "sector_name").agg(
        *aliased_columns(
            row_count="count(*)",
            **geography_aggs,
            **_VOLUME_AGGS,
            **_LENDER_AGGS,
            **_CONCENTRATION_AGGS,
        )
    )


def summarize_by_concentration_tier(lending: DataFrame) -> DataFrame:
    """Aggregate market-quarter count, volume and mean concentration by concentration tier."""
    return lending.groupBy("lender_concentration_tier").agg(
        *aliased_columns(row_count="count(*)", **_VOLUME_AGGS, **_CONCENTRATION_AGGS)
    )


def get_top_lenders(lending: DataFrame, count: int = 25) -> DataFrame:
    """Return the top lenders by approval amount, counting only market-quarters in which they rank first."""
    market_leaders = (
        lending.where("top_lender_name IS NOT NULL")
        .groupBy("top_lender_name")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                loans="sum(top_lender_loan_count)",
                gross_approval_amount=f"CAST(sum(top_lender_gross_approval_amount) AS {MONEY_TYPE})",
                **COVERAGE_AGGREGATES,
            )
        )
    )
    return top_n(
        market_leaders, [desc("gross_approval_amount"), "top_lender_name"], count
    )


def estimate_distinct_counts(staged_loans: DataFrame) -> DataFrame:
    """Estimate distinct lenders, borrowers and counties by sector-quarter, by sector, by quarter and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser rollup levels.
    """
    distinct_exprs = {
        "approx_lenders": "lender_name",
        "approx_borrowers": "concat(county_fips, '\\n', upper(borrower_name))",
        "approx_counties": "county_fips",
    }
    sketches = (
        staged_loans.where(IS_USABLE)
        .groupBy("qcew_industry_code", "period_id")
        .agg(
            *aliased_columns(
                loans="count(*)",
                **{
                    name: f"hll_sketch_agg({expr}, {SKETCH_BITS})"
                    for name, expr in distinct_exprs.items()
                },
            )
        )
    )
    merged = sketches.cube("qcew_industry_code", "period_id").agg(
        *aliased_columns(
            rollup_level="array('sector_period', 'sector', 'period', 'total')[grouping_id()]",
            loans="sum(loans)",
            **{name: f"hll_union_agg({name})" for name in distinct_exprs},
        )
    )
    # An unmerged sketch's estimate depends on input order. Union it with itself to make it order-independent.
    estimates = {
        name: f"hll_sketch_estimate(hll_union({name}, {name}))"
        for name in distinct_exprs
    }
    return merged.selectExpr(
        "rollup_level",
        "qcew_industry_code",
        "period_id",
        "loans",
        *aliased_exprs(**estimates),
    )
