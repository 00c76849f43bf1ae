"""Rankings of markets, counties, states and sectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from marketloom.functions.arithmetic import (
    exact_mean,
    exact_sum,
    rounded_ratio,
    to_minor_units,
)
from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.grain import MARKET_KEYS, MARKET_QUARTER_KEYS
from marketloom.operators.joins import union_by_name
from marketloom.operators.ordering import with_row_number, top_n, with_dense_rank
from marketloom.plans.models.lending import MONEY_TYPE
from marketloom.plans.models.mart import IS_HIGH_OPPORTUNITY
from marketloom.plans.models.scores import GROWTH_RESULTS, GROWTH_WEIGHTS
from marketloom.sources.scratch import materialize


def summarize_sector_growth(quarter_scores: DataFrame) -> DataFrame:
    """Aggregate size, mean growth scores and high-growth market counts by sector for one quarter."""
    mean_aggs, count_aggs = {}, {}
    for growth_type in GROWTH_WEIGHTS:
        scaled_score = to_minor_units(f"{growth_type}_growth_score", 2)
        mean_aggs[f"avg_{growth_type}_growth_score"] = rounded_ratio(
            f"sum({scaled_score})", "100 * count(*)", 2
        )
        count_aggs[f"high_{growth_type}_growth_markets"] = (
            f"count_if({growth_type}_growth_tier IN ('high', 'very_high'))"
        )
    return quarter_scores.groupBy("qcew_industry_code", "sector_name").agg(
        *aliased_columns(
            row_count="count(*)",
            counties="count(county_fips)",
            establishments="coalesce(sum(qtrly_estabs), 0)",
            employment=f"coalesce({exact_sum('avg_monthly_employment')}, 0)",
            wages="coalesce(sum(total_qtrly_wages), 0)",
            **mean_aggs,
            **count_aggs,
        )
    )


def get_top_growth_markets(scores: DataFrame, count: int = 25) -> DataFrame:
    """Return the top markets by ongoing growth (latest quarter first) and expected growth (latest quarter only).

    Only the quarters needed to fill the ongoing growth ranking are scored, usually just one.
    """
    periods, total_rows = [], 0
    for period, row_count in (
        scores.groupBy("period_id").count().orderBy(desc("period_id")).take(count)
    ):
        if total_rows < count:
            periods.append(period)
            total_rows += row_count
    detail_columns = "sector_name qtrly_estabs avg_monthly_employment oty_qtrly_estabs_pct_chg estabs_qoq_pct_chg".split()
    columns = ("state_abbr", *MARKET_QUARTER_KEYS, *detail_columns, *GROWTH_RESULTS)
    recent = materialize(
        scores.where(col("period_id").isin(periods)).select(*columns, "period_id")
    )

    ongoing_desc = desc("ongoing_growth_score")
    expected_desc = desc("expected_growth_score")
    rankings = {
        "ongoing": top_n(
            recent, [desc("period_id"), ongoing_desc, *MARKET_KEYS], count
        ),
        "expected": top_n(
            recent.where(col("period_id").isin(periods[:1])),
            [expected_desc, ongoing_desc, *MARKET_KEYS],
            count,
        ),
    }
    return union_by_name(
        *(
            df.selectExpr(f"'{name}' AS list_name", "*").drop("period_id")
            for name, df in rankings.items()
        )
    )


def get_top_markets(quarter_mart: DataFrame, count: int = 25) -> DataFrame:
    """Return one quarter's top ``count`` markets by final score."""
    markets = quarter_mart.select(
        "state_abbr",
        *MARKET_QUARTER_KEYS,
        *"""
        sector_name qtrly_estabs ongoing_growth_score expected_growth_score underserved_score
        lender_fragmentation_score final_opportunity_score opportunity_tier sba_loan_count
        sba_gross_approval_amount top_lender_name recommendation
        """.split(),
    )
    return top_n(markets, [desc("final_opportunity_score"), *MARKET_KEYS], count)


def rank_groups(quarter_mart: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rank groups of one quarter's markets by high-opportunity count, then mean score, then the first group key."""
    groups = quarter_mart.groupBy(*group_keys).agg(
        *aliased_columns(
            row_count="count(*)",
            high_or_better_rows=f"count_if({IS_HIGH_OPPORTUNITY})",
            avg_final_score=exact_mean("final_opportunity_score"),
            avg_underserved_score=exact_mean("underserved_score"),
            total_establishments="coalesce(sum(qtrly_estabs), 0)",
            total_sba_loans="sum(sba_loan_count)",
            total_sba_amount=f"CAST(sum(sba_gross_approval_amount) AS {MONEY_TYPE})",
        )
    )
    return with_row_number(
        groups, [desc("high_or_better_rows"), desc("avg_final_score"), group_keys[0]]
    )


def rank_markets(mart: DataFrame) -> DataFrame:
    """Rank markets in each quarter, both nationally and within their state and sector."""
    columns = (
        "state_fips",
        "state_abbr",
        *MARKET_QUARTER_KEYS,
        *"""
        sector_name qtrly_estabs ongoing_growth_score expected_growth_score underserved_score
        final_opportunity_score opportunity_tier
        """.split(),
    )
    # Windows are bounded: a state has at most 999 county codes, and a quarter at most 10,001 distinct scores.
    state_window = "PARTITION BY qcew_industry_code, period_id, state_fips ORDER BY final_opportunity_score DESC"
    state_ranks = materialize(
        mart.selectExpr(
            *columns,
            "period_id",
            f"dense_rank() OVER ({state_window}) AS state_sector_rank",
        )
    )
    national_ranks = with_dense_rank(
        state_ranks, "final_opportunity_score", ["period_id"], "opportunity_rank"
    )
    return national_ranks.select(*columns, "opportunity_rank", "state_sector_rank")


def find_unserved_markets(
    quarter_mart: DataFrame, prior_lending: DataFrame, min_estabs: int = 25
) -> DataFrame:
    """Return one quarter's markets with no loans, along with their last loan date.

    Only markets with at least ``min_estabs`` establishments are included.
    """
    last_loans = prior_lending.groupBy(*MARKET_KEYS).agg(
        *aliased_columns(
            last_loan_date="max(latest_approval_date)",
            last_loan_period="max(period_id)",
        )
    )
    return (
        quarter_mart.where(f"qtrly_estabs >= {min_estabs:d} AND sba_loan_count = 0")
        .join(last_loans, list(MARKET_KEYS), "left")
        .selectExpr(
            "state_abbr",
            *MARKET_QUARTER_KEYS,
            *"sector_name qtrly_estabs underserved_score final_opportunity_score opportunity_tier".split(),
            "last_loan_date",
            *aliased_exprs(quarters_since_loan="period_id - last_loan_period"),
        )
    )
