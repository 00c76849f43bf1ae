"""Score diagnostics: distributions, tier balance and stability over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.arithmetic import exact_mean
from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.grain import MARKET_KEYS, MARKET_WINDOW
from marketloom.operators.histograms import HistogramSpec, compute_histograms
from marketloom.operators.joins import union_by_name
from marketloom.operators.reshaping import create_literal_df, melt
from marketloom.plans.models.mart import IS_HIGH_OPPORTUNITY, SCORES
from marketloom.sources.scratch import materialize


def describe_scores(mart: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for each score.

    A score has at most 10,001 distinct values, so exact statistics are computed from a frequency table.
    """
    frequencies = (
        melt(mart, SCORES)
        .where("value IS NOT NULL")
        .groupBy("metric", "value")
        .agg(*aliased_columns(n="count(*)"))
    )
    scaled_score = "CAST(rint(value * 100) AS DECIMAL(10, 0))"
    total = f"sum(n * {scaled_score})"
    sum_of_squares = f"sum(n * {scaled_score} * {scaled_score})"
    variance = f"try_divide(double(sum(n) * {sum_of_squares} - {total} * {total}), sum(n) * (sum(n) - 1D))"
    stats = frequencies.groupBy(*aliased_columns(score_name="metric")).agg(
        *aliased_columns(
            value_count="sum(n)",
            mean_value=f"double({total}) / (100 * sum(n))",
            std_value=f"sqrt({variance}) / 100",
            min_value="min(value)",
            **{
                f"p{percent}": f"percentile(value, {percent / 100}D, n)"
                for percent in (25, 50, 75)
            },
            max_value="max(value)",
        )
    )
    score_names = create_literal_df(mart.sparkSession, zip(SCORES), "score_name string")
    return score_names.join(stats, "score_name", "left").fillna({"value_count": 0})


def bin_scores(mart: DataFrame, lending: DataFrame, bins: int = 30) -> DataFrame:
    """Compute histograms of the eight scores and of lender concentration."""
    values = materialize(
        union_by_name(mart.select(*SCORES), lending.select("lender_hhi_by_amount"))
    )
    return compute_histograms(
        values,
        [HistogramSpec(metric, bins, {"metric": metric}) for metric in values.columns],
    )


def profile_tiers(mart: DataFrame) -> DataFrame:
    """Return the row count and average market metrics for each opportunity tier."""
    return mart.groupBy("opportunity_tier").agg(
        *aliased_columns(
            row_count="count(*)",
            avg_final_score=exact_mean("final_opportunity_score"),
            avg_underserved_score=exact_mean("underserved_score"),
            avg_ongoing_growth_score=exact_mean("ongoing_growth_score"),
            avg_expected_growth_score=exact_mean("expected_growth_score"),
            avg_sba_loans_per_100_estabs="avg(sba_loans_per_100_establishments)",
            avg_sba_dollars_per_estab="avg(sba_dollars_per_establishment)",
        )
    )


def count_tier_transitions(mart: DataFrame) -> DataFrame:
    """Count tier transitions per quarter. ``from_tier`` is ``'None'`` if a market's previous quarter is missing."""

    def lag_one_quarter(column: str) -> str:
        return f"IF({MARKET_WINDOW.earlier('period_id')} = period_id - 1, {MARKET_WINDOW.earlier(column)}, NULL)"

    transitions = mart.selectExpr(
        "period_id",
        *aliased_exprs(
            from_tier=f"coalesce({lag_one_quarter('opportunity_tier')}, 'None')",
            to_tier="opportunity_tier",
            change=f"final_opportunity_score - {lag_one_quarter('final_opportunity_score')}",
        ),
    )
    return transitions.groupBy("period_id", "from_tier", "to_tier").agg(
        *aliased_columns(markets="count(*)", avg_score_change=exact_mean("change"))
    )


def compute_score_stability(mart: DataFrame) -> DataFrame:
    """Compute each market's score volatility and its count and longest streak of high-opportunity quarters."""
    continues_streak = (
        f"{MARKET_WINDOW.earlier('IF(is_high, period_id, NULL)')} <=> period_id - 1"
    )
    streaks = (
        mart.selectExpr(
            *MARKET_KEYS,
            "period_id",
            *aliased_exprs(
                score="final_opportunity_score", is_high=IS_HIGH_OPPORTUNITY
            ),
        )
        .selectExpr(
            "*", *aliased_exprs(streak_start=f"IF({continues_streak}, NULL, period_id)")
        )
        .selectExpr(
            "*",
            *aliased_exprs(
                streak=f"IF(is_high, period_id - {MARKET_WINDOW.so_far('max(streak_start)')} + 1L, 0L)"
            ),
        )
    )
    return streaks.groupBy(*MARKET_KEYS).agg(
        *aliased_columns(
            quarters="count(*)",
            high_quarters="count_if(is_high)",
            longest_high_streak="max(streak)",
            avg_final_score=exact_mean("score"),
            std_final_score="stddev(rint(score * 100)) / 100",
        )
    )
