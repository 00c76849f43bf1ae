"""Future growth labels, the train/test split and decile lift for evaluating candidate scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, when

from marketloom.functions.arithmetic import growth_percent
from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.grain import MARKET_WINDOW
from marketloom.operators.quantiles import exact_percentiles, percentile_name
from marketloom.plans.studies.prototypes import (
    ACCELERATIONS,
    CANDIDATE_SCORES,
    PRIMARY_SCORE,
    DECIMAL_PLACES,
    YOY_GROWTH_COLUMNS,
)
from marketloom.sources.scratch import materialize

GROWTH_LABEL = "next_qtr_estabs_pct_chg"
DIRECTION_LABEL = "positive_next_qtr_estabs_growth"
TARGETS = (GROWTH_LABEL, "next_4q_estabs_pct_chg")
TARGET_COLUMNS = ("next_qtr_estabs", "next_4q_estabs", *TARGETS, DIRECTION_LABEL)
IS_LABELLED = f"{GROWTH_LABEL} IS NOT NULL"

PREDICTORS = (
    "qtrly_estabs",
    "avg_monthly_employment",
    "total_qtrly_wages",
    "avg_wkly_wage",
    *ACCELERATIONS.values(),
    *YOY_GROWTH_COLUMNS,
    *ACCELERATIONS,
    *CANDIDATE_SCORES,
)

TRAINING_PERCENT = 80


def with_targets(panel_df: DataFrame) -> DataFrame:
    """Add establishment counts one and four rows ahead, their growth rates and a binary next-quarter growth label."""
    lead_exprs = aliased_exprs(
        next_qtr_estabs=MARKET_WINDOW.later("qtrly_estabs"),
        next_4q_estabs=MARKET_WINDOW.later("qtrly_estabs", 4),
    )
    growth_exprs = {
        target: growth_percent(
            target.removesuffix("_pct_chg"), "qtrly_estabs", DECIMAL_PLACES
        )
        for target in TARGETS
    }
    direction_expr = f"int({GROWTH_LABEL} > 0) AS {DIRECTION_LABEL}"
    return (
        panel_df.selectExpr("*", *lead_exprs)
        .selectExpr("*", *aliased_exprs(**growth_exprs))
        .selectExpr("*", direction_expr)
    )


def find_split_period(labelled_df: DataFrame) -> int | None:
    """Return the first test quarter. The split is time-based because a random one would leak future data."""
    periods = labelled_df.agg(sort_array(collect_set("period_id"))).first()[0]
    return periods[len(periods) * TRAINING_PERCENT // 100] if periods else None


def with_split(labelled_df: DataFrame, first_test_period: int | None) -> DataFrame:
    """Add ``split_name``: ``train`` before the first test quarter, otherwise ``test``."""
    return labelled_df.withColumn(
        "split_name",
        when(col("period_id") < first_test_period, "train").otherwise("test"),
    )


def compute_decile_lift(
    labelled_df: DataFrame, score_column: str = PRIMARY_SCORE
) -> DataFrame:
    """Summarize next-quarter growth by score decile. Ties share a decile, so there may be fewer than ten."""
    scored_df = materialize(
        labelled_df.where(f"{score_column} IS NOT NULL").selectExpr(
            *aliased_exprs(score=score_column, growth=GROWTH_LABEL)
        )
    )
    percentiles = range(0, 101, 10)
    bin_edges = (
        exact_percentiles(scored_df, ["score"], percentiles)
        .select(*map(percentile_name, percentiles))
        .first()
    )
    inner_edges = sorted(set(bin_edges or ()))[1:-1]
    edge_indicator_terms = "".join(f" + int(score > {edge!r}D)" for edge in inner_edges)
    binned_df = scored_df.selectExpr("*", f"1{edge_indicator_terms} AS score_decile")
    decile_stats_df = binned_df.groupBy("score_decile").agg(
        *aliased_columns(
            row_count="count(*)",
            avg_score="avg(score)",
            mean_next_qtr_growth="avg(growth)",
            positive_growth_rate="count_if(growth > 0) / count(*)",
        )
    )
    return decile_stats_df.join(
        exact_percentiles(binned_df, ["growth"], [50], ["score_decile"]), "score_decile"
    ).selectExpr(
        "score_decile",
        "row_count",
        "avg_score",
        "p50 AS median_next_qtr_growth",
        "mean_next_qtr_growth",
        "positive_growth_rate",
    )
