"""Candidate growth features and scores.

These intentionally differ from production: all industries are included, growth requires a positive
base, nulls are not imputed, and ties get their average rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from marketloom.functions import codes
from marketloom.functions.arithmetic import (
    exact_difference,
    growth_percent,
    rounded_ratio,
    to_integer_weights,
)
from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.grain import (
    MARKET_KEYS,
    MARKET_QUARTER_KEYS,
    PEER_WINDOW,
    MARKET_WINDOW,
)
from marketloom.operators.joins import union_by_name
from marketloom.operators.ordering import with_row_number, top_n
from marketloom.operators.quantiles import exact_percentiles
from marketloom.operators.reshaping import explode_rows
from marketloom.plans.exploration.sizes import (
    IS_EXTREME_GROWTH,
    SIZE_THRESHOLDS,
    with_size_features,
)
from marketloom.plans.models import growth
from marketloom.sources.scratch import materialize

DECIMAL_PLACES = 6

_MEASURES = (*growth.MEASURES, growth.Measure("avg_wkly_wage", "avg_wkly_wage"))
ACCELERATIONS = {
    "estabs_growth_acceleration": "estabs_qoq_pct_chg",
    "employment_growth_acceleration": "employment_qoq_pct_chg",
    "wage_growth_acceleration": "wages_qoq_pct_chg",
}
METRICS = (
    *(
        f"{measure.name}_{suffix}"
        for measure in _MEASURES
        for suffix in (
            "prev_qtr",
            "prev_year",
            "qoq_pct_chg",
            "yoy_pct_chg",
            "4q_avg",
            "4q_std",
        )
    ),
    *ACCELERATIONS,
)

# The source metric for each rank column, followed by the rank weights for the three candidate scores.
RANKS = {
    **{
        f"{measure.name}_{interval}_rank": f"{measure.name}_{interval}_pct_chg"
        for interval in ("yoy", "qoq")
        for measure in growth.MEASURES
    },
    "estabs_acceleration_rank": "estabs_growth_acceleration",
}
CANDIDATE_SCORES = {
    "ongoing_growth_score_yoy_v0": {
        "estabs_yoy_rank": 0.50,
        "employment_yoy_rank": 0.25,
        "wages_yoy_rank": 0.25,
    },
    "ongoing_growth_score_qoq_yoy_v0": {
        "estabs_yoy_rank": 0.35,
        "employment_yoy_rank": 0.20,
        "wages_yoy_rank": 0.20,
        "estabs_qoq_rank": 0.15,
        "employment_qoq_rank": 0.10,
    },
    "expected_growth_score_proxy_v0": {
        "estabs_yoy_rank": 0.40,
        "estabs_acceleration_rank": 0.25,
        "employment_yoy_rank": 0.20,
        "wages_yoy_rank": 0.15,
    },
}
PRIMARY_SCORE = "ongoing_growth_score_yoy_v0"
YOY_GROWTH_COLUMNS = (
    "estabs_yoy_pct_chg",
    "employment_yoy_pct_chg",
    "wages_yoy_pct_chg",
)


def with_prototype_metrics(panel_df: DataFrame) -> DataFrame:
    """Add the ``METRICS`` columns: lags, percent changes, rolling statistics and acceleration."""
    window_exprs, growth_exprs = {}, {}
    for measure in _MEASURES:
        name, non_null_count = measure.name, measure.trailing_count()
        window_exprs[f"{name}_4q_avg"] = (
            f"IF({non_null_count} >= 2, {measure.trailing_mean(DECIMAL_PLACES)}, NULL)"
        )
        window_exprs[f"{name}_4q_std"] = (
            f"IF({non_null_count} >= 3, {measure.trailing_deviation(DECIMAL_PLACES)}, NULL)"
        )
        for interval, lag_column, offset in (
            ("qoq", f"{name}_prev_qtr", 1),
            ("yoy", f"{name}_prev_year", 4),
        ):
            window_exprs[lag_column] = MARKET_WINDOW.earlier(measure.column, offset)
            growth_exprs[f"{name}_{interval}_pct_chg"] = growth_percent(
                measure.column, lag_column, DECIMAL_PLACES, measure.places
            )
    acceleration_exprs = {
        name: exact_difference(column, MARKET_WINDOW.earlier(column), DECIMAL_PLACES)
        for name, column in ACCELERATIONS.items()
    }
    return (
        panel_df.selectExpr("*", *aliased_exprs(**window_exprs))
        .selectExpr("*", *aliased_exprs(**growth_exprs))
        .selectExpr("*", *aliased_exprs(**acceleration_exprs))
    )


def with_prototype_scores(metrics_df: DataFrame) -> DataFrame:
    """Add ``RANKS`` (0-100 peer percentile ranks, winsorized at 1% per tail) and ``CANDIDATE_SCORES``."""
    position_exprs = {
        f"{metric}_position": PEER_WINDOW.doubled_position(f"{metric}_clamped")
        for metric in RANKS.values()
    }
    rank_exprs = {
        rank: f"try_divide(50 * {metric}_position, {metric}_count)"
        for rank, metric in RANKS.items()
    }
    score_exprs = {
        score: _exact_weighted_rank_sum(weights)
        for score, weights in CANDIDATE_SCORES.items()
    }
    return (
        PEER_WINDOW.winsorize(
            PEER_WINDOW.spread(metrics_df), list(RANKS.values()), tail_percent=1
        )
        .selectExpr("*", *aliased_exprs(**position_exprs))
        .selectExpr(*metrics_df.columns, *aliased_exprs(**rank_exprs, **score_exprs))
    )


def rank_by_primary_score(quarter_scores_df: DataFrame) -> DataFrame:
    """Rank all markets in one quarter by the primary score and include the supporting metrics."""
    report_df = with_size_features(quarter_scores_df).selectExpr(
        *MARKET_KEYS,
        *aliased_exprs(period_label=codes.period_label()),
        "qtrly_estabs",
        *YOY_GROWTH_COLUMNS,
        *CANDIDATE_SCORES,
        "score_confidence",
    )
    return with_row_number(report_df, [desc_nulls_last(PRIMARY_SCORE), *MARKET_KEYS])


def find_growth_extremes(metrics_df: DataFrame, count: int = 50) -> DataFrame:
    """Return the top and bottom ``count`` rows by year-over-year establishment growth, with the prior-year base."""
    columns = (
        *MARKET_QUARTER_KEYS,
        "qtrly_estabs",
        "estabs_prev_year",
        *YOY_GROWTH_COLUMNS,
        "small_market_flag",
    )
    report_df = materialize(with_size_features(metrics_df).select(*columns))
    ranked_dfs = (
        top_n(
            report_df, [sort_order("estabs_yoy_pct_chg"), *MARKET_QUARTER_KEYS], count
        ).selectExpr(f"'{name}' AS list_name", "*")
        for name, sort_order in (("top", desc_nulls_last), ("bottom", asc_nulls_last))
    )
    return union_by_name(*ranked_dfs)


def compute_threshold_sensitivity(
    metrics_df: DataFrame, thresholds: Sequence[int] = SIZE_THRESHOLDS
) -> DataFrame:
    """Compute row retention, growth percentiles and the extreme growth share for each minimum establishment count."""
    growth_exprs = aliased_exprs(growth="estabs_yoy_pct_chg", extreme=IS_EXTREME_GROWTH)
    growth_df = materialize(metrics_df.selectExpr("qtrly_estabs", *growth_exprs))
    count_exprs = {"all_rows": "count(*)"}
    threshold_rows = []
    for threshold in thresholds:
        count_exprs[f"rows_{threshold}"] = f"count_if(qtrly_estabs >= {threshold})"
        count_exprs[f"extremes_{threshold}"] = (
            f"count_if(qtrly_estabs >= {threshold} AND extreme)"
        )
        threshold_rows.append(
            {
                "min_estabs": str(threshold),
                "row_count": f"rows_{threshold}",
                "row_share": f"try_divide(rows_{threshold}, all_rows)",
                "extreme_source_yoy_share": f"try_divide(extremes_{threshold}, rows_{threshold})",
            }
        )
    qualifying_df = growth_df.selectExpr(
        "*",
        *aliased_exprs(
            swing="abs(growth)",
            min_estabs=f"explode(array({', '.join(map(str, thresholds))}))",
        ),
    ).where("qtrly_estabs >= min_estabs")
    percentile_exprs = {
        "median_estabs_yoy_pct_chg": "max(IF(metric = 'growth', p50, NULL))",
        "p95_abs_estabs_yoy_pct_chg": "max(IF(metric = 'swing', p95, NULL))",
    }
    percentiles_df = exact_percentiles(
        qualifying_df, ["growth", "swing"], (50, 95), ["min_estabs"]
    )
    return (
        explode_rows(growth_df.agg(*aliased_columns(**count_exprs)), threshold_rows)
        .join(
            percentiles_df.groupBy("min_estabs").agg(
                *aliased_columns(**percentile_exprs)
            ),
            "min_estabs",
            "left",
        )
        .select(
            "min_estabs",
            "row_count",
            "row_share",
            *percentile_exprs,
            "extreme_source_yoy_share",
        )
    )


def _exact_weighted_rank_sum(weights: Mapping[str, float]) -> str:
    """Build a weighted sum of ranks as a single fraction. Each rank's denominator is its own non-null count."""
    integer_weights, scale = to_integer_weights(weights)
    numerator = "0"
    denominator = "CAST(1 AS DECIMAL(38, 0))"
    for rank, weight in integer_weights.items():
        position = f"{RANKS[rank]}_position"
        count = f"{RANKS[rank]}_count"
        numerator = f"({numerator} * {count} + {denominator} * ({weight} * {position}))"
        denominator = f"({denominator} * {count})"
    return rounded_ratio(
        numerator, f"{scale} * {denominator}", DECIMAL_PLACES, factor=50
    )
