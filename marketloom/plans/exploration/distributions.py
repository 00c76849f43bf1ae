"""Percentiles, histograms and summary statistics for census measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from marketloom.functions import codes
from marketloom.functions.expressions import aliased_exprs, sql_literal, aliased_columns
from marketloom.operators.histograms import HistogramSpec, compute_histograms
from marketloom.operators.joins import cross_join_summaries
from marketloom.operators.quantiles import exact_percentiles, percentile_name
from marketloom.operators.reshaping import explode_rows, create_literal_df
from marketloom.plans.exploration.sizes import (
    SIZE_RATIOS,
    SIZE_THRESHOLDS,
    with_size_features,
)
from marketloom.plans.models.census import PANEL_MEASURES
from marketloom.sources.scratch import materialize

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

SIZE_METRICS = (
    "qtrly_estabs",
    "avg_monthly_employment",
    "total_qtrly_wages",
    "avg_wkly_wage",
)
PUBLISHED_GROWTH_METRICS = ("oty_qtrly_estabs_pct_chg", "oty_total_qtrly_wages_pct_chg")
COMPUTED_GROWTH_METRICS = (
    *(
        f"{measure}_{span}_pct_chg"
        for measure in ("estabs", "employment", "wages")
        for span in ("qoq", "yoy")
    ),
    "estabs_growth_acceleration",
)


def panel_percentiles(metrics_df: DataFrame) -> DataFrame:
    """Compute exact percentiles over the whole panel for all sixteen measures, ratios and growth rates."""
    metrics = (*PANEL_MEASURES, *SIZE_RATIOS, *COMPUTED_GROWTH_METRICS)
    percentiles_df = exact_percentiles(
        materialize(with_size_features(metrics_df).select(*metrics)),
        metrics,
        PERCENTILES,
    )
    metric_names_df = create_literal_df(
        metrics_df.sparkSession, zip(metrics), "metric string"
    )
    return metric_names_df.join(percentiles_df, "metric", "left").fillna(
        {"value_count": 0}
    )


def peer_percentiles(panel_df: DataFrame) -> DataFrame:
    """Compute exact percentiles per industry and quarter. Each group has at most one value per county."""
    keys = ["qcew_industry_code", "period_id", "period_label"]
    metrics = [measure for measure in PANEL_MEASURES if measure != "avg_wkly_wage"]
    grouped = panel_df.selectExpr(
        "*", *aliased_exprs(period_label=codes.period_label())
    ).groupBy(*keys)
    return _aggregate_percentile_rows(
        grouped, keys, metrics, "percentile({metric}, {fractions})"
    )


def approx_percentiles(staged_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles per industry and overall in one scan, using mergeable sketches to avoid shuffling values."""
    grouped = staged_df.where("qcew_industry_code IS NOT NULL").rollup(
        "qcew_industry_code"
    )
    agg_template = (
        f"percentile_approx(double({{metric}}), {{fractions}}, {round(1 / rank_error)})"
    )
    percentiles_df = _aggregate_percentile_rows(
        grouped, ["qcew_industry_code"], PANEL_MEASURES, agg_template
    )
    # A rollup of empty input has no grand total row, so left join from the full list of metrics.
    metric_names_df = create_literal_df(
        staged_df.sparkSession, zip(PANEL_MEASURES), "metric string"
    )
    return metric_names_df.join(percentiles_df, "metric", "left").selectExpr(
        "metric",
        *aliased_exprs(
            is_total="qcew_industry_code IS NULL",
            qcew_industry_code="coalesce(qcew_industry_code, 'all')",
            value_count="coalesce(value_count, 0)",
        ),
        *map(percentile_name, PERCENTILES),
    )


def panel_histograms(panel_df: DataFrame) -> DataFrame:
    """Compute histograms of size metrics on linear and log scales, and of published growth by minimum market size."""

    def build_labels(metric: str, axis_scale: str = "raw", min_estabs: int = 0) -> dict:
        return {"metric": metric, "axis_scale": axis_scale, "min_estabs": min_estabs}

    specs = []
    for metric in (*SIZE_METRICS, *SIZE_RATIOS):
        specs.append(HistogramSpec(metric, 60, build_labels(metric)))
        specs.append(
            HistogramSpec(f"log10({metric})", 60, build_labels(metric, "log10"))
        )
    for metric in PUBLISHED_GROWTH_METRICS:
        specs.append(HistogramSpec(metric, 80, build_labels(metric)))
        for threshold in SIZE_THRESHOLDS:
            specs.append(
                HistogramSpec(
                    f"IF(qtrly_estabs >= {threshold}, {metric}, NULL)",
                    80,
                    build_labels(metric, "raw", threshold),
                )
            )
    return compute_histograms(with_size_features(panel_df), specs)


def yearly_growth_gaps(metrics_df: DataFrame) -> DataFrame:
    """Materialize ``gap``: published minus computed year-over-year establishment growth, where both are non-null."""
    gaps_df = metrics_df.selectExpr(
        "oty_qtrly_estabs_pct_chg - estabs_yoy_pct_chg AS gap"
    )
    return materialize(gaps_df.where("gap IS NOT NULL"))


def bin_gaps(gaps_df: DataFrame, bins: int = 80) -> DataFrame:
    """Compute a histogram of the ``yearly_growth_gaps`` output."""
    return compute_histograms(gaps_df, [HistogramSpec("gap", bins, labels={})])


def describe_gaps(gaps_df: DataFrame) -> DataFrame:
    """Return one row with the count, mean, standard deviation, min, max and percentiles of the gaps."""
    percents = (1, 5, 50, 95, 99)
    percentile_cols = [percentile_name(percent) for percent in percents]
    summary_aggs = aliased_columns(
        value_count="count(*)",
        mean_value="avg(gap)",
        std_value="stddev(gap)",
        min_value="min(gap)",
        max_value="max(gap)",
    )
    return cross_join_summaries(
        gaps_df.agg(*summary_aggs),
        exact_percentiles(gaps_df, ["gap"], percents).select(*percentile_cols),
    ).select(
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *percentile_cols,
        "max_value",
    )


def summarize_seasonality(metrics_df: DataFrame) -> DataFrame:
    """Summarize the distribution of quarter-over-quarter growth per industry and quarter of the year."""
    keys = ["qcew_industry_code", "quarter"]
    growth_cols = {
        measure: f"{measure}_qoq_pct_chg"
        for measure in ("estabs", "employment", "wages")
    }
    growth_df = materialize(metrics_df.selectExpr(*keys, *aliased_exprs(**growth_cols)))

    def percentile_expr(measure: str, percent: int) -> str:
        return f"max(IF(metric = {sql_literal(measure)}, {percentile_name(percent)}, NULL))"

    percentile_aggs = {
        "p25_estabs_qoq": percentile_expr("estabs", 25),
        "median_estabs_qoq": percentile_expr("estabs", 50),
        "p75_estabs_qoq": percentile_expr("estabs", 75),
        "p90_estabs_qoq": percentile_expr("estabs", 90),
        "median_employment_qoq": percentile_expr("employment", 50),
        "median_wages_qoq": percentile_expr("wages", 50),
    }
    summary_aggs = {
        "row_count": "count(*)",
        "mean_estabs_qoq": "avg(estabs)",
        "std_estabs_qoq": "stddev(estabs)",
    }
    nonzero_aggs = {"pct_nonzero_estabs_qoq": "100 * count_if(estabs <> 0) / count(*)"}
    percentiles_df = (
        exact_percentiles(growth_df, list(growth_cols), (25, 50, 75, 90), keys)
        .groupBy(*keys)
        .agg(*aliased_columns(**percentile_aggs))
    )
    return (
        growth_df.groupBy(*keys)
        .agg(*aliased_columns(**summary_aggs, **nonzero_aggs))
        .join(percentiles_df, keys, "left")
        .select(*keys, *summary_aggs, *percentile_aggs, *nonzero_aggs)
    )


def _aggregate_percentile_rows(
    grouped: GroupedData, keys: Sequence[str], metrics: Sequence[str], agg_template: str
) -> DataFrame:
    """Compute percentiles for all metrics in one aggregation, then unpivot to one row per group and metric."""
    fractions = f"array({', '.join(f'{percent / 100}D' for percent in PERCENTILES)})"
    aggs, rows = {}, []
    for metric in metrics:
        aggs[f"{metric}_count"] = f"count({metric})"
        aggs[f"{metric}_cuts"] = agg_template.format(metric=metric, fractions=fractions)
        percentile_exprs = {
            percentile_name(percent): f"{metric}_cuts[{i}]"
            for i, percent in enumerate(PERCENTILES)
        }
        rows.append(
            {
                "metric": sql_literal(metric),
                "value_count": f"{metric}_count",
                **percentile_exprs,
            }
        )
    return explode_rows(grouped.agg(*aliased_columns(**aggs)), rows, keep=keys).select(
        "metric", *keys, "value_count", *map(percentile_name, PERCENTILES)
    )
