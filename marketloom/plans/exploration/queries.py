"""Entry points for exploratory census analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.grain import MARKET_QUARTER_KEYS
from marketloom.operators import profiling
from marketloom.plans.exploration import crosstabs, distributions, findings, sizes
from marketloom.plans.models.layers import Layers, filter_by_period
from marketloom.plans.studies.prototypes import with_prototype_metrics
from marketloom.sources.tables import has_table, read_table
from marketloom.sources.warehouse import Warehouse


def _load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_prototype_metrics(Layers(spark, data_dir).market_panel)


def eda_findings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a single-row census summary and export it as a findings CSV."""
    layers = Layers(spark, data_dir)
    summary_df = findings.compute_summary_metrics(layers.qcew_raw, layers.qcew_staged)
    return Warehouse(spark, warehouse_dir).export_csv("eda_findings", summary_df)


def raw_missingness_profile(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = tuple(findings.CRITICAL_COLUMNS),
) -> DataFrame:
    """Profile nulls and zeros in the raw census columns required by the models."""
    has_raw_table = has_table(spark, data_dir, "qcew_raw")
    raw_df = (
        read_table(spark, data_dir, "qcew_raw", declared=False)
        if has_raw_table
        else Layers(spark, data_dir).qcew_raw
    )
    return profiling.profile_missingness(raw_df, columns)


def missingness_by_period_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and zero raw census measures per quarter and industry."""
    return findings.count_missing_measures(Layers(spark, data_dir).qcew_raw)


def raw_code_value_counts(
    spark: SparkSession, data_dir: str, count: int = 30
) -> DataFrame:
    """Return the most frequent values of each raw code column, to validate the staging filters."""
    return profiling.most_frequent_values(
        Layers(spark, data_dir).qcew_raw, findings.CODE_COLUMNS, count
    )


def market_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size ratios, small-market and outlier flags, and the confidence band for each market-quarter."""
    features_df = sizes.with_size_features(Layers(spark, data_dir).market_panel)
    return features_df.select(
        *MARKET_QUARTER_KEYS, "qtrly_estabs", *sizes.SIZE_FEATURES
    )


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine exact percentiles of every size, ratio and growth metric over the whole panel."""
    return distributions.panel_percentiles(_load_metrics(spark, data_dir))


def peer_group_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine exact percentiles of size and growth for each industry and quarter."""
    return distributions.peer_percentiles(Layers(spark, data_dir).market_panel)


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per industry and overall. Cheap enough to run after every load."""
    return distributions.approx_percentiles(Layers(spark, data_dir).qcew_staged)


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the skewed size metrics on linear and log scales, and of growth by minimum market size."""
    return distributions.panel_histograms(Layers(spark, data_dir).market_panel)


def yoy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between published and computed year-over-year establishment growth."""
    return distributions.describe_gaps(
        distributions.yearly_growth_gaps(_load_metrics(spark, data_dir))
    )


def yoy_gap_histogram(spark: SparkSession, data_dir: str, bins: int = 80) -> DataFrame:
    """Compute a histogram of published minus computed year-over-year growth, which should cluster at zero."""
    return distributions.bin_gaps(
        distributions.yearly_growth_gaps(_load_metrics(spark, data_dir)), bins
    )


def seasonality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarterly growth per industry and quarter of the year, to distinguish momentum from seasonality."""
    return distributions.summarize_seasonality(_load_metrics(spark, data_dir))


def industry_period_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's coverage, size and median growth, pivoted by quarter."""
    return crosstabs.pivot_industry_by_quarter(Layers(spark, data_dir).market_panel)


def county_sector_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's latest establishment count and number of observed quarters, pivoted by target sector."""
    layers = Layers(spark, data_dir)
    return crosstabs.pivot_county_by_sector(
        layers.market_panel, layers.latest_panel_period
    )


def county_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of establishments by county rank for the latest quarter."""
    layers = Layers(spark, data_dir)
    return crosstabs.concentration_curve(
        filter_by_period(layers.market_panel, layers.latest_panel_period)
    )
