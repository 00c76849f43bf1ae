"""Entry points for the score studies."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from marketloom.grain import MARKET_PERIOD_KEYS, MARKET_QUARTER_KEYS
from marketloom.plans.models.growth import MEASURES
from marketloom.plans.models.layers import Layers, filter_by_period, latest_period
from marketloom.plans.studies import backtest, learning, prototypes, targets
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse

_TRAINING_COLUMNS = (*targets.PREDICTORS, targets.GROWTH_LABEL, targets.DIRECTION_LABEL)


def _build_metrics(layers: Layers) -> DataFrame:
    return prototypes.with_prototype_metrics(layers.market_panel)


def _build_candidate_scores(layers: Layers) -> DataFrame:
    """Build metrics, targets and scores per market-quarter. Time series windows run first to share one shuffle."""
    return prototypes.with_prototype_scores(
        targets.with_targets(_build_metrics(layers))
    )


def _get_labelled_rows(layers: Layers) -> DataFrame:
    return _build_candidate_scores(layers).where(targets.IS_LABELLED)


def prototype_growth_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate growth features per market-quarter: lags, changes, rolling statistics and acceleration."""
    return _build_metrics(Layers(spark, data_dir)).select(
        *MARKET_PERIOD_KEYS, *prototypes.METRICS
    )


def prototype_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three candidate growth scores and their component peer ranks."""
    scored_df = _build_candidate_scores(Layers(spark, data_dir))
    return scored_df.select(
        *MARKET_PERIOD_KEYS, *prototypes.RANKS, *prototypes.CANDIDATE_SCORES
    )


def prototype_score_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the latest quarter's ranked candidate scores to CSV for inspection."""
    layers = Layers(spark, data_dir)
    ranked_df = prototypes.rank_by_primary_score(
        filter_by_period(_build_candidate_scores(layers), layers.latest_panel_period)
    )
    return Warehouse(spark, warehouse_dir).export_csv(
        "prototype_score_export", ranked_df.orderBy("list_position")
    )


def size_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each minimum market size affects row counts and extreme growth rates."""
    return prototypes.compute_threshold_sensitivity(
        _build_metrics(Layers(spark, data_dir))
    )


def yoy_extremes(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the highest and lowest year-over-year establishment changes to expose small denominators."""
    return prototypes.find_growth_extremes(
        _build_metrics(Layers(spark, data_dir)), count
    )


def future_growth_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label market-quarters with future establishment growth and assign a time-based train/test split."""
    labelled_df = targets.with_targets(Layers(spark, data_dir).market_panel).where(
        targets.IS_LABELLED
    )
    labelled_df = materialize(
        labelled_df.select(*MARKET_PERIOD_KEYS, "qtrly_estabs", *targets.TARGET_COLUMNS)
    )
    return targets.with_split(labelled_df, targets.find_split_period(labelled_df))


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-quarter growth across deciles of the primary candidate score."""
    return targets.compute_decile_lift(_get_labelled_rows(Layers(spark, data_dir)))


def opportunity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter on point-in-time data and report subsequent growth and lending by tier."""
    layers = Layers(spark, data_dir).sharing("lending_panel")
    measure_columns = (measure.column for measure in MEASURES)
    mart_df = layers.scannable(
        "opportunity_mart", (*MARKET_PERIOD_KEYS, *measure_columns, "opportunity_tier")
    )
    vintages_df = backtest.score_vintages(
        layers.qcew_staged, layers.loans_staged, layers.dimensions
    )
    return backtest.compute_tier_outcomes(vintages_df, mart_df, layers.lending_panel)


def next_quarter_growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear regression of next-quarter growth on current features, holding out later quarters."""
    labelled_df = materialize(
        _get_labelled_rows(Layers(spark, data_dir)).select(
            "period_id", *_TRAINING_COLUMNS
        )
    )
    return learning.evaluate_growth_model(labelled_df)


def next_quarter_growth_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a classifier that predicts which markets grow next quarter, holding out later quarters."""
    labelled_df = materialize(
        _get_labelled_rows(Layers(spark, data_dir)).select(
            "period_id", *_TRAINING_COLUMNS
        )
    )
    return learning.evaluate_direction_model(labelled_df)


def next_quarter_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-quarter growth and the probability of growth for every market in the latest quarter."""
    scored_df = materialize(
        _build_candidate_scores(Layers(spark, data_dir)).select(
            *MARKET_PERIOD_KEYS, *_TRAINING_COLUMNS
        )
    )
    forecast_df = learning.forecast_growth(
        scored_df.where(targets.IS_LABELLED),
        filter_by_period(scored_df, latest_period(scored_df)),
    )
    return forecast_df.select(
        *MARKET_QUARTER_KEYS,
        "qtrly_estabs",
        "predicted_growth_pct",
        "growth_probability",
    )
