"""Entry points for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.grain import MARKET_PERIOD_KEYS, MARKET_QUARTER_KEYS
from marketloom.plans.models import (
    growth,
    lender_names,
    lending,
    loans,
    mart,
    momentum,
    scores,
    versions,
)
from marketloom.plans.models.layers import Layers
from marketloom.sources.scratch import temporary_tables
from marketloom.sources.warehouse import Warehouse


def _register_model_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Register a model as a temp view of the same name for ``spark.sql`` and return it."""
    model_df = getattr(Layers(spark, data_dir), name)
    model_df.createOrReplaceTempView(name)
    return model_df


def qcew_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return private-sector county census rows with normalized codes, average employment, state and sector."""
    return _register_model_view(spark, data_dir, "qcew_staged")


def loans_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated loans with normalized text, state, sector, quarter and market match flags."""
    return _register_model_view(spark, data_dir, "loans_staged")


def market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current census row per county, industry and quarter, deduplicated across loads."""
    return _register_model_view(spark, data_dir, "market_panel")


def growth_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-over-quarter change, trailing averages and growth signal per market-quarter."""
    return _register_model_view(spark, data_dir, "growth_panel").select(
        *growth.GROWTH_COLUMNS
    )


def growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine growth, trend, acceleration and stability features used in the growth scores."""
    return growth.with_features(Layers(spark, data_dir).growth_panel).select(
        *MARKET_PERIOD_KEYS, *growth.FEATURES
    )


def growth_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ongoing and expected growth from 0 to 100, relative to the same industry in other counties."""
    return _register_model_view(spark, data_dir, "growth_scores").select(
        *scores.SCORE_COLUMNS
    )


def calendar_growth_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth by calendar quarter, showing where the row-based metrics span missing quarters."""
    return growth.compute_calendar_growth(Layers(spark, data_dir).growth_panel)


def lender_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lender's loan count, amount, market shares and rank per market-quarter."""
    return lending.compute_lender_shares(Layers(spark, data_dir).lender_totals)


def lending_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lending totals, top lender and lender concentration per market-quarter."""
    return _register_model_view(spark, data_dir, "lending_panel").select(
        *lending.LENDING_COLUMNS
    )


def lending_panel_full_sector_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lending panel including the manufacturing and transport loans that the default mapping drops."""
    layers = Layers(spark, data_dir)
    remapped_df = loans.map_ranged_sectors(layers.loans_staged, layers.dimensions)
    totals_df = lending.lender_totals(
        remapped_df, recovered_loans="IF(was_usable, 0L, 1L)"
    )
    return lending.build_lending_panel(totals_df, layers.dimensions).select(
        *MARKET_QUARTER_KEYS,
        *"""
        sba_loan_count recovered_loans sba_gross_approval_amount active_lender_count top_lender_name
        lender_hhi_by_amount lender_concentration_tier
        """.split(),
    )


def lending_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lending per establishment, peer-ranked penetration scores and lender fragmentation per market."""
    layers = Layers(spark, data_dir)
    return mart.with_penetration(
        mart.with_lending(layers.growth_panel, layers.lending_panel)
    ).select(
        *MARKET_PERIOD_KEYS,
        *"""
        qtrly_estabs sba_loan_count sba_gross_approval_amount sba_loans_per_100_establishments
        sba_dollars_per_establishment lending_penetration_score low_lending_penetration_score
        lender_fragmentation_score
        """.split(),
    )


def opportunity_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and store the scored opportunity table: one row per county, industry and quarter."""
    layers = Layers(spark, data_dir)
    with temporary_tables():
        scored_df = mart.build_mart(layers.growth_panel, layers.lending_panel)
        stored_df = Warehouse(spark, warehouse_dir).replace(
            "opportunity_mart", scored_df, partition_by="period_id"
        )
    stored_df.createOrReplaceTempView("opportunity_mart")
    return stored_df.drop("scored_at")


def scoring_version_comparison(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scoring: mart.ScoringConfig = mart.SCORING_V2,
) -> DataFrame:
    """Store a candidate scoring version alongside the baseline and compare scores, tiers and ranks."""
    scored_df = Layers(spark, data_dir).opportunity_mart
    stored_df = versions.store_versions(
        scored_df, scoring, Warehouse(spark, warehouse_dir)
    )
    return versions.compare_versions(
        stored_df, mart.SCORING_V1.version, scoring.version
    )


def lending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's lending over the trailing four quarters with the prior four."""
    layers = Layers(spark, data_dir)
    return momentum.with_lending_trend(
        layers.growth_panel.select(*MARKET_PERIOD_KEYS), layers.lending_panel
    )


def lending_momentum_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the mart with a computed lending momentum score (0 to 100) instead of the neutral 50."""
    layers = Layers(spark, data_dir).sharing("lending_panel")
    return momentum.rescore_with_momentum(layers.opportunity_mart, layers.lending_panel)


def lender_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lender name variants, using the most frequent as the canonical name."""
    return lender_names.cluster_lender_names(Layers(spark, data_dir).loans_staged)


def resolved_lender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lender concentration before and after merging name variants of the same lender."""
    layers = Layers(spark, data_dir).sharing("lender_totals")
    clusters_df = lender_names.cluster_lender_names(layers.loans_staged)
    return lender_names.compare_concentration(
        layers.lender_totals, clusters_df, layers.dimensions
    )
