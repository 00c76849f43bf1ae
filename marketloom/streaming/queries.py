"""Streaming entry points. Each processes the data that arrived since its last run against ``warehouse_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.grain import MARKET_PERIOD_KEYS, MARKET_QUARTER_KEYS
from marketloom.plans.ingest import queries as ingest
from marketloom.plans.models.census import PANEL_MEASURES
from marketloom.plans.models.growth import GROWTH_MEASURES
from marketloom.plans.models.layers import Layers
from marketloom.plans.models.lending import LENDING_MEASURES
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import read_table, stream_tables
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming import load_monitor, loan_intake, panels


def stream_loan_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Standardize incoming loan export lines and append them to the prepared loans table."""
    lookup = materialize(ingest.county_lookup(spark, data_dir))
    sink = loan_intake.LoanIngestSink(
        Warehouse(spark, warehouse_dir), lookup, Layers(spark, data_dir).dimensions
    )
    lines = stream_tables(
        spark, data_dir, "loan_source_lines", files_per_batch=files_per_batch
    )
    return sink.follow(lines).drop("loaded_at")


def stream_lending_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the lending panel, with no cutoff for late-arriving loans."""
    sink = panels.LendingPanelSink(
        Warehouse(spark, warehouse_dir), Layers(spark, data_dir).dimensions
    )
    loans = stream_tables(spark, data_dir, "loans_raw", files_per_batch=files_per_batch)
    return sink.follow(loans).select(*MARKET_QUARTER_KEYS, *LENDING_MEASURES)


def stream_growth_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update growth metrics and signals as census quarters and revisions arrive in any order.

    The batch size defaults to the file count of ``qcew_raw``, so the first run builds the panel, then merges into it.
    """
    files_per_batch = files_per_batch or len(
        read_table(spark, data_dir, "qcew_raw").inputFiles()
    )
    sink = panels.GrowthPanelSink(
        Warehouse(spark, warehouse_dir), Layers(spark, data_dir).dimensions
    )
    census = stream_tables(
        spark, data_dir, "qcew_raw", "qcew_revisions", files_per_batch=files_per_batch
    )
    return sink.follow(census).select(
        *MARKET_PERIOD_KEYS, *PANEL_MEASURES, *GROWTH_MEASURES
    )


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the volume, freshness and match rates of each day's loan load."""
    loans = stream_tables(spark, data_dir, "loans_raw", files_per_batch=files_per_batch)
    return load_monitor.run_load_monitor(
        loans, Layers(spark, data_dir).dimensions, Warehouse(spark, warehouse_dir)
    )
