"""Entry points for refreshing the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import aliased_exprs, sql_literal_list
from marketloom.grain import MARKET_QUARTER_KEYS
from marketloom.plans.ingest.census_slices import SliceFilter
from marketloom.plans.ingest.loan_exports import LoanFilter
from marketloom.plans.models.layers import Layers
from marketloom.plans.refresh import incremental
from marketloom.plans.refresh.runs import LAYERS, RUN_LOG, RunOptions
from marketloom.plans.refresh.steps import RefreshPipeline
from marketloom.sources.tables import read_table
from marketloom.sources.warehouse import Warehouse


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    census_states: str = "all",
    loan_state: str = "all",
) -> DataFrame:
    """Run the full pipeline, from landed source files through quality checks, and return the stored mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    pipeline = RefreshPipeline(
        warehouse,
        data_dir,
        SliceFilter(states=census_states),
        LoanFilter(state=loan_state),
    )
    pipeline.run().raise_for_failures()
    return warehouse.read("opportunity_mart").drop("scored_at")


def warehouse_state_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    census_states: str = "7",
    loan_state: str = "ba",
) -> DataFrame:
    """Run the full refresh for one state, so that its markets are scored only against each other."""
    return warehouse_full_refresh(
        spark, data_dir, warehouse_dir, census_states, loan_state
    ).select(
        "state_fips",
        *MARKET_QUARTER_KEYS,
        *"""
        qtrly_estabs sba_loan_count sba_gross_approval_amount top_lender_name ongoing_growth_score
        expected_growth_score lending_penetration_score underserved_score final_opportunity_score opportunity_tier
        """.split(),
    )


def warehouse_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    resume_at: str = "marts",
) -> DataFrame:
    """Refresh from the raw tables in two runs, the second resuming at ``resume_at``, and return their log entries."""
    warehouse = Warehouse(spark, warehouse_dir)
    pipeline = RefreshPipeline(warehouse, data_dir, from_raw_tables=True)
    remaining_layers = LAYERS[LAYERS.index(resume_at) :]
    run_ids = []
    for options in (
        RunOptions(skip=remaining_layers),
        RunOptions(only=remaining_layers),
    ):
        run = pipeline.run(options)
        run.raise_for_failures()
        run_ids.append(run.run_id)
    run_no = aliased_exprs(
        run_no=f"int(array_position(array({sql_literal_list(run_ids)}), run_id))"
    )
    log_entries = warehouse.read(RUN_LOG).selectExpr(
        *run_no, "run_id", "layer", "object_name", "status", "rows_processed"
    )
    return log_entries.where("run_no > 0")


def panel_revision_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert ``qcew_revisions`` into the stored market panel, building the panel first if it does not exist."""
    layers = Layers(spark, data_dir)
    warehouse = incremental.open_warehouse(spark, warehouse_dir)
    if not warehouse.has(incremental.PANEL):
        incremental.store_panel(layers.market_panel, warehouse)
    before = warehouse.read(incremental.PANEL)
    after = incremental.merge_revisions(
        read_table(spark, data_dir, "qcew_revisions"), layers.dimensions, warehouse
    )
    return incremental.diff_panel(before, after)


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    loans_since: date = date(2026, 1, 1),
) -> DataFrame:
    """Incrementally refresh the stored mart with ``qcew_revisions`` and the loans loaded since it was last scored.

    If the mart does not exist, it is first built from the stored panel and the loans loaded before ``loans_since``.
    """
    layers = Layers(spark, data_dir)
    warehouse = incremental.open_warehouse(spark, warehouse_dir)
    loans = layers.loans_raw
    dimensions = layers.dimensions
    if not warehouse.has(incremental.PANEL):
        incremental.store_panel(layers.market_panel, warehouse)
    if not warehouse.has(incremental.MART):
        initial_loans = loans.where(
            f"loaded_at IS NULL OR loaded_at < TIMESTAMP_NTZ '{loans_since.isoformat()}'"
        )
        incremental.store_mart(initial_loans, dimensions, warehouse)
    before = warehouse.read(incremental.MART)
    incremental.merge_revisions(
        read_table(spark, data_dir, "qcew_revisions"), dimensions, warehouse
    )
    return incremental.diff_mart(
        before, incremental.refresh_mart(loans, dimensions, warehouse)
    )
