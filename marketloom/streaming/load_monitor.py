"""Daily monitoring metrics for loan loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_columns
from marketloom.plans.models.dimensions import Dimensions
from marketloom.plans.models.loans import IS_USABLE, enrich_loans
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import run_available_now

MONITOR_TABLE = "live_load_monitor"


def compute_daily_load_metrics(
    raw_loans: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compute row counts, match rates and the approval date range per load date, for batch or streaming input."""

    def count_staged(condition: str) -> str:
        return f"count_if(approval_date IS NOT NULL AND {condition})"

    return (
        enrich_loans(raw_loans, dimensions)
        .groupBy(*aliased_columns(load_date="date(loaded_at)"))
        .agg(
            *aliased_columns(
                raw_rows="count(*)",
                staged_rows="count(approval_date)",
                usable_rows=count_staged(IS_USABLE),
                county_match_rate=f"try_divide({count_staged('has_county_fips')}, count(approval_date))",
                sector_mapping_rate=f"try_divide({count_staged('has_sector_mapping')}, count(approval_date))",
                first_approval_date="min(approval_date)",
                latest_approval_date="max(approval_date)",
            )
        )
    )


def run_load_monitor(
    raw_loans: DataFrame, dimensions: Dimensions, warehouse: Warehouse
) -> DataFrame:
    """Process a stream of raw loans and return the stored daily metrics.

    The streaming state is only one row per day, so each micro-batch overwrites the whole table.
    """
    metrics = compute_daily_load_metrics(raw_loans, dimensions)
    run_available_now(
        metrics,
        lambda df, _: warehouse.replace(MONITOR_TABLE, df),
        warehouse,
        MONITOR_TABLE,
        output_mode="complete",
    )
    return warehouse.read(MONITOR_TABLE)
