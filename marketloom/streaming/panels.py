"""Streaming sinks that incrementally update the lending and growth panels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketloom.grain import MARKET_SORT_KEYS, MARKET_QUARTER_KEYS
from marketloom.operators.upsert import build_partition_filter, upsert, filter_by_keys
from marketloom.plans.models.census import (
    PANEL_COLUMNS,
    deduplicate_panel,
    stage_census,
)
from marketloom.plans.models.dimensions import Dimensions
from marketloom.plans.models.growth import with_growth
from marketloom.plans.models.lending import (
    combine_lender_totals,
    lender_totals,
    build_lending_panel,
)
from marketloom.plans.models.loans import stage_loans
from marketloom.sources.scratch import materialize, temporary_tables
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import run_available_now

LENDER_TOTALS = "live_lender_totals"
LENDING = "live_lending_panel"
GROWTH = "live_growth_panel"


@dataclass(frozen=True)
class LendingPanelSink:
    """Appends per-lender totals for each micro-batch, then recomputes the affected market-quarters.

    Each batch writes only its own totals. Late-arriving loans affect many quarters, so the panel is updated once
    per run rather than per batch. Both tables record their last batch ID, so nothing is double-counted or lost.
    """

    warehouse: Warehouse
    dimensions: Dimensions

    def follow(self, raw_loans: DataFrame) -> DataFrame:
        """Process a stream of raw loans and return the lending panel."""
        run_available_now(raw_loans, self.apply_batch, self.warehouse, LENDING)
        self.update_panel()
        return self.warehouse.read(LENDING)

    def apply_batch(self, raw_loans: DataFrame, batch_id: int) -> None:
        if not self.warehouse.has_batch(LENDER_TOTALS, batch_id):
            totals = lender_totals(stage_loans(raw_loans, self.dimensions))
            batch_totals = _sort_by_quarter(
                totals.withColumn("latest_batch", lit(batch_id).cast("long"))
            )
            self.warehouse.append(
                LENDER_TOTALS, batch_totals, batch_id, merge=_compact_totals
            )

    @temporary_tables()
    def update_panel(self) -> None:
        """Upsert the market-quarters that received new loans since the last panel update."""
        panel_batch_id, totals_batch_id = map(
            self.warehouse.last_batch, (LENDING, LENDER_TOTALS)
        )
        if panel_batch_id == totals_batch_id:
            return
        affected = totals = self.warehouse.read(LENDER_TOTALS)
        if self.warehouse.has(LENDING):
            new_totals = totals.where(col("latest_batch") > panel_batch_id)
            affected = totals.where(
                build_partition_filter(new_totals, "period_id")
            ).join(new_totals, [*MARKET_QUARTER_KEYS], "left_semi")
        updates = materialize(
            build_lending_panel(
                combine_lender_totals(affected.drop("latest_batch")), self.dimensions
            )
        )
        upsert(
            self.warehouse,
            LENDING,
            updates,
            MARKET_QUARTER_KEYS,
            "period_id",
            totals_batch_id,
        )


@dataclass(frozen=True)
class GrowthPanelSink:
    """Merges each micro-batch into the stored panel and recomputes the affected series.

    Deduplication picks the current row by load time and values rather than arrival order, so
    out-of-order and replayed batches give the same result.
    """

    warehouse: Warehouse
    dimensions: Dimensions

    def follow(self, raw_census: DataFrame) -> DataFrame:
        """Process a stream of raw census rows and return the growth panel."""
        run_available_now(raw_census, self.apply_batch, self.warehouse, GROWTH)
        return self.warehouse.read(GROWTH)

    @temporary_tables()
    def apply_batch(self, raw_census: DataFrame, batch_id: int) -> None:
        incoming = stage_census(raw_census, self.dimensions).where(
            "sector_code IS NOT NULL"
        )
        if not self.warehouse.has(GROWTH):
            panel = deduplicate_panel(incoming, self.dimensions).select(*PANEL_COLUMNS)
            self.warehouse.replace_partitions(
                GROWTH,
                with_growth(panel),
                "period_id",
                batch_id,
                sort_by=MARKET_SORT_KEYS,
            )
            return
        incoming = materialize(incoming.select(*PANEL_COLUMNS))
        existing = materialize(
            filter_by_keys(self.warehouse.read(GROWTH), incoming, MARKET_SORT_KEYS)
        )
        # Deduplicate existing and incoming rows with the same precedence rule that applies within a batch.
        deduplicated = deduplicate_panel(
            existing.select(*PANEL_COLUMNS).union(incoming), self.dimensions
        )
        updates = materialize(
            with_growth(deduplicated).select(*existing.columns).subtract(existing)
        )
        upsert(
            self.warehouse,
            GROWTH,
            updates,
            MARKET_QUARTER_KEYS,
            "period_id",
            batch_id,
            MARKET_SORT_KEYS,
        )


def _sort_by_quarter(totals: DataFrame) -> DataFrame:
    """Sort within partitions so that a filter on the quarter can skip most of each file."""
    return totals.sortWithinPartitions("period_id", *MARKET_SORT_KEYS)


def _compact_totals(totals: DataFrame) -> DataFrame:
    return _sort_by_quarter(combine_lender_totals(totals))
