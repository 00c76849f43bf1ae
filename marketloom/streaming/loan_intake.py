"""Streaming ingestion of loan export lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.plans.ingest.loan_exports import LoanFilter, standardize_loans
from marketloom.plans.models.dimensions import Dimensions
from marketloom.sources.lines import FilesWithHeaders
from marketloom.sources.scratch import temporary_tables
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import run_available_now

log = logging.getLogger(__name__)

LOANS = "live_loans_prepared"
DROPPED_LINES = "live_loan_dropped_lines"


@dataclass(frozen=True)
class LoanIngestSink:
    """Idempotently appends standardized loans and dropped lines. ``lookup`` is the materialized county lookup."""

    warehouse: Warehouse
    lookup: DataFrame
    dimensions: Dimensions
    selection: LoanFilter = LoanFilter()

    def follow(self, lines: DataFrame) -> DataFrame:
        """Process a stream of export lines and return the table of standardized loans."""
        run_available_now(lines, self.apply_batch, self.warehouse, LOANS)
        return self.warehouse.read(LOANS)

    @temporary_tables()
    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Append the micro-batch to each table that has not yet committed it. Earlier batches are not read."""
        parsed = standardize_loans(
            FilesWithHeaders.from_lines(lines),
            self.lookup,
            self.dimensions,
            self.selection,
        )
        for table, df in ((DROPPED_LINES, parsed.dropped), (LOANS, parsed.loans)):
            if not self.warehouse.has_batch(table, batch_id):
                self.warehouse.append(table, df, batch_id)
        if dropped_count := parsed.dropped.count():
            log.warning(
                "dropped %d loan lines of batch %d; see table %s",
                dropped_count,
                batch_id,
                DROPPED_LINES,
            )
