"""Parse and standardize loan exports, whose headers and formats vary between releases."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from marketloom.functions import codes, parsing
from marketloom.functions.delimited import count_csv_fields, is_record_continuation
from marketloom.functions.expressions import (
    aliased_exprs,
    to_column_map,
    sql_literal,
    sql_literal_list,
    timestamp_or_now,
)
from marketloom.functions.text import (
    extract_digits,
    regex_replace,
    strip_whitespace,
    default_if_blank,
)
from marketloom.grain import TARGET_SECTORS
from marketloom.operators.layouts import FileLayout, read_by_header
from marketloom.plans.ingest.census_slices import ALL_STATES
from marketloom.plans.ingest.counties import with_county_codes, with_project_location
from marketloom.plans.ingest.raw_loads import LOAN_LOAD
from marketloom.plans.models.dimensions import Dimensions
from marketloom.session import run_concurrently
from marketloom.sources.lines import FilesWithHeaders
from marketloom.sources.schemas import LOAN_AMOUNTS, LOANS_RAW
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DROPPED_LINES_TABLE = "loan_dropped_lines"

# Header aliases for each column across releases, normalized to a-z and 0-9, in priority order.
EXPORT_COLUMNS = {
    "program": ["program"],
    "loan_name": ["loanname", "borrname", "borrowername"],
    **{
        f"borrower_{suffix}": [f"borr{suffix}", f"borrower{suffix}"]
        for suffix in ("name", "city", "state", "zip", "county")
    },
    "naics_code": ["naicscode", "naics"],
    "naics_description": ["naicsdescription"],
    "approval_date": ["approvaldate"],
    "fiscal_year": ["approvalfiscalyear", "fiscalyear"],
    "gross_approval_amount": ["grossapproval", "grossapprovalamount"],
    "initial_approval_amount": ["initialapprovalamount"],
    "current_approval_amount": ["currentapprovalamount"],
    **{
        f"lender_{suffix}": [f"bank{suffix}", f"lender{suffix}"]
        for suffix in ("name", "city", "state")
    },
    "jobs_supported": ["jobssupported"],
    "project_county": ["projectcounty"],
    "project_state": ["projectstate"],
}
LAYOUT = FileLayout(
    EXPORT_COLUMNS,
    header_name=lambda field: regex_replace(f"lower({field})", "[^a-z0-9]+"),
)


@dataclass(frozen=True)
class LoanFilter:
    """Sector and state filter for loans.

    ``state`` is ``all``, ``national``, or a project state abbreviation as used in the exports.
    """

    sectors: Sequence[str] = TARGET_SECTORS
    state: str = "all"

    def in_sector(self) -> str:
        """Return a SQL predicate matching normalized loans in the selected sectors."""
        sectors = sql_literal_list(sector.replace("-", "_") for sector in self.sectors)
        return f"array_contains(array({sectors}), qcew_industry_code)"

    def in_state(self) -> str:
        """Return a SQL predicate matching normalized loans in the selected state.

        A full state name does not match its abbreviation.
        """
        if self.state.strip().lower() in ALL_STATES:
            return "true"
        return f"project_state = {sql_literal(self.state.strip().upper())}"


@dataclass(frozen=True)
class ParsedExports:
    """Export lines parsed once and materialized, holding both valid loans and dropped lines."""

    table: DataFrame
    columns: Sequence[str]

    @classmethod
    def store(cls, scanned: DataFrame, columns: Sequence[str]) -> ParsedExports:
        """Materialize the output of ``scan_exports``, keeping ``columns`` for the readable rows."""
        extra_field_count = f"{count_csv_fields('line')} - {count_csv_fields('header')}"
        dropped_expr = f"IF(is_readable, NULL, struct(file_name, line, {extra_field_count} AS surplus_fields))"
        return cls(
            materialize(
                scanned.selectExpr(
                    *columns, "is_readable", *aliased_exprs(dropped=dropped_expr)
                )
            ),
            columns,
        )

    @property
    def loans(self) -> DataFrame:
        return self.table.where("is_readable").select(*self.columns)

    @property
    def dropped(self) -> DataFrame:
        return self.table.where("NOT is_readable").select("dropped.*")

    def report_dropped(self, warehouse: Warehouse) -> None:
        """Write the dropped lines to the warehouse and log their count, if any."""
        count = warehouse.replace(DROPPED_LINES_TABLE, self.dropped).count()
        if count:
            log.warning(
                "dropped %d loan lines that do not fit their header; see table %s",
                count,
                DROPPED_LINES_TABLE,
            )


def scan_exports(exports: FilesWithHeaders) -> DataFrame:
    """Parse non-empty lines into the twenty string columns and add an ``is_readable`` flag.

    A line is unreadable if it has more fields than its header, or starts or ends a multiline record, because its
    fields cannot be mapped to columns. ``reconciliation`` reassembles multiline records.
    """
    lines = read_by_header(exports, LAYOUT).where("line <> ''")
    return lines.selectExpr(
        "*",
        *aliased_exprs(
            is_readable=f"fits_header AND NOT {is_record_continuation('line')}"
        ),
    )


def with_location_and_sector(scanned: DataFrame) -> DataFrame:
    """Normalize the location and sector columns used by ``LoanFilter``."""
    sector_columns = to_column_map(
        naics_code=extract_digits("naics_code"),
        qcew_industry_code=codes.naics_to_sector("naics_code"),
    )
    return with_project_location(scanned).withColumns(sector_columns)


def with_raw_columns(
    normalized_loans: DataFrame,
    lookup: DataFrame,
    dimensions: Dimensions,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Add and cast columns to match the raw loan schema. Unmatched locations are kept with null FIPS codes."""
    # Only blank amounts fall back to the gross amount. Unparseable amounts become null.
    typed_columns = to_column_map(
        source_file_name="file_name",
        loaded_at=timestamp_or_now(loaded_at),
        approval_date=parsing.date(strip_whitespace("approval_date")),
        fiscal_year=parsing.parse_count("fiscal_year"),
        jobs_supported=parsing.parse_count("jobs_supported"),
        **{
            column: parsing.parse_money(
                default_if_blank(column, "gross_approval_amount")
            )
            for column in LOAN_AMOUNTS
        },
    )
    return with_county_codes(normalized_loans, lookup, dimensions).withColumns(
        typed_columns
    )


def standardize_loans(
    exports: FilesWithHeaders,
    lookup: DataFrame,
    dimensions: Dimensions,
    loan_filter: LoanFilter = LoanFilter(),
    loaded_at: datetime | None = None,
) -> ParsedExports:
    """Return the filtered loans in the raw loan schema, along with the dropped lines, in a single pass."""
    filter_condition = (
        f"NOT is_readable OR {loan_filter.in_sector()} AND {loan_filter.in_state()}"
    )
    filtered = with_location_and_sector(scan_exports(exports)).where(filter_condition)
    return ParsedExports.store(
        with_raw_columns(filtered, lookup, dimensions, loaded_at), LOANS_RAW.names
    )


def prepare_loans(
    exports: FilesWithHeaders,
    lookup: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    loan_filter: LoanFilter = LoanFilter(),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Write the prepared loan dataset as CSV and return the rows written. An empty result raises an error."""
    parsed = standardize_loans(exports, lookup, dimensions, loan_filter, loaded_at)

    def export_loans() -> DataFrame:
        row_count, unmatched_count = parsed.loans.selectExpr(
            "count(*)", "count_if(county_fips IS NULL)"
        ).first()
        log.info(
            "prepared %d loans, %d of them without a county code",
            row_count,
            unmatched_count,
        )
        return warehouse.export_csv(
            LOAN_LOAD.delivery,
            parsed.loans,
            LOAN_LOAD.file_name,
            allow_empty=False,
            rows=row_count,
        )

    return run_concurrently(
        warehouse.spark, [export_loans, lambda: parsed.report_dropped(warehouse)]
    )[0]
