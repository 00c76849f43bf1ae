"""Reconcile every record in the loan exports, including multiline records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from marketloom.functions.delimited import count_record_fields
from marketloom.functions.expressions import aliased_exprs, sql_literal
from marketloom.operators.joins import broadcast_if_small, union_by_name
from marketloom.operators.layouts import BYTE_ORDER_MARK, read_by_header
from marketloom.operators.records import (
    LINES_PER_BLOCK,
    assemble_closed_records,
    get_record_extents,
    with_record_boundaries,
)
from marketloom.plans.ingest.loan_exports import (
    LAYOUT,
    LoanFilter,
    with_location_and_sector,
    with_raw_columns,
)
from marketloom.plans.models.dimensions import Dimensions
from marketloom.sources.lines import FilesWithHeaders
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_TABLE = "loan_rejected_records"

_LINE_RANGE_COLUMNS = ("file_name", "first_line_no", "last_line_no")
_OUTPUT_COLUMNS = """
    borrower_name lender_name approval_date gross_approval_amount project_state county_fips qcew_industry_code
""".split()


def reconcile_exports(
    exports: FilesWithHeaders,
    lookup: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    loan_filter: LoanFilter = LoanFilter(),
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return one row per record with its line range, ``outcome`` and, if ``prepared``, the main loan columns.

    Records with too many fields or an unclosed quote are also written to ``REJECTED_TABLE`` with their reason and
    text. A record with an unclosed quote extends to the end of its file, so it is written as one row per line;
    ``line_no`` is the line on which each row's text starts.
    """
    lines = with_record_boundaries(exports.lines, lines_per_block)
    extents = materialize(get_record_extents(lines))
    records = FilesWithHeaders(
        assemble_closed_records(lines, extents).where("line <> ''"), exports.headers
    )
    header_expr = f"replace(header, {sql_literal(BYTE_ORDER_MARK)}, '')"
    outcome_expr = f"""
        CASE WHEN {count_record_fields("line")} > {count_record_fields(header_expr)} THEN 'too_many_fields'
        WHEN ({loan_filter.in_state()}) IS NOT TRUE THEN 'other_state'
        WHEN ({loan_filter.in_sector()}) IS NOT TRUE THEN 'other_sector' ELSE 'prepared' END
    """
    classified = materialize(
        with_raw_columns(
            with_location_and_sector(read_by_header(records, LAYOUT)),
            lookup,
            dimensions,
        )
        .selectExpr("*", *aliased_exprs(outcome=outcome_expr))
        .selectExpr(
            *_LINE_RANGE_COLUMNS,
            "outcome",
            *aliased_exprs(
                **{
                    column: f"IF(outcome = 'prepared', {column}, NULL)"
                    for column in _OUTPUT_COLUMNS
                }
            ),
            *aliased_exprs(text="IF(outcome = 'too_many_fields', line, NULL)"),
        )
    )

    unclosed_records = extents.where("is_open").selectExpr(
        *_LINE_RANGE_COLUMNS, "'unclosed_quote' AS outcome"
    )
    unclosed_lines = lines.join(
        broadcast_if_small(unclosed_records), list(_LINE_RANGE_COLUMNS[:2])
    )
    rejected = union_by_name(
        classified.where("text IS NOT NULL").selectExpr(
            *_LINE_RANGE_COLUMNS,
            "outcome AS reason",
            "first_line_no AS line_no",
            "text",
        ),
        unclosed_lines.selectExpr(
            *_LINE_RANGE_COLUMNS, "outcome AS reason", "line_no", "line AS text"
        ),
    )
    if (
        count := warehouse.replace(REJECTED_TABLE, rejected)
        .where("line_no = first_line_no")
        .count()
    ):
        log.warning("rejected %d loan records; see table %s", count, REJECTED_TABLE)
    return union_by_name(classified.drop("text"), unclosed_records)
