"""Read delimited files with differing column names and order in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.errors import LayoutError
from marketloom.functions.delimited import parse_csv_record, nullify_missing_values
from marketloom.functions.expressions import (
    aliased_exprs,
    sql_literal,
    sql_literal_list,
    aliased_columns,
)
from marketloom.operators.joins import broadcast_if_small
from marketloom.sources.lines import FilesWithHeaders
from marketloom.sources.scratch import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Tokens that data publishers use for missing values in CSV files.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan")

# Sentinel field appended to each line to distinguish empty trailing fields from missing ones.
_END_MARKER = "\N{SYMBOL FOR END OF TEXT}"


@dataclass(frozen=True)
class FileLayout:
    """Column mapping and parsing options for a delimited file.

    ``columns`` maps each output column to its header aliases, in priority order.
    ``header_name`` builds the expression that normalizes a header field for matching against them.
    Each character in ``separators`` is a field delimiter.
    """

    columns: Mapping[str, Sequence[str]]
    header_name: Callable[[str], str]
    required: Sequence[str] = ()
    separators: str = ","
    quote: str = '"'
    missing_words: Sequence[str] = NULL_TOKENS

    def marked(self, line: str) -> str:
        """Build an expression that normalizes the line's separators and appends the end marker as a field."""
        separator = sql_literal(self.separators[0])
        for alt_separator in self.separators[1:]:
            line = f"replace({line}, {sql_literal(alt_separator)}, {separator})"
        return f"concat({line}, {separator}, {sql_literal(_END_MARKER)})"


def read_by_header(files: FilesWithHeaders, layout: FileLayout) -> DataFrame:
    """Add the layout's columns to each line, plus ``fits_header``: false for extra fields or an unclosed quote.

    Column positions are resolved once per distinct header, not per line. Missing columns and missing trailing
    fields are null. Raises ``LayoutError`` if a header lacks a required column.
    """
    headers = materialize(
        files.headers.select("header", "file_name")
        .distinct()
        .groupBy("header")
        .agg(*aliased_columns(example="min(file_name)"))
    )
    header_fields = (
        f"split({layout.marked('header')}, {sql_literal(f'[{layout.separators[0]}]')})"
    )
    max_fields = headers.selectExpr(f"coalesce(max(size({header_fields})), 1)").first()[
        0
    ]
    positions = _resolve_column_positions(headers, layout, max_fields)
    if layout.required:
        _require_columns(positions, layout)

    lines = files.lines.join(broadcast_if_small(positions.drop("example")), "header")
    null_tokens = (*layout.missing_words, _END_MARKER)
    columns = {
        name: nullify_missing_values(
            f"get(fields, get(positions, {index}))", null_tokens
        )
        for index, name in enumerate(layout.columns)
    }
    fits_header = (
        f"array_position(slice(fields, 1, header_end), {sql_literal(_END_MARKER)}) > 0"
    )
    return _with_fields(lines, "line", layout, max_fields).selectExpr(
        *files.lines.columns, *aliased_exprs(fits_header=fits_header, **columns)
    )


def _with_fields(
    df: DataFrame, line: str, layout: FileLayout, max_fields: int
) -> DataFrame:
    """Add the parsed ``fields`` array. It is emitted by ``explode`` so that filters on it do not reparse the line."""
    record = parse_csv_record(
        layout.marked(line), max_fields, sep=layout.separators[0], quote=layout.quote
    )
    parsed_df = df.selectExpr("*", f"{record} AS record")
    return parsed_df.selectExpr(
        *df.columns, "explode(array(array(record.*))) AS fields"
    )


def _resolve_column_positions(
    headers: DataFrame, layout: FileLayout, max_fields: int
) -> DataFrame:
    """Return each header's end marker position and zero-based column positions (null for missing columns)."""
    aliases = ", ".join(
        f"array({sql_literal_list(names)})" for names in layout.columns.values()
    )
    first_match = "get(filter(wanted, name -> array_contains(names, name)), 0)"
    return (
        _with_fields(
            headers,
            f"replace(header, {sql_literal(BYTE_ORDER_MARK)}, '')",
            layout,
            max_fields,
        )
        .selectExpr(
            "*", f"transform(fields, field -> {layout.header_name('field')}) AS names"
        )
        .selectExpr(
            "header",
            "example",
            f"int(array_position(fields, {sql_literal(_END_MARKER)})) AS header_end",
            f"transform(array({aliases}), wanted -> int(array_position(names, {first_match})) - 1) AS positions",
        )
    )


def _require_columns(positions: DataFrame, layout: FileLayout) -> None:
    missing_exprs = (
        f"IF(positions[{index}] IS NULL, {sql_literal(column)}, NULL)"
        for index, column in enumerate(layout.columns)
        if column in layout.required
    )
    missing_df = positions.selectExpr(
        "example", f"concat_ws(', ', {', '.join(missing_exprs)}) AS lacking"
    )
    invalid_header = missing_df.where("lacking <> ''").first()
    if invalid_header:
        raise LayoutError(
            f"the header of {invalid_header.example} lacks {invalid_header.lacking}"
        )
