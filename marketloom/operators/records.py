"""Reassemble CSV records with multiline quoted fields without reading a whole file in one task.

Whether a line ends inside quotes depends on all preceding lines. However, a line can only preserve, toggle or
overwrite the quote state, and its effect can be determined from that line alone. The state is therefore the last
overwritten value combined with the parity of the toggles since then, and both are running aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.delimited import ends_outside_quotes
from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.operators.joins import broadcast_if_small, join_summary
from marketloom.sources.scratch import keeping_last_table, materialize

LINES_PER_BLOCK = 100_000


def with_record_boundaries(
    lines_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Add ``first_line_no`` (the record's starting line) and ``ends_open``. Both are null for single-line records.

    ``lines_df`` must have ``file_name``, ``line_no`` and ``line``. Only files with a line that ends inside quotes
    are processed further, and only their line numbers are shuffled.
    """
    opens_quote = f"NOT {ends_outside_quotes('line')}"
    with keeping_last_table():
        multiline_files_df = materialize(
            lines_df.where(opens_quote).select("file_name").distinct()
        )
        if multiline_files_df.isEmpty():
            return lines_df.selectExpr(
                "*", "bigint(NULL) AS first_line_no", "boolean(NULL) AS ends_open"
            )
        stays_open = "NOT " + ends_outside_quotes("concat('\"', line)")
        transitions_df = lines_df.join(
            broadcast_if_small(multiline_files_df), "file_name", "left_semi"
        ).selectExpr(
            "file_name",
            "line_no",
            *aliased_exprs(
                block=f"line_no div {lines_per_block}",
                opens=opens_quote,
                stays_open=stays_open,
            ),
        )
        transitions_df = _with_running_aggregate(
            transitions_df, "flips", "bit_xor", "int(opens AND NOT stays_open)"
        )
        forced_state = (
            "IF(opens = stays_open, struct(line_no, int(opens) ^ flips AS state), NULL)"
        )
        states_df = _with_running_aggregate(
            transitions_df, "forced", "max", forced_state
        ).selectExpr(
            "file_name",
            "line_no",
            "block",
            *aliased_exprs(ends_open="coalesce(forced.state, 0) <> flips"),
        )
        numbered_df = _with_running_aggregate(
            states_df, "closed", "sum", "int(NOT ends_open)"
        ).selectExpr(
            "file_name",
            "line_no",
            "ends_open",
            "closed - int(NOT ends_open) AS record_no",
        )
        numbered_df, record_keys = materialize(numbered_df), ["file_name", "record_no"]
        starts_df = (
            numbered_df.where("ends_open")
            .groupBy(*record_keys)
            .agg(*aliased_columns(first_line_no="min(line_no)"))
        )
        multiline_df = join_summary(numbered_df, starts_df, record_keys).drop(
            "record_no"
        )
        return join_summary(lines_df, multiline_df, ["file_name", "line_no"], "left")


def get_record_extents(lines_df: DataFrame) -> DataFrame:
    """Return the line range and ``is_open`` for multiline or unterminated records from ``with_record_boundaries``."""
    by_record = lines_df.where("first_line_no IS NOT NULL").groupBy(
        "file_name", "first_line_no"
    )
    return by_record.agg(
        *aliased_columns(last_line_no="max(line_no)", is_open="bool_and(ends_open)")
    )


def assemble_closed_records(lines_df: DataFrame, extents_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines into ``line``. Skip unterminated records, which may span most of a file."""
    join_keys = ["file_name", "first_line_no"]
    multiline_df = (
        lines_df.join(broadcast_if_small(extents_df.where("NOT is_open")), join_keys)
        .groupBy(*join_keys, "last_line_no", "header")
        .agg(
            *aliased_columns(
                line=r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
            )
        )
    )
    single_line_df = lines_df.where("first_line_no IS NULL")
    return multiline_df.union(
        single_line_df.selectExpr("file_name", "line_no", "line_no", "header", "line")
    )


def _with_running_aggregate(
    lines_df: DataFrame, output_col: str, agg_func: str, value_expr: str
) -> DataFrame:
    """Add a running aggregate of ``value_expr`` within each file. ``agg_func`` must be associative.

    The aggregate of preceding blocks is prepended to each block as an extra row, so no task sorts more than a block.
    """
    lines_df = materialize(
        lines_df.selectExpr("*", *aliased_exprs(**{output_col: value_expr}))
    )
    preceding_window = "PARTITION BY file_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_prefixes_df = (
        lines_df.groupBy("file_name", "block")
        .agg(*aliased_columns(total=f"{agg_func}({output_col})"))
        .selectExpr(
            "file_name",
            "block",
            f"{agg_func}(total) OVER ({preceding_window}) AS {output_col}",
        )
    )
    running_window = "PARTITION BY file_name, block ORDER BY line_no NULLS FIRST ROWS UNBOUNDED PRECEDING"
    return (
        lines_df.unionByName(block_prefixes_df, allowMissingColumns=True)
        .selectExpr(
            f"* EXCEPT ({output_col})",
            f"{agg_func}({output_col}) OVER ({running_window}) AS {output_col}",
        )
        .where("line_no IS NOT NULL")
    )
