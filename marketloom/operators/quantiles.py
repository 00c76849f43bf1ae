"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` collects a group's distinct values in one task, and a global sort
shuffles all the data to find a few rows. This module uses bucket selection instead. It counts values
per cell of a logarithmic grid, shuffling only the counts, and keeps the few cells that contain a
target rank. Oversized cells are subdivided on a finer grid. Only the remaining values are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.operators.joins import broadcast_if_small, join_null_safe
from marketloom.operators.reshaping import melt
from marketloom.sources.scratch import materialize

# Cells per factor of e. The coarse grid covers all doubles in under a million cells. Each spans
# 2**23 fine cells of about 2**22 distinct values, which bounds the number of rows a task sorts.
GRID_RESOLUTIONS = (2**8, 2**31)

# Cells with at most this many values are sorted without further subdivision.
MAX_SORTABLE_VALUES = 1_000_000


def percentile_name(percent: int) -> str:
    """Return the column name for a percentile, such as ``p05`` or ``p50``."""
    return f"p{percent:02d}"


def exact_percentiles(
    df: DataFrame,
    metrics: Sequence[str],
    percents: Sequence[int],
    keys: Sequence[str] = (),
    max_sortable_values: int = MAX_SORTABLE_VALUES,
) -> DataFrame:
    """Compute ``value_count`` and linearly interpolated ``pNN`` columns per ``keys`` and ``metric``.

    Nulls and NaN are ignored, and groups without values are omitted. ``df`` is scanned two or three
    times, so it should be materialized.
    """
    group_cols = [*keys, "metric"]
    values_df = (
        melt(df, metrics, keys)
        .where("value IS NOT NULL AND NOT isnan(value)")
        .selectExpr("*", *aliased_exprs(skipped="0L", value_count="bigint(NULL)"))
    )
    for resolution in GRID_RESOLUTIONS:
        binned_df = values_df.selectExpr(
            "*", *aliased_exprs(cell=_cell_index("value", resolution))
        )
        cells_df = materialize(_find_percentile_cells(binned_df, group_cols, percents))
        values_df = join_null_safe(
            binned_df.drop("skipped", "value_count"),
            broadcast_if_small(cells_df),
            [*group_cols, "cell"],
        ).drop("cell", "held")
        if cells_df.where(f"held > {max_sortable_values}").isEmpty():
            break

    target_cells_df = _find_percentile_cells(
        values_df.withColumnRenamed("value", "cell"), group_cols, percents
    )
    return target_cells_df.groupBy(*group_cols, "value_count").agg(
        *aliased_columns(
            **{
                percentile_name(percent): _interpolate_percentile(percent)
                for percent in percents
            }
        )
    )


def _cell_index(value: str, resolution: int) -> str:
    """Return SQL for a cell index that is non-decreasing in ``value``. Logarithms of doubles lie in [-750, 750]."""
    return f"IF({value} = 0, 0L, bigint(sign({value})) * floor((least(ln(abs({value})), 750D) + 750) * {resolution}))"


def _percentile_positions(percent: int) -> tuple[str, str]:
    """Return SQL for the zero-based lower and upper positions of a percentile."""
    return (
        f"(value_count - 1) * {percent} div 100",
        f"((value_count - 1) * {percent} + 99) div 100",
    )


def _cell_contains(position: str) -> str:
    return f"({position} >= skipped AND {position} < skipped + held)"


def _find_percentile_cells(
    values_df: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the cells containing a percentile position, with the count of smaller values in ``skipped``.

    In the input, ``skipped`` is the number of values preceding each value's parent cell.
    """
    parent_window = f"PARTITION BY {', '.join(group_cols)}, skipped ORDER BY cell"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    counts_df = values_df.groupBy(*group_cols, "skipped", "value_count", "cell").agg(
        *aliased_columns(held="count(*)")
    )
    offsets_df = counts_df.selectExpr(
        *group_cols,
        "cell",
        "held",
        *aliased_exprs(
            skipped=f"skipped + sum(held) OVER ({parent_window}) - held",
            value_count=f"coalesce(value_count, sum(held) OVER ({parent_window} {unbounded_frame}))",
        ),
    )
    return offsets_df.where(
        " OR ".join(
            _cell_contains(pos)
            for percent in percents
            for pos in _percentile_positions(percent)
        )
    )


def _interpolate_percentile(percent: int) -> str:
    lower, upper = (
        f"max(IF({_cell_contains(position)}, cell, NULL))"
        for position in _percentile_positions(percent)
    )
    return (
        f"{lower} + ({upper} - {lower}) * ((value_count - 1) * {percent} % 100 / 100D)"
    )
