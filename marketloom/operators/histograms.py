"""Compute multiple equal-width histograms in two passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketloom.functions.expressions import aliased_exprs, sql_literal, aliased_columns


@dataclass(frozen=True)
class HistogramSpec:
    """A histogram definition. ``value`` is the expression to bin (nulls are excluded); ``labels`` tag its rows."""

    value: str
    bins: int
    labels: Mapping[str, str | int]


def compute_histograms(df: DataFrame, specs: Sequence[HistogramSpec]) -> DataFrame:
    """Return one row per histogram and ``bin_no``, including empty bins. A histogram with no values has no rows.

    Bins span the minimum to the maximum value, padded by 0.5 on each side if the two are equal. Each bin
    includes its lower edge, and the last also includes its upper edge. ``df`` is scanned twice.
    """
    values = df.selectExpr(
        f"posexplode(array({', '.join(f'double({spec.value})' for spec in specs)})) "
        "AS (histogram, value)"
    ).where("value IS NOT NULL")
    margin = "IF(min(value) = max(value), 0.5D, 0D)"
    bounds = values.groupBy("histogram").agg(
        *aliased_columns(
            low=f"min(value) - {margin}",
            high=f"max(value) + {margin}",
            bins=_lookup_by_histogram([spec.bins for spec in specs]),
        )
    )

    # Floating-point error can put a value that is mathematically on a bin edge just below it.
    tolerance = "1E-15 * greatest(abs(low), abs(high))"
    bin_no = f"int(least(floor((value - low + {tolerance}) * bins / (high - low)) + 1, bins))"
    # Sizes are bounded: the broadcast side has one row per histogram, and each map at most one entry per bin.
    counts = (
        values.join(broadcast(bounds), "histogram")
        .groupBy("histogram", "low", "high", "bins", *aliased_columns(bin_no=bin_no))
        .count()
        .groupBy("histogram", "low", "high", "bins")
        .agg(
            *aliased_columns(
                counts="map_from_entries(collect_list(struct(bin_no, count)))"
            )
        )
    )
    labels = {
        name: _lookup_by_histogram([spec.labels[name] for spec in specs])
        for name in specs[0].labels
    }
    return counts.selectExpr("*", "explode(sequence(1, bins)) AS bin_no").selectExpr(
        *aliased_exprs(**labels),
        "bin_no",
        *aliased_exprs(
            bin_low=_bin_edge("(bin_no - 1)"),
            bin_high=_bin_edge("bin_no"),
            row_count="coalesce(try_element_at(counts, bin_no), 0)",
        ),
    )


def _lookup_by_histogram(values: Sequence[str | int]) -> str:
    literals = (
        sql_literal(value) if isinstance(value, str) else str(value) for value in values
    )
    return f"array({', '.join(literals)})[histogram]"


def _bin_edge(edge_index: str) -> str:
    return f"IF({edge_index} = bins, high, low + (high - low) * {edge_index} / bins)"
