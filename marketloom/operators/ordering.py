"""Rankings and running totals that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.operators.joins import broadcast_if_small, join_null_safe
from marketloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows, with their ``list_position`` as the first column.

    Each task keeps only its local top rows, so the row-number window sees at most ``n`` rows.
    """
    position = row_number().over(Window.orderBy(*order)).alias("list_position")
    return df.orderBy(*order).limit(n).select(position, "*")


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    totals: Mapping[str, str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum ``NAME`` and a group total ``NAME_overall`` for each entry in ``totals``.

    Rows are range-partitioned by sort order, so a large group is spread across many tasks. Each partition
    sums its own rows and adds the total of the preceding partitions. Range boundaries are sampled, so the
    partitioned rows are materialized first to keep the boundaries stable across later steps and retries.
    ``order`` should have no ties within a group. Nulls count as zero.
    """
    partitioned_df = materialize(
        df.selectExpr(
            "*",
            *aliased_exprs(
                **{name: f"coalesce({value}, 0)" for name, value in totals.items()}
            ),
        )
        .repartitionByRange(*groups, *order)
        .withColumn("range_no", spark_partition_id())
    )
    range_keys = [*groups, "range_no"]
    partition_window = Window.partitionBy(*range_keys)
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sums = {}
    for name in totals:
        sums[name] = F.sum(name).over(running_window) + coalesce(
            f"{name}_before", lit(0)
        )
        sums[f"{name}_overall"] = coalesce(
            f"{name}_overall", F.sum(name).over(partition_window)
        )
    offsets = broadcast(_compute_boundary_offsets(partitioned_df, list(totals), groups))
    return (
        join_null_safe(partitioned_df, offsets, range_keys, "left")
        .withColumns(sums)
        .drop("range_no", *(f"{name}_before" for name in totals))
    )


def _compute_boundary_offsets(
    partitioned_df: DataFrame, totals: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Compute the preceding and overall sums for the first and last group of each range partition.

    Only those groups can span partitions, so the result has at most two rows per partition for any number of groups.
    """
    range_keys = [*groups, "range_no"]
    if groups:
        group_key = f"struct({', '.join(groups)})"
        boundary_groups = partitioned_df.groupBy("range_no").agg(
            *aliased_columns(
                edges=f"array_distinct(array(min({group_key}), max({group_key})))"
            )
        )
        partitioned_df = join_null_safe(
            partitioned_df,
            broadcast(boundary_groups.selectExpr("range_no", "inline(edges)")),
            range_keys,
        )
    group_window = Window.partitionBy(*groups)
    sums = partitioned_df.groupBy(*range_keys).agg(
        *aliased_columns(**{name: f"sum({name})" for name in totals})
    )
    return sums.select(
        *range_keys,
        *(
            (F.sum(name).over(group_window.orderBy("range_no")) - col(name)).alias(
                f"{name}_before"
            )
            for name in totals
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in totals),
    )


def with_row_number(
    df: DataFrame, order: SortOrder, output_column: str = "list_position"
) -> DataFrame:
    """Add a global 1-based row number as the first column."""
    numbered_df = with_running_totals(df, order, {output_column: "1"})
    return numbered_df.selectExpr(
        f"int({output_column}) AS {output_column}", *df.columns
    )


def with_dense_rank(
    df: DataFrame, score_column: str, groups: Sequence[str], output_column: str
) -> DataFrame:
    """Add the dense rank of ``score_column`` within each group, in descending order.

    Only distinct scores are ranked, so this suits low-cardinality values such as rounded scores.
    ``df`` is scanned twice.
    """
    keys = [*groups, score_column]
    rank = dense_rank().over(Window.partitionBy(*groups).orderBy(desc(score_column)))
    ranks = materialize(df.select(*keys).distinct().withColumn(output_column, rank))
    return join_null_safe(df, broadcast_if_small(ranks), keys, "left")
