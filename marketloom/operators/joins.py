"""Join and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from marketloom.functions.expressions import aliased_columns
from marketloom.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 8 * 2**20


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed table, or a subset or aggregate of one, if its files are small.

    A larger DataFrame is returned unchanged. It then uses a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    return broadcast(df) if 0 < stored_bytes(df) <= limit_bytes else df


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the input files. Uses Spark's existing file listing, so needs no extra I/O."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(table.relation().sizeInBytes() for table in tables)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to an aggregate with one row per key.

    Adaptive query execution cannot split a skewed partition while the other side is aggregated in the same
    stage. Materializing the summary first means it is either broadcast or reshuffled, which allows the split.
    """
    return rows.join(broadcast_if_small(materialize(summary)), key, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    right_keys = {key: f"{key}_right" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(*summaries)
    return union_df.agg(
        *aliased_columns(**{column: f"max({column})" for column in union_df.columns})
    )
