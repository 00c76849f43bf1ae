"""Upsert rows into partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set

from marketloom.sources.warehouse import Warehouse


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a quarter or fixed-width code."""
    return [row[0] for row in df.select(column).distinct().collect()]


def build_partition_filter(df: DataFrame, partition_by: str) -> Column:
    """Build a literal predicate matching the partitions in ``df`` to enable partition pruning.

    The predicate contains one value per partition directory.
    """
    values = distinct_values(df, partition_by)
    non_null_filter = col(partition_by).isin(
        [value for value in values if value is not None]
    )
    return (
        non_null_filter | col(partition_by).isNull()
        if None in values
        else non_null_filter
    )


def filter_by_keys(
    existing_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose ``keys`` appear in ``keys_df``, which is scanned twice.

    The values of the first key, which must have low cardinality, and the ranges of the other keys are pushed down
    as literals. This lets the scan skip most pages in files sorted by the keys.
    """
    first_key, *other_keys = keys
    values, *ranges = keys_df.agg(
        collect_set(first_key), *(array(F.min(key), F.max(key)) for key in other_keys)
    ).first()
    candidates_df = existing_df.where(col(first_key).isin(values))
    for key, (min_value, max_value) in zip(other_keys, ranges, strict=True):
        candidates_df = candidates_df.where(col(key).between(min_value, max_value))
    return candidates_df.join(keys_df, list(keys), "left_semi").select(
        *existing_df.columns
    )


def merge_changes(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``changes_df`` into ``existing_df``, replacing rows with matching keys and appending the rest."""
    return (
        existing_df.join(changes_df.select(*keys), list(keys), "left_anti")
        .select(*existing_df.columns)
        .unionByName(changes_df)
    )


def upsert(
    warehouse: Warehouse,
    table_name: str,
    changes_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    batch_id: int | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert rows by key, rewriting only the affected partitions, and return the table.

    ``changes_df`` must have one row per key. It is scanned several times, so it should be materialized.
    """
    if warehouse.has(table_name):
        affected_df = warehouse.read(table_name).where(
            build_partition_filter(changes_df, partition_by)
        )
        changes_df = merge_changes(affected_df, changes_df, keys)
    return warehouse.replace_partitions(
        table_name, changes_df, partition_by, batch_id, sort_by=sort_by
    )
