"""Utilities for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.expressions import sql_literal
from marketloom.operators.joins import stored_bytes
from marketloom.sources.scratch import materialize

# Up to this total input file size, sorting full rows uses little memory and avoids a join.
CARRY_LIMIT_BYTES = 8 * 2**20


def explode_rows(
    df: DataFrame, rows: Iterable[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into a fixed list of ``rows``, each mapping column names to SQL expressions."""
    structs = (
        ", ".join(f"{sql_literal(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return df.selectExpr(
        *keep, f"inline(array({', '.join(f'named_struct({s})' for s in structs)}))"
    )


def melt(df: DataFrame, metrics: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into ``metric`` (the column name) and ``value`` (cast to double)."""
    numeric_df = df.selectExpr(
        *keep, *(f"double({metric}) AS {metric}" for metric in metrics)
    )
    return numeric_df.unpivot(list(keep), list(metrics), "metric", "value")


def apply_with_passthrough(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    key: Sequence[str] = (),
) -> DataFrame:
    """Apply a ``transform`` that reads only ``input_cols`` and passes the other columns through.

    Each sort in a chain of rankings holds its own copy of a task's rows, and adding tasks cannot split a group.
    Large inputs are therefore eagerly written to a scratch table and their passthrough columns joined back later.
    For small inputs, those columns are packed into one struct, which is copied as a block. Spark cannot prune
    the table or the struct, so use this only when the full result is needed.

    If the passthrough columns are already materialized, pass a unique, non-null ``key`` to skip the scratch table.
    """
    passthrough_cols = [column for column in df.columns if column not in input_cols]
    if stored_bytes(df) <= CARRY_LIMIT_BYTES:
        result_df = transform(
            df.selectExpr(
                *input_cols, f"struct({', '.join(passthrough_cols)}) AS carried"
            )
        )
        return result_df.selectExpr("carried.*", "* EXCEPT (carried)")
    if not key:
        df, key = materialize(
            df.selectExpr("*", "monotonically_increasing_id() AS carried")
        ), ["carried"]
    result_df = transform(df.selectExpr(*dict.fromkeys((*input_cols, *key))))
    # Force a sort-merge join: based on compressed size, Spark would broadcast a side that is far larger in memory.
    joined_df = df.selectExpr(*dict.fromkeys((*passthrough_cols, *key))).join(
        result_df.hint("merge"), list(key)
    )
    return joined_df.selectExpr(
        *passthrough_cols, *result_df.drop("carried", *passthrough_cols).columns
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
