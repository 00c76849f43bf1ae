"""Data profiling: missing values, zero counts and value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from marketloom.functions.expressions import aliased_exprs, sql_literal, aliased_columns
from marketloom.functions.text import regex_full_match
from marketloom.operators.reshaping import explode_rows

# A string column is treated as numeric if more than this percentage of all rows look like numbers.
NUMERIC_TEXT_PERCENT = 80


def is_missing(df: DataFrame, column: str) -> str:
    """Build a predicate that checks the column for null or NaN. Blank strings do not count as missing."""
    is_float = isinstance(df.schema[column].dataType, DoubleType | FloatType)
    return (
        f"(`{column}` IS NULL OR isnan(`{column}`))"
        if is_float
        else f"(`{column}` IS NULL)"
    )


def profile_missingness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's presence, missing values and, if numeric, zero count in a single scan."""
    aggregates, rows = {"all_rows": "count(*)"}, []
    for index, column in enumerate(columns):
        exists = column in df.columns
        aggregates[f"missing_{index}"] = (
            f"count_if({is_missing(df, column)})" if exists else "bigint(NULL)"
        )
        aggregates[f"zeros_{index}"] = (
            _zero_count(df, column) if exists else "bigint(NULL)"
        )
        rows.append(
            {
                "column_name": sql_literal(column),
                "column_exists": str(exists),
                "missing_count": f"missing_{index}",
                "missing_pct": f"try_divide(missing_{index}, all_rows)",
                "zero_count": f"zeros_{index}",
            }
        )
    return explode_rows(df.agg(*aliased_columns(**aggregates)), rows)


def most_frequent_values(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` most frequent values of each string column, counting null as a value.

    Spark applies the rank limit in every task before the shuffle, so no task has to collect all of a column's values.
    """
    position = "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, code_value NULLS LAST)"
    return (
        df.unpivot([], list(columns), "column_name", "code_value")
        .groupBy("column_name", "code_value")
        .agg(*aliased_columns(row_count="count(*)"))
        .selectExpr(
            "column_name",
            *aliased_exprs(list_position=position),
            "code_value",
            "row_count",
        )
        .where(f"list_position <= {n:d}")
    )


def _zero_count(df: DataFrame, column: str) -> str:
    data_type = df.schema[column].dataType
    if isinstance(data_type, NumericType):
        return f"count_if(`{column}` = 0)"
    if not isinstance(data_type, StringType):
        return "bigint(NULL)"
    is_numeric = regex_full_match(f"`{column}`", r"-?[0-9]+(?:\.[0-9]+)?")
    is_zero = regex_full_match(f"`{column}`", r" *-?0+(?:\.0+)? *")
    return f"IF(100 * count_if({is_numeric}) > {NUMERIC_TEXT_PERCENT} * count(*), count_if({is_zero}), NULL)"
