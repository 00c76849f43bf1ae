"""Helpers for building SQL expressions and using them with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[str]:
    """Build aliased expressions for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in aliased_exprs(**expressions)]


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_literal_list(values: Iterable[str]) -> str:
    """Format comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)


def timestamp_or_now(timestamp: datetime | None) -> str:
    """Return a TIMESTAMP_NTZ literal with second precision, or the query start time if ``timestamp`` is None."""
    return (
        f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S}'"
        if timestamp
        else "localtimestamp()"
    )


def label_by_threshold(
    value: str, thresholds: Mapping[str, float], default: str
) -> str:
    """Return the label of the highest threshold that ``value`` meets, or ``default`` if it is null or meets none."""
    bands = sorted(thresholds.items(), key=lambda band: band[1], reverse=True)
    cases = " ".join(
        f"WHEN {value} >= {threshold} THEN {sql_literal(label)}"
        for label, threshold in bands
    )
    return f"CASE {cases} ELSE {sql_literal(default)} END"


def map_values(value: str, mapping: Mapping[str, str], default: str = "NULL") -> str:
    """Look up ``value`` in a small static mapping, falling back to the ``default`` expression."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(text)}"
        for key, text in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {default} END"
