"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

MAX_DOC_ID = 2**63 - 1
ROW_KEY = ["doc_key", "text_key"]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY``, ``text`` and the input columns, nested in a ``row`` struct to avoid name collisions.

    The key distinguishes different texts that share an id. Null ids sort last.
    """
    return docs.selectExpr(
        f"coalesce(bigint(doc_id), {MAX_DOC_ID}) AS doc_key",
        "xxhash64(string(text)) AS text_key",
        "string(text) AS text",
        "struct(*) AS row",
    )


def unwrap_row(df: DataFrame, **results: Column | str) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``results`` replaces the column of the same name or is appended."""
    new_columns = {
        name: expr(value) if isinstance(value, str) else value
        for name, value in results.items()
    }
    field_names = df.schema["row"].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in field_names
    ]
    return df.select(
        *row_columns, *(value.alias(name) for name, value in new_columns.items())
    )


def let(body: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, and then evaluates ``body``.

    The optimizer may inline an ordinary column into a lambda, where it is recomputed for every element.
    A lambda variable is never inlined.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting, selected by content hash.

    Rows are prefiltered within their partitions, so the input to the final sort does not grow with the table.
    """
    row_hash = xxhash64(*df.columns)
    prefiltered = df.where(pmod(row_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return prefiltered.orderBy(row_hash).limit(max_rows)


def sample_excerpt(length: int) -> Column:
    """Return at most ``length`` characters of ``text``, starting at an offset derived from its hash."""
    return expr(
        f"substring(text, 1 + int(pmod(xxhash64(text), greatest(length(text) - {length}, 0) + 1)), {length})"
    )
