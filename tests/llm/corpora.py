"""Synthetic text and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: object, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate seeded random words. Texts from different seeds are unlikely to share a phrase."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def lines(seed: object, n_lines: int, n_words: int = 8) -> list[str]:
    return [
        f"{generate_text((seed, line_number), n_words).capitalize()}."
        for line_number in range(n_lines)
    ]


def make_edge_case_rows(first_id: int = 9000) -> Rows:
    """Build rows with nulls, blanks, unusual characters, very long or repetitive text, and duplicate IDs and rows."""
    duplicate_text = "\n".join(lines("twice", 4))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "12 34 !!",
        "Größe İ 日本語 😀 é " * 9,
        "\x00" * 70,
        "ab " * 3000,
    ]
    return [
        *enumerate([*texts, "\n".join(lines("long", 3000))], first_id),
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 21, generate_text("one id", 30)),
        (first_id + 21, generate_text("two texts", 30)),
        (None, duplicate_text),
        (None, generate_text("no id", 30)),
        (None, None),
        (-5, generate_text("negative id", 30)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Rows, *extra_columns: str, id_name: str = "doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame, with extra columns that may collide with an operator's internal names."""
    columns = {
        id_name: pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string()) for name in extra_columns
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_duckdb_query(sql: str, data_dir: str) -> Counter:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return to_multiset(connection.sql(sql).fetchall())
