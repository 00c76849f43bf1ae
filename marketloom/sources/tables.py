"""Readers for input tables, each stored as a ``NAME.parquet`` file or folder in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.errors import MissingInputError
from marketloom.sources.folders import StoragePath
from marketloom.sources.schemas import TABLES


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data folder."""
    return StoragePath(spark, f"{data_dir}/{name}.parquet").exists()


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema (missing columns are null), or infer it if ``declared`` is false."""
    if not has_table(spark, data_dir, name):
        raise MissingInputError(f"{data_dir} has no table {name}")
    reader = spark.read.schema(TABLES[name]) if declared else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_tables(
    spark: SparkSession, data_dir: str, *names: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read tables that share a schema as a single stream. Each new Parquet file is read once."""
    reader = spark.readStream.schema(TABLES[names[0]])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{{{','.join(names)}}}.parquet")
