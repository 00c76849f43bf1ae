"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketloom.errors import MarketloomError
from marketloom.sources.folders import ManagedFolder

_step_tables: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "step_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs in one process falls back to a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise MarketloomError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_folder()


@cache
def _get_process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="marketloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{Path(folder).resolve()}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique scratch path under the shared folder."""
    return ManagedFolder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/marketloom", prefix
    )


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table, deleted at application exit, and read it back.

    This truncates the lineage and gives downstream steps column pruning and size statistics.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "step")
    df.write.options(**options).parquet(folder.path)
    folder.remove_at_exit()
    if (tables := _step_tables.get()) is not None:
        tables.append(folder)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def temporary_tables() -> Iterator[list[ManagedFolder]]:
    """Delete tables materialized in this context on exit, except those the caller removes from the yielded list."""
    tables: list[ManagedFolder] = []
    token = _step_tables.set(tables)
    try:
        yield tables
    finally:
        _step_tables.reset(token)
        for folder in tables:
            folder.remove()


@contextmanager
def keeping_last_table() -> Iterator[None]:
    """Delete tables materialized in this context on exit, except the last one, which holds the result."""
    with temporary_tables() as tables:
        yield
        retained_tables = [tables.pop()] if tables else []
    if (outer_tables := _step_tables.get()) is not None:
        outer_tables.extend(retained_tables)
