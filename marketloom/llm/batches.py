"""Helpers for transferring text between Spark, Arrow and NumPy in size-bounded batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marketloom.llm.documents import unwrap_row

SLICE_BYTES = 2**20
_ROW_BYTES = 64

Batches = Iterator[pa.RecordBatch]


def add_package_to_workers(spark: SparkSession) -> None:
    """Add this checkout to the workers' PYTHONPATH in local mode. Clusters must have the package installed."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on local workers."""
    add_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def add_text_columns(
    df: DataFrame, column: str, compute: Callable[[list[str]], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to batches of text from ``column``.

    Only that column is serialized to Python. Nulls are passed as empty strings.
    """
    add_package_to_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in slices(texts):
            columns = zip(compute(to_strings(texts[row_slice])), fields, strict=True)
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(c, field.type) for c, field in columns], fields=fields
                )
            )
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic; otherwise a filter on a result column makes Spark evaluate it twice.
    result = arrow_udf(compute_batch, result_type).asNondeterministic()(
        col(column).cast("string")
    )
    computed = df.select(struct("*").alias("row"), result.alias("result"))
    return unwrap_row(
        computed, **{name: f"result.{name}" for name in result_type.names}
    )


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` bytes. An oversized text gets its own slice."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split record batches so that each holds about ``max_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slices(batch["text"], max_bytes):
            yield batch[row_slice]


def to_byte_strings(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of bytes, treating nulls as empty."""
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Decode an array to Python strings, treating nulls as empty and replacing invalid UTF-8."""
    return [value.decode(errors="replace") for value in to_byte_strings(texts)]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
