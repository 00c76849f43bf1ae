"""Store a corpus as blocks of whole documents and compute exact corpus-wide key counts.

One Spark row per key is too expensive for operators that generate a key for every word or few bytes. Instead, each
row holds an array: a block partitions its distinct keys into buckets, and each bucket sums the partial counts and
returns totals only for repeated keys. A hot key that occurs in every document still costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from marketloom.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_batches,
    find_sorted_indices,
    run_start_mask,
    split_batches,
)
from marketloom.sources.scratch import materialize

BLOCK_BYTES = 2 * 2**20
BUCKET_BYTES = 8 * 2**20
_COUNTS_SCHEMA = "block_id long, bucket long, keys binary, counts binary"


@dataclass(frozen=True)
class Block:
    """A block of documents whose UTF-8 texts are concatenated in ``data`` and delimited by ``offsets``."""

    block_id: int
    doc_ids: pa.Array
    text_keys: pa.Array
    data: bytes
    offsets: np.ndarray

    @classmethod
    def all_of(cls, rows: pa.Table | pa.RecordBatch) -> Iterator[Block]:
        for index in range(len(rows)):
            yield cls(
                rows["block_id"][index].as_py(),
                rows["doc_ids"][index].values,
                rows["text_keys"][index].values,
                zstandard.decompress(rows["data"][index].as_py()),
                rows["offsets"][index].values.to_numpy(),
            )

    def text(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]]


class KeyCounts:
    """Corpus-wide occurrence counts for the keys of one block.

    Within a bucket, a key is identified by its lower 32 bits. A hash collision can overcount but never undercount,
    and every block receives the same count for the same key.
    """

    def __init__(self, totals: pa.Table, n_buckets: int):
        totals = totals.sort_by("bucket")
        keys, offsets = unpack_arrays(totals["keys"], np.uint32)
        self._cells = (
            np.repeat(
                totals["bucket"].to_numpy().astype(np.uint64) << 32, np.diff(offsets)
            )
            | keys
        )
        self._counts = np.append(
            unpack_arrays(totals["counts"], np.uint32)[0], np.uint32(1)
        )
        self._n_buckets = n_buckets

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._counts[
            find_sorted_indices(self._cells, _cells(keys, self._n_buckets))
        ]


@dataclass(frozen=True)
class BlockedCorpus:
    """Materialized blocks, with a bucket count that scales with the corpus to keep bucket sizes bounded."""

    blocks: DataFrame
    n_buckets: int
    n_tasks: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> BlockedCorpus:
        """Materialize ``docs`` as blocks so that document positions are stable across task retries."""
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            "xxhash64(string(text)) AS text_key",
            "coalesce(string(text), '') AS text",
        )

        def pack_blocks(batches: Batches) -> Batches:
            for batch in split_batches(batches, block_bytes):
                data, offsets = flatten_bytes(batch["text"])
                arrays = {
                    "doc_ids": batch["doc_id"],
                    "text_keys": batch["text_key"],
                    "offsets": pa.array(offsets),
                }
                columns = {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in arrays.items()
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "n_bytes": [len(data)],
                        "data": [zstandard.compress(data)],
                    }
                )

        schema = "doc_ids array<long>, text_keys array<long>, offsets array<long>, n_bytes long, data binary"
        packed = map_batches(texts, pack_blocks, schema).withColumn(
            "block_id", monotonically_increasing_id()
        )
        blocks = materialize(packed, compression="none")
        n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = min(n_partitions, 32 * n_bytes // bucket_bytes + 1)
        return cls(blocks, n_tasks * (n_bytes // (n_tasks * bucket_bytes) + 1), n_tasks)

    def per_bucket(
        self, df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the rows of each bucket. Buckets are assigned round-robin to balance them across tasks."""
        partitioned = df.withColumn("bucket_no", col(key).cast("int")).repartitionById(
            self.n_tasks, "bucket_no"
        )
        return partitioned.groupBy("bucket_no").applyInArrow(
            lambda bucket: func(bucket), schema
        )

    def deliver(
        self, df: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the blocks with ``df`` on ``block_id`` and call ``func`` once per block with its matching rows."""

        def process_block(block_table: pa.Table, rows: pa.Table) -> pa.Table:
            return func(next(Block.all_of(block_table)), rows)

        return (
            self.blocks.groupBy("block_id")
            .cogroup(df.groupBy("block_id"))
            .applyInArrow(process_block, schema)
        )

    def with_key_counts(
        self,
        extract_keys: Callable[[Block], np.ndarray],
        func: Callable[[Block, KeyCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across all blocks, then call ``func`` once per block. Keys must be well-mixed uint64 hashes."""
        n_buckets = self.n_buckets

        def emit_partial_counts(batches: Batches) -> Batches:
            for batch in batches:
                for block in Block.all_of(batch):
                    yield _count_block_keys(
                        block.block_id, _cells(extract_keys(block), n_buckets)
                    )

        partial_counts = map_batches(self.blocks, emit_partial_counts, _COUNTS_SCHEMA)
        totals = self.per_bucket(
            partial_counts, "bucket", _sum_repeated_key_counts, _COUNTS_SCHEMA
        )
        return self.deliver(
            totals, lambda block, rows: func(block, KeyCounts(rows, n_buckets)), schema
        )


def unpack_arrays(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of arrays into one flat ``dtype`` array and per-row offsets."""
    data, offsets = flatten_bytes(column.cast(pa.large_binary()).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _cells(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket id, keeping the lower 32 bits."""
    return (((keys >> 32) * np.uint64(n_buckets)) & 0xFFFFFFFF00000000) | (
        keys & 0xFFFFFFFF
    )


def _count_block_keys(block_id: int, bucketed_keys: np.ndarray) -> pa.RecordBatch:
    bucketed_keys.sort()
    run_starts = np.flatnonzero(run_start_mask(bucketed_keys))
    buckets = (bucketed_keys[run_starts] >> 32).astype(np.int64)
    bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
    return pa.record_batch(
        {
            "block_id": np.full(len(bounds) - 1, block_id),
            "bucket": buckets[bounds[:-1]],
            "keys": to_binary_array(
                bucketed_keys[run_starts].astype(np.uint32), bounds
            ),
            "counts": to_binary_array(
                np.diff(run_starts, append=len(bucketed_keys)).astype(np.uint32), bounds
            ),
        }
    )


def _sum_repeated_key_counts(local: pa.Table) -> pa.Table:
    keys, offsets = unpack_arrays(local["keys"], np.uint32)
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_ids, unpack_arrays(local["counts"], np.uint32)[0])
    totals = np.minimum(totals, 2**32 - 1).astype(np.uint32)[key_ids]
    repeated_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(repeated_indices, offsets)
    columns = {
        "block_id": local["block_id"],
        "bucket": local["bucket"],
        "keys": to_binary_array(keys[repeated_indices], bounds),
        "counts": to_binary_array(totals[repeated_indices], bounds),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)
