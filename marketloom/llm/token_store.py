"""Store token ids in binary shards, compressing each document independently with a shared zstandard dictionary.

A store is a directory containing:

``dictionary.zstd``
    The dictionary, trained on serialized id arrays. It makes short documents compress well on their own.
``shard-*.tok``
    One zstandard frame per document in ascending ``doc_id`` order, then an ``INDEX_ENTRY`` per document, then
    a ``FOOTER`` with the SHA-256 of the dictionary. Ids use two bytes if the vocabulary fits, otherwise four.
``manifest``
    A Parquet table with one row per shard. It is written last and lists only files from successful tasks,
    so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from marketloom.errors import MarketloomError
from marketloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    slice_by_size,
    split_batches,
)
from marketloom.llm.documents import (
    MAX_DOC_ID,
    bounded_sample,
    sample_excerpt,
    select_id_and_text,
)
from marketloom.llm.tokenizing import encoder_for
from marketloom.operators.ordering import with_running_totals
from marketloom.sources.folders import StoragePath
from marketloom.sources.scratch import materialize

MAGIC = b"MLTOKZ01"
FOOTER = struct.Struct(
    "<8s32sBQ"
)  # magic, dictionary hash, bytes per id, document count
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_SHARD_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    shard_bytes: int = 128 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
    dictionary_docs: int = 1000,
) -> None:
    """Encode each text with the ``tokenizer`` definition, append ``end_id`` and write a store to a new directory.

    The dictionary is trained on excerpts of at most ``dictionary_docs`` documents; it only affects compressed size.
    Null or empty text is stored as just ``end_id``. Duplicate rows are preserved, rows with the same id are
    ordered by a hash of their text, and null ids sort last. Empty input produces a store with no shards.
    Other columns are ignored.
    """
    store_path = StoragePath(docs.sparkSession, folder)
    if store_path.names("*"):
        raise MarketloomError(f"{folder} is not empty")
    texts_df = select_id_and_text(docs)
    id_bytes = (
        2
        if max(encoder_for(tokenizer).tokenizer.get_vocab_size() - 1, end_id) < 2**16
        else 4
    )
    serializer = _TokenSerializer(tokenizer, end_id, id_bytes)
    sample = [
        row[0]
        for row in bounded_sample(texts_df, dictionary_docs)
        .select(sample_excerpt(1500))
        .collect()
    ]
    dictionary = _train_dictionary(
        serializer.serialize(pa.array(sample, pa.string())), dictionary_bytes
    )

    writer = _ShardWriter(store_path.uri(), serializer, dictionary, shard_bytes)
    fs, root = FileSystem.from_uri(writer.uri)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/dictionary.zstd", compression=None) as file:
        file.write(dictionary)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    shards_df = map_batches(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        writer.write,
        _SHARD_SCHEMA,
    )
    totals_df = with_running_totals(
        materialize(shards_df), ["file"], {"last_token": "n_tokens"}
    )
    totals_df.selectExpr(
        *shards_df.columns, "last_token - n_tokens AS first_token"
    ).write.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the store), ``n_tokens`` and ``ids``
    as little-endian unsigned 32-bit integers."""
    uri = StoragePath(spark, folder).uri()

    def read_shards(batches: Batches) -> Batches:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with ShardReader(uri, manifest_row["file"]) as shard:
                lengths = shard.index["n_tokens"].astype(np.int64)
                starts = manifest_row["first_token"] + lengths_to_offsets(lengths)
                for rows in slice_by_size(lengths, SLICE_BYTES):
                    entries = shard.index[rows]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                entries["doc_id"].copy(), mask=~entries["has_id"]
                            ),
                            "start": starts[rows],
                            "n_tokens": lengths[rows],
                            "ids": to_binary_array(
                                shard.ids(rows), lengths_to_offsets(lengths[rows])
                            ),
                        }
                    )

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    n_partitions = max(
        1, min(manifest_df.count(), 4 * spark.sparkContext.defaultParallelism)
    )
    return map_batches(
        manifest_df.repartition(n_partitions),
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """Return the first matching document's token ids, reading one index and one frame. Raise KeyError if not found."""
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    manifest_row = (
        manifest_df.where(lit(doc_id).between(col("first_doc_id"), col("last_doc_id")))
        .orderBy("file")
        .first()
    )
    if manifest_row:
        with ShardReader(StoragePath(spark, folder).uri(), manifest_row.file) as shard:
            row_idx = int(np.searchsorted(shard.index["doc_id"], doc_id))
            if (
                shard.index["doc_id"][row_idx] == doc_id
                and shard.index["has_id"][row_idx]
            ):
                return shard.ids(slice(row_idx, row_idx + 1))
    raise KeyError(doc_id)


class ShardReader:
    """Reads a shard file and its ``index``, validating the store's dictionary against the hash in the footer."""

    def __init__(self, store_uri: str, name: str):
        fs, root = FileSystem.from_uri(store_uri)
        with fs.open_input_file(f"{root}/dictionary.zstd") as file:
            dictionary = file.read()
        self._file = fs.open_input_file(f"{root}/{name}")
        footer_offset = self._file.size() - FOOTER.size
        magic, dictionary_hash, self._id_bytes, n_docs = FOOTER.unpack(
            self._file.read_at(FOOTER.size, footer_offset)
        )
        if magic != MAGIC or dictionary_hash != hashlib.sha256(dictionary).digest():
            self._file.close()
            raise MarketloomError(
                f"{name} is damaged or was written with another dictionary"
            )
        index_bytes = n_docs * INDEX_ENTRY.itemsize
        self.index = np.frombuffer(
            self._file.read_at(index_bytes, footer_offset - index_bytes), INDEX_ENTRY
        )
        self._codec = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, rows: slice) -> np.ndarray:
        """Return the concatenated token ids of a contiguous range of documents."""
        entries = self.index[rows]
        bounds = lengths_to_offsets(entries["size"]).tolist()
        frames = self._file.read_at(bounds[-1], int(entries["offset"][0]))
        serialized = b"".join(
            self._codec.decompress(frames[start:end])
            for start, end in zip(bounds, bounds[1:])
        )
        return np.frombuffer(serialized, f"<u{self._id_bytes}").astype("<u4")


@dataclass(frozen=True)
class _TokenSerializer:
    tokenizer: str
    end_id: int
    id_bytes: int

    def serialize(self, texts: pa.Array) -> list[bytes]:
        ids, offsets = encoder_for(self.tokenizer).encode(texts, self.end_id)
        ids = ids.astype(f"<u{self.id_bytes}")
        return [ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[:size]


@dataclass(frozen=True)
class _ShardWriter:
    uri: str
    serializer: _TokenSerializer
    dictionary: bytes
    shard_bytes: int

    def write(self, batches: Batches) -> Batches:
        """Write one sorted partition as shards whose names sort in document order and are unique per task attempt."""
        batch_iter = split_batches(batches)
        for shard_idx, first_batch in enumerate(batch_iter):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_idx:05d}-{uuid4().hex[:12]}.tok"
            yield self._write_shard(name, chain([first_batch], batch_iter))

    def _write_shard(
        self, name: str, batches: Iterator[pa.RecordBatch]
    ) -> pa.RecordBatch:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
        )
        id_bytes = self.serializer.id_bytes
        fs, root = FileSystem.from_uri(self.uri)
        index_chunks = []
        with fs.open_output_stream(f"{root}/{name}") as file:
            for batch in batches:
                serialized_docs = self.serializer.serialize(batch["text"])
                frames = [
                    compressor.compress(serialized) for serialized in serialized_docs
                ]
                entries = np.zeros(len(frames), INDEX_ENTRY)
                entries["doc_id"] = batch["doc_id"].fill_null(MAX_DOC_ID)
                entries["has_id"] = batch["doc_id"].is_valid()
                entries["size"] = [len(frame) for frame in frames]
                entries["offset"] = (
                    file.tell() + lengths_to_offsets(entries["size"])[:-1]
                )
                entries["n_tokens"] = [
                    len(serialized) // id_bytes for serialized in serialized_docs
                ]
                index_chunks.append(entries)
                file.write(b"".join(frames))
                if file.tell() >= self.shard_bytes:
                    break
            index = np.concatenate(index_chunks)
            file.write(index.tobytes())
            file.write(
                FOOTER.pack(
                    MAGIC,
                    hashlib.sha256(self.dictionary).digest(),
                    id_bytes,
                    len(index),
                )
            )
            manifest_row = {
                "file": name,
                "first_doc_id": int(index["doc_id"][0]),
                "last_doc_id": int(index["doc_id"][-1]),
                "n_docs": len(index),
                "n_tokens": int(index["n_tokens"].sum()),
                "n_bytes": file.tell(),
            }
        return pa.RecordBatch.from_pylist([manifest_row])
