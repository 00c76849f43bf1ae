"""Pack tokenized documents into training sequences with little padding.

Only a fixed-size length histogram is collected to the driver. The resulting plan maps the n-th piece of each
length to a sequence, so assigning pieces requires only a ranking and a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from marketloom.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    concat_ranges,
    split_batches,
)
from marketloom.llm.documents import select_id_and_text, unwrap_row
from marketloom.llm.pack_plan import PackingPattern, plan_patterns
from marketloom.llm.tokenizing import encoder_for
from marketloom.operators.ordering import with_running_totals
from marketloom.sources.scratch import materialize

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
)


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into full windows plus a shorter remainder.

    Returns a materialized table with a unique ``piece_id``, ``doc_id``, ``start``, ``length``, ``doc_tokens`` and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text produces only ``end_id``. Each row is
    treated as a separate document, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            ids, offsets = encoder_for(tokenizer).encode(batch["text"], end_id)
            doc_tokens = np.diff(offsets)
            n_pieces = -(-doc_tokens // window)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            starts = concat_ranges(np.zeros(len(batch), np.int64), n_pieces) * window
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(bounds),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(ids, bounds),
                }
            )

    pieces = map_batches(
        select_id_and_text(docs),
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    return materialize(
        pieces.select(monotonically_increasing_id().alias("piece_id"), "*"),
        compression="zstd",
    )


def pack_pieces(
    pieces: DataFrame, window: int = 4096, max_cells: int = 512, depth: int = 8
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both 0-based and without gaps.

    ``max_cells`` and ``depth`` limit the solver's cost; see ``plan_patterns``. Pieces of equal length are assigned
    in ``doc_id``, ``start``, ``piece_id`` order. Empty input returns no rows. Raises ``ValueError`` if a piece is
    empty or longer than the window.
    """
    piece_lengths = pieces.select("piece_id", "doc_id", "start", "length")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        piece_lengths.groupBy(least("length", lit(window + 1))).count().collect()
    ):
        if not 0 < length <= window:
            raise ValueError(f"every piece must hold 1 to {window} tokens")
        histogram[length] = count

    slots = _build_slot_table(
        pieces.sparkSession, plan_patterns(histogram, depth, max_cells)
    )
    ranked = with_running_totals(
        piece_lengths, ["doc_id", "start", "piece_id"], {"rank": "1"}, groups=["length"]
    )
    sequence_window_spec = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "rank"
    )
    assignments = (
        ranked.join(
            broadcast(slots),
            expr("length = slot_length AND rank BETWEEN first_rank AND last_rank"),
        )
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .select(
            "piece_id",
            "sequence_id",
            (F.sum("length").over(sequence_window_spec) - col("length")).alias(
                "offset"
            ),
        )
    )
    assigned_pieces = pieces.select("piece_id", struct("*").alias("row")).join(
        assignments, "piece_id"
    )
    return unwrap_row(assigned_pieces, sequence_id="sequence_id", offset="offset")


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids``, unpadded ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to the window with ``pad_id`` unless its length is a power of two.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    ids_expr = (
        "aggregate(pieces, binary(''), (joined, piece) -> concat(joined, piece.ids))"
    )
    padded_bytes_expr = f"4 * int(IF(bit_count(n_tokens) = 1, n_tokens, {window}))"
    return sequences.selectExpr(
        "sequence_id",
        f"rpad({ids_expr}, {padded_bytes_expr}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _build_slot_table(
    spark: SparkSession, patterns: Sequence[PackingPattern]
) -> DataFrame:
    """Build a lookup table of piece rank ranges for each pattern and length. Its size is bounded by the window."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern in patterns:
        for length, per_sequence in Counter(pattern.lengths).items():
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += per_sequence * pattern.repeats
            rows.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    first_sequence,
                    per_sequence,
                )
            )
        first_sequence += pattern.repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
