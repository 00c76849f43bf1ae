"""Run streaming queries that write to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.sources.warehouse import Warehouse


def run_available_now(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    checkpoint_name: str,
    output_mode: str = "append",
) -> None:
    """Process all data that arrived since the last run, then stop.

    The checkpoint is stored alongside the tables it tracks. After an interruption, Spark replays the
    unfinished micro-batch with the same batch ID, so ``apply_batch`` must be idempotent.
    """
    (
        stream.writeStream.foreachBatch(apply_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation",
            f"{warehouse.root.path}/_checkpoints/{checkpoint_name}",
        )
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
