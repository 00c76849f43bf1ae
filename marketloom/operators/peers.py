"""Window functions for comparing rows within a peer group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_exprs
from marketloom.operators.joins import stored_bytes

# Rows are at least ten times larger in memory than in Parquet, and each rank requires another sort.
STORED_BYTES_PER_TASK = 2**20

# Tasks beyond this many would be mostly empty. A larger spark.sql.shuffle.partitions raises the limit.
MAX_TASKS = 4096


@dataclass(frozen=True)
class PeerWindow:
    """Builds window expressions partitioned by ``keys``, which all share one shuffle.

    Each group is sorted in a single task, so the keys must bound the group size. ``operators.ordering`` and
    ``operators.quantiles`` provide equivalents for groups of any size.
    """

    keys: tuple[str, ...]

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by ``keys``, scaling the partition count with the size of the input files.

        Adaptive query execution sizes tasks by compressed input alone, making them far too large for multiple
        ranks. Downstream windows reuse this shuffle, and calling this method twice still shuffles only once.
        """
        spark = df.sparkSession
        n_partitions = stored_bytes(df) // STORED_BYTES_PER_TASK + 1
        if n_partitions == 1:
            return df
        max_partitions = max(
            MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.repartition(
            max(
                min(n_partitions, max_partitions), spark.sparkContext.defaultParallelism
            ),
            *self.keys,
        )

    def overall(self, aggregate: str) -> str:
        """Build a window expression for ``aggregate`` over the whole group."""
        return self._over(aggregate)

    def rivals(self) -> str:
        """Count the other rows in the group, with a minimum of 1 so a single-row group has percent rank 0."""
        return f"greatest({self.overall('count(*)')} - 1, 1)"

    def smaller(self, value: str) -> str:
        """Count the peers with a strictly smaller ``value``."""
        return f"({self._over('rank()', value)} - 1)"

    def doubled_position(self, value: str) -> str:
        """Compute twice the 1-based ascending rank, averaging ties. A null value has a null rank.

        Doubling keeps the average rank an integer.
        """
        order = f"{value} NULLS LAST"
        min_rank = self._over("rank()", order)
        max_rank = self._over(f"count({value})", order)
        return f"CASE WHEN {value} IS NOT NULL THEN {min_rank} + {max_rank} END"

    def winsorize(
        self,
        df: DataFrame,
        columns: Sequence[str],
        tail_percent: int,
        fill_with_median: bool = False,
    ) -> DataFrame:
        """For each column ``C``, add ``C_clamped`` (clipped to the group's exact percentiles) and ``C_count``."""
        quantiles = f"array({tail_percent / 100}D, 0.5D, {(100 - tail_percent) / 100}D)"
        statistics, clamped_exprs = {}, {}
        for column in columns:
            statistics[f"{column}_cuts"] = self.overall(
                f"percentile({column}, {quantiles})"
            )
            statistics[f"{column}_count"] = self.overall(f"count({column})")
            clamped_value = (
                f"least(greatest({column}, {column}_cuts[0]), {column}_cuts[2])"
            )
            fill_value = f"{column}_cuts[1]" if fill_with_median else "NULL"
            clamped_exprs[f"{column}_clamped"] = (
                f"IF({column} IS NULL, {fill_value}, {clamped_value})"
            )
        return (
            df.selectExpr("*", *aliased_exprs(**statistics))
            .selectExpr("*", *aliased_exprs(**clamped_exprs))
            .drop(*(f"{column}_cuts" for column in columns))
        )

    def _over(self, function: str, order: str | None = None) -> str:
        order_clause = f" ORDER BY {order}" if order else ""
        return f"{function} OVER (PARTITION BY {', '.join(self.keys)}{order_clause})"
