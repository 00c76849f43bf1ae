"""Versioned Parquet tables and CSV exports, stored by name under one root directory.

Overwriting a directory in place loses the table if the job fails midway. Instead, each write goes to a new
``version=`` directory, and a small commit file, written last, lists the directories that make up the
table. Readers use the latest commit and never see a partial write. This module deletes nothing:
superseded versions are left to the storage retention policy. Assumes a single writer per table at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.errors import EmptyOutputError, MissingInputError
from marketloom.sources.folders import StoragePath
from marketloom.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"

# Tiered compaction: this many appends are merged into one directory, this many of those into a larger one, and so on.
APPENDS_PER_MERGE = 4

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


@dataclass(frozen=True)
class Commit:
    """Manifest of a table snapshot after one write, with writer-supplied metadata in ``notes``."""

    folders: list[str]
    schema: dict
    file_format: str = "parquet"
    batch_id: int | None = None
    appends: int = 0
    notes: dict = field(default_factory=dict)


class Warehouse:
    """The stored tables under ``root``; without one, under a fresh folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = StoragePath(
            spark, root or new_scratch_folder(spark, "warehouse").path
        )
        if not root:
            log.warning(
                "no warehouse folder was given; this run's tables go to %s",
                self.root.path,
            )

    def tables(self) -> list[str]:
        """Return the names of all committed tables and exports."""
        return [
            name
            for name in self.root.names("*")
            if name.isidentifier() and self.has(name)
        ]

    def has(self, name: str) -> bool:
        """Return whether the table has at least one commit."""
        return self._newest(name) is not None

    def last_batch(self, name: str) -> int:
        """Return the micro-batch ID of the table's latest commit, or -1 if there is none."""
        commit = self._newest(name)
        return -1 if commit is None or commit.batch_id is None else commit.batch_id

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed to the table, so a replay can skip it."""
        return self.last_batch(name) >= batch_id

    def read(self, name: str) -> DataFrame:
        """Read the table's latest snapshot. Later writes do not affect the returned DataFrame."""
        return self._open(name, self._required(name))

    def notes(self, name: str) -> dict:
        """Return the metadata of the latest write, which was committed together with its data."""
        return self._required(name).notes

    def partition_versions(self, name: str) -> dict[str, str]:
        """Map each partition value, as a string, to the version that last wrote it."""
        partitions = (
            folder.split("/")
            for folder in self._required(name).folders
            if "/" in folder
        )
        return {
            partition.partition("=")[2]: version for version, partition in partitions
        }

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)

    def superseded(self, name: str) -> list[str]:
        """Return old version directories that the table no longer references, for a retention job to expire."""
        current_version = self._newest_version(name)
        referenced = {folder.split("/")[0] for folder in self._required(name).folders}
        versions = (self.root / name).names("version=*")
        return [
            f"{self.root.path}/{name}/{v}"
            for v in versions
            if v < current_version and v not in referenced
        ]

    def export_folder(self, name: str) -> str:
        """Return the current version directory of a full-table write or CSV export."""
        version = self._required(name).folders[-1].split("/")[0]
        return f"{self.root.path}/{name}/{version}"

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        **notes: object,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        version, new_folders = self._write(name, df, partition_by, sort_by)
        self._commit(
            name,
            version,
            Commit(new_folders or [version], df.schema.jsonValue(), notes=notes),
        )
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        batch_id: int | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> None:
        """Append rows to an unpartitioned table.

        Directories are compacted in tiers using ``merge``, so the directory count and the write amplification
        grow only logarithmically with the number of appends.
        """
        last_commit = self._newest(name) or Commit([], {})
        retained = last_commit.folders
        appends = last_commit.appends + 1
        merge_interval = APPENDS_PER_MERGE
        while appends % merge_interval == 0:
            retained = retained[: 1 - APPENDS_PER_MERGE]
            merge_interval = merge_interval * APPENDS_PER_MERGE
        if folders_to_compact := last_commit.folders[len(retained) :]:
            df = merge(
                self._open(
                    name, Commit(folders_to_compact, last_commit.schema)
                ).unionByName(df)
            )
        version, new_folders = self._write(name, df, None)
        self._commit(
            name,
            version,
            Commit(
                retained + new_folders,
                df.schema.jsonValue(),
                "parquet",
                batch_id,
                appends,
            ),
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        batch_id: int | None = None,
        rebalance: bool = True,
        sort_by: Sequence[str] = (),
        **notes: object,
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``rebalance`` is unnecessary when all rows belong to one partition: each task writes its own rows. Sorting by
        ``sort_by`` enables data skipping for filters on those columns.
        """
        existing = [
            folder for folder in self._folders(name) if f"/{partition_by}=" in folder
        ]
        if not existing and self.has(name) and not self.read(name).isEmpty():
            raise ValueError(f"{name} is not partitioned by {partition_by}")
        version, new_folders = self._write(name, df, partition_by, sort_by, rebalance)
        folders = sorted(
            {folder.split("/")[1]: folder for folder in existing + new_folders}.values()
        ) or [version]
        self._commit(
            name,
            version,
            Commit(folders, df.schema.jsonValue(), batch_id=batch_id, notes=notes),
        )
        return self.read(name)

    def export_csv(
        self,
        name: str,
        df: DataFrame,
        file_name: str | None = None,
        allow_empty: bool = True,
        **notes: object,
    ) -> DataFrame:
        """Write ``df`` as the current CSV export and return the rows read back from it.

        ``file_name`` becomes a directory of part files, each with a header; a ``.gz`` suffix enables gzip. If
        ``allow_empty`` is false, an extra action checks ``df`` before the write, so it should be materialized.
        """
        if not allow_empty and df.isEmpty():
            raise EmptyOutputError(f"no row was kept for {name}")
        file_name = file_name or f"{name}.csv"
        version = self._new_version(name)
        df.write.options(**CSV_OPTIONS).csv(
            f"{self.root.path}/{name}/{version}/{file_name}",
            compression="gzip" if file_name.endswith(".gz") else "none",
        )
        self._commit(
            name,
            version,
            Commit(
                [f"{version}/{file_name}"], df.schema.jsonValue(), "csv", notes=notes
            ),
        )
        return self.read(name)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> tuple[str, list[str]]:
        version = self._new_version(name)
        folder = self.root / f"{name}/{version}"
        if partition_by is None:
            df.write.parquet(folder.path)
            return version, [version]
        # Rebalance for even file sizes: small partitions are coalesced and skewed ones are split.
        output_df = df.hint("rebalance", partition_by) if rebalance else df
        output_df.sortWithinPartitions(partition_by, *sort_by).write.partitionBy(
            partition_by
        ).parquet(folder.path)
        return version, [
            f"{version}/{partition}" for partition in folder.names(f"{partition_by}=*")
        ]

    def _new_version(self, name: str) -> str:
        last_version = next(
            (self.root / name).names_from_last("version=*"), "version=0"
        )
        return f"version={int(last_version.removeprefix('version=').split('_')[0]) + 1:08d}_{uuid4().hex[:8]}"

    def _commit(self, name: str, version: str, commit: Commit) -> None:
        (self.root / f"{name}/{version}/{COMMIT_FILE}").write_text(
            json.dumps(asdict(commit))
        )

    def _open(self, name: str, commit: Commit) -> DataFrame:
        table_path = f"{self.root.path}/{name}"
        schema = StructType.fromJson(commit.schema)
        paths = [f"{table_path}/{folder}" for folder in commit.folders]
        if commit.file_format == "csv":
            # With a nullValue that never occurs, unquoted empty fields read as null and quoted ones as empty strings.
            return (
                self.spark.read.schema(schema)
                .options(**CSV_OPTIONS, nullValue="\0")
                .csv(paths)
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _newest_version(self, name: str) -> str | None:
        table_path = self.root / name
        versions = table_path.names_from_last("version=*")
        return next(
            (
                version
                for version in versions
                if (table_path / f"{version}/{COMMIT_FILE}").exists()
            ),
            None,
        )

    def _newest(self, name: str) -> Commit | None:
        version = self._newest_version(name)
        return (
            Commit(
                **json.loads(
                    (self.root / f"{name}/{version}/{COMMIT_FILE}").read_text()
                )
            )
            if version
            else None
        )

    def _folders(self, name: str) -> list[str]:
        commit = self._newest(name)
        return commit.folders if commit else []

    def _required(self, name: str) -> Commit:
        commit = self._newest(name)
        if commit is None:
            raise MissingInputError(
                f"{name} is not stored in {self.root.path}; run the step that builds it first"
            )
        return commit
