"""Read landed text files into DataFrames with one row per line.

Files come either from a folder (plain or gzip) or from a line table that archives them with one row
per line. Both produce the same DataFrames, so every job supports either source.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession

from marketloom.errors import MissingInputError
from marketloom.functions.expressions import aliased_exprs, sql_literal, aliased_columns
from marketloom.functions.text import regex_replace
from marketloom.operators.joins import join_summary
from marketloom.sources.folders import StoragePath
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import has_table, read_table

log = logging.getLogger(__name__)

# Maps each line table to its equivalent folder of raw files.
FOLDERS = {
    "qcew_slice_lines": "qcew_slices",
    "loan_source_lines": "loan_exports",
    "gazetteer_lines": "gazetteer",
    "stage_lines": "stage",
}

# Commit markers and checksums that writers create alongside data files.
MARKER_FILE_PATTERNS = ("_SUCCESS", "_commit.json", ".*.crc")


@dataclass(frozen=True)
class FilesWithHeaders:
    """Text files whose first line is a header row.

    ``lines`` has ``file_name``, ``line_no``, ``header`` and ``line`` for each non-header line. ``headers`` has
    ``file_name`` and ``header``, may contain duplicates, and is cheap to read.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> FilesWithHeaders:
        """Build from a line table or a streaming micro-batch of one."""
        return cls(
            _repartition_for_parallelism(lines_df),
            lines_df.select("file_name", "header"),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_filter: str = "true"
    ) -> FilesWithHeaders:
        """Read the files under ``folder`` whose ``file_name`` satisfies the SQL predicate ``file_filter``."""
        lines_df = read_lines(spark, folder, file_filter)
        return cls(
            lines_df.where("line_no > 1"),
            lines_df.where("line_no = 1").select("file_name", "header"),
        )

    def where(self, file_filter: Column | str) -> FilesWithHeaders:
        """Filter the files by a predicate on ``file_name``."""
        return FilesWithHeaders(
            self.lines.where(file_filter), self.headers.where(file_filter)
        )


def read_lines(
    spark: SparkSession, folder: str, file_filter: str = "true"
) -> DataFrame:
    """Read lines under ``folder`` as ``file_name``, ``source_url``, 1-based ``line_no``, ``header`` and ``line``.

    ``file_name`` is relative to ``folder``; files whose name fails the predicate ``file_filter`` are not opened.
    A folder of Spark part files shares one ``file_name``, but each part has its own ``source_url`` and line
    numbers. Lines are split on LF only, and a single trailing CR is stripped.

    A scan does not expose line numbers, so the lines are materialized with their position in the scan. This
    also decompresses each gzip file only once, into a table that can be parsed in parallel.
    """
    folder_path = StoragePath(spark, folder)
    if not folder_path.exists():
        raise MissingInputError(f"{folder} does not exist")
    _warn_of_hidden_files(folder_path)
    line_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    scanned_df = materialize(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(
            *_file_metadata_columns(folder_path),
            *aliased_columns(
                start="_metadata.file_block_start", value="make_valid_utf8(value)"
            ),
        )
        .where(file_filter)
        .selectExpr(
            "file_name",
            "source_url",
            "start",
            *aliased_exprs(line=line_expr, row="monotonically_increasing_id()"),
        )
    )
    split_window = "OVER (PARTITION BY source_url ORDER BY start)"
    splits_df = (
        scanned_df.groupBy("source_url", "start")
        .agg(
            *aliased_columns(
                last_row="max(row)", lines="count(*)", first_line="min_by(line, row)"
            )
        )
        .selectExpr(
            "source_url",
            "start",
            *aliased_exprs(
                shift=f"sum(lines) {split_window} - last_row",
                header=f"first(first_line) {split_window}",
            ),
        )
    )
    return join_summary(
        _repartition_for_parallelism(scanned_df), splits_df, ["source_url", "start"]
    ).selectExpr("file_name", "source_url", "row + shift AS line_no", "header", "line")


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and empty lines. Whitespace-only lines are kept."""
    return lines_df.where("line_no <> 1 AND line <> ''")


def read_files_with_headers(
    spark: SparkSession, data_dir: str, table: str, file_filter: str = "true"
) -> FilesWithHeaders:
    """Read files matching ``file_filter`` from a line table, falling back to its raw file folder."""
    if has_table(spark, data_dir, table):
        return FilesWithHeaders.from_lines(
            read_table(spark, data_dir, table).where(file_filter)
        )
    return FilesWithHeaders.from_folder(
        spark, f"{data_dir}/{FOLDERS[table]}", file_filter
    )


def read_load_folder(
    spark: SparkSession, data_dir: str, file_filter: str = "true"
) -> DataFrame:
    """Read data lines of files matching ``file_filter`` from ``stage_lines``, falling back to the load folder."""
    if has_table(spark, data_dir, "stage_lines"):
        return filter_data_lines(
            _repartition_for_parallelism(
                read_table(spark, data_dir, "stage_lines").where(file_filter)
            )
        )
    return filter_data_lines(
        read_lines(spark, f"{data_dir}/{FOLDERS['stage_lines']}", file_filter)
    )


def list_load_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ``file_name`` of every file in the load folder, including files with no data lines."""
    if has_table(spark, data_dir, "stage_lines"):
        return read_table(spark, data_dir, "stage_lines").select("file_name")
    folder = StoragePath(spark, f"{data_dir}/{FOLDERS['stage_lines']}")
    # The binaryFile reader only opens files when the content column is selected.
    files_df = spark.read.format("binaryFile").load(
        folder.path, recursiveFileLookup=True
    )
    return files_df.select(*_file_metadata_columns(folder)).select("file_name")


def _warn_of_hidden_files(folder: StoragePath) -> None:
    """Warn about non-marker names that start with an underscore or a dot, which Spark's readers skip."""
    hidden_paths = [
        path
        for path in folder.paths_below("[._]*")
        if not any(
            fnmatch(path.rpartition("/")[2], pattern)
            for pattern in MARKER_FILE_PATTERNS
        )
    ]
    if hidden_paths:
        log.warning(
            "skipped %d hidden files or folders; rename them to have them read: %s",
            len(hidden_paths),
            hidden_paths,
        )


def _repartition_for_parallelism(lines_df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, since parsing costs far more than shuffling."""
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        lines_df.repartition(parallelism)
        if 2 * lines_df.rdd.getNumPartitions() <= parallelism
        else lines_df
    )


def _file_metadata_columns(folder: StoragePath) -> list[Column]:
    prefix = folder.uri_path().rstrip("/") + "/"
    path = regex_replace("_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?")
    relative_path = f"url_decode(replace(substring({path}, length({sql_literal(prefix)}) + 1), '+', '%2B'))"
    return aliased_columns(
        file_name=regex_replace(relative_path, r"/part-[0-9]{5,}-[^/]*\z"),
        source_url="_metadata.file_path",
    )
