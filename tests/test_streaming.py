"""However the rows are batched and wherever a stream is stopped, it ends with the batch result."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketloom.sources.warehouse import Warehouse
from marketloom.streaming import load_monitor, loan_intake, panels, queries
from tests.comparing import assert_same_rows, get_expected_rows, collect_rows
from tests.samples import read_rows, write_tables

# Each stream, the tables it follows, and the table after whose commit it is made to fail.
STREAMS = [
    (queries.stream_loan_intake, ["loan_source_lines"], loan_intake.LOANS),
    (queries.stream_lending_panel, ["loans_raw"], panels.LENDER_TOTALS),
    (queries.stream_growth_panel, ["qcew_raw", "qcew_revisions"], panels.GROWTH),
    (queries.stream_load_monitor, ["loans_raw"], load_monitor.MONITOR_TABLE),
]


@pytest.mark.parametrize(
    ("stream", "tables", "fails_after"),
    STREAMS,
    ids=[case[0].__name__ for case in STREAMS],
)
def test_batches_order_and_a_crash_do_not_matter(
    spark, awkward_dir, tmp_path, warehouse, monkeypatch, stream, tables, fails_after
):
    static = {
        table: read_rows(awkward_dir, table)
        for table in ("ref_state", "ref_sector", "gazetteer_lines")
    }
    folder = write_tables(tmp_path, **static)
    arriving = {table: read_rows(awkward_dir, table) for table in tables}
    for rows in arriving.values():
        random.Random(1).shuffle(rows)

    def deliver(part: slice):
        write_tables(
            tmp_path, **{table: rows[part] for table, rows in arriving.items()}
        )
        return stream(spark, folder, warehouse.root.path)

    commit = Warehouse._commit

    def commit_and_crash(self, name, *arguments):
        commit(self, name, *arguments)
        if name == fails_after:
            raise ConnectionError("stopped before the checkpoint was written")

    deliver(slice(0, None, 2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Warehouse, "_commit", commit_and_crash)
        deliver(slice(1, None, 2))
    result = deliver(slice(0, 0))
    assert_same_rows(
        collect_rows(result), get_expected_rows(stream.__name__, awkward_dir)
    )


def test_twenty_batches_leave_few_folders_and_write_the_panel_once(
    spark, awkward_dir, tmp_path, warehouse
):
    loans = read_rows(awkward_dir, "loans_raw")
    folder = write_tables(
        tmp_path,
        **{
            table: read_rows(awkward_dir, table)
            for table in ("ref_state", "ref_sector")
        },
    )
    for batch in range(20):
        write_tables(tmp_path, loans_raw=loans[batch::20])
    result = queries.stream_lending_panel(
        spark, folder, warehouse.root.path, files_per_batch=1
    )
    assert_same_rows(
        collect_rows(result), get_expected_rows("stream_lending_panel", awkward_dir)
    )
    assert warehouse.last_batch(panels.LENDER_TOTALS) == 19
    assert (
        len(
            {
                Path(file).parent
                for file in warehouse.read(panels.LENDER_TOTALS).inputFiles()
            }
        )
        == 2
    )
    assert len((warehouse.root / panels.LENDING).names("version=*")) == 1


def test_by_default_the_revisions_are_merged_as_a_second_batch(
    spark, sample_dir, warehouse
):
    queries.stream_growth_panel(spark, sample_dir, warehouse.root.path)
    assert warehouse.last_batch(panels.GROWTH) == 1
