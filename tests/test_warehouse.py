"""Tests for atomic writes to warehouse tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from marketloom.errors import EmptyOutputError, MarketloomError, MissingInputError
from marketloom.operators.reshaping import create_literal_df
from marketloom.operators.upsert import upsert
from marketloom.sources.scratch import (
    keeping_last_table,
    materialize,
    get_shared_folder,
    temporary_tables,
)


def table(spark, *rows):
    return create_literal_df(spark, rows, "period int, key string, value int")


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.has("facts") and warehouse.tables() == []
    with pytest.raises(MissingInputError, match="facts is not stored"):
        warehouse.read("facts")


@pytest.mark.parametrize("partition_by", [None, "period"])
def test_replace_preserves_schema_and_drops_old_rows(spark, warehouse, partition_by):
    warehouse.replace("facts", table(spark, (1, "a", 1), (2, "b", 2)), partition_by)
    warehouse.replace("facts", table(spark, (2, "c", 3), (None, "d", 4)), partition_by)
    assert set(warehouse.read("facts").collect()) == {(2, "c", 3), (None, "d", 4)}
    empty_df = warehouse.replace("facts", table(spark), partition_by)
    assert empty_df.dtypes == table(spark).dtypes and empty_df.collect() == []


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    stored_df = warehouse.replace("facts", table(spark, (1, "a", 1), (2, "b", 0)))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "facts", stored_df.selectExpr("period", "key", "int(1 div value) AS value")
        )
    assert warehouse.read("facts").count() == 2
    assert warehouse.replace("facts", stored_df.where("value = 1")).collect() == [
        (1, "a", 1)
    ]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    rows = [(1, "a", 1), (2, "b", 2), (2, "c", 3), (None, "n", 0)]
    before_df = warehouse.replace("facts", table(spark, *rows), "period")
    after_df = upsert(
        warehouse,
        "facts",
        table(spark, (2, "b", 20), (3, "d", 4), (None, "m", 9)),
        ["key"],
        "period",
    )
    assert set(after_df.collect()) == {
        *rows,
        (2, "b", 20),
        (3, "d", 4),
        (None, "m", 9),
    } - {(2, "b", 2)}
    assert [
        Path(file).parent.name
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    ] == ["period=1"]
    assert set(
        upsert(warehouse, "facts", table(spark), ["key"], "period").inputFiles()
    ) == set(after_df.inputFiles())


def test_only_versions_without_live_files_are_superseded(spark, warehouse):
    warehouse.replace("facts", table(spark, (1, "a", 1), (2, "b", 2)), "period")
    for rows in ([(2, "b", 3)], [(2, "b", 4)], []):
        warehouse.replace_partitions("facts", table(spark, *rows), "period")
    assert [
        Path(path).name.split("_")[0] for path in warehouse.superseded("facts")
    ] == ["version=00000002"]


def test_replace_partitions_rejects_unpartitioned_table(spark, warehouse):
    warehouse.replace("facts", table(spark, (1, "a", 1)))
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.replace_partitions("facts", table(spark, (2, "b", 2)), "period")


def test_append_records_batch_id(spark, warehouse):
    assert not warehouse.has_batch("facts", 0)
    warehouse.append("facts", table(spark, (1, "a", 1)), batch_id=0)
    warehouse.append("facts", table(spark, (1, "a", 1)), batch_id=1)
    assert warehouse.tables() == ["facts"] and warehouse.read("facts").count() == 2
    assert [warehouse.has_batch("facts", batch_id) for batch_id in (0, 1, 2)] == [
        True,
        True,
        False,
    ]


def test_append_applies_tiered_compaction(spark, warehouse):
    dir_counts = []
    for batch_id in range(17):
        warehouse.append("facts", table(spark, (1, "a", batch_id)), batch_id)
        dir_counts.append(
            len({Path(file).parent for file in warehouse.read("facts").inputFiles()})
        )
    assert dir_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1, 2]
    assert sorted(row.value for row in warehouse.read("facts").collect()) == list(
        range(17)
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(3))
    with temporary_tables():
        with keeping_last_table():
            intermediate_df = materialize(outer_df)
            result_df = materialize(intermediate_df)
        assert exists_on_disk(result_df) and not exists_on_disk(intermediate_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(result_df)


def test_csv_export_round_trips(spark, warehouse):
    rows = [
        (1, text, None)
        for text in (
            ' say "hi", twice ',
            "",
            None,
            "back\\slash",
            "#茶屋",
            "NULL",
            "a\rb\r",
        )
    ]
    assert set(
        warehouse.export_csv("list", table(spark, *rows), "list.csv.gz").collect()
    ) == set(rows)
    with pytest.raises(EmptyOutputError):
        warehouse.export_csv("list", table(spark), allow_empty=False)
    assert warehouse.read("list").count() == len(rows)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(table(spark, (1, "a", 1))).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(MarketloomError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
