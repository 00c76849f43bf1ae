"""Test peer ranking task sizes: each task sorts its rows many times, so the task count must grow with the input."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from marketloom.grain import MARKET_PERIOD_KEYS, PEER_WINDOW
from marketloom.operators import peers, reshaping
from marketloom.plans.models.growth import FEATURES
from marketloom.plans.models.layers import Layers
from marketloom.plans.models.mart import build_mart
from marketloom.plans.models.queries import opportunity_mart
from marketloom.plans.models.scores import SCORE_COLUMNS
from marketloom.plans.refresh.incremental import score_quarters, store_panel
from marketloom.plans.refresh.queries import warehouse_refresh_resume
from marketloom.plans.studies.queries import prototype_scores
from marketloom.sources.folders import StoragePath
from marketloom.sources.scratch import get_shared_folder
from marketloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, get_expected_rows, collect_rows
from tests.samples import SECTORS, STATES, make_census_row, loan_row, write_tables

COUNTIES = ("07001", "07002", "07003", "08001", "08002")
PEER_GROUPS = list(
    product(("23", "31_33", "44_45", "72"), (2022, 2023, 2024), (1, 2, 3, 4))
)
MAX_GROUPS_PER_TASK = 8


@pytest.fixture
def large_dir(tmp_path, monkeypatch) -> str:
    """Write synthetic markets in 48 peer groups and lower the task size so a few kilobytes need dozens of tasks."""
    monkeypatch.setattr(peers, "STORED_BYTES_PER_TASK", 512, raising=False)
    monkeypatch.setattr(peers, "MAX_TASKS", 64, raising=False)
    census, loans = [], []
    for i, ((industry, year, quarter), county) in enumerate(
        product(PEER_GROUPS, COUNTIES)
    ):
        census.append(
            make_census_row(
                county, year, quarter, i * 7 % 11 or None, industry_code=industry
            )
        )
        market = {
            "county_fips": county,
            "qcew_industry_code": industry,
            "approval_date": date(year, 3 * quarter, 1),
        }
        loans += [loan_row(amount=100 * (i % 7), **market)] * (i % 3)
    return write_tables(
        tmp_path / "tables",
        qcew_raw=census,
        loans_raw=loans,
        ref_state=STATES,
        ref_sector=SECTORS,
    )


@pytest.fixture
def too_large_to_carry(monkeypatch) -> None:
    """Force small tables onto the large-table code path, which splits off passthrough columns."""
    monkeypatch.setattr(reshaping, "CARRY_LIMIT_BYTES", 0, raising=False)


def get_ranking_shuffle_columns(ranked_df: DataFrame, capsys) -> set[str]:
    """Return the columns of the single peer group shuffle. Names of bigint columns end in ``L``."""
    ranked_df.explain("formatted")
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    (columns,) = re.findall(
        r": \[(.*)\]\nArguments: hashpartitioning\(qcew_industry_code, period_id,", plan
    )
    return set(columns.split(", "))


def collect_and_assert_small_tasks(ranked_df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that no partition exceeds the size of ``MAX_GROUPS_PER_TASK`` peer groups."""
    rows = collect_rows(
        ranked_df.drop("scored_at").withColumn("task", spark_partition_id())
    )
    assert max(
        Counter(row.pop("task") for row in rows).values()
    ) <= MAX_GROUPS_PER_TASK * len(COUNTIES)
    return rows


@pytest.mark.parametrize(
    ("megabytes", "tasks"), [(500, 501), (3000, 3001), (10**6, 4096)]
)
def test_task_count_scales_with_input_size_up_to_limit(
    spark, monkeypatch, capsys, megabytes, tasks
):
    monkeypatch.setattr(peers, "stored_bytes", lambda df: megabytes * 2**20)
    PEER_WINDOW.spread(
        spark.range(10).selectExpr(*(f"id AS {key}" for key in PEER_WINDOW.keys))
    ).explain()
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_quarters_are_rescored_in_small_tasks(spark, large_dir, warehouse):
    layers = Layers(spark, large_dir)
    periods = {4 * year + quarter for _, year, quarter in PEER_GROUPS}
    panel_df = store_panel(layers.market_panel, warehouse)
    rescored_df = score_quarters(
        panel_df, layers.loans_staged, layers.dimensions, periods
    )
    assert_same_rows(
        collect_and_assert_small_tasks(rescored_df),
        get_expected_rows("opportunity_mart", large_dir),
    )


def test_prototype_scores_are_ranked_in_small_tasks(spark, large_dir):
    scores_df = prototype_scores(spark, large_dir)
    assert_same_rows(
        collect_and_assert_small_tasks(scores_df),
        get_expected_rows("prototype_scores", large_dir),
    )


@pytest.mark.parametrize("whole", [True, False])
def test_mart_is_ranked_in_small_tasks_after_one_shuffle(
    spark, large_dir, capsys, whole
):
    layers = Layers(spark, large_dir)
    mart_df = build_mart(layers.growth_panel, layers.lending_panel, whole)
    assert_same_rows(
        collect_and_assert_small_tasks(mart_df),
        get_expected_rows("opportunity_mart", large_dir),
    )
    mart_df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert plan.count("Exchange hashpartitioning(qcew_industry_code, period_id,") == 1


def test_release_models_are_ranked_in_small_tasks(spark, large_dir):
    layers = Layers(spark, large_dir)
    scores_df = layers.growth_scores.select(*SCORE_COLUMNS)
    assert_same_rows(
        collect_and_assert_small_tasks(scores_df),
        get_expected_rows("growth_scores", large_dir),
    )
    mart_df = layers.sharing("growth_scores", "lending_panel").opportunity_mart
    assert_same_rows(
        collect_and_assert_small_tasks(mart_df),
        get_expected_rows("opportunity_mart", large_dir),
    )


def test_resumed_refresh_ranks_in_small_tasks(spark, large_dir, warehouse):
    warehouse_refresh_resume(spark, large_dir, warehouse.root.path)
    rows_per_file_df = (
        warehouse.read("growth_scores").groupBy(input_file_name()).count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= MAX_GROUPS_PER_TASK * len(
        COUNTIES
    )
    mart_df = warehouse.read("opportunity_mart").drop("scored_at")
    assert_same_rows(
        collect_rows(mart_df), get_expected_rows("opportunity_mart", large_dir)
    )


@pytest.mark.usefixtures("too_large_to_carry")
def test_large_mart_shuffles_only_ranking_columns(spark, large_dir, capsys):
    layers = Layers(spark, large_dir)
    mart_df = build_mart(layers.growth_panel, layers.lending_panel)
    lending_columns = {
        "qtrly_estabsL",
        "sba_loan_countL",
        "sba_gross_approval_amount",
        "lender_hhi_by_amount",
    }
    assert get_ranking_shuffle_columns(mart_df, capsys) == {
        *PEER_WINDOW.keys,
        *FEATURES,
        *lending_columns,
        "carriedL",
    }


@pytest.mark.usefixtures("too_large_to_carry")
def test_large_mart_matches_expected_rows_and_cleans_up_scratch_tables(
    spark, large_dir, warehouse
):
    scratch_dir = StoragePath(spark, f"{get_shared_folder(spark)}/marketloom")
    tables_before = scratch_dir.names("step*")
    mart_df = opportunity_mart(spark, large_dir, warehouse.root.path)
    assert scratch_dir.names("step*") == tables_before
    assert_same_rows(
        collect_rows(mart_df), get_expected_rows("opportunity_mart", large_dir)
    )


@pytest.mark.usefixtures("too_large_to_carry")
def test_passthrough_columns_are_rejoined_despite_duplicates_and_nulls(
    spark, warehouse, capsys
):
    df = spark.sql(
        "VALUES ('a', 2), ('a', 2), (NULL, 1), ('b', NULL), (NULL, NULL) AS rows(name, size)"
    )
    ranked_df = reshaping.apply_with_passthrough(
        warehouse.replace("rows", df),
        ["size"],
        lambda narrow_df: narrow_df.selectExpr(
            "*", "rank() OVER (ORDER BY size) AS place"
        ),
    )
    assert ranked_df.columns == ["name", "size", "place"]
    assert Counter(ranked_df.collect()) == {
        ("a", 2, 4): 2,
        (None, 1, 3): 1,
        ("b", None, 1): 1,
        (None, None, 1): 1,
    }
    ranked_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.usefixtures("too_large_to_carry")
def test_large_refresh_shuffles_only_keys_and_features_without_copying_panel(
    spark, large_dir, warehouse, monkeypatch, capsys
):
    written_tables = {}
    original_replace = Warehouse.replace

    def spy_replace(self, name, frame, *args, **kwargs):
        written_tables[name] = frame
        return original_replace(self, name, frame, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "replace", spy_replace)
    warehouse_refresh_resume(spark, large_dir, warehouse.root.path)
    assert get_ranking_shuffle_columns(written_tables["growth_scores"], capsys) == {
        *MARKET_PERIOD_KEYS,
        *FEATURES,
    }
    assert set(written_tables["growth_scores"].inputFiles()) == set(
        warehouse.read("growth_panel").inputFiles()
    )
    mart_df = warehouse.read("opportunity_mart").drop("scored_at")
    assert_same_rows(
        collect_rows(mart_df), get_expected_rows("opportunity_mart", large_dir)
    )
