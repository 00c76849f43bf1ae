"""Test invariants that the mart must satisfy for any input."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from marketloom.plans.models.mart import SCORES
from marketloom.plans.models.queries import opportunity_mart
from tests.comparing import collect_rows
from tests.samples import read_rows, write_tables

KEY_COLUMNS = ["county_fips", "qcew_industry_code", "year", "quarter"]


def build(spark, folder: str) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(opportunity_mart(spark, folder))).sort_values(
        KEY_COLUMNS, ignore_index=True
    )


@pytest.fixture(scope="module")
def mart(spark, awkward_dir) -> pd.DataFrame:
    return build(spark, awkward_dir)


def test_keys_are_unique_and_scores_are_in_range(mart):
    assert not mart.duplicated(KEY_COLUMNS).any()
    assert all(mart[score].between(0, 100).all() for score in SCORES)
    assert mart.lender_hhi_by_count.dropna().between(0, 1).all()
    assert (
        (mart.lending_penetration_score + mart.low_lending_penetration_score)
        .between(99.999, 100.011)
        .all()
    )


def test_mart_excludes_borrower_columns(mart):
    assert [
        column for column in mart if column.startswith(("borrower_", "loan_name"))
    ] == []


@pytest.mark.usefixtures("many_partitions")
def test_mart_is_invariant_to_row_order_file_layout_and_duplicate_census_load(
    spark, awkward_dir, tmp_path, mart
):
    for table, copies in {
        "qcew_raw": 2,
        "ref_state": 2,
        "ref_sector": 2,
        "loans_raw": 1,
    }.items():
        rows = read_rows(awkward_dir, table) * copies
        random.Random(3).shuffle(rows)
        for part in range(3):
            write_tables(tmp_path, **{table: rows[part::3]})
    pd.testing.assert_frame_equal(build(spark, str(tmp_path)), mart, check_exact=True)
