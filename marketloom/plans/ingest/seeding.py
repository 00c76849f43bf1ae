"""Seed the state and sector dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.errors import DuplicateKeyError
from marketloom.plans.models.dimensions import DIMENSION_KEYS
from marketloom.sources.schemas import TABLES
from marketloom.sources.warehouse import Warehouse


def seed_dimension(df: DataFrame, table_name: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``ref_state`` or ``ref_sector`` with the distinct rows of ``df`` and return the table.

    Conflicting rows for the same key raise ``DuplicateKeyError`` and leave the table unchanged.
    """
    deduplicated = df.to(TABLES[table_name]).distinct()
    duplicate_key_row = (
        deduplicated.groupBy(DIMENSION_KEYS[table_name])
        .count()
        .where("count > 1")
        .first()
    )
    if duplicate_key_row:
        raise DuplicateKeyError(
            f"{table_name} has different rows for {DIMENSION_KEYS[table_name]} {duplicate_key_row[0]!r}"
        )
    return warehouse.replace(table_name, deduplicated)


def list_dimensions(ref_state: DataFrame, ref_sector: DataFrame) -> DataFrame:
    """Union the state and sector tables into a common schema."""
    states = ref_state.selectExpr(
        "'state'", "state_fips", "state_abbr", "state_name", "NULL"
    )
    sectors = ref_sector.selectExpr(
        "'sector'", "qcew_industry_code", "sector_code", "sector_name", "is_core_target"
    )
    return states.union(sectors).toDF(
        "reference_table", "ref_key", "ref_code", "ref_name", "is_core_target"
    )
