"""State and sector dimension tables and their lookup joins."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import aliased_columns
from marketloom.operators.joins import broadcast_if_small
from marketloom.operators.reshaping import create_literal_df
from marketloom.sources import seeds
from marketloom.sources.schemas import TABLES
from marketloom.sources.tables import has_table, read_table

log = logging.getLogger(__name__)

DIMENSION_KEYS = {"ref_state": "state_fips", "ref_sector": "qcew_industry_code"}
_SEEDS = {"ref_state": seeds.US_STATES, "ref_sector": seeds.NAICS_SECTORS}


def read_dimension(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``ref_state`` or ``ref_sector`` from ``data_dir``, falling back to the built-in seed data if missing."""
    if has_table(spark, data_dir, table_name):
        return read_table(spark, data_dir, table_name)
    log.warning("%s has no table %s; using the built-in list", data_dir, table_name)
    return create_literal_df(spark, _SEEDS[table_name], TABLES[table_name])


@dataclass(frozen=True)
class Dimensions:
    """State and sector dimensions, deduplicated by key so that lookup joins never fan out."""

    states: DataFrame
    sectors: DataFrame
    state_spellings: DataFrame

    @classmethod
    def of(cls, ref_state: DataFrame, ref_sector: DataFrame) -> Dimensions:
        """Build the dimensions from the reference tables, which may contain duplicates."""
        # Explode abbreviations and names into one column so that matching either is an equi-join, not an OR condition.
        spellings = (
            ref_state.selectExpr(
                "explode(array(upper(state_abbr), upper(state_name))) AS spelling",
                "state_fips",
            )
            .groupBy("spelling")
            .agg(*aliased_columns(state_fips="min(state_fips)"))
        )
        return cls(
            states=broadcast_if_small(
                _deduplicate_by_key(ref_state, DIMENSION_KEYS["ref_state"])
            ),
            sectors=broadcast_if_small(
                _deduplicate_by_key(ref_sector, DIMENSION_KEYS["ref_sector"])
            ),
            state_spellings=broadcast_if_small(spellings),
        )

    def with_sector(self, df: DataFrame) -> DataFrame:
        """Add ``sector_code``, ``sector_name`` and ``is_core_target``, null for an unknown industry."""
        return df.join(self.sectors, "qcew_industry_code", "left")

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add the sector columns, ``state_abbr`` and ``state_name``."""
        return self.with_sector(df.join(self.states, "state_fips", "left"))

    def with_state_code(
        self, df: DataFrame, state_column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` with the FIPS code for the uppercase state name or abbreviation in ``state_column``."""
        return df.join(
            self.state_spellings.toDF(state_column, output_column), state_column, "left"
        )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *aliased_columns(
            **{column: f"min({column})" for column in df.columns if column != key}
        )
    )
