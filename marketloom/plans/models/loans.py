"""Loan staging: clean raw loans and map them to markets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from marketloom.functions import codes
from marketloom.functions.expressions import to_column_map
from marketloom.functions.text import trim_to_null
from marketloom.plans.models.dimensions import Dimensions
from marketloom.sources.schemas import LOANS_RAW

MATCH_FLAGS = (
    "has_state_fips",
    "has_county_fips",
    "county_state_fips_match",
    "has_sector_mapping",
)

# Equivalent to checking all four flags, since a county-state match implies the first two. Omitting
# them lets Spark prune the state name lookups from the lending models' query plans.
IS_USABLE = "county_state_fips_match AND has_sector_mapping"

STAGED_COLUMNS = (
    *"""
    source_file_name loaded_at program loan_name borrower_name borrower_city borrower_state borrower_zip
    borrower_county project_county project_state project_county_clean state_fips state_abbr state_name
    county_fips naics_code naics_description qcew_industry_code sector_code sector_name is_core_target
    approval_date year quarter period_id fiscal_year gross_approval_amount initial_approval_amount
    current_approval_amount lender_name lender_city lender_state jobs_supported
    """.split(),
    *MATCH_FLAGS,
)

_TEXT_COLUMNS = [
    field.name
    for field in LOANS_RAW
    if field.dataType == StringType() and field.name != "source_file_name"
]
_STATE_COLUMNS = ("borrower_state", "project_state", "lender_state")


def enrich_loans(raw_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Normalize text and add state, sector, quarter and match flags to all raw loans, including undated ones."""
    loans_df = raw_df.withColumns(
        to_column_map(
            **{
                name: trim_to_null(f"upper({name})" if name in _STATE_COLUMNS else name)
                for name in _TEXT_COLUMNS
            }
        )
    )
    loans_df = dimensions.with_state_code(
        loans_df, "project_state", "project_state_fips"
    )
    loans_df = dimensions.with_state_code(
        loans_df, "borrower_state", "borrower_state_fips"
    )
    county_state = codes.extract_state_fips("county_fips")
    loans_df = loans_df.withColumns(
        to_column_map(
            state_fips=f"coalesce(state_fips, {county_state}, project_state_fips, borrower_state_fips)",
            # Only a source-provided state code can conflict with the county; a null one is derived from the county.
            county_state_fips_match=f"county_fips IS NOT NULL AND ({county_state} = state_fips) IS NOT FALSE",
            qcew_industry_code=f"coalesce(qcew_industry_code, {codes.naics_to_sector('naics_code')})",
            year="year(approval_date)",
            quarter="quarter(approval_date)",
            period_id=codes.period_id("year(approval_date)", "quarter(approval_date)"),
        )
    )
    flags = to_column_map(
        has_state_fips="state_fips IS NOT NULL",
        has_county_fips="county_fips IS NOT NULL",
        has_sector_mapping="sector_code IS NOT NULL",
    )
    return (
        dimensions.with_names(loans_df).withColumns(flags).selectExpr(*STAGED_COLUMNS)
    )


def stage_loans(raw_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich loans that have an approval date. Duplicate rows are kept as separate loans."""
    return enrich_loans(raw_df.where("approval_date IS NOT NULL"), dimensions)


def map_ranged_sectors(staged_loans_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Also map manufacturing and transport loans to their sector ranges; ``was_usable`` records prior usability."""
    remapped_df = staged_loans_df.withColumns(
        to_column_map(
            was_usable=IS_USABLE,
            qcew_industry_code=codes.map_sector_to_range("qcew_industry_code"),
        )
    ).drop("sector_code", "sector_name", "is_core_target")
    return dimensions.with_sector(remapped_df).withColumns(
        to_column_map(has_sector_mapping="sector_code IS NOT NULL")
    )


def filter_by_approval_range(
    loans_df: DataFrame, first_period_id: int, last_period_id: int
) -> DataFrame:
    """Filter to an inclusive quarter range. Unlike ``period_id``, the approval date allows Parquet row group skipping."""
    return loans_df.where(_is_approved_between(first_period_id, last_period_id))


def filter_by_approval_periods(
    loans_df: DataFrame, period_ids: Collection[int]
) -> DataFrame:
    """Filter to the given quarters, using one date range predicate per run of consecutive quarters."""
    range_starts = sorted(
        period for period in period_ids if period - 1 not in period_ids
    )
    range_ends = sorted(period for period in period_ids if period + 1 not in period_ids)
    return loans_df.where(
        " OR ".join(map(_is_approved_between, range_starts, range_ends)) or "false"
    )


def _is_approved_between(first_period_id: int, last_period_id: int) -> str:
    start = codes.period_start(first_period_id)
    end = codes.period_start(last_period_id + 1)
    return f"approval_date >= {start} AND approval_date < {end}"
