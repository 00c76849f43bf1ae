"""Stage raw census rows and deduplicate them to the latest row per market and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions import codes
from marketloom.functions.arithmetic import finite_or_null
from marketloom.functions.expressions import (
    aliased_exprs,
    to_column_map,
    aliased_columns,
)
from marketloom.grain import MARKET_PERIOD_KEYS, MARKET_QUARTER_KEYS
from marketloom.operators.upsert import build_partition_filter
from marketloom.plans.models.dimensions import Dimensions
from marketloom.sources.schemas import MONTHLY_EMPLOYMENT

_YOY_MEASURES = (
    "qtrly_estabs",
    *MONTHLY_EMPLOYMENT,
    "total_qtrly_wages",
    "avg_wkly_wage",
)

STAGED_COLUMNS = (
    *"""
    source_file_name source_url loaded_at county_fips state_fips state_abbr state_name own_code
    qcew_industry_code agglvl_code size_code year quarter period_id area_title industry_title sector_code
    sector_name is_core_target qtrly_estabs month1_emplvl month2_emplvl month3_emplvl avg_monthly_employment
    total_qtrly_wages taxable_qtrly_wages qtrly_contributions avg_wkly_wage
    """.split(),
    *(
        f"oty_{measure}_{suffix}"
        for measure in _YOY_MEASURES
        for suffix in ("chg", "pct_chg")
    ),
)

# Key and descriptive columns of a market-quarter, shared by all models.
MARKET_COLUMNS = tuple("""
    state_fips state_abbr state_name county_fips qcew_industry_code sector_code sector_name year quarter period_id
    """.split())

PANEL_MEASURES = (
    "qtrly_estabs",
    "avg_monthly_employment",
    "total_qtrly_wages",
    "avg_wkly_wage",
    "oty_qtrly_estabs_pct_chg",
    "oty_total_qtrly_wages_pct_chg",
)
PANEL_COLUMNS = (*MARKET_COLUMNS, *PANEL_MEASURES, "loaded_at")

# Deduplication keeps the row with the greatest value of this struct per market-quarter; nulls sort lowest.
DEDUP_ORDER_EXPR = f"struct(loaded_at, {', '.join(PANEL_MEASURES)})"


def stage_census(raw_census: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Filter to private, all-size county rows in valid quarters, clean codes and add names. Duplicates are kept."""
    employee_months = " + ".join(
        f"coalesce(double({month}), 0)" for month in MONTHLY_EMPLOYMENT
    )
    yoy_pct_columns = [f"oty_{measure}_pct_chg" for measure in _YOY_MEASURES]
    cleaned = (
        raw_census.where(
            codes.is_private_county_row("own_code", "size_code", "trim(area_fips)")
        )
        .where("qtr BETWEEN 1 AND 4")
        .withColumns(
            to_column_map(
                county_fips="trim(area_fips)",
                state_fips=codes.extract_state_fips("trim(area_fips)"),
                qcew_industry_code="replace(trim(industry_code), '-', '_')",
                agglvl_code="trim(agglvl_code)",
                quarter="qtr",
                period_id=codes.period_id("year", "qtr"),
                avg_monthly_employment=f"rint(({employee_months}) * 100 / 3) / 100",
                **{column: finite_or_null(column) for column in yoy_pct_columns},
            )
        )
    )
    return dimensions.with_names(cleaned).selectExpr(*STAGED_COLUMNS)


def deduplicate_panel(staged: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the latest row per market-quarter, with the row count before deduplication in ``staged_rows``.

    Using an aggregate allows partial aggregation, so even a heavily skewed key is reduced to one row per task
    before the shuffle. Names are joined afterwards to keep them out of the shuffle.
    """
    deduplicated = (
        staged.where("year IS NOT NULL AND qcew_industry_code IS NOT NULL")
        .groupBy(*MARKET_PERIOD_KEYS)
        .agg(
            *aliased_columns(winner=f"max({DEDUP_ORDER_EXPR})", staged_rows="count(*)")
        )
        .selectExpr(
            *MARKET_PERIOD_KEYS,
            "winner.*",
            "staged_rows",
            *aliased_exprs(state_fips=codes.extract_state_fips("county_fips")),
        )
    )
    return dimensions.with_names(deduplicated).selectExpr(*PANEL_COLUMNS, "staged_rows")


def get_panel_upserts(
    staged_batch: DataFrame, panel: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the deduplicated batch rows that are new to ``panel`` or supersede an existing row.

    If the panel is partitioned by quarter, only the partitions present in the batch are read.
    """
    existing = panel.where(build_partition_filter(staged_batch, "period_id"))
    return (
        deduplicate_panel(staged_batch, dimensions)
        .join(
            existing.selectExpr(*MARKET_QUARTER_KEYS, f"{DEDUP_ORDER_EXPR} AS stored"),
            list(MARKET_QUARTER_KEYS),
            "left",
        )
        .where(f"stored IS NULL OR {DEDUP_ORDER_EXPR} > stored")
        .selectExpr(*PANEL_COLUMNS)
    )
