"""Cross-tabulations of census activity: industry by quarter, county by sector, and counties ranked by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from marketloom.functions.arithmetic import exact_sum
from marketloom.functions.expressions import aliased_exprs, sql_literal, aliased_columns
from marketloom.grain import TARGET_SECTORS
from marketloom.operators.ordering import with_running_totals
from marketloom.operators.reshaping import melt


def pivot_industry_by_quarter(panel_df: DataFrame) -> DataFrame:
    """Pivot quarters into columns, with one row per industry, year and measure."""
    measures = {
        "counties": "count(*)",
        "establishments": "sum(qtrly_estabs)",
        "employment": exact_sum("avg_monthly_employment"),
        "wages": "sum(total_qtrly_wages)",
        "median_estabs_yoy": "median(oty_qtrly_estabs_pct_chg)",
    }
    # Each group has at most one row per county, which bounds the memory used by the exact median.
    keys = ["qcew_industry_code", "year", "quarter"]
    long_df = melt(
        panel_df.groupBy(*keys).agg(*aliased_columns(**measures)), list(measures), keys
    )
    return long_df.groupBy(
        "qcew_industry_code", "year", *aliased_columns(measure="metric")
    ).agg(
        *aliased_columns(
            **{
                f"q{quarter}": f"max(IF(quarter = {quarter}, value, NULL))"
                for quarter in (1, 2, 3, 4)
            }
        )
    )


def pivot_county_by_sector(
    panel_df: DataFrame, period_id: int | None, sectors: Sequence[str] = TARGET_SECTORS
) -> DataFrame:
    """Return each county's establishments in ``period_id`` and number of observed quarters, pivoted by sector."""
    estab_counts, quarter_counts = {}, {}
    for sector in sectors:
        in_sector = f"qcew_industry_code = {sql_literal(sector)}"
        estab_counts[f"estabs_{sector}"] = (
            f"coalesce(sum(IF({in_sector} AND is_current, qtrly_estabs, NULL)), 0)"
        )
        quarter_counts[f"quarters_{sector}"] = f"count_if({in_sector})"
    return (
        panel_df.where(col("qcew_industry_code").isin(*sectors))
        .withColumn("is_current", col("period_id") == period_id)
        .groupBy("county_fips")
        .agg(
            *aliased_columns(
                **estab_counts, total_target_estabs=" + ".join(estab_counts.values())
            ),
            *aliased_columns(
                **quarter_counts,
                min_observed_quarters=f"array_min(array({', '.join(quarter_counts.values())}))",
            ),
        )
    )


def concentration_curve(quarter_panel_df: DataFrame) -> DataFrame:
    """Rank one quarter's counties by establishments, descending, with their individual and cumulative shares."""
    counties_df = quarter_panel_df.groupBy("county_fips").agg(
        *aliased_columns(
            establishments="coalesce(sum(qtrly_estabs), 0)",
            employment=f"coalesce({exact_sum('avg_monthly_employment')}, 0)",
            wages="coalesce(sum(total_qtrly_wages), 0)",
            sectors="count(*)",
        )
    )
    cumulative_df = with_running_totals(
        counties_df,
        [desc("establishments"), "county_fips"],
        {"place": "1", "covered": "establishments"},
    )
    return cumulative_df.selectExpr(
        *aliased_exprs(list_position="int(place)"),
        *counties_df.columns,
        *aliased_exprs(
            establishment_share="try_divide(establishments, covered_overall)",
            cumulative_establishment_share="try_divide(covered, covered_overall)",
        ),
    )
