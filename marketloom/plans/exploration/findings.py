"""Data quality summaries for the raw census."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions import codes
from marketloom.functions.expressions import aliased_columns
from marketloom.grain import MARKET_PERIOD_KEYS
from marketloom.operators.joins import cross_join_summaries
from marketloom.operators.profiling import is_missing
from marketloom.plans.exploration.sizes import IS_EXTREME_GROWTH

# Raw columns required by the models, followed by the subset that contains codes.
CRITICAL_COLUMNS = """
    source_file_name source_url loaded_at area_fips own_code industry_code agglvl_code size_code year qtr
    qtrly_estabs month1_emplvl month2_emplvl month3_emplvl total_qtrly_wages avg_wkly_wage oty_qtrly_estabs_chg
    oty_qtrly_estabs_pct_chg oty_total_qtrly_wages_chg oty_total_qtrly_wages_pct_chg
""".split()
CODE_COLUMNS = ("own_code", "size_code", "agglvl_code", "industry_code")


def count_missing_measures(raw_df: DataFrame) -> DataFrame:
    """Count missing and zero measures per quarter and industry code, without normalizing either key."""

    def count_missing(column: str) -> str:
        return f"count_if({is_missing(raw_df, column)})"

    return raw_df.groupBy("year", *aliased_columns(quarter="qtr"), "industry_code").agg(
        *aliased_columns(
            row_count="count(*)",
            missing_estabs=count_missing("qtrly_estabs"),
            zero_estabs="count_if(qtrly_estabs = 0)",
            **{
                f"missing_m{month}_emp": count_missing(f"month{month}_emplvl")
                for month in (1, 2, 3)
            },
            missing_wages=count_missing("total_qtrly_wages"),
            missing_avg_wage=count_missing("avg_wkly_wage"),
            missing_estabs_yoy_pct=count_missing("oty_qtrly_estabs_pct_chg"),
            missing_wages_yoy_pct=count_missing("oty_total_qtrly_wages_pct_chg"),
        )
    )


def compute_summary_metrics(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return one row with row counts, duplicate keys, missing establishments, latest quarter and extreme growth share."""
    key_counts_df = staged_df.groupBy(*MARKET_PERIOD_KEYS).agg(
        *aliased_columns(copies="count(*)", extremes=f"count_if({IS_EXTREME_GROWTH})")
    )
    period_counts_df = key_counts_df.groupBy("year", "quarter", "period_id").agg(
        *aliased_columns(
            staged="sum(copies)",
            repeated="count_if(copies > 1)",
            extremes="sum(extremes)",
            industries="count(DISTINCT qcew_industry_code)",
        )
    )
    staged_summary_df = period_counts_df.agg(
        *aliased_columns(
            staged_rows="coalesce(sum(staged), 0)",
            duplicate_grain_keys="coalesce(sum(repeated), 0)",
            latest_period_label=f"max_by({codes.period_label()}, period_id)",
            latest_period_industries="coalesce(max_by(industries, period_id), 0)",
            extreme_growth_share="sum(extremes) / sum(staged)",
        )
    )
    raw_summary_df = raw_df.agg(
        *aliased_columns(
            raw_rows="count(*)",
            raw_missing_establishments="count_if(qtrly_estabs IS NULL)",
        )
    )
    return cross_join_summaries(raw_summary_df, staged_summary_df).select(*"""
        raw_rows staged_rows duplicate_grain_keys raw_missing_establishments latest_period_label
        latest_period_industries extreme_growth_share
        """.split())
