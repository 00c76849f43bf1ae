"""Dashboard datasets and the allowlist of publishable columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, when

from marketloom.errors import PublicationError
from marketloom.functions.arithmetic import exact_mean, rounded_ratio
from marketloom.functions.expressions import sql_literal, aliased_columns
from marketloom.functions.text import regex_replace
from marketloom.grain import MARKET_KEYS, MARKET_QUARTER_KEYS, COVERAGE_AGGREGATES
from marketloom.operators.ordering import with_row_number
from marketloom.operators.reshaping import explode_rows, create_literal_df
from marketloom.plans.models.census import MARKET_COLUMNS
from marketloom.plans.models.mart import (
    IS_HIGH_OPPORTUNITY,
    MART_COLUMNS,
    NEUTRAL_SCORE,
    NO_LENDING_LABEL,
    SCORING_V1,
    UNDERSERVED_WEIGHTS,
    ScoringConfig,
)
from marketloom.sources.warehouse import Warehouse

EXTRACT_TABLE = "dashboard_extract"

_EXTRACT_COLUMNS = (
    "scoring_version",
    *MARKET_COLUMNS,
    *"""
    qtrly_estabs ongoing_growth_score expected_growth_score underserved_score lender_fragmentation_score
    final_opportunity_score opportunity_tier recommendation sba_loan_count sba_gross_approval_amount
    sba_loans_per_100_establishments active_lender_count top_lender_name top_lender_share_by_amount
    lender_hhi_by_amount lender_concentration_tier
    """.split(),
)

_LOANS_PER_100 = rounded_ratio(
    "sba_loan_count", "greatest(qtrly_estabs, 0)", 2, factor=100
)
_LOANS_PER_100_TEXT = regex_replace(
    f"string(CAST({_LOANS_PER_100} AS DECIMAL(20, 2)))", r"\.00\z|0\z"
)
_DISPLAY_FIELDS = {
    "county_display": "concat(state_abbr, ' - ', county_fips)",
    "sector_display": "concat(qcew_industry_code, ' - ', sector_name)",
    "sba_activity_status": f"IF(sba_loan_count = 0, {sql_literal(NO_LENDING_LABEL)}, 'SBA activity present')",
    "high_opportunity_flag": f"IF({IS_HIGH_OPPORTUNITY}, 'High priority', 'Lower priority')",
    "lending_penetration_label": f"concat({_LOANS_PER_100_TEXT}, ' loans per 100 establishments')",
}

# Only market-level aggregates may be published, never borrower-level or loan-level data.
PUBLISHABLE_COLUMNS = frozenset(
    (*MART_COLUMNS, "scored_at", "is_latest_period", *_DISPLAY_FIELDS)
)


def build_dashboard_extract(mart: DataFrame, latest_period_id: int | None) -> DataFrame:
    """Select the mart's dashboard columns and add display labels and a latest-period flag."""
    is_latest = col("period_id").eqNullSafe(latest_period_id).alias("is_latest_period")
    return mart.select(
        *_EXTRACT_COLUMNS, is_latest, *aliased_columns(**_DISPLAY_FIELDS)
    )


def publish_extract(extract: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the published extract and return it.

    Raises ``PublicationError`` if any column is not in ``PUBLISHABLE_COLUMNS``.
    """
    disallowed_columns = sorted(set(extract.columns) - PUBLISHABLE_COLUMNS)
    if disallowed_columns:
        raise PublicationError(
            f"these columns may not be published: {', '.join(disallowed_columns)}"
        )
    return warehouse.replace(EXTRACT_TABLE, extract)


def build_overview(mart: DataFrame, latest_period_id: int | None) -> DataFrame:
    """Compute KPIs for the ``all`` and ``latest`` period scopes in a single pass over the mart."""
    scopes = when(
        col("period_id") == latest_period_id, lit(["all", "latest"])
    ).otherwise(lit(["all"]))
    count_aggs = {"row_count": "count(*)", **COVERAGE_AGGREGATES}
    tier_aggs = {
        "very_high_markets": "count_if(opportunity_tier = 'Very High')",
        "high_markets": "count_if(opportunity_tier = 'High')",
    }
    kpis = (
        mart.withColumn("period_scope", explode(scopes))
        .groupBy("period_scope")
        .agg(
            *aliased_columns(
                **count_aggs,
                min_period_id="min(period_id)",
                max_period_id="max(period_id)",
                **tier_aggs,
                avg_final_score=exact_mean("final_opportunity_score"),
                latest_approval_date="max(latest_approval_date)",
            )
        )
    )
    all_scopes = create_literal_df(
        mart.sparkSession, [("all",), ("latest",)], "period_scope string"
    )
    return all_scopes.join(kpis, "period_scope", "left").fillna(
        0, [*count_aggs, *tier_aggs]
    )


def build_county_map(mart: DataFrame) -> DataFrame:
    """Return the mean score, maximum score and top-scoring sector for each county and quarter."""
    top_sector = "min(struct(-final_opportunity_score, qcew_industry_code, opportunity_tier, top_lender_name))"
    return mart.groupBy("county_fips", "period_id", "state_abbr").agg(
        *aliased_columns(
            sectors="count(*)",
            avg_final_score=exact_mean("final_opportunity_score"),
            max_final_score="max(final_opportunity_score)",
            loans="sum(sba_loan_count)",
            best_industry_code=f"{top_sector}.qcew_industry_code",
            best_tier=f"{top_sector}.opportunity_tier",
            best_top_lender_name=f"{top_sector}.top_lender_name",
        )
    )


def score_contributions(
    mart: DataFrame, scoring: ScoringConfig = SCORING_V1
) -> DataFrame:
    """Return each score component's weight, points and points relative to neutral, per market-quarter.

    The underserved score is a composite, so its weight is distributed across its components.
    A market's points sum to its final score, apart from rounding.
    """
    weights = dict(scoring.weights)
    underserved_weight = weights.pop("underserved_score", 0)
    for component, weight in UNDERSERVED_WEIGHTS.items():
        weights[component] = round(
            weights.get(component, 0) + underserved_weight * weight, 8
        )
    contributions = [
        {
            "component": sql_literal(component),
            "component_score": component,
            "weight": f"{weight}D",
            "points": f"{weight}D * {component}",
            "points_over_neutral": f"{weight}D * ({component} - {NEUTRAL_SCORE})",
        }
        for component, weight in weights.items()
    ]
    return explode_rows(
        mart, contributions, keep=[*MARKET_QUARTER_KEYS, "final_opportunity_score"]
    )


def build_competition_detail(quarter_mart: DataFrame) -> DataFrame:
    """Return lender metrics for one quarter's markets with loans, ranked by final score, then approval amount."""
    active_markets = quarter_mart.where("sba_loan_count > 0").select(
        "state_abbr",
        *MARKET_QUARTER_KEYS,
        *"""
        sector_name final_opportunity_score sba_loan_count sba_gross_approval_amount active_lender_count
        top_lender_name top_lender_share_by_count top_lender_share_by_amount lender_hhi_by_amount
        lender_concentration_tier
        """.split(),
    )
    return with_row_number(
        active_markets,
        [
            desc("final_opportunity_score"),
            desc("sba_gross_approval_amount"),
            *MARKET_KEYS,
        ],
    )
