"""Evaluate alternative weights for the final score without changing the current scoring version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.arithmetic import exact_difference
from marketloom.functions.expressions import sql_literal, aliased_columns
from marketloom.grain import MARKET_PERIOD_KEYS, MARKET_QUARTER_KEYS
from marketloom.operators.ordering import with_dense_rank
from marketloom.plans.models.mart import (
    SCORES,
    SCORING_V1,
    ScoringConfig,
    with_final_score,
)
from marketloom.sources.warehouse import Warehouse

VERSIONS_TABLE = "opportunity_score_versions"
_STORED_COLUMNS = (
    "scoring_version",
    *MARKET_PERIOD_KEYS,
    *SCORES,
    "opportunity_tier",
    "recommendation",
    "scored_at",
)


def store_versions(
    mart_df: DataFrame, candidate: ScoringConfig, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the partitions for the mart's scoring version and the candidate, preserving other versions."""
    if candidate.version == SCORING_V1.version:
        raise ValueError(
            f"{candidate.version} is the mart's own version; give the candidate another name"
        )

    def write_version(version_df: DataFrame) -> DataFrame:
        return warehouse.replace_partitions(
            VERSIONS_TABLE, version_df, "scoring_version", rebalance=False
        )

    baseline_df = write_version(mart_df.selectExpr(*_STORED_COLUMNS)).where(
        f"scoring_version = {sql_literal(SCORING_V1.version)}"
    )
    return write_version(with_final_score(baseline_df, candidate))


def compare_versions(
    versions_df: DataFrame, baseline: str, candidate: str
) -> DataFrame:
    """Compare each market-quarter's score, tier and within-quarter rank across two stored versions."""
    filtered_df = versions_df.where(
        f"scoring_version IN ({sql_literal(baseline)}, {sql_literal(candidate)})"
    )
    ranked_df = with_dense_rank(
        filtered_df,
        "final_opportunity_score",
        ["scoring_version", "period_id"],
        "score_rank",
    )
    metrics = {
        "score": "final_opportunity_score",
        "tier": "opportunity_tier",
        "rank": "score_rank",
    }
    pivoted_df = ranked_df.groupBy(*MARKET_QUARTER_KEYS).agg(
        *aliased_columns(
            **{
                f"{prefix}_{metric}": f"max(IF(scoring_version = {sql_literal(version)}, {column}, NULL))"
                for prefix, version in (("v1", baseline), ("v2", candidate))
                for metric, column in metrics.items()
            }
        )
    )
    return pivoted_df.selectExpr(
        *MARKET_QUARTER_KEYS,
        "v1_score",
        "v2_score",
        f"{exact_difference('v2_score', 'v1_score', 2)} AS score_change",
        "v1_tier",
        "v2_tier",
        "v1_tier <> v2_tier AS tier_changed",
        "v1_rank",
        "v2_rank",
    )
