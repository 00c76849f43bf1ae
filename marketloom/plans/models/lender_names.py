"""Entity resolution for lender names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    aliased_exprs,
    to_column_map,
    aliased_columns,
)
from marketloom.functions.text import name_key
from marketloom.grain import MARKET_PERIOD_KEYS, MARKET_QUARTER_KEYS
from marketloom.operators.components import connected_components
from marketloom.operators.fuzzy import fingerprint, find_one_edit_links
from marketloom.operators.joins import broadcast_if_small, join_summary
from marketloom.plans.models.dimensions import Dimensions
from marketloom.plans.models.lending import combine_lender_totals, build_lending_panel
from marketloom.sources.scratch import materialize

# Below this length, names one edit apart too often belong to different lenders.
MIN_FUZZY_LENGTH = 10


def cluster_lender_names(
    staged_loans_df: DataFrame, min_fuzzy_length: int = MIN_FUZZY_LENGTH
) -> DataFrame:
    """Return one row per lender name with its cluster's canonical (most frequent) name and size.

    Names match if they are within one edit of each other, ignoring case, spaces and punctuation.
    Clusters are the connected components of these matches, so matching is transitive.
    """
    names_df = materialize(
        staged_loans_df.where("lender_name IS NOT NULL")
        .groupBy("lender_name")
        .agg(*aliased_columns(loans="count(*)"))
        .selectExpr("*", *aliased_exprs(match_key=name_key("lender_name")))
    )
    components_df = connected_components(
        find_one_edit_links(
            names_df.where(f"length(match_key) >= {min_fuzzy_length}"), "match_key"
        )
    )

    # A name without letters or digits has an empty match key and forms its own cluster.
    members_df = (
        names_df.selectExpr(
            "*",
            *aliased_exprs(
                node=fingerprint("IF(match_key = '', lender_name, match_key)")
            ),
        )
        .join(broadcast_if_small(components_df), "node", "left")
        .selectExpr(
            "lender_name", "loans", *aliased_exprs(cluster="coalesce(root, node)")
        )
    )
    clusters_df = members_df.groupBy("cluster").agg(
        *aliased_columns(
            canonical_name="min(struct(-loans, lender_name)).lender_name",
            cluster_names="count(*)",
            cluster_loans="sum(loans)",
        )
    )
    return join_summary(members_df, clusters_df, "cluster").drop("cluster")


def compare_concentration(
    totals_df: DataFrame, clusters_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compare each market-quarter's lender concentration before and after name resolution.

    Canonical names are applied to ``lender_totals`` rather than individual loans. The totals are read twice.
    """
    variants_df = materialize(
        clusters_df.where("lender_name <> canonical_name").select(
            "lender_name", "canonical_name"
        )
    )
    canonicalized_df = (
        totals_df.join(broadcast_if_small(variants_df), "lender_name", "left")
        .withColumns(to_column_map(lender_name="coalesce(canonical_name, lender_name)"))
        .drop("canonical_name")
    )
    baseline_df = build_lending_panel(totals_df, dimensions).select(
        *MARKET_PERIOD_KEYS,
        "active_lender_count",
        "lender_hhi_by_amount",
        "lender_concentration_tier",
    )
    resolved_df = build_lending_panel(
        combine_lender_totals(canonicalized_df), dimensions
    ).selectExpr(
        *MARKET_PERIOD_KEYS,
        *aliased_exprs(
            resolved_lender_count="active_lender_count",
            resolved_top_lender_name="top_lender_name",
            resolved_hhi_by_amount="lender_hhi_by_amount",
            resolved_tier="lender_concentration_tier",
        ),
    )
    return (
        baseline_df.join(resolved_df, [*MARKET_QUARTER_KEYS, "period_id"])
        .selectExpr(
            "*",
            *aliased_exprs(tier_changed="lender_concentration_tier <> resolved_tier"),
        )
        .drop("period_id")
    )
