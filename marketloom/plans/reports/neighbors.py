"""Comparison of each market with the same industry in neighboring counties."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.arithmetic import exact_mean
from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.grain import MARKET_QUARTER_KEYS
from marketloom.operators.joins import join_summary
from marketloom.operators.nearest import nearest_neighbors

COMPARED_COLUMNS = (
    *MARKET_QUARTER_KEYS,
    "final_opportunity_score",
    "opportunity_tier",
    "sba_loan_count",
)


def compare_with_neighbors(
    mart: DataFrame, county_coordinates: DataFrame, count: int = 5
) -> DataFrame:
    """Compare each market-quarter with the loan count, mean score and top market of its ``count`` nearest counties.

    Neighbors are selected by distance only, so some may have no matching market. ``mart`` is scanned twice.
    """
    neighbor_pairs = nearest_neighbors(
        county_coordinates.withColumnRenamed("county_fips", "id"), count
    )
    neighbor_stats = (
        join_summary(
            mart.withColumnRenamed("county_fips", "neighbor"),
            neighbor_pairs,
            "neighbor",
        )
        .withColumnRenamed("id", "county_fips")
        .groupBy(*MARKET_QUARTER_KEYS)
        .agg(
            *aliased_columns(
                markets="count(*)",
                loans="sum(sba_loan_count)",
                mean_score=exact_mean("final_opportunity_score"),
                best="min(struct(-final_opportunity_score, neighbor, final_opportunity_score AS score, distance_m))",
            )
        )
    )
    return mart.join(neighbor_stats, list(MARKET_QUARTER_KEYS), "left").selectExpr(
        *COMPARED_COLUMNS,
        *aliased_exprs(
            neighbor_markets="coalesce(markets, 0)",
            neighbor_loans="coalesce(loans, 0)",
            neighbor_avg_score="mean_score",
            best_neighbor_fips="best.neighbor",
            best_neighbor_score="best.score",
            best_neighbor_distance_m="best.distance_m",
        ),
    )
