"""Entry points for reports and the dashboard."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from marketloom.plans.ingest.counties import get_county_coordinates, read_gazetteer
from marketloom.plans.models.layers import Layers, filter_by_period
from marketloom.plans.models.lender_names import cluster_lender_names
from marketloom.plans.models.mart import SCORES
from marketloom.plans.reports import (
    dashboard,
    lending,
    neighbors,
    rankings,
    score_review,
    shortlist,
)
from marketloom.sources.lines import read_files_with_headers
from marketloom.sources.warehouse import Warehouse


def lending_activity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lending volume and coverage by quarter."""
    return lending.summarize_by_period(Layers(spark, data_dir).lending_panel)


def lending_sector_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lending volume, coverage and average lender concentration by sector."""
    return lending.summarize_by_sector(Layers(spark, data_dir).lending_panel)


def concentration_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize markets and lending by lender concentration tier."""
    return lending.summarize_by_concentration_tier(
        Layers(spark, data_dir).lending_panel
    )


def top_lenders(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return the top lenders by approval amount in the markets they lead."""
    return lending.get_top_lenders(Layers(spark, data_dir).lending_panel, count)


def approx_lending_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lenders, borrowers and counties by sector, by quarter and overall."""
    return lending.estimate_distinct_counts(Layers(spark, data_dir).loans_staged)


def latest_sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sector's size, growth scores and high-growth market counts in the latest quarter."""
    layers = Layers(spark, data_dir)
    return rankings.summarize_sector_growth(
        filter_by_period(layers.growth_scores, layers.latest_scored_period)
    )


def top_growth_markets(
    spark: SparkSession, data_dir: str, count: int = 25
) -> DataFrame:
    """Return the top markets by ongoing growth score and by expected growth score."""
    return rankings.get_top_growth_markets(Layers(spark, data_dir).growth_scores, count)


def top_opportunities(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return the top markets for expansion, ranked by opportunity score in the latest quarter."""
    return rankings.get_top_markets(Layers(spark, data_dir).latest_mart, count)


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known states by their number of high-opportunity markets in the latest quarter."""
    markets = Layers(spark, data_dir).latest_mart.where("state_abbr IS NOT NULL")
    return rankings.rank_groups(markets, ["state_fips", "state_abbr", "state_name"])


def sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by their number of high-opportunity markets in the latest quarter."""
    return rankings.rank_groups(
        Layers(spark, data_dir).latest_mart, ["qcew_industry_code", "sector_name"]
    )


def ranked_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets in each quarter, both nationally and within their state and sector."""
    return rankings.rank_markets(Layers(spark, data_dir).opportunity_mart)


def unserved_markets(
    spark: SparkSession, data_dir: str, min_estabs: int = 25
) -> DataFrame:
    """Return markets with no loans in the latest quarter, along with the time since their last loan.

    Only markets with at least ``min_estabs`` establishments are included.
    """
    layers = Layers(spark, data_dir).sharing("lending_panel")
    prior_lending = layers.lending_panel.where(
        col("period_id") < layers.latest_scored_period
    )
    return rankings.find_unserved_markets(layers.latest_mart, prior_lending, min_estabs)


def neighbor_market_comparison(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Compare each market's score and lending with the same industry in its nearest counties."""
    coordinates = get_county_coordinates(
        read_gazetteer(read_files_with_headers(spark, data_dir, "gazetteer_lines"))
    )
    mart = Layers(spark, data_dir).scannable(
        "opportunity_mart", neighbors.COMPARED_COLUMNS
    )
    return neighbors.compare_with_neighbors(mart, coordinates, count)


def target_lender_shortlist(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Shortlist lenders for each top-tier market by trailing four-quarter loan counts in and around it."""
    layers = Layers(spark, data_dir).sharing("lender_totals")
    top_markets = layers.opportunity_mart.where("opportunity_tier = 'Very High'")
    return shortlist.shortlist_lenders(
        top_markets,
        layers.lender_totals,
        cluster_lender_names(layers.loans_staged),
        count,
    )


def score_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for each of the mart's eight scores."""
    return score_review.describe_scores(Layers(spark, data_dir).opportunity_mart)


def score_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms of the mart's scores and of lender concentration for distribution charts."""
    layers = Layers(spark, data_dir)
    return score_review.bin_scores(layers.opportunity_mart, layers.lending_panel, bins)


def opportunity_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and average market metrics for each opportunity tier."""
    return score_review.profile_tiers(Layers(spark, data_dir).opportunity_mart)


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter market transitions between opportunity tiers."""
    return score_review.count_tier_transitions(Layers(spark, data_dir).opportunity_mart)


def market_score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each market's score volatility and how consistently it is rated high-opportunity."""
    return score_review.compute_score_stability(
        Layers(spark, data_dir).opportunity_mart
    )


def mart_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard KPIs for the whole mart and for its latest quarter."""
    layers = Layers(spark, data_dir)
    return dashboard.build_overview(
        layers.opportunity_mart, layers.latest_scored_period
    )


def county_opportunity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the mart by county and quarter for the map: mean score, maximum score and top sector."""
    return dashboard.build_county_map(Layers(spark, data_dir).opportunity_mart)


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each market's score in the latest quarter into points per component."""
    return dashboard.score_contributions(Layers(spark, data_dir).latest_mart)


def lender_concentration_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lender competition metrics for markets with loans in the latest quarter, ranked by final score."""
    return dashboard.build_competition_detail(Layers(spark, data_dir).latest_mart)


def mart_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard extract: allowlisted market metrics and display labels, with no borrower data."""
    layers = Layers(spark, data_dir)
    extract = dashboard.build_dashboard_extract(
        layers.opportunity_mart, layers.latest_scored_period
    )
    return dashboard.publish_extract(extract, Warehouse(spark, warehouse_dir))
