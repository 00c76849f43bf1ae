"""Point-in-time backtest: score each quarter using only the data loaded at the time and evaluate tier outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions import codes
from marketloom.functions.arithmetic import exact_mean
from marketloom.functions.expressions import (
    aliased_exprs,
    to_column_map,
    aliased_columns,
)
from marketloom.grain import MARKET_KEYS, MARKET_PERIOD_KEYS
from marketloom.operators.quantiles import exact_percentiles
from marketloom.plans.models.census import DEDUP_ORDER_EXPR
from marketloom.plans.models.dimensions import Dimensions
from marketloom.plans.models.growth import (
    FEATURE_LOOKBACK,
    compute_calendar_growth,
    with_features,
    with_growth,
)
from marketloom.plans.models.lending import lender_totals, build_lending_panel
from marketloom.plans.models.mart import with_lending, with_opportunity
from marketloom.plans.models.scores import with_growth_scores
from marketloom.sources.scratch import materialize

_MARKET_PERIOD_KEY = [*MARKET_KEYS, "period_id"]
_TIER_KEY = ["period_id", "opportunity_tier"]


def score_vintages(
    staged_census: DataFrame,
    staged_loans: DataFrame,
    dimensions: Dimensions,
    lag: int = 3,
) -> DataFrame:
    """Compute each quarter's final scores and tiers as of the start of the quarter ``lag`` quarters later.

    Rows with no load timestamp are treated as always available. All vintages are computed in a single pass:
    each is a separate time series with its own copy of the rows in the feature lookback window, using the
    versions that were current at the time.
    """
    known_from = f"greatest(period_id, {codes.period_id('year(loaded_at)', 'quarter(loaded_at)')} - {lag - 1})"
    replaced_at = f"lead(known_from) OVER (PARTITION BY {', '.join(_MARKET_PERIOD_KEY)} ORDER BY known_from)"
    as_of_condition = "v.period_id <= vintage AND v.known_from <= vintage AND (v.replaced_at <= vintage) IS NOT TRUE"
    # The collected list is bounded: a market has at most one version per reporting quarter and load quarter.
    histories = (
        staged_census.where("period_id IS NOT NULL AND sector_code IS NOT NULL")
        .groupBy(*MARKET_PERIOD_KEYS, *aliased_columns(known_from=known_from))
        .agg(*aliased_columns(figures=f"max({DEDUP_ORDER_EXPR})"))
        .repartition(*MARKET_KEYS)
        .selectExpr("*", *aliased_exprs(replaced_at=replaced_at))
        .groupBy(*MARKET_KEYS)
        .agg(
            *aliased_columns(
                versions="collect_list(struct(period_id, year, quarter, known_from, replaced_at, figures))"
            )
        )
        .selectExpr(
            "*",
            "explode(filter(versions, v -> v.known_from = v.period_id).period_id) AS vintage",
        )
        .selectExpr(
            "struct(county_fips, vintage) AS county_fips",
            "qcew_industry_code",
            f"inline(slice(sort_array(filter(versions, v -> {as_of_condition}), false), 1, {FEATURE_LOOKBACK + 1}))",
        )
        .select(*MARKET_PERIOD_KEYS, "figures.*")
    )
    features = (
        with_features(with_growth(dimensions.with_sector(histories)))
        .where("period_id = county_fips.vintage")
        .withColumns(to_column_map(county_fips="county_fips.county_fips"))
    )
    lending = build_lending_panel(
        lender_totals(staged_loans.where(f"{known_from} = period_id")), dimensions
    )
    scored = with_opportunity(with_growth_scores(with_lending(features, lending)))
    return scored.select(
        *_MARKET_PERIOD_KEY, "final_opportunity_score", "opportunity_tier"
    )


def compute_tier_outcomes(
    vintages: DataFrame, mart: DataFrame, lending: DataFrame
) -> DataFrame:
    """For each vintage quarter and tier, count markets whose tier differs in the current ``mart`` and summarize
    growth and loans over the next four quarters. ``mart`` is scanned twice."""
    forward_growth = compute_calendar_growth(mart).selectExpr(
        *MARKET_KEYS,
        *aliased_exprs(
            period_id=f"{codes.period_id('year', 'quarter')} - 4",
            growth="estabs_calendar_yoy_pct",
        ),
    )
    forward_loans = (
        lending.selectExpr(
            *MARKET_KEYS,
            "sba_loan_count",
            "explode(sequence(period_id - 4, period_id - 1)) AS period_id",
        )
        .groupBy(*_MARKET_PERIOD_KEY)
        .agg(*aliased_columns(loans="sum(sba_loan_count)"))
    )
    market_outcomes = materialize(
        vintages.join(
            mart.selectExpr(*_MARKET_PERIOD_KEY, "opportunity_tier AS tier_today"),
            _MARKET_PERIOD_KEY,
        )
        .join(forward_growth, _MARKET_PERIOD_KEY, "left")
        .join(forward_loans, _MARKET_PERIOD_KEY, "left")
        .drop(*MARKET_KEYS)
    )
    summary_aggs = {
        "markets": "count(*)",
        "avg_final_score": exact_mean("final_opportunity_score"),
        "retiered_markets": "count_if(tier_today <> opportunity_tier)",
        "observed_markets": "count(growth)",
        "mean_growth_pct": exact_mean("growth"),
    }
    outcome_aggs = {
        "positive_growth_rate": "try_divide(count_if(growth > 0), count(growth))",
        "loans_next_4q": "coalesce(sum(loans), 0)",
    }
    return (
        market_outcomes.groupBy(*_TIER_KEY)
        .agg(*aliased_columns(**summary_aggs, **outcome_aggs))
        .join(
            exact_percentiles(market_outcomes, ["growth"], [50], _TIER_KEY),
            _TIER_KEY,
            "left",
        )
        .selectExpr(
            *_TIER_KEY, *summary_aggs, "p50 AS median_growth_pct", *outcome_aggs
        )
    )
