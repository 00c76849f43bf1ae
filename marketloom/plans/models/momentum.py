"""Lending trends and momentum scores per market."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.arithmetic import (
    raise_on_overflow,
    percent_change,
    weighted_ratio,
)
from marketloom.functions.expressions import aliased_exprs, to_column_map
from marketloom.grain import MARKET_PERIOD_KEYS, PEER_WINDOW, MARKET_WINDOW
from marketloom.operators.joins import union_by_name
from marketloom.plans.models.lending import MONEY_TYPE
from marketloom.plans.models.mart import SCORING_V2, ScoringConfig, with_final_score

TRAILING_TOTALS = ("loans_4q", "loans_prior_4q", "amount_4q", "amount_prior_4q")
TREND_MEASURES = (*TRAILING_TOTALS, "loans_trend_pct", "amount_trend_pct")

# As in the penetration score, counts are weighted above amounts: a single large loan does not indicate a trend.
MOMENTUM_WEIGHTS = {"loans": 0.60, "amount": 0.40}
SCORING_WITH_MOMENTUM = ScoringConfig(
    "opportunity_score_v2_momentum", SCORING_V2.weights
)


def with_lending_trend(markets_df: DataFrame, lending_df: DataFrame) -> DataFrame:
    """Add lending totals for the trailing four calendar quarters and the prior four, plus the percent change.

    Lending rows are unioned into each market's time series, which includes quarters missing from
    the census and avoids a range join.
    """
    timeline_df = union_by_name(
        markets_df,
        lending_df.selectExpr(
            *MARKET_PERIOD_KEYS,
            "sba_loan_count AS new_loans",
            "sba_gross_approval_amount AS new_amount",
        ),
    )
    totals = {}
    for measure, data_type in (("loans", "BIGINT"), ("amount", MONEY_TYPE)):
        for suffix, max_lag, min_lag in (("4q", 3, 0), ("prior_4q", 7, 4)):
            total = MARKET_WINDOW.periods_back(f"sum(new_{measure})", max_lag, min_lag)
            totals[f"{measure}_{suffix}"] = f"CAST(coalesce({total}, 0) AS {data_type})"
    cents = [
        raise_on_overflow(f"try_cast({amount} * 100 AS BIGINT)", "false")
        for amount in ("amount_4q", "amount_prior_4q")
    ]
    change_exprs = aliased_exprs(
        loans_trend_pct=percent_change("loans_4q", "loans_prior_4q", 2),
        amount_trend_pct=percent_change(*cents, 2),
    )
    return (
        timeline_df.selectExpr("*", *aliased_exprs(**totals))
        .where("new_loans IS NULL")
        .selectExpr(*markets_df.columns, *totals, *change_exprs)
    )


def with_momentum_score(trends_df: DataFrame) -> DataFrame:
    """Compute ``lending_momentum_score`` from the output of ``with_lending_trend``.

    Changes are normalized by both years' combined lending, so they are defined even with no prior
    loans. The count change is divided by its Poisson standard deviation: 20 to 40 loans is a stronger
    signal than 1 to 2. Growing markets score 50 to 100 by rank among growing peers, and shrinking
    markets score 0 to 50 by rank among shrinking peers. Flat or no lending scores exactly 50.
    """
    change_exprs = {
        "loans_pace": "try_divide(sign(loans_4q - loans_prior_4q) * pow(loans_4q - loans_prior_4q, 2), "
        "loans_4q + loans_prior_4q)",
        "amount_pace": "try_divide(double(100 * (amount_4q - amount_prior_4q)), "
        "double(100 * (abs(amount_4q) + abs(amount_prior_4q))))",
    }
    rank_exprs = {}
    for measure in MOMENTUM_WEIGHTS:
        change_col = f"{measure}_pace"
        shrinking_count, flat_count, growing_count = (
            PEER_WINDOW.overall(f"count_if({change_col} {op} 0)") for op in "<=>"
        )
        # Offset of the market's midrank from the neutral point, in half-rank units.
        rank_offset = (
            f"{PEER_WINDOW.doubled_position(change_col)} - 1 - 2 * {shrinking_count}"
        )
        rank_exprs[f"{measure}_lead"] = (
            f"CASE WHEN {change_col} > 0 THEN {rank_offset} - 2 * {flat_count} WHEN {change_col} < 0 THEN {rank_offset} ELSE 0 END"
        )
        rank_exprs[f"{measure}_steps"] = (
            f"2 * CASE WHEN {change_col} > 0 THEN {growing_count} WHEN {change_col} < 0 THEN {shrinking_count} ELSE 1 END"
        )
    terms = {
        "(loans_steps + loans_lead) * amount_steps": MOMENTUM_WEIGHTS["loans"],
        "(amount_steps + amount_lead) * loans_steps": MOMENTUM_WEIGHTS["amount"],
    }
    score = weighted_ratio(terms, "loans_steps * amount_steps", 2, factor=50)
    return (
        trends_df.selectExpr("*", *aliased_exprs(**change_exprs))
        .selectExpr("*", *aliased_exprs(**rank_exprs))
        .withColumns(to_column_map(lending_momentum_score=score))
        .drop(*change_exprs, *rank_exprs)
    )


def rescore_with_momentum(
    mart_df: DataFrame,
    lending_df: DataFrame,
    scoring: ScoringConfig = SCORING_WITH_MOMENTUM,
) -> DataFrame:
    """Rescore the mart with computed lending momentum, keeping the baseline score and tier for comparison."""
    baseline_df = mart_df.selectExpr(
        "*",
        "final_opportunity_score AS baseline_score",
        "opportunity_tier AS baseline_tier",
    )
    return with_final_score(
        with_momentum_score(with_lending_trend(baseline_df, lending_df)), scoring
    ).selectExpr(
        "scoring_version",
        *MARKET_PERIOD_KEYS,
        *TREND_MEASURES,
        *"lending_momentum_score final_opportunity_score opportunity_tier baseline_score baseline_tier".split(),
    )
