"""The opportunity mart: markets with high growth and low lending penetration score highest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from marketloom.functions.arithmetic import (
    weighted_score,
    safe_divide,
    weighted_ratio,
    to_integer_weights,
)
from marketloom.functions.expressions import (
    aliased_exprs,
    label_by_threshold,
    to_column_map,
    sql_literal,
    map_values,
)
from marketloom.grain import MARKET_PERIOD_KEYS, PEER_WINDOW
from marketloom.operators.reshaping import apply_with_passthrough
from marketloom.plans.models.growth import FEATURES, GROWTH_COLUMNS, with_features
from marketloom.plans.models.lending import LENDING_MEASURES
from marketloom.plans.models.scores import GROWTH_RESULTS, with_growth_scores

SCORES = (
    "ongoing_growth_score",
    "expected_growth_score",
    "lending_penetration_score",
    "low_lending_penetration_score",
    "underserved_score",
    "lender_fragmentation_score",
    "lending_momentum_score",
    "final_opportunity_score",
)


@dataclass(frozen=True)
class ScoringConfig:
    """Versioned component weights for the final score. Changing the weights requires a new version name."""

    version: str
    weights: Mapping[str, float]

    def __post_init__(self) -> None:
        unknown_scores = set(self.weights) - set(SCORES[:-1])
        if unknown_scores:
            raise ValueError(f"not component scores: {sorted(unknown_scores)}")
        integer_weights, denominator = to_integer_weights(self.weights)
        if (
            sum(integer_weights.values()) != denominator
            or min(integer_weights.values()) < 0
        ):
            raise ValueError("weights must not be negative and must add up to 1")


# Weights and tier lower bounds for the scoring versions.
SCORING_V1 = ScoringConfig(
    "opportunity_score_v1",
    {
        "ongoing_growth_score": 0.35,
        "expected_growth_score": 0.35,
        "underserved_score": 0.30,
    },
)
SCORING_V2 = ScoringConfig(
    "opportunity_score_v2",
    {
        "ongoing_growth_score": 0.30,
        "expected_growth_score": 0.30,
        "underserved_score": 0.25,
        "lender_fragmentation_score": 0.10,
        "lending_momentum_score": 0.05,
    },
)
UNDERSERVED_WEIGHTS = {
    "expected_growth_score": 0.55,
    "ongoing_growth_score": 0.25,
    "low_lending_penetration_score": 0.20,
}
PENETRATION_WEIGHTS = {
    "sba_loans_per_100_establishments": 0.60,
    "sba_dollars_per_establishment": 0.40,
}
NEUTRAL_SCORE = "50D"
OPPORTUNITY_TIERS = {"Very High": 85, "High": 70, "Moderate": 55, "Watchlist": 40}
RECOMMENDATIONS = {
    "Very High": "Prioritize for near-term market expansion review",
    "High": "Strong candidate for sales and lending opportunity analysis",
    "Moderate": "Monitor and compare against neighboring counties/industries",
    "Watchlist": "Watchlist only; needs stronger growth or lending signal",
    "Low": "Low priority under current scoring version",
}

IS_HIGH_OPPORTUNITY = "opportunity_tier IN ('Very High', 'High')"
NO_LENDING_LABEL = "No SBA activity"

MART_COLUMNS = (
    "scoring_version",
    *GROWTH_COLUMNS,
    *GROWTH_RESULTS,
    *LENDING_MEASURES,
    *PENETRATION_WEIGHTS,
    *SCORES[2:],
    "opportunity_tier",
    "recommendation",
)

_ZERO_FILL_COLUMNS = """
    sba_loan_count sba_gross_approval_amount sba_initial_approval_amount sba_current_approval_amount
    sba_jobs_supported active_lender_count loans_missing_lender_name top_lender_loan_count
    top_lender_gross_approval_amount
""".split()

_PENETRATION_INPUTS = (
    *PEER_WINDOW.keys,
    *"qtrly_estabs sba_loan_count sba_gross_approval_amount lender_hhi_by_amount".split(),
)


def with_lending(markets_df: DataFrame, lending_df: DataFrame) -> DataFrame:
    """Left join lending measures by market-quarter, keeping markets without loans and dropping unmatched lending."""
    measures = [
        measure for measure in lending_df.columns if measure in LENDING_MEASURES
    ]
    defaults = {
        **dict.fromkeys(_ZERO_FILL_COLUMNS, "0"),
        "lender_concentration_tier": sql_literal(NO_LENDING_LABEL),
    }
    return markets_df.join(
        lending_df.selectExpr(*MARKET_PERIOD_KEYS, *measures),
        list(MARKET_PERIOD_KEYS),
        "left",
    ).withColumns(
        to_column_map(
            **{
                name: f"coalesce({name}, {defaults[name]})"
                for name in measures
                if name in defaults
            }
        )
    )


def with_penetration(markets_df: DataFrame) -> DataFrame:
    """Add lending per establishment, peer-ranked penetration scores and the lender fragmentation score."""
    # Integer-valued operands make mathematically equal ratios produce the same double, so they tie when ranked.
    ratios = aliased_exprs(
        sba_loans_per_100_establishments=safe_divide(
            "100 * sba_loan_count", "qtrly_estabs"
        ),
        sba_dollars_per_establishment=safe_divide(
            "100 * sba_gross_approval_amount", "100D * qtrly_estabs"
        ),
    )
    ranks = {
        f"{ratio}_beaten": PEER_WINDOW.smaller(f"coalesce({ratio}, 0)")
        for ratio in PENETRATION_WEIGHTS
    }
    rank_weights = dict(zip(ranks, PENETRATION_WEIGHTS.values(), strict=True))
    inverted_rank_weights = {
        f"rivals - {rank}": weight for rank, weight in rank_weights.items()
    }
    fragmentation = "rint((1 - least(lender_hhi_by_amount, 1)) * 10000) / 100"
    scores = aliased_exprs(
        lending_penetration_score=weighted_ratio(rank_weights, "rivals", 2, factor=100),
        low_lending_penetration_score=weighted_ratio(
            inverted_rank_weights, "rivals", 2, factor=100
        ),
        lender_fragmentation_score=f"IF(lender_hhi_by_amount IS NULL, {NEUTRAL_SCORE}, {fragmentation})",
    )
    return (
        PEER_WINDOW.spread(markets_df)
        .selectExpr("*", *ratios)
        .selectExpr("*", *aliased_exprs(**ranks, rivals=PEER_WINDOW.rivals()))
        .selectExpr(f"* EXCEPT (rivals, {', '.join(ranks)})", *scores)
    )


def with_final_score(markets_df: DataFrame, scoring: ScoringConfig) -> DataFrame:
    """Compute the final score from its components and set the version, tier, recommendation and ``scored_at``."""
    scored_df = markets_df.withColumns(
        to_column_map(
            scoring_version=sql_literal(scoring.version),
            scored_at="localtimestamp()",
            final_opportunity_score=weighted_score(scoring.weights),
        )
    )
    return scored_df.withColumns(
        to_column_map(
            opportunity_tier=label_by_threshold(
                "final_opportunity_score", OPPORTUNITY_TIERS, "Low"
            )
        )
    ).withColumns(
        to_column_map(recommendation=map_values("opportunity_tier", RECOMMENDATIONS))
    )


def with_opportunity(
    markets_df: DataFrame, scoring: ScoringConfig = SCORING_V1
) -> DataFrame:
    """Add the remaining scores to markets that already have growth scores and lending measures."""
    components_df = with_penetration(markets_df).selectExpr(
        "*",
        *aliased_exprs(
            underserved_score=weighted_score(UNDERSERVED_WEIGHTS),
            lending_momentum_score=NEUTRAL_SCORE,
        ),
    )
    return with_final_score(components_df, scoring)


def build_mart(
    growth_df: DataFrame,
    lending_df: DataFrame,
    whole: bool = True,
    quarters: Column | str = "true",
) -> DataFrame:
    """Build the mart from the growth and lending panels, joining first so all eleven peer ranks share one shuffle.

    ``whole`` does not affect the result: ``True`` is faster for writing the full mart, while ``False``
    lets Spark prune columns that a report does not read. ``quarters`` is a predicate on ``period_id``;
    rows that do not match are used only as history for the features.
    """

    def add_scores(markets_df: DataFrame) -> DataFrame:
        return with_opportunity(with_growth_scores(markets_df))

    markets_df = with_lending(with_features(growth_df), lending_df).where(quarters)
    scored_df = (
        apply_with_passthrough(
            markets_df, (*_PENETRATION_INPUTS, *FEATURES), add_scores
        )
        if whole
        else add_scores(markets_df)
    )
    return scored_df.selectExpr(*MART_COLUMNS, "scored_at")


def build_mart_from_scores(
    growth_scores_df: DataFrame, lending_df: DataFrame
) -> DataFrame:
    """Build the mart from stored growth scores."""
    return with_opportunity(with_lending(growth_scores_df, lending_df)).selectExpr(
        *MART_COLUMNS, "scored_at"
    )
