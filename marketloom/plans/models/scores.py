"""Growth scores that rank each market against other counties in the same industry and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.arithmetic import rounded_ratio, weighted_ratio
from marketloom.functions.expressions import (
    aliased_exprs,
    label_by_threshold,
    sql_literal,
)
from marketloom.grain import MARKET_PERIOD_KEYS, PEER_WINDOW
from marketloom.plans.models.growth import FEATURES

GROWTH_VERSION = "qcew_growth_v1"

# Weight of each feature's percentile rank in the two scores, and the tier lower bounds.
GROWTH_WEIGHTS = {
    "ongoing": {
        "estabs_yoy": 0.35,
        "estabs_qoq": 0.15,
        "employment_qoq": 0.15,
        "wages_yoy": 0.15,
        "establishment_scale": 0.20,
    },
    "expected": {
        "estabs_4q_trend": 0.35,
        "estabs_acceleration": 0.20,
        "employment_4q_trend": 0.20,
        "wages_yoy": 0.10,
        "estabs_stability": 0.15,
    },
}
GROWTH_TIERS = {"very_high": 80, "high": 60, "moderate": 40, "low": 20}

GROWTH_RESULTS = (
    "ongoing_growth_score",
    "expected_growth_score",
    "ongoing_growth_tier",
    "expected_growth_tier",
)
SCORE_COLUMNS = (
    "scoring_version",
    *MARKET_PERIOD_KEYS,
    *(f"{feature}_component_score" for feature in FEATURES),
    *GROWTH_RESULTS,
)


def with_growth_scores(featured: DataFrame) -> DataFrame:
    """Replace ``FEATURES`` with component scores, both growth scores, their tiers, the version and ``scored_at``.

    Features are imputed with the peer median and winsorized at 5% per tail, so missing values and
    outliers from tiny markets do not dominate a score. Ranks remain integers until the final step.
    """
    ranks = {feature: PEER_WINDOW.smaller(f"{feature}_clamped") for feature in FEATURES}
    scores = {
        f"{feature}_component_score": rounded_ratio(feature, "rivals", 2, factor=100)
        for feature in FEATURES
    }
    tiers = {}
    for score_type, weights in GROWTH_WEIGHTS.items():
        scores[f"{score_type}_growth_score"] = weighted_ratio(
            weights, "rivals", 2, factor=100
        )
        tiers[f"{score_type}_growth_tier"] = label_by_threshold(
            f"{score_type}_growth_score", GROWTH_TIERS, "very_low"
        )
    passthrough_cols = [column for column in featured.columns if column not in FEATURES]
    return (
        PEER_WINDOW.winsorize(
            PEER_WINDOW.spread(featured),
            FEATURES,
            tail_percent=5,
            fill_with_median=True,
        )
        .selectExpr(
            *passthrough_cols, *aliased_exprs(rivals=PEER_WINDOW.rivals(), **ranks)
        )
        .selectExpr(*passthrough_cols, *aliased_exprs(**scores))
        .selectExpr(
            "*",
            *aliased_exprs(
                **tiers,
                scoring_version=sql_literal(GROWTH_VERSION),
                scored_at="localtimestamp()",
            ),
        )
    )
