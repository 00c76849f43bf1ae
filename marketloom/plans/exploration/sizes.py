"""Market size features and size-based confidence levels for growth rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.arithmetic import safe_divide
from marketloom.functions.expressions import aliased_exprs, label_by_threshold

# Minimum establishment count for each score confidence level.
CONFIDENCE_THRESHOLDS = {"high": 25, "medium": 10, "low": 5}

# Minimum market sizes used for sensitivity analysis.
SIZE_THRESHOLDS = (1, 5, 10, 25)

IS_EXTREME_GROWTH = "abs(oty_qtrly_estabs_pct_chg) > 100"

SIZE_RATIOS = {
    "employment_per_establishment": safe_divide(
        "avg_monthly_employment", "qtrly_estabs"
    ),
    "wages_per_establishment": safe_divide("total_qtrly_wages", "qtrly_estabs"),
    "wages_per_employee": safe_divide("total_qtrly_wages", "avg_monthly_employment"),
}
_FLAGS = {
    "small_market_flag": "qtrly_estabs < 10",
    "very_small_market_flag": "qtrly_estabs < 5",
    "zero_estabs_flag": "qtrly_estabs = 0",
    "missing_source_estabs_yoy_flag": "oty_qtrly_estabs_pct_chg IS NULL",
    "extreme_source_estabs_yoy_flag": IS_EXTREME_GROWTH,
}
SIZE_FEATURES = (*SIZE_RATIOS, *_FLAGS, "score_confidence")


def with_size_features(panel_df: DataFrame) -> DataFrame:
    """Add the ``SIZE_FEATURES`` columns. Flags are never null."""
    flags = {name: f"({condition}) IS TRUE" for name, condition in _FLAGS.items()}
    confidence = label_by_threshold("qtrly_estabs", CONFIDENCE_THRESHOLDS, "very_low")
    return panel_df.selectExpr(
        "*", *aliased_exprs(**SIZE_RATIOS, **flags, score_confidence=confidence)
    )
