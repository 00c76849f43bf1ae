"""Compute growth metrics and time-series features for each market."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.arithmetic import (
    exact_difference,
    raise_on_overflow,
    percent_change,
    rounded_wide_ratio,
    to_minor_units,
)
from marketloom.functions.expressions import aliased_exprs
from marketloom.grain import MARKET_QUARTER_KEYS, MARKET_WINDOW
from marketloom.plans.models.census import MARKET_COLUMNS, PANEL_MEASURES


@dataclass(frozen=True)
class Measure:
    """A panel column, with the name prefix for its derived columns and its number of decimal places."""

    name: str
    column: str
    places: int = 0

    def trailing_mean(self, decimal_places: int) -> str:
        """Return a SQL expression for the four-row rolling mean, ignoring nulls."""
        total = MARKET_WINDOW.trailing(
            f"try_sum({to_minor_units(self.column, self.places)})"
        )
        count = self.trailing_count()
        return rounded_wide_ratio(
            raise_on_overflow(total, f"{count} = 0"),
            f"{count} * {10**self.places}",
            decimal_places,
        )

    def trailing_deviation(self, decimal_places: int) -> str:
        """Return a SQL expression for the four-row rolling sample standard deviation, ignoring nulls."""
        stddev = MARKET_WINDOW.trailing(
            f"stddev_samp({to_minor_units(self.column, self.places)})"
        )
        return f"(rint({stddev} * {10 ** (decimal_places - self.places)}) / {10**decimal_places})"

    def trailing_count(self) -> str:
        """Return a SQL expression for the four-row rolling count of non-null values."""
        return MARKET_WINDOW.trailing(f"count({self.column})")


MEASURES = (
    Measure("estabs", "qtrly_estabs"),
    Measure("employment", "avg_monthly_employment", places=2),
    Measure("wages", "total_qtrly_wages"),
)

GROWTH_MEASURES = (
    *(
        f"{measure.name}_{suffix}"
        for measure in MEASURES
        for suffix in ("prev_qtr", "qoq_pct_chg")
    ),
    *(f"{measure.name}_4q_avg" for measure in MEASURES),
    "growth_signal_flag",
)
GROWTH_COLUMNS = (*MARKET_COLUMNS, *PANEL_MEASURES, *GROWTH_MEASURES)

FEATURES = (
    "estabs_yoy",
    "estabs_qoq",
    "employment_qoq",
    "wages_yoy",
    "establishment_scale",
    "estabs_4q_trend",
    "estabs_acceleration",
    "employment_4q_trend",
    "estabs_stability",
)

# Features are rounded so that mathematically equal values tie when ranked.
FEATURE_DECIMAL_PLACES = 6

# Number of preceding rows in a series needed to compute a row's features.
FEATURE_LOOKBACK = 4

_GROWTH_SIGNAL = """
    CASE
        WHEN estabs_prev_qtr IS NULL THEN 'insufficient_history'
        WHEN estabs_qoq_pct_chg > 0 AND oty_qtrly_estabs_pct_chg > 0 AND (employment_qoq_pct_chg < 0) IS NOT TRUE
            THEN 'positive_growth'
        WHEN estabs_qoq_pct_chg < 0 AND oty_qtrly_estabs_pct_chg < 0 THEN 'negative_growth'
        ELSE 'mixed_growth'
    END
"""


def with_growth(panel: DataFrame) -> DataFrame:
    """Filter to markets with a mapped sector and add changes from the previous row, rolling means and growth signal."""
    window_exprs, change_exprs = {}, {}
    for measure in MEASURES:
        lag_column = f"{measure.name}_prev_qtr"
        window_exprs[lag_column] = MARKET_WINDOW.earlier(measure.column)
        window_exprs[f"{measure.name}_4q_avg"] = measure.trailing_mean(2)
        change_exprs[f"{measure.name}_qoq_pct_chg"] = percent_change(
            measure.column, lag_column, 2, measure.places
        )
    return (
        panel.where("sector_code IS NOT NULL")
        .selectExpr("*", *aliased_exprs(**window_exprs))
        .selectExpr("*", *aliased_exprs(**change_exprs))
        .selectExpr("*", *aliased_exprs(growth_signal_flag=_GROWTH_SIGNAL))
    )


def with_features(growth: DataFrame) -> DataFrame:
    """Add the nine ``FEATURES`` columns. Higher is better for all of them."""
    quarterly_change = Measure("estabs_qoq", "estabs_qoq_pct_chg", places=2)
    window_exprs = {
        "earlier_change": MARKET_WINDOW.earlier("estabs_qoq_pct_chg"),
        "earlier_estabs_avg": MARKET_WINDOW.earlier("estabs_4q_avg"),
        "earlier_employment_avg": MARKET_WINDOW.earlier("employment_4q_avg"),
        "volatility": quarterly_change.trailing_deviation(FEATURE_DECIMAL_PLACES),
    }
    feature_exprs = aliased_exprs(
        estabs_yoy=f"round(oty_qtrly_estabs_pct_chg, {FEATURE_DECIMAL_PLACES})",
        estabs_qoq="estabs_qoq_pct_chg",
        employment_qoq="employment_qoq_pct_chg",
        wages_yoy=f"round(oty_total_qtrly_wages_pct_chg, {FEATURE_DECIMAL_PLACES})",
        establishment_scale="double(qtrly_estabs)",
        estabs_4q_trend=percent_change(
            "estabs_4q_avg", "earlier_estabs_avg", FEATURE_DECIMAL_PLACES, 2
        ),
        estabs_acceleration=exact_difference("estabs_qoq_pct_chg", "earlier_change", 2),
        employment_4q_trend=percent_change(
            "employment_4q_avg", "earlier_employment_avg", FEATURE_DECIMAL_PLACES, 2
        ),
        estabs_stability="0 - volatility",
    )
    return (
        growth.selectExpr("*", *aliased_exprs(**window_exprs))
        .selectExpr("*", *feature_exprs)
        .drop(*window_exprs)
    )


def compute_calendar_growth(growth: DataFrame) -> DataFrame:
    """Compute percent changes from exactly one and four calendar quarters earlier, null if that quarter is missing."""
    window_exprs = {"previous_period": MARKET_WINDOW.earlier("period_id")}
    change_exprs = {}
    for measure in MEASURES:
        for comparison, offset in (("qoq", 1), ("yoy", 4)):
            base_column = f"{measure.name}_{comparison}_base"
            window_exprs[base_column] = MARKET_WINDOW.periods_back(
                f"max({measure.column})", offset, offset
            )
            change_exprs[f"{measure.name}_calendar_{comparison}_pct"] = percent_change(
                measure.column, base_column, 2, measure.places
            )
    return growth.selectExpr("*", *aliased_exprs(**window_exprs)).selectExpr(
        *MARKET_QUARTER_KEYS,
        *aliased_exprs(
            missing_quarters_before="period_id - previous_period - 1", **change_exprs
        ),
    )
