"""Lag, lead and rolling window expressions for time series."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TimeSeriesWindow:
    """Build SQL window expressions partitioned by ``keys`` and ordered by the integer column ``time``.

    All expressions share the same partitioning and ordering, so together they cost one shuffle and one sort.
    """

    keys: tuple[str, ...]
    time: str

    def earlier(self, expr: str, offset: int = 1) -> str:
        """Lag ``expr`` by ``offset`` rows, regardless of gaps between periods."""
        return self._over(f"lag({expr}, {offset})")

    def later(self, expr: str, offset: int = 1) -> str:
        """Lead ``expr`` by ``offset`` rows, regardless of gaps between periods."""
        return self._over(f"lead({expr}, {offset})")

    def trailing(self, agg_expr: str, window_size: int = 4) -> str:
        """Apply ``agg_expr`` over the last ``window_size`` rows, including the current row."""
        return self._over(agg_expr, f"ROWS {window_size - 1} PRECEDING")

    def so_far(self, agg_expr: str) -> str:
        """Apply ``agg_expr`` cumulatively, up to and including the current row."""
        return self._over(agg_expr, "ROWS UNBOUNDED PRECEDING")

    def periods_back(self, agg_expr: str, max_lag: int, min_lag: int) -> str:
        """Apply ``agg_expr`` over the range ``max_lag`` to ``min_lag`` calendar periods before the current row."""
        return self._over(
            agg_expr, f"RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
        )

    def _over(self, function: str, frame: str = "") -> str:
        return f"{function} OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.time} {frame})"
