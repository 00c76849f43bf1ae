"""Freshness and completeness metrics for each source."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from marketloom.functions import codes
from marketloom.functions.expressions import aliased_exprs, sql_literal, aliased_columns
from marketloom.grain import COVERAGE_AGGREGATES
from marketloom.operators.joins import cross_join_summaries
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse

FRESHNESS_LOG = "source_freshness_log"

FRESHNESS_COLUMNS = """
    source_name raw_rows staged_rows model_rows latest_loaded_at latest_period_id latest_approval_date states
    counties sectors county_match_rate sector_mapping_rate freshness_status
""".split()


@dataclass(frozen=True)
class FreshnessSource:
    """A source's raw, staged and model layers, and its expected publication lag in quarters."""

    name: str
    raw: DataFrame
    staged: DataFrame
    model: DataFrame
    usual_lag: int


def measure_freshness(
    source: FreshnessSource, today: datetime.date | None = None
) -> DataFrame:
    """Return one row of freshness metrics. A source is ``STALE`` if it is more than ``usual_lag`` quarters behind."""
    as_of_date = f"DATE '{today.isoformat()}'" if today else "current_date()"
    expected_period = f"{codes.period_id(f'year({as_of_date})', f'quarter({as_of_date})')} - {source.usual_lag}"
    has_approval_date = "approval_date" in source.staged.columns
    metrics_df = cross_join_summaries(
        source.raw.agg(
            *aliased_columns(raw_rows="count(*)", latest_loaded_at="max(loaded_at)")
        ),
        source.staged.agg(
            *aliased_columns(
                staged_rows="count(*)",
                latest_period_id="max(period_id)",
                latest_approval_date=(
                    "max(approval_date)" if has_approval_date else "date(NULL)"
                ),
                county_match_rate="try_divide(count(county_fips), count(*))",
                sector_mapping_rate="try_divide(count(sector_code), count(*))",
            )
        ),
        source.model.agg(
            *aliased_columns(model_rows="count(*)", **COVERAGE_AGGREGATES)
        ),
    )
    status = f"CASE latest_period_id >= {expected_period} WHEN true THEN 'CURRENT' WHEN false THEN 'STALE' ELSE 'EMPTY' END"
    return metrics_df.selectExpr(
        "*",
        *aliased_exprs(source_name=sql_literal(source.name), freshness_status=status),
    ).select(*FRESHNESS_COLUMNS)


def record_freshness(metrics_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the metrics to the freshness log under a single check ID and return them."""
    metrics_df = materialize(metrics_df)
    audit_exprs = aliased_exprs(
        check_id=sql_literal(uuid4().hex), checked_at="localtimestamp()"
    )
    warehouse.append(FRESHNESS_LOG, metrics_df.selectExpr(*audit_exprs, "*"))
    return metrics_df
