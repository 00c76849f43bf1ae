"""Quality gate that publishes market-quarters to the dashboard only if they pass the critical checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.grain import MARKET_QUARTER_KEYS
from marketloom.operators.joins import join_summary, union_by_name
from marketloom.plans.models.layers import latest_period
from marketloom.plans.quality import status
from marketloom.plans.quality.suites import CoverageThresholds, build_model_suites
from marketloom.plans.reports.dashboard import build_dashboard_extract, publish_extract
from marketloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "mart_quarantine"
_OUTPUT_COLUMNS = (
    "scoring_version",
    *MARKET_QUARTER_KEYS,
    "final_opportunity_score",
    "opportunity_tier",
)


def validate_and_publish(
    scores: DataFrame,
    lending: DataFrame,
    mart: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Validate the three stored models, publish the valid rows, and return every mart row's ``release_status``.

    Rows that fail an ``ERROR`` check are ``quarantined``. If a table-level ``ERROR`` check fails, the rest are ``held``.
    Warnings do not block publishing. If no rows can be published, the previous extract is left unchanged.
    """
    suites = build_model_suites(scores, lending, mart, coverage)
    results = status.record_status(
        status.combine_suite_results(suites), warehouse, run_id
    )
    status.register_suite_views(results)
    critical_checks = [
        check for suite in suites for check in suite.checks if check.severity == "ERROR"
    ]
    table_check_names = [check.name for check in critical_checks if not check.broken_by]
    is_held = (
        not status.get_failed_checks(results)
        .where(col("check_name").isin(table_check_names))
        .isEmpty()
    )

    violations = (
        union_by_name(
            *(suite.broken_rows(MARKET_QUARTER_KEYS, "ERROR") for suite in suites)
        )
        .groupBy(*MARKET_QUARTER_KEYS)
        .agg(
            *aliased_columns(
                failed_checks="array_join(sort_array(collect_set(check_name)), ',')"
            )
        )
    )
    status_expr = f"CASE WHEN failed_checks IS NOT NULL THEN 'quarantined' WHEN {is_held} THEN 'held' ELSE 'published' END"
    mart_with_status = join_summary(
        mart, violations, list(MARKET_QUARTER_KEYS), "left"
    ).selectExpr("*", *aliased_exprs(release_status=status_expr))
    warehouse.replace(
        QUARANTINE_TABLE,
        mart_with_status.where("failed_checks IS NOT NULL").select(
            *_OUTPUT_COLUMNS, "failed_checks"
        ),
    )

    publishable_rows = mart_with_status.where("release_status = 'published'")
    if publishable_rows.isEmpty():
        log.warning("no row passed the checks; the last extract stays")
    else:
        publish_extract(
            build_dashboard_extract(publishable_rows, latest_period(mart)), warehouse
        )
    return mart_with_status.select(*_OUTPUT_COLUMNS, "release_status", "failed_checks")
