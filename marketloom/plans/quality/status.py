"""Current status and history of data quality check results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array

from marketloom.functions.expressions import (
    aliased_exprs,
    sql_literal,
    sql_literal_list,
    aliased_columns,
)
from marketloom.operators.checks import CheckSuite
from marketloom.operators.joins import union_by_name
from marketloom.plans.quality.suites import CoverageThresholds, build_model_suites
from marketloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATUS_TABLE = "dq_current_status"
HISTORY_TABLE = "dq_results_log"
SEVERITIES = ("ERROR", "WARN", "INFO")
SUITE_VIEWS = {
    "QCEW": "dq_growth_checks",
    "SBA": "dq_lending_checks",
    "MART": "dq_mart_checks",
}


def run_all_checks(
    scores: DataFrame,
    lending: DataFrame,
    mart: DataFrame,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Run all 32 checks across the three models and return the results."""
    return combine_suite_results(build_model_suites(scores, lending, mart, coverage))


def combine_suite_results(suites: Sequence[CheckSuite]) -> DataFrame:
    """Union the suite results and add ``review_order``, ranking failures first and then by descending severity."""
    results = union_by_name(*(suite.results() for suite in suites))
    order_by = f"status = 'PASS', array_position(array({sql_literal_list(SEVERITIES)}), severity), check_group, check_name"
    return results.selectExpr(
        *aliased_exprs(review_order=f"row_number() OVER (ORDER BY {order_by})"), "*"
    )


def record_status(results: DataFrame, warehouse: Warehouse, run_id: str) -> DataFrame:
    """Overwrite the status table with ``results``, append them to the history table, and log any failures."""
    current_status = warehouse.replace(STATUS_TABLE, results)
    audit_columns = aliased_exprs(
        check_id=f"concat({sql_literal(run_id)}, '/', check_name)",
        run_id=sql_literal(run_id),
        checked_at="localtimestamp()",
    )
    warehouse.append(HISTORY_TABLE, current_status.selectExpr(*audit_columns, "*"))
    failed_checks = (
        get_failed_checks(current_status)
        .agg(sort_array(collect_list("check_name")))
        .first()[0]
    )
    if failed_checks:
        log.warning(
            "%d quality checks failed: %s", len(failed_checks), ", ".join(failed_checks)
        )
    return current_status


def register_suite_views(results: DataFrame) -> None:
    """Register each suite's results as a temporary view."""
    for group, view in SUITE_VIEWS.items():
        results.where(col("check_group") == group).drop(
            "review_order"
        ).createOrReplaceTempView(view)


def get_failed_checks(results: DataFrame) -> DataFrame:
    """Return the failed checks, regardless of severity."""
    return results.where("status = 'FAIL'")


def summarize_status(results: DataFrame) -> DataFrame:
    """Count checks by model, severity and status."""
    return results.groupBy("check_group", "severity", "status").agg(
        *aliased_columns(checks="count(*)")
    )
