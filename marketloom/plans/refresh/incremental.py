"""Incrementally merge census revisions and late-arriving loans into the stored panel and mart."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from marketloom.errors import MarketloomError
from marketloom.functions.expressions import aliased_exprs, sql_literal
from marketloom.grain import (
    MARKET_KEYS,
    MARKET_SORT_KEYS,
    MARKET_QUARTER_KEYS,
    MARKET_WINDOW,
)
from marketloom.operators.upsert import distinct_values, upsert, filter_by_keys
from marketloom.plans.models.census import (
    PANEL_COLUMNS,
    PANEL_MEASURES,
    stage_census,
    get_panel_upserts,
)
from marketloom.plans.models.dimensions import Dimensions
from marketloom.plans.models.growth import FEATURE_LOOKBACK, with_growth
from marketloom.plans.models.lending import lender_totals, build_lending_panel
from marketloom.plans.models.loans import (
    IS_USABLE,
    filter_by_approval_periods,
    stage_loans,
)
from marketloom.plans.models.mart import build_mart
from marketloom.plans.refresh.runs import RUN_LOG
from marketloom.sources.scratch import materialize, temporary_tables
from marketloom.sources.warehouse import Warehouse

PANEL = "merged_market_panel"
MART = "opportunity_mart"


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """Open a warehouse for merges. Raise if it is managed by full refreshes, as its other layers would become stale."""
    warehouse = Warehouse(spark, root)
    if warehouse.has(RUN_LOG):
        raise MarketloomError(
            f"{warehouse.root.path} is kept by full refreshes; merge into a warehouse of its own"
        )
    return warehouse


def store_panel(panel: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the market panel partitioned by quarter, so that merges rewrite only the affected partitions."""
    return warehouse.replace(
        PANEL, panel.select(*PANEL_COLUMNS), "period_id", MARKET_SORT_KEYS
    )


def store_mart(
    raw_loans: DataFrame, dimensions: Dimensions, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the full mart from the stored panel and ``raw_loans``, and write it partitioned by quarter."""
    mart = _score_panel(
        warehouse.read(PANEL), stage_loans(raw_loans, dimensions), dimensions
    )
    commit_metadata = {
        "panel": warehouse.partition_versions(PANEL),
        "loans": _get_load_watermark(raw_loans),
    }
    return warehouse.replace(MART, mart, "period_id", **commit_metadata)


@temporary_tables()
def merge_revisions(
    raw_revisions: DataFrame, dimensions: Dimensions, warehouse: Warehouse
) -> DataFrame:
    """Upsert raw census rows into the stored panel and return it. Stale and duplicate rows are ignored."""
    changes = materialize(
        get_panel_upserts(
            stage_census(raw_revisions, dimensions), warehouse.read(PANEL), dimensions
        )
    )
    return upsert(
        warehouse,
        PANEL,
        changes,
        MARKET_QUARTER_KEYS,
        "period_id",
        sort_by=MARKET_SORT_KEYS,
    )


@temporary_tables()
def refresh_mart(
    raw_loans: DataFrame, dimensions: Dimensions, warehouse: Warehouse
) -> DataFrame:
    """Rescore the quarters affected by panel changes or newly loaded loans, and return the stored mart.

    The mart's commit metadata records its inputs: each panel partition's version and the loan watermark (row count
    and latest load time). Changes are therefore detected regardless of which job updated the panel or where a previous
    run stopped. All quarters are rescored if the metadata is missing or the loan count does not reconcile with the watermark.
    """
    commit_metadata = warehouse.notes(MART)
    if not commit_metadata:
        return store_mart(raw_loans, dimensions, warehouse)
    watermark = commit_metadata["loans"]
    is_new = (
        f"loaded_at > TIMESTAMP_NTZ {sql_literal(watermark['latest'])}"
        if watermark["latest"]
        else "loaded_at IS NOT NULL"
    )
    new_loans = raw_loans.where(is_new)
    batch_watermark = _get_load_watermark(new_loans)
    total_rows = raw_loans.count()
    if watermark["rows"] + batch_watermark["rows"] != total_rows:
        return store_mart(raw_loans, dimensions, warehouse)

    panel = warehouse.read(PANEL).where("sector_code IS NOT NULL")
    versions = warehouse.partition_versions(PANEL)
    rewritten_periods = [
        period
        for period, version in versions.items()
        if commit_metadata["panel"].get(period) != version
    ]
    affected_periods = {
        *_find_affected_periods(panel, warehouse.read(MART), rewritten_periods),
        *distinct_values(
            stage_loans(new_loans, dimensions).where(IS_USABLE), "period_id"
        ),
    }
    rescored = score_quarters(
        panel, stage_loans(raw_loans, dimensions), dimensions, affected_periods
    )
    next_watermark = {
        "rows": total_rows,
        "latest": batch_watermark["latest"] or watermark["latest"],
    }
    return warehouse.replace_partitions(
        MART, rescored, "period_id", panel=versions, loans=next_watermark
    )


def score_quarters(
    panel: DataFrame,
    staged_loans: DataFrame,
    dimensions: Dimensions,
    periods: Collection[int],
) -> DataFrame:
    """Build the mart rows for ``periods`` using only their loans and the panel rows in their lookback windows.

    Scores are ranks within a peer group, so each quarter is scored in full. Lending aggregates are recomputed
    because loans have no ID, so double counting could not be detected. Lookback windows are row-based, so older
    history is also read for any series with a gap in the preceding quarters.
    """
    is_target_period = col("period_id").isin(sorted(periods))
    lookback_periods = {
        period - offset for period in periods for offset in range(FEATURE_LOOKBACK + 1)
    }
    in_lookback = col("period_id").isin(sorted(lookback_periods))
    lookback_rows = panel.where(in_lookback)
    preceding_count = expr(MARKET_WINDOW.periods_back("count(*)", FEATURE_LOOKBACK, 1))
    incomplete_series = lookback_rows.withColumn(
        "is_short", preceding_count < FEATURE_LOOKBACK
    ).where(col("is_short") & is_target_period)
    older_rows = panel.where(
        ~in_lookback & (col("period_id") < max(periods, default=None))
    )
    history = lookback_rows.union(
        filter_by_keys(
            older_rows,
            materialize(incomplete_series.select(*MARKET_KEYS)),
            MARKET_SORT_KEYS,
        )
    )
    return _score_panel(
        history,
        filter_by_approval_periods(staged_loans, periods),
        dimensions,
        is_target_period,
    )


def diff_panel(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare panel measures and label each row of ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    measures = f"struct({', '.join(PANEL_MEASURES)})"
    change_kind = f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier <=> {measures} THEN 'unchanged' ELSE 'updated' END"
    previous_measures = before.selectExpr(
        *MARKET_QUARTER_KEYS, *aliased_exprs(earlier=measures)
    )
    return after.join(previous_measures, list(MARKET_QUARTER_KEYS), "left").selectExpr(
        *PANEL_COLUMNS, *aliased_exprs(change_kind=change_kind)
    )


def diff_mart(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the main metrics of ``after``, labeling each row as ``inserted``, ``rescored`` or ``same_score``."""
    previous_scores = before.selectExpr(
        *MARKET_QUARTER_KEYS,
        *aliased_exprs(
            previous_final_score="final_opportunity_score",
            previous_tier="opportunity_tier",
        ),
    )
    change_kind = """
        CASE WHEN previous_tier IS NULL THEN 'inserted'
        WHEN previous_final_score = final_opportunity_score THEN 'same_score' ELSE 'rescored' END
    """
    # Force a sort-merge join: Spark underestimates a narrow projection of a wide, compressed table and would broadcast millions of rows.
    return after.join(
        previous_scores.hint("merge"), list(MARKET_QUARTER_KEYS), "left"
    ).selectExpr(
        *MARKET_QUARTER_KEYS,
        *"""
        qtrly_estabs sba_loan_count sba_gross_approval_amount ongoing_growth_score expected_growth_score
        underserved_score final_opportunity_score opportunity_tier previous_final_score previous_tier
        """.split(),
        *aliased_exprs(change_kind=change_kind),
    )


def _score_panel(
    panel: DataFrame,
    staged_loans: DataFrame,
    dimensions: Dimensions,
    quarters: Column | str = "true",
) -> DataFrame:
    return build_mart(
        with_growth(panel),
        build_lending_panel(lender_totals(staged_loans), dimensions),
        quarters=quarters,
    )


def _get_load_watermark(loans: DataFrame) -> dict:
    return (
        loans.selectExpr("count(*) AS rows", "string(max(loaded_at)) AS latest")
        .first()
        .asDict()
    )


def _find_affected_periods(
    panel: DataFrame, mart: DataFrame, rewritten_periods: list[str]
) -> list[int]:
    """Return the quarters with panel rows that differ from the mart, or with such a row in their lookback window."""
    keys = [*MARKET_KEYS, "period_id"]
    is_rewritten = col("period_id").cast("string").isin(rewritten_periods)
    panel_rows, mart_rows = (
        df.where(is_rewritten).select(*keys, *PANEL_MEASURES) for df in (panel, mart)
    )
    changed_keys = materialize(
        panel_rows.subtract(mart_rows).select(*keys, lit(True).alias("changed"))
    )
    candidate_rows = panel.where(
        col("period_id") >= changed_keys.agg(F.min("period_id")).first()[0]
    )
    changed_series = filter_by_keys(
        candidate_rows.select(*keys), changed_keys, MARKET_SORT_KEYS
    ).join(changed_keys, keys, "left")
    flagged_rows = changed_series.selectExpr(
        "period_id",
        *aliased_exprs(
            reached=MARKET_WINDOW.trailing("bool_or(changed)", FEATURE_LOOKBACK + 1)
        ),
    )
    return distinct_values(flagged_rows.where("reached"), "period_id")
