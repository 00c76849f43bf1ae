"""Entry points for data quality checks and model validation."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.joins import union_by_name
from marketloom.plans.exploration.findings import compute_summary_metrics
from marketloom.plans.models.layers import Layers
from marketloom.plans.models.loans import MATCH_FLAGS
from marketloom.plans.models.mart import with_lending, with_opportunity
from marketloom.plans.quality import freshness, release, status, suites, validation
from marketloom.plans.quality.suites import CoverageThresholds
from marketloom.session import run_concurrently
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse


def _load_checked_columns(layers: Layers, name: str) -> DataFrame:
    return layers.scannable(name, suites.CHECKED_COLUMNS[name])


def _run_all_checks(
    spark: SparkSession, data_dir: str, coverage: CoverageThresholds
) -> DataFrame:
    layers = Layers(spark, data_dir)
    loaders = [
        partial(_load_checked_columns, layers, name)
        for name in ("growth_scores", "lending_panel")
    ]
    scores, lending = run_concurrently(spark, loaders)
    if "opportunity_mart" in layers.stored:
        mart = layers.opportunity_mart
    else:
        mart = materialize(with_opportunity(with_lending(scores, lending)))
    return status.run_all_checks(scores, lending, mart, coverage)


def dq_staging_checks(
    spark: SparkSession,
    data_dir: str,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Run the four census staging checks: duplicate keys, missing counts, industry coverage and growth outliers."""
    layers = Layers(spark, data_dir)
    return suites.check_staging(
        compute_summary_metrics(layers.qcew_raw, layers.qcew_staged), coverage
    )


def dq_growth_checks(
    spark: SparkSession,
    data_dir: str,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Run the ten checks on the scored census panel: grain, nulls, negative values, score range and coverage."""
    return suites.growth_suite(
        _load_checked_columns(Layers(spark, data_dir), "growth_scores"), coverage
    ).results()


def dq_lending_checks(
    spark: SparkSession,
    data_dir: str,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Run the eleven lending panel checks: grain, totals, negative values, share ranges and coverage."""
    return suites.lending_suite(
        _load_checked_columns(Layers(spark, data_dir), "lending_panel"), coverage
    ).results()


def dq_mart_checks(
    spark: SparkSession,
    data_dir: str,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Run the eleven mart checks: row count reconciliation, key uniqueness, value ranges, labels and coverage."""
    layers = Layers(spark, data_dir)
    return suites.mart_suite(
        _load_checked_columns(layers, "opportunity_mart"),
        layers.growth_scores,
        coverage,
    ).results()


def dq_current_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Run all 32 checks, append the results to the history table, and return them with failures ranked first."""
    results = status.record_status(
        _run_all_checks(spark, data_dir, coverage),
        Warehouse(spark, warehouse_dir),
        uuid4().hex,
    )
    results.createOrReplaceTempView(status.STATUS_TABLE)
    status.register_suite_views(results)
    return results


def dq_status_summary(
    spark: SparkSession,
    data_dir: str,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Count passed and failed checks by model and severity."""
    return status.summarize_status(_run_all_checks(spark, data_dir, coverage))


def dq_failing_checks(
    spark: SparkSession,
    data_dir: str,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Return the failed checks to resolve before publishing, ranked by severity."""
    return status.get_failed_checks(_run_all_checks(spark, data_dir, coverage))


def mart_gated_release(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    coverage: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Validate the models, quarantine market-quarters that fail a critical check, and publish the rest."""
    layers = Layers(spark, data_dir).sharing(
        "growth_scores", "lending_panel", "opportunity_mart"
    )
    models = (layers.growth_scores, layers.lending_panel, layers.opportunity_mart)
    return release.validate_and_publish(
        *models, Warehouse(spark, warehouse_dir), uuid4().hex, coverage
    )


def source_freshness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return each source's latest quarter and load time, row counts per layer, coverage and match rates."""
    layers = Layers(spark, data_dir)
    sources = (
        freshness.FreshnessSource(
            "qcew",
            layers.qcew_raw,
            layers.qcew_staged,
            layers.growth_panel,
            usual_lag=3,
        ),
        freshness.FreshnessSource(
            "sba",
            layers.loans_raw,
            layers.loans_staged,
            layers.lending_panel,
            usual_lag=2,
        ),
    )
    metrics = union_by_name(*map(freshness.measure_freshness, sources))
    return freshness.record_freshness(metrics, Warehouse(spark, warehouse_dir))


def duplicate_grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the staged census data."""
    return validation.find_duplicate_keys(Layers(spark, data_dir).qcew_staged)


def growth_coverage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage, establishments, employment and wages by quarter to help detect incomplete loads."""
    return validation.summarize_coverage_by_period(Layers(spark, data_dir).growth_panel)


def unmapped_industry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry codes missing from the sector table, with affected row counts per source."""
    layers = Layers(spark, data_dir)
    return validation.find_unmapped_codes(
        qcew=layers.qcew_staged, sba=layers.loans_staged
    )


def growth_signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count market-quarters by growth signal."""
    return validation.count_by(
        Layers(spark, data_dir).growth_panel, "growth_signal_flag"
    )


def growth_validation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile for smoke testing the growth models: row counts, null keys and value ranges."""
    layers = Layers(spark, data_dir)
    return validation.profile_growth_models(layers.growth_panel, layers.growth_scores)


def growth_inspection_rows(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the first ``count`` growth rows by market and quarter, for spot-checking the calculations."""
    return validation.preview_growth_rows(Layers(spark, data_dir).growth_panel, count)


def loan_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans for each combination of the state, county and sector match flags."""
    return validation.count_by(Layers(spark, data_dir).loans_staged, *MATCH_FLAGS)


def lending_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize census-to-lending join coverage, including unmatched markets and lending excluded from the mart."""
    layers = Layers(spark, data_dir)
    return validation.summarize_join_coverage(layers.growth_panel, layers.lending_panel)
