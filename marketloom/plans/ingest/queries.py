"""Entry points for preparing and loading source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.plans.ingest import (
    census_slices,
    counties,
    loan_exports,
    raw_loads,
    reconciliation,
    seeding,
)
from marketloom.plans.ingest.census_slices import SliceFilter
from marketloom.plans.ingest.loan_exports import LoanFilter
from marketloom.plans.models.dimensions import read_dimension
from marketloom.plans.models.layers import Layers
from marketloom.sources.lines import (
    list_load_folder,
    read_files_with_headers,
    read_load_folder,
)
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse


def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return counties.read_gazetteer(
        read_files_with_headers(spark, data_dir, "gazetteer_lines")
    )


def _spellings(spark: SparkSession, data_dir: str, gazetteer: DataFrame) -> DataFrame:
    loans = loan_exports.scan_exports(
        read_files_with_headers(spark, data_dir, "loan_source_lines")
    ).where("is_readable")
    return counties.match_spellings(
        loans, counties.build_lookup(gazetteer), Layers(spark, data_dir).dimensions
    )


def reference_tables_seed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently seed the state and sector tables with unique keys and return their combined rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    states, sectors = (
        seeding.seed_dimension(
            read_dimension(spark, data_dir, table_name), table_name, warehouse
        )
        for table_name in ("ref_state", "ref_sector")
    )
    return seeding.list_dimensions(states, sectors)


def qcew_slice_prepare(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    selection: SliceFilter = SliceFilter(),
) -> DataFrame:
    """Combine downloaded census slices with varying headers into one loadable CSV dataset of county rows."""
    slices = read_files_with_headers(
        spark, data_dir, "qcew_slice_lines", selection.file_condition()
    )
    return census_slices.prepare_census(
        slices, Warehouse(spark, warehouse_dir), selection
    ).drop("loaded_at")


def qcew_slice_report(
    spark: SparkSession, data_dir: str, selection: SliceFilter = SliceFilter()
) -> DataFrame:
    """Count the rows, states and counties each landed slice would contribute, to detect truncated downloads."""
    slices = read_files_with_headers(
        spark, data_dir, "qcew_slice_lines", selection.file_condition()
    )
    return census_slices.build_slice_report(
        slices, census_slices.extract_county_rows(slices, selection), selection
    )


def loan_source_scan(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse loan exports from any release into the same twenty string columns, quarantining unreadable lines."""
    scanned = loan_exports.scan_exports(
        read_files_with_headers(spark, data_dir, "loan_source_lines")
    )
    parsed = loan_exports.ParsedExports.store(
        scanned, list(loan_exports.EXPORT_COLUMNS)
    )
    parsed.report_dropped(Warehouse(spark, warehouse_dir))
    return parsed.loans


def county_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table for matching free-text county names, using all gazetteer editions."""
    return counties.build_lookup(_gazetteer(spark, data_dir))


def county_reference(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest name for each county FIPS code, so that reports can show names instead of codes."""
    county_names = counties.get_county_names(
        _gazetteer(spark, data_dir), Layers(spark, data_dir).dimensions
    )
    return Warehouse(spark, warehouse_dir).replace("ref_county", county_names)


def loan_county_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FIPS codes and match kind for each state and county spelling in the loan exports."""
    return _spellings(spark, data_dir, _gazetteer(spark, data_dir))


def unmatched_county_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely counties for unmatched county names using fuzzy matching."""
    gazetteer = _gazetteer(spark, data_dir)
    return counties.suggest_counties(_spellings(spark, data_dir, gazetteer), gazetteer)


def loan_source_prepare(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    selection: LoanFilter = LoanFilter(),
) -> DataFrame:
    """Combine loan exports into one loadable CSV dataset with parsed amounts and dates, and county FIPS codes."""
    return loan_exports.prepare_loans(
        read_files_with_headers(spark, data_dir, "loan_source_lines"),
        materialize(county_lookup(spark, data_dir)),
        Layers(spark, data_dir).dimensions,
        Warehouse(spark, warehouse_dir),
        selection,
    ).drop("loaded_at")


def loan_export_reconciliation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    selection: LoanFilter = LoanFilter(state="national"),
) -> DataFrame:
    """Classify every loan export record, including multiline records, as prepared, filtered or rejected."""
    return reconciliation.reconcile_exports(
        read_files_with_headers(spark, data_dir, "loan_source_lines"),
        materialize(county_lookup(spark, data_dir)),
        Layers(spark, data_dir).dimensions,
        Warehouse(spark, warehouse_dir),
        selection,
    )


def stage_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in the load folder would be loaded, be ignored or abort a reload."""
    return raw_loads.audit_files(
        read_load_folder(spark, data_dir), list_load_folder(spark, data_dir)
    )


def qcew_raw_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the raw census table from the load folder, tolerating invalid values and mismatched field counts."""
    lines = read_load_folder(spark, data_dir, raw_loads.CENSUS_LOAD.takes_file())
    return raw_loads.reload_table(
        lines, raw_loads.CENSUS_LOAD, Warehouse(spark, warehouse_dir)
    )


def loan_raw_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the raw loan table from the load folder, aborting if any line has the wrong field count."""
    lines = read_load_folder(spark, data_dir, raw_loads.LOAN_LOAD.takes_file())
    return raw_loads.reload_table(
        lines, raw_loads.LOAN_LOAD, Warehouse(spark, warehouse_dir)
    )


def qcew_local_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage county rows directly from the prepared files, to explore the census before loading it."""
    lines = read_load_folder(spark, data_dir, raw_loads.CENSUS_LOAD.takes_file())
    return raw_loads.stage_for_exploration(
        raw_loads.parse_lines(lines, raw_loads.CENSUS_LOAD)
    )
