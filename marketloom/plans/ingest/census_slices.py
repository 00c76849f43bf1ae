"""Prepare census data, which is published as one CSV slice per quarter and sector."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame

from marketloom.functions import codes
from marketloom.functions.expressions import (
    to_column_map,
    sql_literal,
    sql_literal_list,
    timestamp_or_now,
    aliased_columns,
)
from marketloom.functions.text import regex_replace, strip_whitespace
from marketloom.grain import TARGET_SECTORS
from marketloom.operators.joins import union_by_name
from marketloom.operators.layouts import FileLayout, read_by_header
from marketloom.plans.ingest.raw_loads import CENSUS_LOAD
from marketloom.sources.lines import FilesWithHeaders
from marketloom.sources.schemas import CENSUS_RAW
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "qcew_slice_report"

_SOURCE_COLUMNS = CENSUS_RAW.names[CENSUS_RAW.names.index("area_fips") :]
_LAYOUT = FileLayout(
    columns={column: [column] for column in _SOURCE_COLUMNS},
    header_name=lambda field: strip_whitespace(regex_replace(f"lower({field})", '"')),
    required=("area_fips", "own_code", "industry_code", "size_code", "year", "qtr"),
)

# Aliases that select all states.
ALL_STATES = ("all", "national", "us", "usa", "*")


def parse_slice_name(file_name: str) -> str:
    """``2024_q1_industry_44_45`` for a file that ends in ``qcew_2024_q1_industry_44-45.csv``; else empty."""
    pattern = sql_literal(r"qcew_([0-9]+_q[1-4]_industry_[^/]+)\.csv\z")
    return f"replace(regexp_extract({file_name}, {pattern}, 1), '-', '_')"


@dataclass(frozen=True)
class SliceFilter:
    """Filter census data by year, sector and state. ``states`` is ``all`` or comma-separated state codes."""

    years: Sequence[int] = (2023, 2024, 2025)
    sectors: Sequence[str] = TARGET_SECTORS
    states: str = "all"

    def slices(self) -> list[str]:
        """Return the selected slice names in the format produced by ``parse_slice_name``."""
        return [
            f"{year}_q{quarter}_industry_{sector.replace('-', '_')}"
            for year, quarter, sector in product(self.years, (1, 2, 3, 4), self.sectors)
        ]

    def file_condition(self) -> str:
        """Return a SQL predicate matching ``file_name`` against the selected slices."""
        return f"{parse_slice_name('file_name')} IN ({sql_literal_list(self.slices()) or 'NULL'})"

    def state_condition(self) -> str:
        """Return a SQL predicate matching ``area_fips`` against the selected states."""
        if self.states.strip().lower() in ALL_STATES:
            return "true"
        state_codes = (
            code.strip().zfill(2) for code in self.states.split(",") if code.strip()
        )
        return f"array_contains(array({sql_literal_list(state_codes)}), {codes.extract_state_fips('area_fips')})"


def extract_county_rows(
    slices: FilesWithHeaders,
    slice_filter: SliceFilter = SliceFilter(),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Extract private-sector county rows from the selected slices as text, using the raw census table's columns."""
    parsed_df = read_by_header(
        slices.where(slice_filter.file_condition()), _LAYOUT
    ).withColumns(
        to_column_map(
            **{
                column: strip_whitespace(column)
                for column in ("area_fips", "own_code", "size_code")
            },
            industry_code=f"replace({strip_whitespace('industry_code')}, '-', '_')",
            source_file_name="file_name",
            loaded_at=timestamp_or_now(loaded_at),
        )
    )
    return (
        parsed_df.where(
            codes.is_private_county_row("own_code", "size_code", "area_fips")
        )
        .where(slice_filter.state_condition())
        .select(*CENSUS_RAW.names)
    )


def build_slice_report(
    slices: FilesWithHeaders,
    county_df: DataFrame,
    slice_filter: SliceFilter = SliceFilter(),
) -> DataFrame:
    """Count the rows, states and counties extracted from each selected slice, including slices with no matching rows."""
    landed_files_df = slices.where(slice_filter.file_condition()).headers.selectExpr(
        "file_name AS source_file_name"
    )
    return (
        union_by_name(
            landed_files_df, county_df.select("source_file_name", "area_fips")
        )
        .groupBy("source_file_name", "area_fips")
        .agg(*aliased_columns(kept_rows="count(area_fips)"))
        .groupBy("source_file_name")
        .agg(
            *aliased_columns(
                kept_rows="sum(kept_rows)",
                states=f"count(DISTINCT {codes.extract_state_fips('area_fips')})",
                counties="count(area_fips)",
            )
        )
    )


def prepare_census(
    slices: FilesWithHeaders,
    warehouse: Warehouse,
    slice_filter: SliceFilter = SliceFilter(),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Write the load-ready census dataset and the per-slice report, and return the exported rows.

    Missing slices are skipped with a warning. Raises an error if no rows remain after filtering.
    """
    county_df = materialize(extract_county_rows(slices, slice_filter, loaded_at))
    row_count = county_df.count()
    exported_df = warehouse.export_csv(
        CENSUS_LOAD.delivery,
        county_df,
        CENSUS_LOAD.file_name,
        allow_empty=False,
        rows=row_count,
    )
    report_df = warehouse.replace(
        REPORT_TABLE, build_slice_report(slices, county_df, slice_filter)
    )
    landed_slices = report_df.selectExpr(
        f"collect_set({parse_slice_name('source_file_name')})"
    ).first()[0]
    log.info(
        "prepared %d census rows from %d slices; see table %s",
        row_count,
        len(landed_slices),
        REPORT_TABLE,
    )
    missing_slices = sorted(set(slice_filter.slices()) - set(landed_slices))
    if missing_slices:
        log.warning(
            "skipped %d slices that have not landed: %s",
            len(missing_slices),
            ", ".join(missing_slices),
        )
    return exported_df
