"""Load prepared CSV files into the typed raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketloom.errors import LayoutError
from marketloom.functions import codes, parsing
from marketloom.functions.delimited import (
    parse_csv_record,
    count_csv_fields,
    has_open_quote,
    is_well_quoted,
    nullify_missing_values,
    trim_csv_fields,
)
from marketloom.functions.expressions import (
    aliased_exprs,
    to_column_map,
    sql_literal,
    aliased_columns,
)
from marketloom.functions.text import regex_full_match, strip_whitespace
from marketloom.operators.joins import union_by_name
from marketloom.sources.schemas import CENSUS_RAW, LOANS_RAW, MONTHLY_EMPLOYMENT
from marketloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RawLoadConfig:
    """Source file pattern and parsing options for loading a raw table from the load folder.

    A ``strict`` load trims fields and requires the field count to match the schema. A lenient load
    pads short lines and truncates long ones. Malformed quoting fails in both modes.
    """

    table: str
    delivery: str
    folder: str
    stem: str
    schema: StructType
    null_words: tuple[str, ...]
    strict: bool

    @property
    def file_name(self) -> str:
        """Relative output path of the prepared dataset."""
        return f"{self.folder}/{self.stem}.csv.gz"

    def takes_file(self) -> str:
        """Return a SQL predicate on ``file_name`` matching this load's files, excluding other versions or uploads."""
        return regex_full_match(
            "file_name", rf"{self.folder}/.*{self.stem}.*\.csv(?:\.gz)?"
        )


CENSUS_LOAD = RawLoadConfig(
    table="qcew_raw",
    delivery="qcew_prepared",
    folder="qcew",
    stem="qcew_county_industry_qtr_us_v1",
    schema=CENSUS_RAW,
    null_words=("NULL", "null", "NaN", "nan"),
    strict=False,
)
LOAN_LOAD = RawLoadConfig(
    table="loans_raw",
    delivery="loans_prepared",
    folder="sba",
    stem="sba_7a_loans_us_v1",
    schema=LOANS_RAW,
    null_words=("NULL", "null"),
    strict=True,
)
LOADS = (CENSUS_LOAD, LOAN_LOAD)


def parse_lines(lines: DataFrame, config: RawLoadConfig) -> DataFrame:
    """Parse the load's lines into its schema by position. Invalid values become null; malformed lines fail the job."""
    # In a correctly quoted line, the commas outside quotes are exactly the delimiters the parser splits on.
    error_cases = f"WHEN NOT {is_well_quoted('line', padded=config.strict)} THEN {_build_error_expr('broken quoting')}"
    if config.strict:
        error_cases += f" WHEN {count_csv_fields('line')} <> {len(config.schema)} THEN {_build_error_expr(f'not {len(config.schema)} fields')}"
    line_expr = trim_csv_fields("line") if config.strict else "line"
    record_expr = parse_csv_record(
        f"CASE {error_cases} ELSE {line_expr} END", len(config.schema)
    )
    column_exprs = {
        field.name: parsing.parse_as_type(
            nullify_missing_values(f"f{index}", config.null_words), field.dataType
        )
        for index, field in enumerate(config.schema)
    }
    # Expand the fields with a generator (inline) so that downstream filters never reparse the line.
    return (
        lines.where(config.takes_file())
        .selectExpr(f"inline(array({record_expr}))")
        .selectExpr(*aliased_exprs(**column_exprs))
    )


def reload_table(
    lines: DataFrame, config: RawLoadConfig, warehouse: Warehouse
) -> DataFrame:
    """Overwrite and return the raw table. A malformed line raises ``LayoutError`` and leaves the table unchanged."""
    try:
        return warehouse.replace(config.table, parse_lines(lines, config))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise LayoutError(error.getMessageParameters()["errorMessage"]) from error


def audit_files(lines: DataFrame, file_names: DataFrame) -> DataFrame:
    """Count data lines and malformed lines per file, and report whether a reload would load it, ignore it or abort."""
    field_count_cases = (
        f"WHEN startswith(file_name, '{config.folder}/') THEN {len(config.schema)}"
        for config in LOADS
    )
    verdict_cases = (
        f"WHEN {config.takes_file()} THEN "
        f"IF(unbalanced_lines > 0 OR {config.strict} AND short_lines + long_lines > 0, 'aborts', 'loads')"
        for config in LOADS
    )
    line_stats = lines.selectExpr(
        "file_name",
        *aliased_exprs(
            width=count_csv_fields("line"), unbalanced=has_open_quote("line")
        ),
    )
    return (
        union_by_name(line_stats, file_names)
        .groupBy(
            "file_name",
            *aliased_columns(expected_fields=f"CASE {' '.join(field_count_cases)} END"),
            "width",
            "unbalanced",
        )
        .agg(*aliased_columns(lines="count(width)"))
        .groupBy("file_name", "expected_fields")
        .agg(
            *aliased_columns(
                data_lines="sum(lines)",
                short_lines="sum(IF(width < expected_fields, lines, 0))",
                long_lines="sum(IF(width > expected_fields, lines, 0))",
                unbalanced_lines="sum(IF(unbalanced, lines, 0))",
            )
        )
        .selectExpr(
            "*",
            *aliased_exprs(
                verdict=f"CASE {' '.join(verdict_cases)} ELSE 'ignored' END"
            ),
        )
    )


def stage_for_exploration(raw_census: DataFrame) -> DataFrame:
    """Stage county rows with looser rules than the models: trim and pad codes, and average only non-null months."""
    employee_months = " + ".join(
        f"coalesce(double({month}), 0)" for month in MONTHLY_EMPLOYMENT
    )
    reported_months = " + ".join(
        f"int({month} IS NOT NULL)" for month in MONTHLY_EMPLOYMENT
    )
    return (
        raw_census.withColumns(
            to_column_map(county_fips=codes.zero_pad(strip_whitespace("area_fips"), 5))
        )
        .where(
            codes.is_private_county_row(
                strip_whitespace("own_code"),
                strip_whitespace("size_code"),
                "county_fips",
            )
        )
        .selectExpr(
            "county_fips",
            *aliased_exprs(
                state_fips=codes.extract_state_fips("county_fips"),
                qcew_industry_code=strip_whitespace("industry_code"),
                year="year",
                quarter="qtr",
                period_id=codes.period_id("year", "qtr"),
                period_label=codes.period_label("year", "qtr"),
                qtrly_estabs="qtrly_estabs",
                avg_monthly_employment=f"try_divide({employee_months}, {reported_months})",
            ),
            "total_qtrly_wages",
            "avg_wkly_wage",
        )
    )


def _build_error_expr(reason: str) -> str:
    """Build a ``raise_error`` expression naming the file but omitting the line, which may contain a borrower's name."""
    return (
        f"raise_error(concat(file_name, {sql_literal(f' has a line with {reason}')}))"
    )
