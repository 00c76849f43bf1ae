"""Declared schemas of the input tables. Prepared CSV files use the same column order."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# The census publishes each measure as a level, a location quotient (lq) and an over-the-year change (oty).
CENSUS_MEASURES = (
    "qtrly_estabs",
    "month1_emplvl",
    "month2_emplvl",
    "month3_emplvl",
    "total_qtrly_wages",
    "taxable_qtrly_wages",
    "qtrly_contributions",
    "avg_wkly_wage",
)
MONTHLY_EMPLOYMENT = ("month1_emplvl", "month2_emplvl", "month3_emplvl")

CENSUS_RAW = StructType(
    [
        *_fields(_TEXT, "source_file_name", "source_url"),
        *_fields(TimestampNTZType(), "loaded_at"),
        *_fields(
            _TEXT, "area_fips", "own_code", "industry_code", "agglvl_code", "size_code"
        ),
        *_fields(IntegerType(), "year", "qtr"),
        *_fields(_TEXT, "disclosure_code"),
        *_fields(
            _TEXT,
            "area_title",
            "own_title",
            "industry_title",
            "agglvl_title",
            "size_title",
        ),
        *_fields(_LONG, *CENSUS_MEASURES),
        *_fields(_TEXT, "lq_disclosure_code"),
        *_fields(_DOUBLE, *(f"lq_{measure}" for measure in CENSUS_MEASURES)),
        *_fields(_TEXT, "oty_disclosure_code"),
        *(
            StructField(f"oty_{measure}_{suffix}", data_type)
            for measure in CENSUS_MEASURES
            for suffix, data_type in (("chg", _LONG), ("pct_chg", _DOUBLE))
        ),
    ]
)

LOAN_AMOUNTS = (
    "gross_approval_amount",
    "initial_approval_amount",
    "current_approval_amount",
)

LOANS_RAW = StructType(
    [
        *_fields(_TEXT, "source_file_name"),
        *_fields(TimestampNTZType(), "loaded_at"),
        *_fields(_TEXT, "program", "loan_name", "borrower_name"),
        *_fields(
            _TEXT, "borrower_city", "borrower_state", "borrower_zip", "borrower_county"
        ),
        *_fields(_TEXT, "naics_code", "naics_description"),
        *_fields(DateType(), "approval_date"),
        *_fields(_LONG, "fiscal_year"),
        *_fields(DecimalType(18, 2), *LOAN_AMOUNTS),
        *_fields(_TEXT, "lender_name", "lender_city", "lender_state"),
        *_fields(_LONG, "jobs_supported"),
        *_fields(_TEXT, "project_county", "project_state", "project_county_clean"),
        *_fields(_TEXT, "state_fips", "county_fips", "qcew_industry_code"),
    ]
)

STATES = StructType(_fields(_TEXT, "state_fips", "state_abbr", "state_name"))

SECTORS = StructType(
    [
        *_fields(_TEXT, "qcew_industry_code", "sector_code", "sector_name"),
        *_fields(BooleanType(), "is_core_target"),
    ]
)

_LINES = [
    *_fields(_TEXT, "file_name"),
    *_fields(_LONG, "line_no"),
    *_fields(_TEXT, "line"),
]

TABLES = {
    "qcew_raw": CENSUS_RAW,
    "qcew_revisions": CENSUS_RAW,
    "loans_raw": LOANS_RAW,
    "ref_state": STATES,
    "ref_sector": SECTORS,
    "stage_lines": StructType(_LINES),
    "gazetteer_lines": StructType([*_LINES, *_fields(_TEXT, "header")]),
    "loan_source_lines": StructType([*_LINES, *_fields(_TEXT, "header")]),
    "qcew_slice_lines": StructType([*_LINES, *_fields(_TEXT, "header", "source_url")]),
}
