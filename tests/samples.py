"""Test data builders. All places, businesses, lenders and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketloom.sources.schemas import TABLES
from marketloom.sources.warehouse import Warehouse

# Each reference table has a duplicate row to simulate a rerun insert.
STATES = [
    {"state_fips": code, "state_abbr": abbreviation, "state_name": name}
    for code, abbreviation, name in [("07", "BA", "Bravadia")] * 2
    + [("08", "BN", "Isle of Nesh")]
]
SECTORS = [
    {
        "qcew_industry_code": code,
        "sector_code": code.replace("_", "-"),
        "sector_name": name,
        "is_core_target": True,
    }
    for code, name in [("23", "Building")] * 2
    + [("31_33", "Making"), ("44_45", "Shops"), ("72", "Inns")]
]


def make_census_row(
    county: str = "07001",
    year: int | None = 2024,
    qtr: int = 1,
    estabs: int | None = 10,
    **others,
) -> dict:
    return {
        "source_file_name": "census.csv",
        "source_url": "https://census.example/census.csv",
        "loaded_at": datetime(2025, 1, 1),
        "area_fips": county,
        "own_code": "5",
        "size_code": "0",
        "industry_code": "23",
        "year": year,
        "qtr": qtr,
        "qtrly_estabs": estabs,
        **others,
    }


def loan_row(
    lender: str | None = "Alder Bank", amount: str | int | None = 100, **others
) -> dict:
    return {
        "source_file_name": "loans.csv",
        "loaded_at": datetime(2025, 1, 1),
        "approval_date": date(2024, 2, 1),
        "county_fips": "07001",
        "qcew_industry_code": "23",
        "lender_name": lender,
        "gross_approval_amount": None if amount is None else Decimal(amount),
        **others,
    }


def make_mart_row(
    score: float,
    county: str = "07001",
    period: int = 2024 * 4 + 1,
    industry: str = "23",
    **others,
) -> dict:
    """Build a mart row with the columns that reports commonly read."""
    tier_thresholds = {
        "Very High": 85,
        "High": 70,
        "Moderate": 55,
        "Watchlist": 40,
        "Low": 0,
    }
    return {
        "state_fips": county[:2],
        "state_abbr": f"S{county[:2]}",
        "state_name": f"State {county[:2]}",
        "county_fips": county,
        "qcew_industry_code": industry,
        "sector_code": industry,
        "sector_name": f"Sector {industry}",
        "year": (period - 1) // 4,
        "quarter": (period - 1) % 4 + 1,
        "period_id": period,
        "qtrly_estabs": 10,
        "sba_loan_count": 0,
        "sba_gross_approval_amount": 0,
        "top_lender_name": "Alder Bank" if others.get("sba_loan_count") else None,
        "underserved_score": 50.0,
        "final_opportunity_score": float(score),
        "opportunity_tier": next(
            tier for tier, threshold in tier_thresholds.items() if score >= threshold
        ),
        **others,
    }


def write_models(warehouse: Warehouse, **models: Sequence[dict]) -> str:
    """Write rows as model tables, dropping all-null columns, and return the warehouse root path."""
    for name, rows in models.items():
        table = pa.Table.from_pylist(rows)
        typed_table = table.select(
            [field.name for field in table.schema if field.type != pa.null()]
        )
        warehouse.replace(name, warehouse.spark.createDataFrame(typed_table))
    return warehouse.root.path


def make_source_line_rows(file_name: str, header: str, *lines: str) -> list[dict]:
    url = f"https://census.example/{file_name}"
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "source_url": url,
            "header": header,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=2)
    ]


def create_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def create_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), TABLES[table])


def read_rows(folder: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each named table in ``folder``."""
    for table, rows in tables.items():
        table_dir = folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(folder)


def write_edge_case_tables(sample_dir: Path, folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    extra_rows = {
        "qcew_raw": _make_edge_case_census_rows(rng, 1800),
        "qcew_revisions": _make_edge_case_census_rows(rng, 120),
        "loans_raw": _make_edge_case_loan_rows(rng, 2500),
        "loan_source_lines": _make_edge_case_export_rows(rng, 300),
        "gazetteer_lines": _EDGE_CASE_GAZETTEER_ROWS,
        "stage_lines": [
            *make_source_line_rows("notes/readme.txt", "", 'an "open quote, here', ""),
            *make_source_line_rows(
                "sba/sba_7a_loans_us_v1_left.csv.tmp", "", "too,short"
            ),
            {
                "file_name": "qcew/qcew_county_industry_qtr_us_v1_bare.csv",
                "line_no": 1,
                "line": "header",
            },
        ],
    }
    return write_tables(
        folder,
        **{
            table: read_rows(sample_dir, table) + extra_rows.get(table, [])
            for table in TABLES
        },
    )


def _make_edge_case_census_rows(rng: random.Random, count: int) -> list[dict]:
    """Generate low-cardinality census rows to force rank and rounding ties. A third of the rows share one key."""
    pick = rng.choice
    counties = [
        f"{state}{county_code:03d}"
        for state in ("07", "08", "99")
        for county_code in range(1, 15)
    ]
    rates = [
        None,
        float("nan"),
        float("inf"),
        -0.0,
        0.0,
        0.1,
        0.3,
        -12.5,
        100.0,
        100.1,
        950.0,
    ]
    rows = []
    for i in range(count):
        key = ("07001", "72", 2025, 3)
        if i % 3:
            industry = pick(["23"] * 6 + ["72", "44-45", " 44_45 ", "99", "", None])
            key = (
                pick(counties),
                industry,
                pick([2023, 2024, 2025] * 6 + [None]),
                pick([1, 2, 3, 4] * 6 + [0]),
            )
        county, industry, year, qtr = key
        rows.append(
            make_census_row(
                county,
                year,
                qtr,
                pick(
                    [
                        None,
                        -8,
                        0,
                        1,
                        4,
                        5,
                        10,
                        25,
                        32,
                        33,
                        160,
                        161,
                        512,
                        20_000,
                        20_201,
                    ]
                ),
                industry_code=industry,
                loaded_at=pick([None, datetime(2025, 1, 1), datetime(2026, 6, 1)]),
                **{
                    f"month{month}_emplvl": pick([None, -3, 0, 1, 8, 96, 97])
                    for month in (1, 2, 3)
                },
                total_qtrly_wages=pick(
                    [None, -500, 0, 1024, 3200, 1_000_001, 41_000_000_003]
                ),
                avg_wkly_wage=pick([None, 0, 640, 641]),
                oty_qtrly_estabs_pct_chg=pick(rates),
                oty_total_qtrly_wages_pct_chg=pick(rates),
            )
        )
    return rows


def _make_edge_case_loan_rows(rng: random.Random, count: int) -> list[dict]:
    """Generate loans with tied and offsetting amounts, and lender names at an edit distance of one.

    A third of the loans share one market-quarter.
    """
    pick = rng.choice
    lenders = [None, " ", "Alder Bank", "ALDER BANK ", "Aldar Bank", "Élan", "--", "??"]
    lenders += ["Long " * 400, "Long " * 400 + "s"]
    counties = [
        None,
        "",
        "7",
        *(f"{state}00{digit}" for state in ("07", "08", "99") for digit in (1, 2, 3)),
    ]
    approval_dates = [
        None,
        *(date(year, month, 28) for year in (2024, 2025) for month in (2, 6, 12)),
    ]
    lenders += [
        "Harbour Trust Co",
        "Harbor Trust Co.",
        "Harbor Trust C",
        "Arbor Trust C",
        "harbor, trust co",
    ]
    amounts = [
        None,
        "0",
        "0.01",
        "100",
        "100",
        "-100",
        "-99.99",
        "300",
        "1600",
        "12345.67",
    ]
    rows = []
    for i in range(count):
        key_fields = {
            "county_fips": "07001",
            "qcew_industry_code": "72",
            "approval_date": date(2025, 8, 1),
        }
        if i % 3:
            key_fields = {
                "county_fips": pick(counties),
                "state_fips": pick([None] * 6 + [" ", "07"]),
                "project_state": pick([None, "ba", " Bravadia", "ZZ"]),
                "borrower_state": pick([None, "bn"]),
                "qcew_industry_code": pick([None, "", "23", "23", "23", "31", "45"]),
                "naics_code": pick(
                    [None, "4", "452110", "23-4629", "unknown", "481000"]
                ),
                "approval_date": pick(approval_dates),
            }
        extra_fields = {
            "loaded_at": pick(
                [None, datetime(2025, 12, 31, 23, 59, 59), datetime(2026, 1, 1)]
            ),
            "initial_approval_amount": pick([None, Decimal(7)]),
            "jobs_supported": pick([None, -4, 3]),
            "borrower_name": pick([None, "Tilde Café", "TILDE CAFÉ", f"Firm {i}"]),
        }
        rows.append(
            loan_row(pick(lenders), pick(amounts), **key_fields, **extra_fields)
        )
    return rows


def _make_edge_case_export_rows(rng: random.Random, count: int) -> list[dict]:
    values_by_column = {
        "Borr Name": ['"Quill, ""Q"" & Co"', " padded ", "NA", ""],
        "NAICS": ["236220", "72-1", "44", "2", ""],
        "Borr State": ["bn", " ", "Bravnesh"],
        "Project State": ["BN", " bn", "", "B.N.", "Bravnesh!"],
        "Borr County": ["Elm", ""],
        "Project County": "Elm|Elm Parish|elm city|Oak|Oke|Ash|De Kay|Dekay|County| |El".split(
            "|"
        ),
        "Gross Approval": [
            '"$1,250.00"',
            "(40)",
            "100.005",
            "-0.005",
            "1e3",
            "TBD",
            "",
            "99999999999999999",
        ],
        "InitialApprovalAmount": ["", " ", "soon", "5"],
        "Approval Date": ["2/3/2024", "02/29/2023", " 2024-02-03", "2024-2-3", "N/A"],
        "Jobs Supported": ['"1,050"', "3.0", "3.5", " -7", ""],
    }
    lines = []
    for _ in range(count):
        fields = [rng.choice(values) for values in values_by_column.values()]
        lines.append(
            ",".join(rng.choice([fields] * 8 + [fields[:6], [*fields, ""], []]))
        )
    return make_source_line_rows(
        "awkward/export.csv", ",".join(values_by_column), *lines
    )


_EDGE_CASE_GAZETTEER_ROWS = make_source_line_rows(
    "awkward/counties.txt",
    " name\tGeoid |extra",
    "Elm County\t8001|x",
    "Elm Parish\t08002",
    "Elm city\t08003",
    "City of Oak\t08004",
    "Oak Census Area\t08004",
    "De Kay County\t08005",
    "DeKay County\t08006",
    "Borough\t08007",
    "Ash Municipio\t ",
    "Ashe County\t08008",
    "no code at all",
)
