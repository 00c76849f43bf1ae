"""Preparing and loading real files. Their contents, and the damage in them, are made up for the tests."""

from __future__ import annotations

import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from marketloom.errors import (
    DuplicateKeyError,
    EmptyOutputError,
    LayoutError,
    MissingInputError,
)
from marketloom.plans.ingest import queries
from marketloom.plans.ingest.census_slices import REPORT_TABLE, SliceFilter
from marketloom.plans.ingest.loan_exports import DROPPED_LINES_TABLE, LoanFilter
from marketloom.sources.lines import FilesWithHeaders
from marketloom.sources.schemas import CENSUS_RAW, LOANS_RAW
from tests.samples import SECTORS, STATES, write_tables

SLICE_HEADER = "area_fips,own_code,industry_code,size_code,year,qtr,qtrly_estabs"
LOAN_FILE = "stage/sba/sba_7a_loans_us_v1"
CENSUS_FILE = "stage/qcew/qcew_county_industry_qtr_us_v1"


def write_landing_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        data = content if isinstance(content, bytes) else content.encode()
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return str(folder)


def make_loan_line(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in LOANS_RAW.names)


def test_file_header_is_attached_to_every_input_split(spark, tmp_path):
    body = [f"{i},x" for i in range(3000)] + ["n,letter"]
    folder = write_landing_files(
        tmp_path / "my files",
        {"a+b 1%.csv": "\r\n".join(["n,letter", *body]), "sub/b.csv.gz": "other\n1"},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = (
            FilesWithHeaders.from_folder(spark, folder)
            .lines.select("file_name", "header", "line")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("a+b 1%.csv", "n,letter", line) for line in body] + [
        ("sub/b.csv.gz", "other", "1")
    ]
    assert sorted(lines) == sorted(expected)


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="gazetteer"):
        queries.county_lookup(spark, str(tmp_path))


def test_slices_are_parsed_with_per_file_headers_and_reported(
    spark, tmp_path, warehouse, caplog
):
    folder = write_landing_files(
        tmp_path,
        {
            "qcew_slices/qcew_2020_q1_industry_23.csv": (
                f"{SLICE_HEADER}\n07001,5,23,0,2020,1,N/A\n08001,5,23,0,2020,1,9"
            ),
            "qcew_slices/qcew_2020_q3_industry_44-45.csv": (
                "\N{ZERO WIDTH NO-BREAK SPACE}"
                '"QTR", Year,size_code,note,industry_code,own_code,area_fips,qtrly_estabs\n'
                '3,2020,0,"a, b",44-45,"5"," 07002 ", 4'
            ),
            "qcew_slices/qcew_2020_q4_industry_23.csv": f"{SLICE_HEADER}\n07000,5,23,0,2020,4,1",
            "qcew_slices/qcew_2019_q4_industry_23.csv": "not,even,a,header\n1,2,3,4",
        },
    )
    slice_filter = SliceFilter(years=[2020], sectors=["23", "44_45"], states=" 7, 9")
    prepared_df = queries.qcew_slice_prepare(
        spark, folder, warehouse.root.path, slice_filter
    )
    assert sorted(
        prepared_df.select(
            "area_fips", "industry_code", "qtr", "qtrly_estabs", "area_title"
        ).collect()
    ) == [
        ("07001", "23", "1", None, None),
        ("07002", "44_45", "3", " 4", None),
    ]
    assert [row[1:] for row in sorted(warehouse.read(REPORT_TABLE).collect())] == [
        (1, 1, 1),
        (1, 1, 1),
        (0, 0, 0),
    ]
    assert (
        "skipped 5 slices that have not landed: 2020_q1_industry_44_45," in caplog.text
    )
    part_file = next(
        Path(warehouse.export_folder("qcew_prepared")).glob("qcew/*/part-*.gz")
    )
    assert gzip.decompress(part_file.read_bytes()).decode().splitlines()[0] == ",".join(
        CENSUS_RAW.names
    )


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        (
            "area_fips,own_code,industry_code,year\n07001,5,23,2024",
            LayoutError,
            "industry_23.csv lacks size_code, qtr",
        ),
        (f"{SLICE_HEADER}\n07001,3,23,0,2024,1,9", EmptyOutputError, "no row"),
    ],
)
def test_unusable_slices_fail_the_job(spark, tmp_path, content, error, message):
    with pytest.raises(error, match=message):
        queries.qcew_slice_prepare(
            spark,
            write_landing_files(
                tmp_path, {"qcew_slices/qcew_2024_q1_industry_23.csv": content}
            ),
        )


def test_gazetteer_without_geoid_column_raises(spark, tmp_path):
    with pytest.raises(LayoutError, match="(?i)lacks geoid"):
        queries.county_lookup(
            spark,
            write_landing_files(
                tmp_path, {"gazetteer/counties.txt": "USPS|NAME\nBA|Elm County"}
            ),
        )


def test_loan_exports_are_parsed_matched_to_counties_and_filtered(
    spark, tmp_path, warehouse, caplog
):
    export = (
        b"\xef\xbb\xbf"
        b"NAICS,Lender Name,Bank Name,BorrState,BorrCounty,GrossApproval,InitialApprovalAmount,ApprovalDate\n"
        b'45-2110,Servicer,,ba,Elm,"$1,250.00",,2/3/2024\n'
        b"441,x,Bad \xff Byte,BA,Nowhere,(5),soon\n"
        b"441,x,Other State,BN,Elm\n"
        b"236,x,Other Sector,BA,Elm\n"
        b"441,x,Too, Wide,BA,Elm,1,1,2/3/2024\n"
    )
    write_tables(tmp_path, ref_state=STATES)
    folder = write_landing_files(
        tmp_path,
        {
            "loan_exports/a.csv": export,
            "gazetteer/g.txt": "GEOID\tNAME\n7001\tElm County",
        },
    )
    loans_df = queries.loan_source_prepare(
        spark, folder, warehouse.root.path, LoanFilter(["44-45"], "ba")
    )
    columns = (
        "lender_name",
        "county_fips",
        "gross_approval_amount",
        "initial_approval_amount",
        "approval_date",
    )
    assert set(loans_df.select(*columns).collect()) == {
        (None, "07001", Decimal(1250), Decimal(1250), date(2024, 2, 3)),
        ("Bad \N{REPLACEMENT CHARACTER} Byte", None, Decimal(-5), None, None),
    }
    assert warehouse.read(DROPPED_LINES_TABLE).select(
        "file_name", "surplus_fields"
    ).collect() == [("a.csv", 1)]
    assert "dropped 1 loan lines" in caplog.text


def test_raw_loads_match_plain_and_gzip_files_by_name_and_overwrite_table(
    spark, tmp_path, warehouse
):
    padded_loan = make_loan_line(
        loan_name=' " kept " ', program=" null ", lender_name="nan\t"
    )
    folder = write_landing_files(
        tmp_path,
        {
            f"{CENSUS_FILE}_a.csv": "header\nshort, url ,2024-01-02T03:04:05-05:00,NaN\n\n",
            f"{CENSUS_FILE}_b.csv.gz": "header\n" + ",".join(["long"] + ["12.5"] * 60),
            f"{CENSUS_FILE}_c.csv.tmp": 'header\n"unfinished',
            f"{CENSUS_FILE}_d.csv": "header only",
            f"{LOAN_FILE}.csv.gz": f"header\n{padded_loan}",
        },
    )
    for _ in range(2):
        census_df = queries.qcew_raw_load(spark, folder, warehouse.root.path)
    actual_df = census_df.selectExpr(
        "source_file_name", "source_url", "string(loaded_at)", "area_fips", "qtr"
    )
    assert sorted(actual_df.collect()) == [
        ("long", "12.5", None, "12.5", 13),
        ("short", " url ", "2024-01-02 03:04:05", None, None),
    ]
    loans_df = queries.loan_raw_load(spark, folder, warehouse.root.path)
    assert loans_df.select("loan_name", "program", "lender_name").collect() == [
        (" kept ", None, "nan\t")
    ]
    assert [
        row[2:] for row in sorted(queries.stage_file_audit(spark, folder).collect())
    ] == [
        (1, 1, 0, 0, "loads"),
        (1, 0, 1, 0, "loads"),
        (1, 1, 0, 1, "ignored"),
        (0, 0, 0, 0, "loads"),
        (1, 0, 0, 0, "loads"),
    ]


@pytest.mark.parametrize(
    ("load", "table", "stem", "bad_line", "fault"),
    [
        (
            queries.loan_raw_load,
            "loans_raw",
            LOAN_FILE,
            make_loan_line() + ",",
            "not 26 fields",
        ),
        (
            queries.loan_raw_load,
            "loans_raw",
            LOAN_FILE,
            make_loan_line(loan_name='"open'),
            "broken quoting",
        ),
        (queries.qcew_raw_load, "qcew_raw", CENSUS_FILE, 'a,"open', "broken quoting"),
    ],
)
def test_malformed_line_is_flagged_by_audit_and_aborts_load(
    spark, tmp_path, warehouse, load, table, stem, bad_line, fault
):
    folder = write_landing_files(
        tmp_path, {f"{stem}_1.csv": f"header\n{make_loan_line()}"}
    )
    load(spark, folder, warehouse.root.path)
    write_landing_files(
        tmp_path,
        {f"{stem}_2.csv": "\n".join(["header", *[make_loan_line()] * 5000, bad_line])},
    )
    assert [
        row.verdict for row in sorted(queries.stage_file_audit(spark, folder).collect())
    ] == ["loads", "aborts"]
    with pytest.raises(LayoutError, match=f"_2.csv has a line with {fault}"):
        load(spark, folder, warehouse.root.path)
    assert warehouse.read(table).count() == 1


@pytest.mark.parametrize(
    ("stem", "lines", "outcome"),
    [
        (CENSUS_FILE, ["header", "a", "   ", "", "header"], ["   ", "a", "header"]),
        (CENSUS_FILE, ["", "first", '"b\rc",d'], ["b\rc", "first"]),
        (CENSUS_FILE, ["header", '"a"x'], "broken quoting"),
        (
            LOAN_FILE,
            ["header", make_loan_line(source_file_name=' "a ""b"", c" ')],
            ['a "b", c'],
        ),
        (LOAN_FILE, ["header", make_loan_line(), "   "], "not 26 fields"),
        (
            LOAN_FILE,
            ["header", make_loan_line(loan_name='5" x,7" y')],
            "broken quoting",
        ),
    ],
)
def test_folder_and_line_table_produce_same_rows_or_error(
    spark, tmp_path, stem, lines, outcome
):
    load = queries.qcew_raw_load if stem == CENSUS_FILE else queries.loan_raw_load
    file_name = f"{stem}.csv".removeprefix("stage/")
    line_rows = [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    for folder in (
        write_tables(tmp_path / "table", stage_lines=line_rows),
        write_landing_files(tmp_path / "lf", {f"{stem}.csv": "\n".join(lines)}),
        write_landing_files(
            tmp_path / "crlf", {f"{stem}.csv.gz": "\r\n".join([*lines, ""])}
        ),
    ):
        if isinstance(outcome, list):
            assert (
                sorted(row.source_file_name for row in load(spark, folder).collect())
                == outcome
            )
        else:
            with pytest.raises(LayoutError, match=outcome):
                load(spark, folder)


def test_hidden_files_are_logged_as_skipped(spark, tmp_path, caplog):
    names = ("a.csv", "_b.csv", "deep/er/.c.csv", "_old/d.csv", "_SUCCESS")
    folder = write_landing_files(
        tmp_path, {f"loan_exports/{name}": "Program\n7A" for name in names}
    )
    assert queries.loan_source_scan(spark, folder).count() == 1
    (warning,) = (message for message in caplog.messages if "hidden" in message)
    assert "skipped 3" in warning and all(
        name in warning for name in ("/_b.csv", "/.c.csv", "/_old")
    )


def test_missing_reference_table_is_logged(spark, tmp_path, caplog):
    queries.reference_tables_seed(spark, write_tables(tmp_path, ref_state=STATES))
    assert (
        "no table ref_sector" in caplog.text and "no table ref_state" not in caplog.text
    )
    assert "this run's tables go to" in caplog.text


def test_seeding_built_in_reference_data_is_idempotent(spark, tmp_path, warehouse):
    for _ in range(2):
        seeded_df = queries.reference_tables_seed(
            spark, str(tmp_path), warehouse.root.path
        )
    assert dict(seeded_df.groupBy("reference_table").count().collect()) == {
        "state": 56,
        "sector": 19,
    }


def test_seeding_rejects_conflicting_state_names(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        ref_state=[*STATES, {**STATES[0], "state_name": "Other"}],
        ref_sector=SECTORS,
    )
    with pytest.raises(DuplicateKeyError, match="'07'"):
        queries.reference_tables_seed(spark, folder)
