"""Records that span lines. The exports, and the damage in them, are made up for the tests."""

from __future__ import annotations

import random
from datetime import date

import pytest

from marketloom.operators.records import (
    assemble_closed_records,
    get_record_extents,
    with_record_boundaries,
)
from marketloom.plans.ingest import queries
from marketloom.plans.ingest.loan_exports import DROPPED_LINES_TABLE, LoanFilter
from marketloom.plans.ingest.reconciliation import REJECTED_TABLE
from tests.comparing import assert_same_rows, get_expected_rows, collect_rows
from tests.samples import STATES, create_df, make_source_line_rows, write_tables
from tests.test_ingest import write_landing_files

HEADER = (
    'Program,"Borr, Name",NAICS,ProjectState,ProjectCounty,GrossApproval,ApprovalDate'
)
EXPORT_LINES = [
    '7A,"ACME',
    "",
    '""Q"", INC",236115,BA,Elm,"$1,250",2/3/2024',
    "",
    '7A,5" PIPES,236115,BN',
    "7A,Farm,111110,BA",
    '7A,"Too',
    'Wide",236115,BA,Elm,1,2/3/2024,',
    '7A,"Never closed,236115',
    "7A,Swallowed,236115,BA",
]


def split_records(lines: list[str]):
    """Parse character by character, yielding (first line, last line, text); text is None for an unclosed quote."""
    state, start_index = "start", 0
    for index, line in enumerate(lines):
        for char in line:
            if state == "quoted":
                state = "closed" if char == '"' else state
            else:
                state = (
                    "start"
                    if char == ","
                    else "quoted" if char == '"' and state != "plain" else "plain"
                )
        if state != "quoted":
            yield start_index + 2, index + 2, "\n".join(lines[start_index : index + 1])
            state, start_index = "start", index + 1
    if state == "quoted":
        yield start_index + 2, len(lines) + 1, None


@pytest.mark.usefixtures("many_partitions")
def test_assembled_records_match_sequential_parser(spark):
    rng = random.Random(11)
    files = {
        f"{i}.csv": [
            "".join(rng.choices('"",a', k=rng.choice([0, 0, 1, 3, 6])))
            for _ in range(4 * i)
        ]
        for i in range(25)
    }
    rows = [
        row
        for name, lines in files.items()
        for row in make_source_line_rows(name, "h", *lines)
    ]
    lines_df = with_record_boundaries(
        create_df(spark, "loan_source_lines", rng.sample(rows, len(rows))),
        lines_per_block=3,
    )
    extents_df = get_record_extents(lines_df)
    unclosed_df = extents_df.where("is_open").selectExpr(
        "* EXCEPT (is_open)", "string(NULL)"
    )
    actual = (
        assemble_closed_records(lines_df, extents_df)
        .drop("header")
        .union(unclosed_df)
        .collect()
    )
    assert sorted(actual) == sorted(
        (name, *record)
        for name, lines in files.items()
        for record in split_records(lines)
    )


def test_each_record_has_one_outcome_and_rejected_records_keep_raw_text(
    spark, tmp_path, warehouse
):
    write_tables(
        tmp_path,
        ref_state=STATES,
        gazetteer_lines=make_source_line_rows("g.txt", "GEOID|NAME", "7001|Elm County"),
    )
    folder = write_landing_files(
        tmp_path, {"loan_exports/a.csv.gz": "\r\n".join([HEADER, *EXPORT_LINES])}
    )
    reconciled_df = queries.loan_export_reconciliation(
        spark, folder, warehouse.root.path
    )
    assert [row[1:] for row in sorted(reconciled_df.drop("lender_name").collect())] == [
        (
            2,
            4,
            "prepared",
            'ACME\n\n"Q", INC',
            date(2024, 2, 3),
            1250,
            "BA",
            "07001",
            "23",
        ),
        (6, 6, "prepared", '5" PIPES', None, None, "BN", None, "23"),
        (7, 7, "other_sector", *[None] * 6),
        (8, 9, "too_many_fields", *[None] * 6),
        (10, 11, "unclosed_quote", *[None] * 6),
    ]
    assert sorted(
        warehouse.read(REJECTED_TABLE).select("line_no", "reason", "text").collect()
    ) == [
        (8, "too_many_fields", "\n".join(EXPORT_LINES[6:8])),
        (10, "unclosed_quote", EXPORT_LINES[8]),
        (11, "unclosed_quote", EXPORT_LINES[9]),
    ]
    single_state_df = queries.loan_export_reconciliation(
        spark, folder, selection=LoanFilter(state="bn")
    )
    assert [row.outcome for row in sorted(single_state_df.collect())][:3] == [
        "other_state",
        "prepared",
        "other_state",
    ]


def test_line_scan_drops_both_lines_of_multiline_record(spark, tmp_path, warehouse):
    record_lines = ['7A,"ACME', 'INC",236115,BA']
    folder = write_tables(
        tmp_path,
        loan_source_lines=make_source_line_rows(
            "a.csv", HEADER, *record_lines, '7A,""",x",1', EXPORT_LINES[4]
        ),
    )
    scanned_df = queries.loan_source_scan(spark, folder, warehouse.root.path)
    assert sorted(row.borrower_name for row in scanned_df.collect()) == [
        '",x',
        '5" PIPES',
    ]
    assert (
        sorted(row.line for row in warehouse.read(DROPPED_LINES_TABLE).collect())
        == record_lines
    )


def test_prepared_records_match_prepared_loans_without_multiline_records(
    spark, awkward_dir
):
    reconciled_df = queries.loan_export_reconciliation(spark, awkward_dir)
    compared_columns = reconciled_df.columns[4:]
    expected = [
        {name: row[name] for name in compared_columns}
        for row in get_expected_rows("loan_source_prepare", awkward_dir)
    ]
    assert_same_rows(
        collect_rows(
            reconciled_df.where("outcome = 'prepared'").select(compared_columns)
        ),
        expected,
    )
    assert (
        reconciled_df.count()
        == spark.read.parquet(f"{awkward_dir}/loan_source_lines.parquet")
        .where("line <> ''")
        .count()
    )
