"""Tests of queries on small synthetic inputs, with expected results calculated by hand from their specifications."""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest
from pytest import approx

from marketloom.catalog import QUERIES
from marketloom.operators.reshaping import create_literal_df
from marketloom.plans.quality.suites import CoverageThresholds
from marketloom.plans.studies.targets import GROWTH_LABEL, compute_decile_lift
from tests.samples import (
    SECTORS,
    STATES,
    make_census_row,
    make_source_line_rows,
    loan_row,
    make_mart_row,
    write_models,
    write_tables,
)

Q1 = 2024 * 4 + 1


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given input tables."""

    def run_query(name: str, *args, **tables):
        return QUERIES[name](
            spark,
            write_tables(tmp_path, ref_state=STATES, ref_sector=SECTORS, **tables),
            *args,
        )

    return run_query


@pytest.fixture
def report(spark, warehouse):
    """Return a function that writes the given model rows to the warehouse and runs a report on them."""

    def run_report(name: str, *args, **models):
        return QUERIES[name](spark, write_models(warehouse, **models), *args)

    return run_report


def table(df, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def test_share_totals_include_null_lenders_and_ties_break_by_loan_count_then_name(run):
    loans = [
        loan_row("b", 100),
        loan_row("Z", 100),
        *[loan_row("c", 50)] * 2,
        loan_row(None, 300),
        loan_row("d", -100),
    ]
    loans += [loan_row("e", amount, county_fips="07002") for amount in (5, -5, None)]
    columns = (
        "county_fips",
        "lender_position",
        "lender_name",
        "lender_share_by_count",
        "lender_share_by_amount",
    )
    assert table(run("lender_market_shares", loans_raw=loans), *columns) == [
        ("07001", 1, "c", 2 / 6, 0.2),
        ("07001", 2, "Z", 1 / 6, 0.2),
        ("07001", 3, "b", 1 / 6, 0.2),
        ("07001", 4, "d", 1 / 6, -0.2),
        ("07002", 1, "e", 1.0, None),
    ]


def test_lending_trend_uses_calendar_windows_despite_census_gaps(run):
    census = [make_census_row(year=2022, qtr=2), make_census_row(year=2024, qtr=1)]
    amounts = {
        (2022, 3): 7,
        (2022, 4): 300,
        (2023, 3): 500,
        (2023, 4): 801,
        (2024, 4): 9,
    }
    loans = [
        loan_row(amount=amount, approval_date=date(*year_month, 1))
        for year_month, amount in amounts.items()
    ]
    columns = "year loans_4q loans_prior_4q amount_4q amount_prior_4q loans_trend_pct amount_trend_pct".split()
    # A $1 increase on $800 is 0.125%, a tie that rounds away from zero.
    expected = [(2022, 2, 0, 307, 0, None, None), (2024, 1, 2, 801, 800, -50.0, 0.13)]
    assert (
        table(run("lending_trend", qcew_raw=census, loans_raw=loans), *columns)
        == expected
    )


def test_sector_rollup_maps_explicit_and_derived_codes_to_known_ranges(run):
    codes = [
        ("31", None),
        (None, "332000"),
        ("31_33", None),
        ("45", None),
        (None, "441"),
        ("48", None),
        ("23", "31"),
    ]
    loans = [
        loan_row(f"Lender {code}", qcew_industry_code=code, naics_code=naics)
        for code, naics in codes
    ]
    columns = (
        "qcew_industry_code",
        "sba_loan_count",
        "recovered_loans",
        "lender_hhi_by_amount",
    )
    expected = [("23", 1, 0, 1.0), ("31_33", 3, 2, 0.3333), ("44_45", 2, 1, 0.5)]
    assert (
        table(run("lending_panel_full_sector_fold", loans_raw=loans), *columns)
        == expected
    )


def test_lender_entity_resolution_increases_concentration(run):
    names = ["Harbor Trust", "HARBOR-TRUST", "Harbour Trust", "Ash", "Asp", None]
    loans = [
        *map(loan_row, names),
        loan_row("Harbour Trust", county_fips="07002"),
        loan_row(None, county_fips="07003"),
    ]
    assert [
        row[4:]
        for row in sorted(
            run("resolved_lender_concentration", loans_raw=loans).collect()
        )
    ] == [
        (
            5,
            0.1389,
            "fragmented",
            3,
            "Harbour Trust",
            0.3056,
            "high_concentration",
            True,
        ),
        (
            1,
            1.0,
            "high_concentration",
            1,
            "Harbour Trust",
            1.0,
            "high_concentration",
            False,
        ),
        (0, None, "unknown", 0, None, None, "unknown", False),
    ]


def test_prototype_metrics_use_row_windows_and_require_positive_bases_and_min_periods(
    run,
):
    series = {
        (2023, 1): 10,
        (2023, 2): 20,
        (2023, 4): 0,
        (2024, 1): None,
        (2024, 2): 40,
        (2024, 3): 30,
    }
    result_df = run(
        "prototype_growth_metrics",
        qcew_raw=[make_census_row("07001", *period, n) for period, n in series.items()],
    )
    columns = (
        f"estabs_{name}"
        for name in (
            "qoq_pct_chg",
            "yoy_pct_chg",
            "4q_avg",
            "4q_std",
            "growth_acceleration",
        )
    )
    assert [row[1:] for row in table(result_df, "period_id", *columns)] == [
        (None, None, None, None, None),
        (100.0, None, 15.0, None, None),
        (-100.0, None, 10.0, 10.0, -200.0),
        (None, None, 10.0, 10.0, None),
        (None, 300.0, 20.0, 20.0, None),
        (-25.0, 50.0, 23.333333, 20.81666, None),
    ]


def test_prototype_scores_average_tied_ranks_and_exclude_nulls(run):
    latest_metrics = {
        "07001": (110, 110),
        "07002": (110, 120),
        "07003": (130, None),
        "07004": (90, 100),
    }
    census = []
    for county, (estabs, wages) in latest_metrics.items():
        census += [
            make_census_row(
                county, 2023, qtr, 100, month1_emplvl=300, total_qtrly_wages=100
            )
            for qtr in (1, 2, 3, 4)
        ]
        census.append(
            make_census_row(
                county, 2024, 1, estabs, month1_emplvl=300, total_qtrly_wages=wages
            )
        )
    result_df = run("prototype_scores", qcew_raw=census).where("year = 2024")
    columns = (
        "county_fips",
        "estabs_yoy_rank",
        "employment_yoy_rank",
        "wages_yoy_rank",
        "ongoing_growth_score_yoy_v0",
    )
    assert table(result_df, *columns) == [
        ("07001", 62.5, 62.5, approx(200 / 3), 63.541667),
        ("07002", 62.5, 62.5, 100.0, 71.875),
        ("07003", 100.0, 62.5, None, None),
        ("07004", 25.0, 62.5, approx(100 / 3), 36.458333),
    ]


def test_decile_lift_merges_bins_with_duplicate_edges(spark):
    def collect_lift(scores, growth_rates):
        return sorted(
            compute_decile_lift(
                create_literal_df(
                    spark, zip(scores, growth_rates), f"s double, {GROWTH_LABEL} double"
                ),
                "s",
            ).collect()
        )

    # With 11 non-null scores, each score is a decile boundary. The distinct edges are 10, 20, 30 and 50.
    scores = [10] * 6 + [20, 30, 30, 30, 50, None]
    growth_rates = [0, 0, 0, 1, 2, 3, 8, -4, 1, 9, -1, 99]
    assert collect_lift(scores, growth_rates) == [
        (1, 7, 80 / 7, 1, 2, 4 / 7),
        (2, 3, 30, 1, 2, 2 / 3),
        (3, 1, 50, -1, -1, 0),
    ]
    assert collect_lift([5, 5], [1, 2]) == [(1, 2, 5, 1.5, 1.5, 1)]


SERIES_WITH_GAP = [
    *(
        make_mart_row(score, period=Q1 + offset)
        for offset, score in [(0, 90), (1, 70), (3, 72), (4, 88), (5, 75), (6, 25)]
    ),
    make_mart_row(86, "07002"),
    make_mart_row(76, "07002", Q1 + 1),
    make_mart_row(10, "07003", Q1 + 1),
]


def test_tier_migration_has_no_previous_tier_after_missing_quarter(report):
    assert sorted(
        report("tier_migration", opportunity_mart=SERIES_WITH_GAP).collect()
    ) == [
        (Q1, "None", "Very High", 2, None),
        (Q1 + 1, "None", "Low", 1, None),
        (Q1 + 1, "Very High", "High", 2, -15),
        (Q1 + 3, "None", "High", 1, None),
        (Q1 + 4, "High", "Very High", 1, 16),
        (Q1 + 5, "Very High", "High", 1, -13),
        (Q1 + 6, "High", "Low", 1, -50),
    ]


def test_missing_quarter_ends_score_streak(report):
    result_df = report("market_score_stability", opportunity_mart=SERIES_WITH_GAP)
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (6, 5, 3, 70, approx(sqrt((400 + 0 + 4 + 324 + 25 + 2025) / 5))),
        (2, 2, 2, 81, approx(sqrt(50))),
        (1, 0, 0, 10, None),
    ]


def test_unserved_markets_use_last_prior_loan_and_ignore_future_loans(report):
    estabs_by_county = {"07001": 25, "07002": 40, "07003": 24, "07004": None}
    mart_rows = [
        make_mart_row(50, county, qtrly_estabs=estabs)
        for county, estabs in estabs_by_county.items()
    ]
    mart_rows += [
        make_mart_row(50, "07005", qtrly_estabs=99, sba_loan_count=1),
        make_mart_row(50, "07006", Q1 - 1, qtrly_estabs=99),
    ]
    loan_dates = {
        Q1 - 6: date(2022, 7, 1),
        Q1 - 3: date(2023, 5, 9),
        Q1 + 1: date(2024, 4, 1),
    }
    lending_rows = [
        make_mart_row(0, period=period, latest_approval_date=day)
        for period, day in loan_dates.items()
    ]
    result_df = report(
        "unserved_markets", opportunity_mart=mart_rows, lending_panel=lending_rows
    )
    expected = [("07001", date(2023, 5, 9), 3), ("07002", None, None)]
    assert (
        table(result_df, "county_fips", "last_loan_date", "quarters_since_loan")
        == expected
    )


RANKING_ROWS = [
    make_mart_row(69.99, "06001", industry="23", qtrly_estabs=None),
    make_mart_row(70.1, "07001", industry="72"),
    make_mart_row(0.2, "07002", industry="72"),
    make_mart_row(70.0, "08001", industry="52"),
    make_mart_row(0.3, "08002", industry="52"),
    make_mart_row(99, "99001", industry="23", state_abbr=None),
    make_mart_row(99, "08001", Q1 - 1),
]


def test_state_ranking_orders_by_high_tier_count_then_exact_mean_then_fips(report):
    columns = (
        "list_position",
        "state_fips",
        "high_or_better_rows",
        "avg_final_score",
        "total_establishments",
    )
    expected = [
        (1, "07", 1, 35.15, 20),
        (2, "08", 1, 35.15, 20),
        (3, "06", 0, 69.99, 0),
    ]
    assert (
        table(report("state_ranking", opportunity_mart=RANKING_ROWS), *columns)
        == expected
    )


def test_sector_ranking_includes_markets_with_unknown_state(report):
    columns = ("list_position", "qcew_industry_code", "row_count", "avg_final_score")
    expected = [(1, "23", 2, 84.495), (2, "52", 2, 35.15), (3, "72", 2, 35.15)]
    assert (
        table(report("sector_ranking", opportunity_mart=RANKING_ROWS), *columns)
        == expected
    )


def test_county_map_takes_all_details_from_single_top_sector(report):
    mart_rows = [
        make_mart_row(
            80, industry="72", top_lender_name="Alder Bank", sba_loan_count=2
        ),
        make_mart_row(80, industry="52"),
        make_mart_row(
            20, industry="23", top_lender_name="Birch Bank", sba_loan_count=3
        ),
    ]
    expected = [("07001", Q1, "S07", 3, 60, 80, 5, "52", "High", None)]
    assert (
        report("county_opportunity_map", opportunity_mart=mart_rows).collect()
        == expected
    )


def test_top_growth_markets_includes_earlier_quarters_only_in_ongoing_list(report):
    scores = [
        ("07001", Q1, 10, 60),
        ("07002", Q1, 30, 60),
        ("07004", Q1 - 1, 90, 99),
        ("07003", Q1 - 1, 90, 1),
    ]
    placeholder_fields = dict.fromkeys(
        ("avg_monthly_employment", "oty_qtrly_estabs_pct_chg", "estabs_qoq_pct_chg"),
        0.0,
    )
    placeholder_fields |= {"ongoing_growth_tier": "low", "expected_growth_tier": "low"}
    rows = [
        make_mart_row(
            0,
            county,
            period,
            ongoing_growth_score=ongoing,
            expected_growth_score=expected,
            **placeholder_fields,
        )
        for county, period, ongoing, expected in scores
    ]
    assert table(
        report("top_growth_markets", 3, growth_scores=rows),
        "list_name",
        "list_position",
        "county_fips",
    ) == [
        ("expected", 1, "07002"),
        ("expected", 2, "07001"),
        ("ongoing", 1, "07002"),
        ("ongoing", 2, "07001"),
        ("ongoing", 3, "07003"),
    ]


def test_score_contributions_distribute_underserved_weight_and_sum_to_final_score(
    report,
):
    # The underserved score is .55 * 60 + .25 * 80 + .2 * 10 = 55, so the final score is .35 * 80 + .35 * 60 + .3 * 55.
    row = make_mart_row(
        65.5,
        ongoing_growth_score=80.0,
        expected_growth_score=60.0,
        low_lending_penetration_score=10.0,
    )
    result_df = report("score_contributions", opportunity_mart=[row])
    assert table(result_df, "component", "weight", "points", "points_over_neutral") == [
        ("expected_growth_score", 0.515, approx(30.9), approx(5.15)),
        ("low_lending_penetration_score", 0.06, approx(0.6), approx(-2.4)),
        ("ongoing_growth_score", 0.425, approx(34), approx(12.75)),
    ]


def test_concentration_detail_orders_served_markets_by_score_then_amount(report):
    ratio_columns = (
        "top_lender_share_by_count",
        "top_lender_share_by_amount",
        "lender_hhi_by_amount",
        "lender_hhi_by_count",
    )
    lender_fields = {
        **dict.fromkeys(ratio_columns, 1.0),
        "active_lender_count": 1,
        "lender_concentration_tier": "unknown",
    }
    markets = [
        ("07001", 60, 1, 5),
        ("07002", 60, 1, 9),
        ("07003", 99, 0, 0),
        ("07004", 61, 2, 0),
        ("07005", 60, 1, 9),
    ]
    mart_rows = [
        make_mart_row(
            score,
            county,
            sba_loan_count=loan_count,
            sba_gross_approval_amount=amount,
            **lender_fields,
        )
        for county, score, loan_count, amount in markets
    ]
    result_df = report(
        "lender_concentration_detail",
        opportunity_mart=[*mart_rows, {**mart_rows[0], "period_id": Q1 - 1}],
    )
    assert table(result_df, "list_position", "county_fips") == list(
        enumerate(["07004", "07002", "07005", "07001"], 1)
    )


def test_county_reference_uses_latest_gazetteer_edition_regardless_of_directory(run):
    gazetteer = [
        *make_source_line_rows(
            "z/2023.txt", "GEOID|NAME", "7001|Old Elm County", "99001|Gone Parish"
        ),
        *make_source_line_rows("a/2024.txt", "name\tgeoid", " Elm-Oak County \t07001"),
    ]
    assert sorted(run("county_reference", gazetteer_lines=gazetteer).collect()) == [
        ("07001", "07", "BA", "Elm-Oak County", "ELM OAK COUNTY"),
        ("99001", "99", None, "Gone Parish", "GONE PARISH"),
    ]


def test_staging_checks_detect_outliers_nulls_and_duplicates(run):
    census = [
        make_census_row(year=2023, qtr=qtr, oty_qtrly_estabs_pct_chg=100.0)
        for qtr in (1, 2, 4, 4)
    ]
    census += [
        make_census_row(oty_qtrly_estabs_pct_chg=-100.1),
        *[make_census_row("07000", estabs=None)] * 2,
    ]
    result_df = run("dq_staging_checks", CoverageThresholds(sectors=1), qcew_raw=census)
    assert table(result_df, "check_name", "status", "observed_value") == [
        ("qcew_extreme_growth_share", "FAIL", "0.200000"),
        ("qcew_latest_period_industry_coverage", "PASS", "1"),
        ("qcew_raw_missing_establishments", "FAIL", "2"),
        ("qcew_stg_duplicate_grain", "FAIL", "1"),
    ]
