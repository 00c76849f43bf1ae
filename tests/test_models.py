"""Test the models on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from marketloom.errors import PublicationError
from marketloom.operators.reshaping import create_literal_df
from marketloom.plans.models import queries
from marketloom.plans.models.census import deduplicate_panel, stage_census
from marketloom.plans.models.growth import (
    compute_calendar_growth,
    with_features,
    with_growth,
)
from marketloom.plans.models.lending import lender_totals, build_lending_panel
from marketloom.plans.models.loans import MATCH_FLAGS, stage_loans
from marketloom.plans.models.mart import (
    SCORING_V1,
    SCORING_V2,
    ScoringConfig,
    build_mart,
    with_final_score,
)
from marketloom.plans.models.momentum import with_momentum_score
from marketloom.plans.models.scores import with_growth_scores
from marketloom.plans.models.versions import store_versions
from marketloom.plans.reports.dashboard import EXTRACT_TABLE, publish_extract
from tests.samples import make_census_row, create_df, loan_row


@pytest.fixture
def panel(spark, dimensions):
    return lambda *rows: deduplicate_panel(
        stage_census(create_df(spark, "qcew_raw", rows), dimensions), dimensions
    )


@pytest.fixture
def lending(spark, dimensions):
    def build(*rows):
        return build_lending_panel(
            lender_totals(stage_loans(create_df(spark, "loans_raw", rows), dimensions)),
            dimensions,
        )

    return build


def columns(df, order_by: str, *names: str) -> list:
    return [
        tuple(row) if len(names) > 1 else row[0]
        for row in df.orderBy(order_by).select(*names).collect()
    ]


def test_staging_keeps_private_all_size_county_rows(spark, dimensions):
    excluded_rows = [
        *(
            make_census_row(county)
            for county in ("07000", "7001", "US000", "070011", "07001\n", None)
        ),
        *(make_census_row(own_code=code) for code in ("3", " 5", None)),
        *(make_census_row(qtr=quarter) for quarter in (0, 5)),
        make_census_row(size_code="1"),
    ]
    valid_row = make_census_row(
        " 07001 ", industry_code=" 44-45", month1_emplvl=1, month3_emplvl=1
    )
    (row,) = stage_census(
        create_df(spark, "qcew_raw", [*excluded_rows, valid_row]), dimensions
    ).collect()
    assert (row.county_fips, row.state_abbr, row.sector_name, row.period_id) == (
        "07001",
        "BA",
        "Shops",
        8097,
    )
    assert row.avg_monthly_employment == 0.67


def test_loan_state_is_resolved_by_field_precedence(spark, dimensions):
    fallback_states = {"project_state": " isle of nesh", "borrower_state": "ba"}
    rows = [
        loan_row("1", state_fips="08", **fallback_states),
        loan_row("2", **fallback_states),
        loan_row("3", county_fips=" ", **fallback_states),
        loan_row("4", county_fips=None, project_state="ZZ", borrower_state="ba"),
        loan_row("5", county_fips=None, qcew_industry_code="31"),
        loan_row("undated", approval_date=None),
    ]
    staged_df = stage_loans(create_df(spark, "loans_raw", rows), dimensions)
    assert columns(staged_df, "lender_name", "state_fips", *MATCH_FLAGS) == [
        ("08", True, True, False, True),
        ("07", True, True, True, True),
        ("08", True, False, False, True),
        ("07", True, False, False, True),
        (None, False, False, False, False),
    ]


def test_deduplication_keeps_latest_load_even_with_nulls(panel):
    deduplicated_df = panel(
        make_census_row("07001", estabs=99),
        make_census_row("07001", estabs=None, loaded_at=datetime(2026, 1, 1)),
        make_census_row("07001", estabs=500, loaded_at=None),
        *(make_census_row("07002", estabs=estabs) for estabs in (3, None, 4, 4)),
    )
    assert columns(deduplicated_df, "county_fips", "qtrly_estabs", "staged_rows") == [
        (None, 3),
        (4, 4),
    ]


def test_growth_uses_row_offsets_and_calendar_growth_reports_missing_quarters(panel):
    history = [
        (2024, 1, 0, 1.0),
        (2024, 2, 20_000, 1.0),
        (2024, 3, 20_201, 1.0),
        (2025, 1, 10_000, -1.0),
    ]
    growth_df = with_growth(
        panel(
            *(
                make_census_row("07001", year, qtr, size, oty_qtrly_estabs_pct_chg=yoy)
                for year, qtr, size, yoy in history
            )
        )
    )
    assert columns(
        growth_df,
        "period_id",
        "estabs_qoq_pct_chg",
        "estabs_4q_avg",
        "growth_signal_flag",
    ) == [
        (None, 0.0, "insufficient_history"),
        (None, 10_000.0, "mixed_growth"),
        (1.01, 13_400.33, "positive_growth"),
        (-50.5, 12_550.25, "negative_growth"),
    ]
    calendar_row = compute_calendar_growth(growth_df).where("year = 2025").first()
    assert (
        calendar_row.missing_quarters_before,
        calendar_row.estabs_calendar_qoq_pct,
    ) == (1, None)


def test_outliers_tie_and_nulls_rank_as_median(panel):
    sizes = [*range(1, 21), 10**9, None]
    markets_df = panel(
        *(
            make_census_row(f"07{i:03d}", estabs=size)
            for i, size in enumerate(sizes, start=1)
        ),
        make_census_row("08001", industry_code="72"),
    )
    scores_df = with_growth_scores(with_features(with_growth(markets_df)))
    zero_based_ranks = [0, 0, *range(2, 11), *range(12, 20), 20, 20, 10]
    assert columns(
        scores_df,
        "county_fips",
        "establishment_scale_component_score",
        "wages_yoy_component_score",
    ) == [
        *((round(100 * rank / 21, 2), 0.0) for rank in zero_based_ranks),
        (0.0, 0.0),
    ]


def test_concentration_at_tier_boundaries_and_extreme_amounts(lending):
    max_amount = "9999999999999999.99"
    amounts_by_county = {
        "07001": [25] * 4,
        "07002": [20, 20, 20, 10, 10, 5, 5, 5, 5],
        "07003": [1] * 7,
        "07004": [100, -100],
        "07005": ["1000000.01", "-1000000"],
        "07006": [max_amount] * 8,
    }
    loans = [
        loan_row(f"Lender {i}", amount, county_fips=county)
        for county, amounts in amounts_by_county.items()
        for i, amount in enumerate(amounts)
    ]
    panel_df = lending(*loans, loan_row(None, 5, county_fips="07007"))
    assert columns(
        panel_df, "county_fips", "lender_hhi_by_amount", "lender_concentration_tier"
    ) == [
        (0.25, "high_concentration"),
        (0.15, "moderate_concentration"),
        (0.1429, "fragmented"),
        (None, "unknown"),
        (pytest.approx(2.00000002e16), "high_concentration"),
        (0.125, "fragmented"),
        (None, "unknown"),
    ]


def test_top_lender_is_ranked_by_amount_then_loan_count_then_name(lending):
    loans = [
        ("a", 100),
        ("Z", 50),
        ("Z", 50),
        ("b", 50),
        ("b", 50),
        (None, 500),
        ("c", 0),
        ("c", None),
    ]
    row = lending(*(loan_row(*loan) for loan in loans)).first()
    assert (
        row.top_lender_name,
        row.top_lender_share_by_amount,
        row.top_lender_share_by_count,
    ) == ("Z", 0.125, 0.25)
    assert (row.active_lender_count, row.loans_missing_lender_name) == (4, 1)
    assert row.avg_gross_loan_amount == Decimal("133.33")


@pytest.mark.parametrize("whole", [True, False])
def test_mart_keeps_markets_without_loans_and_drops_unmatched_loans(
    panel, lending, whole
):
    growth_df = with_growth(
        panel(
            make_census_row("07001", estabs=8),
            make_census_row("07002", estabs=0),
            make_census_row("07003"),
        )
    )
    lending_df = lending(
        loan_row(), loan_row(county_fips="07002"), loan_row(county_fips="07009")
    )
    compared_columns = """
        sba_loan_count sba_loans_per_100_establishments lender_concentration_tier lender_fragmentation_score
        low_lending_penetration_score underserved_score final_opportunity_score
    """.split()
    assert columns(
        build_mart(growth_df, lending_df, whole), "county_fips", *compared_columns
    ) == [
        (1, 12.5, "high_concentration", 0.0, 0.0, 2.5, 4.25),
        (1, None, "high_concentration", 0.0, 100.0, 20.0, 6.0),
        (0, 0.0, "No SBA activity", 50.0, 100.0, 25.0, 14.5),
    ]


def test_tiers_use_rounded_final_score(spark):
    scores = [
        (85.0, 85.0, 84.99),
        (85.0, 84.99, 84.99),
        (55.0, 55.0, 55.0),
        (40.0, 40.0, 40.0),
        (0.0, 0.0, 0.0),
    ]
    markets_df = create_literal_df(
        spark, scores, ", ".join(f"{name} double" for name in SCORING_V1.weights)
    )
    tiers = [
        row.opportunity_tier
        for row in with_final_score(markets_df, SCORING_V1).collect()
    ]
    assert tiers == ["Very High", "High", "Moderate", "Watchlist", "Low"]


@pytest.mark.parametrize(
    "weights",
    [{"underserved_score": 0.9}, {"qtrly_estabs": 1}, {"underserved_score": 1 / 3}],
)
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError):
        ScoringConfig("trial", weights)


def test_scoring_versions_are_stored_side_by_side(panel, lending, warehouse):
    mart_df = warehouse.replace(
        "mart", build_mart(with_growth(panel(make_census_row())), lending())
    )
    for scoring in (
        SCORING_V2,
        ScoringConfig("2026 trial", {"lender_fragmentation_score": 1}),
        SCORING_V2,
    ):
        stored_df = store_versions(mart_df, scoring, warehouse)
    assert columns(
        stored_df, "scoring_version", "scoring_version", "final_opportunity_score"
    ) == [
        ("2026 trial", 50.0),
        ("opportunity_score_v1", 6.0),
        ("opportunity_score_v2", 12.5),
    ]
    with pytest.raises(ValueError, match="another name"):
        store_versions(
            mart_df, ScoringConfig(SCORING_V1.version, SCORING_V2.weights), warehouse
        )


def test_momentum_score_reflects_growth_and_loan_volume(spark):
    annual_counts = [(40, 10), (2, 1), (0, 0), (7, 7), (1, 2), (20, 40), (0, 30)]
    trends_df = create_literal_df(
        spark,
        [
            (n, "23", 1, current, prior, Decimal(current), Decimal(prior))
            for n, (prior, current) in enumerate(annual_counts)
        ],
        "n int, qcew_industry_code string, period_id int, loans_4q long, loans_prior_4q long, "
        "amount_4q decimal(28, 2), amount_prior_4q decimal(28, 2)",
    )
    large_drop, small_drop, inactive, flat, small_gain, large_gain, from_zero = columns(
        with_momentum_score(trends_df), "n", "lending_momentum_score"
    )
    assert (
        0
        < large_drop
        < small_drop
        < inactive
        == 50
        == flat
        < small_gain
        < large_gain
        < from_zero
        < 100
    )


def test_models_are_registered_by_name_with_timestamp_columns(spark, sample_dir):
    assert "scored_at" not in queries.growth_scores(spark, sample_dir).columns
    assert "modeled_at" not in queries.lending_panel(spark, sample_dir).columns
    assert "scored_at" in spark.table("growth_scores").columns
    assert "modeled_at" in spark.table("lending_panel").columns


def test_borrower_columns_are_never_published(spark, warehouse):
    extract_df = create_literal_df(
        spark, [("07001", "A made-up firm")], "county_fips string, borrower_name string"
    )
    with pytest.raises(PublicationError, match="borrower_name"):
        publish_extract(extract_df, warehouse)
    assert not warehouse.has(EXTRACT_TABLE)


def test_totals_too_large_for_exact_arithmetic_raise(lending):
    panel_df = lending(
        *(loan_row(f"Lender {i}", "9999999999999999.99") for i in range(20))
    )
    with pytest.raises(SparkRuntimeException, match="too large for exact arithmetic"):
        panel_df.collect()
