"""Compare the single-pass backtest with a full mart rebuild at every cutoff."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from statistics import mean, median

from marketloom.plans.studies.queries import opportunity_backtest
from tests.comparing import assert_same_rows, get_expected_rows, collect_rows
from tests.samples import SECTORS, STATES, make_census_row, loan_row, write_tables

PERIODS = range(2023 * 4 + 1, 2025 * 4 + 2)


def get_period_start(period: int) -> datetime:
    return datetime((period - 1) // 4, (period - 1) % 4 * 3 + 1, 1)


def make_late_and_revised_rows() -> dict[str, list[dict]]:
    """Generate synthetic market data with gaps, revisions and load times before, at and after the cutoff."""
    rng = random.Random(5)
    census, loans = [], []
    for county in (f"070{i:02d}" for i in range(1, 11)):
        for period in PERIODS:
            start = get_period_start(period)
            load_times = [
                None,
                *(get_period_start(period + delay) for delay in (1, 1, 2, 2, 3, 4, 6)),
            ]
            for loaded_at in rng.choices(load_times, k=rng.choice([0, 1, 1, 2, 3])):
                estabs = rng.choice([None, 0, *range(8, 30)])
                census.append(
                    make_census_row(
                        county,
                        start.year,
                        start.month // 3 + 1,
                        estabs,
                        loaded_at=loaded_at,
                    )
                )
            for loaded_at in rng.choices(load_times, k=rng.randrange(3)):
                loans.append(
                    loan_row(
                        county_fips=county,
                        approval_date=start.date(),
                        loaded_at=loaded_at,
                    )
                )
    return {"qcew_raw": census, "loans_raw": loans}


def get_expected_values_by_key(name: str, folder: str, column: str) -> dict:
    return {
        (row["county_fips"], 4 * row["year"] + row["quarter"]): row[column]
        for row in get_expected_rows(name, folder)
    }


def test_backtest_matches_point_in_time_mart_rebuilds(spark, tmp_path):
    tables = make_late_and_revised_rows()
    folder = write_tables(
        tmp_path / "all", ref_state=STATES, ref_sector=SECTORS, **tables
    )
    tiers = get_expected_values_by_key("opportunity_mart", folder, "opportunity_tier")
    growth = get_expected_values_by_key(
        "calendar_growth_panel", folder, "estabs_calendar_yoy_pct"
    )
    loan_counts = get_expected_values_by_key("lending_panel", folder, "sba_loan_count")

    scores_by_period_tier = defaultdict(dict)
    for period in PERIODS:
        cutoff = get_period_start(period + 3)
        snapshot = {
            name: [r for r in rows if (r["loaded_at"] or datetime.min) < cutoff]
            for name, rows in tables.items()
        }
        snapshot_dir = write_tables(
            tmp_path / str(period), ref_state=STATES, ref_sector=SECTORS, **snapshot
        )
        for row in get_expected_rows("opportunity_mart", snapshot_dir):
            if row["period_id"] == period:
                scores_by_period_tier[period, row["opportunity_tier"]][
                    row["county_fips"]
                ] = row["final_opportunity_score"]

    expected = []
    for (period, tier), scores in scores_by_period_tier.items():
        rates = [
            rate
            for county in scores
            if (rate := growth.get((county, period + 4))) is not None
        ]
        expected.append(
            {
                "period_id": period,
                "opportunity_tier": tier,
                "markets": len(scores),
                "avg_final_score": mean(scores.values()),
                "retiered_markets": sum(
                    tiers[county, period] != tier for county in scores
                ),
                "observed_markets": len(rates),
                "mean_growth_pct": mean(rates) if rates else None,
                "median_growth_pct": median(rates) if rates else None,
                "positive_growth_rate": (
                    mean(float(rate > 0) for rate in rates) if rates else None
                ),
                "loans_next_4q": sum(
                    loan_counts.get((county, period + n), 0)
                    for county in scores
                    for n in range(1, 5)
                ),
            }
        )
    assert sum(row["retiered_markets"] for row in expected) > 5
    assert_same_rows(collect_rows(opportunity_backtest(spark, folder)), expected)
