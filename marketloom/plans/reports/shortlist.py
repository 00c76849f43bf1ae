"""Lender outreach shortlists for the top markets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions import codes
from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.grain import MARKET_KEYS, MARKET_QUARTER_KEYS
from marketloom.operators.joins import join_summary, union_by_name
from marketloom.sources.scratch import materialize

_COUNTY_KEY = ["county_fips", "period_id"]
_STATE_SECTOR_KEY = ["state_fips", "qcew_industry_code", "period_id"]
_LOAN_COUNT_COLUMNS = ("market_loans", "county_loans", "state_sector_loans")


def shortlist_lenders(
    markets: DataFrame, totals: DataFrame, clusters: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` lenders per market-quarter by trailing four-quarter loan count.

    Lenders are ranked by loans in the market, then in its county, then in its state and industry.
    ``totals`` is the output of ``lender_totals``, and ``clusters`` maps lender names to canonical names.

    Lenders with no loans in the county can only fill remaining slots, so only the top ``count`` for the
    state and industry are added as candidates.
    """
    markets = materialize(
        markets.select(
            *MARKET_QUARTER_KEYS, "period_id", "state_fips", "final_opportunity_score"
        )
    )
    trailing_loans = materialize(
        join_summary(
            totals, clusters.select("lender_name", "canonical_name"), "lender_name"
        )
        .selectExpr(
            *MARKET_KEYS,
            "canonical_name",
            "sba_loan_count",
            *aliased_exprs(
                state_fips=codes.extract_state_fips("county_fips"),
                period_id="explode(sequence(period_id, period_id + 3))",
            ),
        )
        .groupBy(*MARKET_KEYS, "state_fips", "period_id", "canonical_name")
        .agg(*aliased_columns(market_loans="sum(sba_loan_count)"))
    )

    def sum_loans_by(keys: list[str], alias: str) -> DataFrame:
        return trailing_loans.groupBy(*keys, "canonical_name").agg(
            *aliased_columns(**{alias: "sum(market_loans)"})
        )

    state_totals = materialize(sum_loans_by(_STATE_SECTOR_KEY, "state_sector_loans"))
    top_state_lenders = _get_top_lenders_per_group(
        state_totals, _STATE_SECTOR_KEY, ["state_sector_loans"], count
    )
    candidates = (
        union_by_name(
            join_summary(
                markets, sum_loans_by(_COUNTY_KEY, "county_loans"), _COUNTY_KEY
            ),
            markets.join(
                top_state_lenders.select(*_STATE_SECTOR_KEY, "canonical_name"),
                _STATE_SECTOR_KEY,
            ),
        )
        .groupBy(*markets.columns, "canonical_name")
        .agg(*aliased_columns(county_loans="max(county_loans)"))
        .join(
            trailing_loans.drop("state_fips"),
            [*MARKET_KEYS, "period_id", "canonical_name"],
            "left",
        )
        .join(state_totals, [*_STATE_SECTOR_KEY, "canonical_name"], "left")
        .fillna(0, list(_LOAN_COUNT_COLUMNS))
    )
    return _get_top_lenders_per_group(
        candidates, list(MARKET_QUARTER_KEYS), list(_LOAN_COUNT_COLUMNS), count
    ).select(
        *MARKET_QUARTER_KEYS,
        "final_opportunity_score",
        "list_position",
        "canonical_name",
        *_LOAN_COUNT_COLUMNS,
    )


def _get_top_lenders_per_group(
    lenders: DataFrame, keys: list[str], sort_columns: list[str], count: int
) -> DataFrame:
    """Return the top ``count`` lenders per group, ordered by ``sort_columns`` descending.

    Spark applies the limit within each task before the shuffle, so groups with many lenders do not cause skew.
    """
    order_by = ", ".join(f"{column} DESC" for column in sort_columns)
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}, canonical_name)"
    return lenders.selectExpr("*", *aliased_exprs(list_position=row_number)).where(
        f"list_position <= {count:d}"
    )
