"""Key columns shared by all models."""

from marketloom.operators.peers import PeerWindow
from marketloom.operators.series import TimeSeriesWindow

MARKET_KEYS = ("county_fips", "qcew_industry_code")
MARKET_QUARTER_KEYS = (*MARKET_KEYS, "year", "quarter")

# Sort order within a stored quarter. Industry comes first because source data arrives by industry.
MARKET_SORT_KEYS = ("qcew_industry_code", "county_fips")

# period_id is derived from year and quarter. Grouping and joining on all three enables predicate
# pushdown for filters on either form.
MARKET_PERIOD_KEYS = (*MARKET_QUARTER_KEYS, "period_id")

# Both windows run over deduplicated rows, one per market and quarter. A series therefore has at most one
# row per quarter, and a peer group has fewer than 100,000 rows: one per five-digit county code.
MARKET_WINDOW = TimeSeriesWindow(keys=MARKET_KEYS, time="period_id")
PEER_WINDOW = PeerWindow(keys=("qcew_industry_code", "period_id"))

# Geographic and sector coverage of a set of market-quarters.
COVERAGE_AGGREGATES = {
    "states": "count(DISTINCT state_fips)",
    "counties": "count(DISTINCT county_fips)",
    "sectors": "count(DISTINCT qcew_industry_code)",
}

# The NAICS sectors that data preparation keeps by default.
TARGET_SECTORS = ("23", "52", "54", "56", "62", "72")
