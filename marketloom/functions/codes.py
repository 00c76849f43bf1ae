"""SQL expressions for FIPS, NAICS and period codes."""

from __future__ import annotations

from collections.abc import Iterable

from marketloom.functions.expressions import sql_literal, sql_literal_list
from marketloom.functions.text import extract_digits, regex_full_match

# NAICS sectors that the census reports as one range.
SECTOR_RANGES = {
    "31_33": ("31", "32", "33"),
    "44_45": ("44", "45"),
    "48_49": ("48", "49"),
}


def is_private_county_row(own_code: str, size_code: str, area_fips: str) -> str:
    """Check whether a census row covers private employers of all sizes in a single county, excluding rollups."""
    return f"{own_code} = '5' AND {size_code} = '0' AND {regex_full_match(area_fips, '[0-9]{2}(?!000)[0-9]{3}')}"


def zero_pad(code: str, width: int) -> str:
    """Left-pad ``code`` with zeros to ``width`` without truncating longer codes."""
    return f"lpad({code}, greatest(length({code}), {width}), '0')"


def extract_state_fips(county_fips: str) -> str:
    """Extract the state prefix from a county FIPS code."""
    return f"substring({county_fips}, 1, 2)"


def map_sector_to_range(
    sector: str, ranges: Iterable[str] = tuple(SECTOR_RANGES)
) -> str:
    """Map a two-digit sector to its range code in ``ranges``, leaving other sectors unchanged."""
    cases = " ".join(
        f"WHEN {sector} IN ({sql_literal_list(SECTOR_RANGES[code])}) THEN {sql_literal(code)}"
        for code in ranges
    )
    return f"CASE {cases} ELSE {sector} END"


def naics_to_sector(naics_code: str) -> str:
    """Map a NAICS code to its census industry code. Scoring version 1 maps only retail sectors to a range."""
    return map_sector_to_range(
        f"substring({extract_digits(naics_code)}, 1, 2)", ["44_45"]
    )


def period_id(year: str, quarter: str) -> str:
    """Compute a sequential id that increases by one per calendar quarter."""
    return f"try_cast({year} * 4L + {quarter} AS INT)"


def period_start(period: int) -> str:
    """Return the first day of the quarter for a ``period_id``, clamping out-of-range years."""
    year, quarter_index = divmod(period - 1, 4)
    return f"make_date({min(max(year, 0), 10_000)}, {3 * quarter_index + 1}, 1)"


def period_label(year: str = "year", quarter: str = "quarter") -> str:
    """Format a quarter as a display label, such as ``2025 Q3``."""
    return f"concat(string({year}), ' Q', string({quarter}))"
