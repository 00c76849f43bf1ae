"""Match free-text county names to county FIPS codes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions import codes, parsing
from marketloom.functions.expressions import (
    aliased_exprs,
    to_column_map,
    sql_literal,
    aliased_columns,
)
from marketloom.functions.text import (
    clean_name,
    county_base_key,
    county_exact_key,
    strip_whitespace,
    default_if_blank,
)
from marketloom.operators.fuzzy import find_fuzzy_matches
from marketloom.operators.joins import broadcast_if_small
from marketloom.operators.layouts import FileLayout, read_by_header
from marketloom.operators.reshaping import explode_rows
from marketloom.plans.models.dimensions import Dimensions
from marketloom.sources.lines import FilesWithHeaders
from marketloom.sources.scratch import materialize

_GAZETTEER_LAYOUT = FileLayout(
    columns={
        "geoid": ["GEOID"],
        "name": ["NAME"],
        "latitude": ["INTPTLAT"],
        "longitude": ["INTPTLONG"],
    },
    header_name=lambda field: f"upper({strip_whitespace(field)})",
    required=("geoid", "name"),
    separators="|\t",
    quote="",
    missing_words=(),
)

# Match key builders, in priority order.
_MATCH_KEY_BUILDERS = {"exact": county_exact_key, "base": county_base_key}


def read_gazetteer(files: FilesWithHeaders) -> DataFrame:
    """Read the counties of all gazetteer editions: ``file_name``, FIPS codes, ``name``, ``clean_name``, coordinates."""
    county_fips = codes.zero_pad("geoid", 5)
    return (
        read_by_header(files, _GAZETTEER_LAYOUT)
        .withColumns(
            to_column_map(
                geoid=strip_whitespace("geoid"), name=strip_whitespace("name")
            )
        )
        .where("geoid <> '' AND name <> ''")
        .selectExpr(
            "file_name",
            "name",
            *aliased_exprs(
                county_fips=county_fips,
                state_fips=codes.extract_state_fips(county_fips),
                clean_name=clean_name("name"),
            ),
            *aliased_exprs(
                **{
                    column: parsing.parse_number(strip_whitespace(column), "DOUBLE")
                    for column in ("latitude", "longitude")
                }
            ),
        )
    )


def build_lookup(gazetteer: DataFrame) -> DataFrame:
    """Build the county lookup table, keyed by state, key kind and match key.

    A base key (the name without words like COUNTY) is included only if it is unambiguous within its state.
    """
    key_exprs = [
        {"key_kind": sql_literal(kind), "match_key": build_key("clean_name")}
        for kind, build_key in _MATCH_KEY_BUILDERS.items()
    ]
    return (
        explode_rows(gazetteer, key_exprs, keep=["state_fips", "county_fips"])
        .where("match_key <> ''")
        .groupBy("state_fips", "key_kind", "match_key")
        .agg(
            *aliased_columns(
                county_fips="max(county_fips)", rival_fips="min(county_fips)"
            )
        )
        .where("key_kind = 'exact' OR rival_fips = county_fips")
        .drop("rival_fips")
    )


def get_county_names(gazetteer: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per county with its state and its name from the latest edition (by file name) that lists it."""
    return (
        _get_latest_entries(gazetteer)
        .join(dimensions.states, "state_fips", "left")
        .selectExpr(
            "county_fips",
            "state_fips",
            "state_abbr",
            *aliased_exprs(
                county_name="newest.name", county_name_clean="newest.clean_name"
            ),
        )
    )


def get_county_coordinates(gazetteer: DataFrame) -> DataFrame:
    """Return ``latitude`` and ``longitude`` for counties whose latest entry has valid coordinates."""
    coordinates = _get_latest_entries(gazetteer).select(
        "county_fips", "newest.latitude", "newest.longitude"
    )
    return coordinates.where("abs(latitude) <= 90 AND abs(longitude) <= 180")


def _get_latest_entries(gazetteer: DataFrame) -> DataFrame:
    entry_struct = "struct(substring_index(file_name, '/', -1), name, clean_name, latitude, longitude)"
    return gazetteer.groupBy("county_fips", "state_fips").agg(
        *aliased_columns(newest=f"max({entry_struct})")
    )


def with_project_location(loans: DataFrame) -> DataFrame:
    """Normalize the project state and county, falling back to the borrower's when blank."""
    state_template = f"nullif({strip_whitespace('upper({})')}, '')"
    normalized = loans.withColumns(
        to_column_map(
            borrower_state=state_template.format("borrower_state"),
            project_state=state_template.format(
                default_if_blank("project_state", "borrower_state")
            ),
            project_county=default_if_blank("project_county", "borrower_county"),
        )
    )
    return normalized.selectExpr(
        "*",
        *aliased_exprs(
            project_county_clean=f"nullif({clean_name('project_county')}, '')"
        ),
    )


def with_county_codes(
    locations: DataFrame, lookup: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Add ``state_fips``, ``county_fips`` and ``match_kind``. ``lookup`` should be materialized."""
    join_keys = {
        f"{kind}_key": build_key("project_county_clean")
        for kind, build_key in _MATCH_KEY_BUILDERS.items()
    }
    matched = locations.selectExpr(
        "*", *aliased_exprs(state_spelling=clean_name("project_state"), **join_keys)
    )
    matched = dimensions.with_state_code(matched, "state_spelling", "state_fips")
    for kind in _MATCH_KEY_BUILDERS:
        entries = lookup.where(f"key_kind = {sql_literal(kind)}").selectExpr(
            "state_fips", f"match_key AS {kind}_key", f"county_fips AS {kind}_fips"
        )
        matched = matched.join(
            broadcast_if_small(entries), ["state_fips", f"{kind}_key"], "left"
        )
    match_kind = """
        CASE WHEN state_fips IS NULL THEN 'no_state' WHEN exact_fips IS NOT NULL THEN 'exact'
        WHEN base_fips IS NOT NULL THEN 'base' ELSE 'no_county' END
    """
    return matched.selectExpr(
        *locations.columns,
        "state_fips",
        *aliased_exprs(
            county_fips="coalesce(exact_fips, base_fips)", match_kind=match_kind
        ),
    )


def match_spellings(
    loans: DataFrame, lookup: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the match result and loan count for each distinct state and county spelling.

    Loans are aggregated before the join, so each spelling is matched only once.
    """
    location_columns = ["project_state", "project_county_clean"]
    spellings = (
        with_project_location(loans)
        .groupBy(*location_columns)
        .agg(*aliased_columns(loans="count(*)"))
    )
    return with_county_codes(spellings, lookup, dimensions).select(
        *location_columns, "state_fips", "county_fips", "match_kind", "loans"
    )


def suggest_counties(
    spellings: DataFrame, gazetteer: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched county name within its state, suggesting a county if exactly one is closest."""
    unmatched = materialize(
        spellings.where("match_kind = 'no_county' AND project_county_clean IS NOT NULL")
        .groupBy("state_fips", "project_county_clean")
        .agg(*aliased_columns(loans="sum(loans)"))
        .selectExpr("*", *aliased_exprs(probe=county_base_key("project_county_clean")))
    )
    candidates = gazetteer.selectExpr(
        "state_fips",
        "county_fips",
        *aliased_exprs(target=county_base_key("clean_name")),
    )
    candidates = candidates.where("target <> ''").distinct()
    best_matches = (
        find_fuzzy_matches(
            unmatched.where("probe <> ''"), candidates, ["state_fips"], max_edits
        )
        .join(candidates, ["state_fips", "target"])
        .groupBy("state_fips", "probe", "distance")
        .agg(
            *aliased_columns(
                counties="count(DISTINCT county_fips)", county_fips="min(county_fips)"
            )
        )
        .groupBy("state_fips", "probe")
        .agg(*aliased_columns(best="min(struct(distance, counties, county_fips))"))
    )
    return unmatched.join(best_matches, ["state_fips", "probe"], "left").selectExpr(
        "state_fips",
        "project_county_clean",
        "loans",
        *aliased_exprs(
            edit_distance="best.distance",
            candidate_counties="coalesce(best.counties, 0)",
            suggested_county_fips="IF(best.counties = 1, best.county_fips, NULL)",
        ),
    )
