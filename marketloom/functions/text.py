"""SQL expressions for normalizing free text and building join keys from names."""

from __future__ import annotations

from marketloom.functions.expressions import sql_literal

WHITESPACE = " \t\n\v\f\r\u00a0"

# County-type designators that lenders often omit.
COUNTY_DESIGNATORS = (
    "CITY OF",
    "COUNTY",
    "PARISH",
    "BOROUGH",
    "CENSUS AREA",
    "MUNICIPIO",
    "MUNICIPALITY",
)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"btrim({text}, {sql_literal(WHITESPACE)})"


def trim_to_null(text: str) -> str:
    """Trim surrounding spaces and return null if the result is empty."""
    return f"nullif(trim({text}), '')"


def default_if_blank(text: str, default: str) -> str:
    """Return ``text`` unchanged, or ``default`` if it is null or blank."""
    return f"CASE WHEN {strip_whitespace(text)} <> '' THEN {text} ELSE {default} END"


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches the entire string."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {sql_literal(anchored)})"


def regex_replace(text: str, pattern: str, replacement: str = "") -> str:
    """Replace every match of ``pattern`` in ``text``."""
    return f"regexp_replace({text}, {sql_literal(pattern)}, {sql_literal(replacement)})"


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text``, or null if there are none."""
    return f"nullif({regex_replace(text, '[^0-9]+')}, '')"


def clean_name(name: str) -> str:
    """Normalize a name to uppercase words of A-Z and 0-9 separated by single spaces."""
    return f"trim({regex_replace(f'upper({name})', '[^A-Z0-9]+', ' ')})"


def name_key(name: str) -> str:
    """Uppercase a name and remove all characters except A-Z and 0-9."""
    return regex_replace(f"upper({name})", "[^A-Z0-9]+")


def county_exact_key(clean: str) -> str:
    """Build a join key from a county's ``clean_name``."""
    return f"replace({clean}, ' ', '')"


def county_base_key(clean: str) -> str:
    """Build a join key from a county's ``clean_name``, removing designators such as COUNTY or PARISH."""
    return regex_replace(clean, rf"\b(?:{'|'.join(COUNTY_DESIGNATORS)})\b| ")
