"""SQL expressions for parsing individual CSV lines.

Spark's CSV file reader applies one schema to all files in a scan. Landed files differ in layout and
are validated by field count, so they are read as lines and parsed here.
"""

from __future__ import annotations

from collections.abc import Iterable

from marketloom.functions.expressions import sql_literal, sql_literal_list
from marketloom.functions.text import regex_full_match, regex_replace

# Matches a quoted field; escaped (doubled) quotes match as two adjacent quoted segments.
_QUOTED_FIELD_PATTERN = '(?:"[^"]*+")++'


def parse_csv_record(line: str, n_fields: int, **options: str) -> str:
    """Parse the first ``n_fields`` fields of a line into a struct of strings ``f0``, ``f1`` and so on.

    Empty and missing fields are null. Quotes are escaped by doubling; ``options`` are Spark's CSV options.
    """
    schema = ", ".join(f"f{index} STRING" for index in range(n_fields))
    map_args = (
        part for option in {"escape": '"', **options}.items() for part in option
    )
    return f"from_csv({line}, {sql_literal(schema)}, map({sql_literal_list(map_args)}))"


def nullify_missing_values(text: str, null_markers: Iterable[str]) -> str:
    """Replace ``text`` with null if it matches one of the source's ``null_markers``."""
    return f"IF(find_in_set({text}, {sql_literal(','.join(null_markers))}) = 0, {text}, NULL)"


def trim_csv_fields(line: str) -> str:
    """Trim spaces around each field, preserving spaces inside quotes."""
    return regex_replace(f"trim({line})", '("[^"]*+")| ++(?=,)|(?<=,) ++', "$1")


def count_csv_fields(line: str) -> str:
    """Count fields by splitting on unquoted commas. An unclosed quote extends to the end of the line."""
    outside_quotes = regex_replace(line, '"[^"]*+"?')
    return f"size(split({outside_quotes}, ','))"


def has_open_quote(line: str) -> str:
    """Check whether a line contains an odd number of double quotes."""
    return f"((octet_length({line}) - octet_length(replace({line}, '\"', ''))) % 2 = 1)"


def is_well_quoted(line: str, padded: bool = False) -> str:
    """Check whether all quotes enclose a whole field or are doubled inside one. ``padded`` allows outer spaces."""
    spaces = " *+" if padded else ""
    return _all_fields_match(line, f'{spaces}{_QUOTED_FIELD_PATTERN}{spaces}|[^",]*+')


def ends_outside_quotes(line: str) -> str:
    """Check whether all quoted fields in a line are closed. A field is quoted only if it starts with a quote."""
    return _all_fields_match(line, f'(?:{_QUOTED_FIELD_PATTERN})?+(?!")[^,]*+')


def count_record_fields(record: str) -> str:
    """Count the fields in a record. A field is quoted only if it starts with a quote."""
    return f"size(split({regex_replace(record, f'(?<![^,]){_QUOTED_FIELD_PATTERN}')}, ','))"


def is_record_continuation(line: str) -> str:
    """Check whether a line's first unescaped quote closes a field it did not open, as in a multiline record."""
    closing_quote_pattern = sql_literal(r'\A(?:[^"]++|"")*+"(?:,|\z)')
    return f"(NOT {is_well_quoted(line, padded=True)} AND {line} RLIKE {closing_quote_pattern})"


def _all_fields_match(line: str, pattern: str) -> str:
    return f"(NOT contains({line}, '\"') OR {regex_full_match(line, f'(?:{pattern})(?:,(?:{pattern}))*+')})"
