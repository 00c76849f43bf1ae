"""SQL expressions that parse strings into typed values. Invalid input becomes null instead of raising.

Spark's casts are too permissive for these sources, accepting ``1d`` as a number or ``2024`` as a date,
so the valid text is extracted with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from marketloom.functions.arithmetic import finite_or_null
from marketloom.functions.expressions import sql_literal
from marketloom.functions.text import regex_replace, strip_whitespace

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,4})?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
PADDED_US_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
UTC_OFFSET_PATTERN = r" ?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def parse_number(text: str, sql_type: str) -> str:
    """Parse a plain decimal number as ``sql_type``. Decimal types round half away from zero."""
    return f"try_cast({_extract_valid(text, NUMBER_PATTERN)} AS {sql_type})"


def date(text: str, us_pattern: str = US_DATE_PATTERN) -> str:
    """Parse a valid calendar date in YYYY-MM-DD or month/day/year format."""
    return f"try_cast({regex_replace(_extract_valid(text, f'{ISO_DATE_PATTERN}|{us_pattern}'), us_pattern, '$3-$1-$2')} AS DATE)"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp without time zone. A trailing UTC offset is dropped, not applied."""
    return f"try_cast({_extract_valid(text, f'{ISO_DATE_PATTERN}[T ]{TIME_PATTERN}', ignored=UTC_OFFSET_PATTERN)} AS TIMESTAMP_NTZ)"


def parse_as_type(text: str, data_type: DataType) -> str:
    """Parse a field of a prepared file as ``data_type``. Integer types round half away from zero."""
    match data_type:
        case StringType():
            return text
        case IntegerType() | LongType():
            return f"try_cast({parse_number(text, 'DECIMAL(20, 0)')} AS {data_type.simpleString()})"
        case DecimalType():
            return parse_number(text, data_type.simpleString())
        case DoubleType():
            return finite_or_null(parse_number(text, "DOUBLE"))
        case DateType():
            return date(text, PADDED_US_DATE_PATTERN)
        case TimestampNTZType():
            return parse_timestamp(text)
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")


def parse_money(text: str) -> str:
    """Parse a formatted currency amount, such as ``$1,250.00`` or ``(40)`` for -40, to two decimals."""
    signed = regex_replace(
        f"replace(replace({text}, '$', ''), ',', '')", r"\((.*)\)", "-$1"
    )
    return parse_number(strip_whitespace(signed), "DECIMAL(18, 2)")


def parse_count(text: str) -> str:
    """Parse a formatted integer, such as ``1,050`` or ``3.0``. Fractional values become null."""
    digits = _extract_valid(
        strip_whitespace(f"replace({text}, ',', '')"), "[+-]?[0-9]+", ignored=r"\.0*"
    )
    return f"try_cast({digits} AS BIGINT)"


def _extract_valid(text: str, pattern: str, ignored: str = "") -> str:
    """Extract a full match of ``pattern``, allowing outer spaces and an ``ignored`` suffix; otherwise return null."""
    anchored = rf"\A *({pattern})(?:{ignored})? *\z"
    return f"nullif(regexp_extract({text}, {sql_literal(anchored)}, 1), '')"
