"""Exact arithmetic for deterministically rounded ratios.

Scores are ranked and bucketed into tiers after rounding, so a floating-point error at a tie can move a
market by whole points. These helpers use integer division with one guard digit and round that digit
half away from zero. The resulting double does not depend on the machine or on row order.
Values too large for exact arithmetic fail the job; they are never approximated or treated as null.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from math import lcm


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"nullif(nullif(nanvl({value}, NULL), double('inf')), double('-inf'))"


def raise_on_overflow(try_expr: str, null_condition: str) -> str:
    """Wrap a ``try_`` expression so that a null result raises an overflow error unless ``null_condition`` holds."""
    return f"coalesce({try_expr}, IF({null_condition}, NULL, raise_error('a value is too large for exact arithmetic')))"


def to_minor_units(value: str, places: int) -> str:
    """Convert a number with ``places`` decimals to integer minor units: 12.34 becomes 1234."""
    return (
        raise_on_overflow(
            f"try_cast(rint({value} * {10**places}) AS BIGINT)", f"{value} IS NULL"
        )
        if places
        else value
    )


def rounded_ratio(
    numerator: str, denominator: str, places: int, factor: int = 1
) -> str:
    """Round ``factor * numerator / denominator`` for exact operands; return null for a zero denominator.

    The scaled numerator must fit its data type, which holds for counts, ranks and scores.
    """
    scaled = raise_on_overflow(
        _scale_numerator(numerator, places, factor), f"({numerator}) IS NULL"
    )
    return _divide_and_round(scaled, denominator, places)


def rounded_wide_ratio(
    numerator: str,
    denominator: str,
    places: int,
    factor: int = 1,
    wide: str | None = None,
) -> str:
    """Compute ``rounded_ratio`` for any bigint operands, using slower decimal arithmetic only for rows that overflow.

    If ``numerator`` can itself overflow to null, pass the equivalent decimal expression as ``wide``.
    """
    decimal_ratio = f"try_divide(CAST({wide or numerator} AS DECIMAL(20, 0)) * {factor}, {denominator})"
    bigint_ratio = _divide_and_round(
        _scale_numerator(numerator, places, factor), denominator, places
    )
    return f"coalesce({bigint_ratio}, double(round({decimal_ratio}, {places})))"


def _scale_numerator(numerator: str, places: int, factor: int) -> str:
    return f"try_multiply({numerator}, {factor * 10 ** (places + 1)}L)"


def _divide_and_round(scaled: str, denominator: str, places: int) -> str:
    return f"(round({scaled} div nullif({denominator}, 0), -1) / {10 ** (places + 1)}D)"


def truncated_quotient(numerator: str, denominator: str) -> str:
    """Return the quotient of two decimals as a double truncated toward zero, or null for a zero denominator.

    Unlike ``div``, the result may exceed a bigint. Decimal division rounds, so the fractional part to
    subtract is computed from the remainder.
    """
    divisor = f"nullif({denominator}, 0)"
    quotient = raise_on_overflow(
        f"try_divide({numerator}, {divisor})",
        f"{numerator} IS NULL OR {divisor} IS NULL",
    )
    return f"(rint(double({quotient}) - double({numerator} % {divisor}) / double({divisor})) + 0D)"


def percent_change(
    value: str, previous: str, places: int, value_places: int = 0
) -> str:
    """Return the percent change between numbers with ``value_places`` decimals, or null if ``previous`` is 0."""
    value = to_minor_units(value, value_places)
    previous = to_minor_units(previous, value_places)
    wide = f"CAST({value} AS DECIMAL(19, 0)) - {previous}"
    return rounded_wide_ratio(
        f"try_subtract({value}, {previous})", previous, places, factor=100, wide=wide
    )


def growth_percent(
    value: str, previous: str, places: int, value_places: int = 0
) -> str:
    """Return ``percent_change`` if ``previous`` is positive, otherwise null."""
    return f"CASE WHEN {previous} > 0 THEN {percent_change(value, previous, places, value_places)} END"


def exact_difference(value: str, previous: str, places: int) -> str:
    """Compute ``value - previous`` for numbers with ``places`` decimals, without floating-point error."""
    return f"(rint(({value} - {previous}) * {10**places}) / {10**places} + 0D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the unrounded ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return f"CASE WHEN {denominator} > 0 THEN double({numerator}) / ({denominator}) END"


def exact_sum(value: str, places: int = 2) -> str:
    """Sum numbers with ``places`` decimals. Unlike a plain sum of doubles, the result is independent of row order."""
    return f"(sum(rint({value} * {10**places})) / {10**places})"


def exact_mean(value: str, places: int = 2) -> str:
    """Compute the unrounded mean of numbers with ``places`` decimals. Mathematically equal means compare equal."""
    return (
        f"try_divide(sum(rint({value} * {10**places})), count({value}) * {10**places})"
    )


def to_integer_weights(weights: Mapping[str, float]) -> tuple[dict[str, int], int]:
    """Convert decimal weights to integers over a common denominator: 0.35 and 0.2 become 7 and 4 over 20."""
    fractions = {name: Fraction(str(weight)) for name, weight in weights.items()}
    denominator = lcm(*(fraction.denominator for fraction in fractions.values()))
    if denominator > 10**6:
        raise ValueError(f"weights may have at most six decimals: {dict(weights)}")
    return {
        name: int(fraction * denominator) for name, fraction in fractions.items()
    }, denominator


def weighted_ratio(
    weights: Mapping[str, float], denominator: str, places: int, factor: int = 1
) -> str:
    """Divide a weighted sum of integer expressions by ``denominator`` using ``rounded_ratio``."""
    integer_weights, scale = to_integer_weights(weights)
    weighted_sum = " + ".join(
        f"{weight}L * ({term})" for term, weight in integer_weights.items()
    )
    return rounded_ratio(weighted_sum, f"{scale}L * ({denominator})", places, factor)


def weighted_score(weights: Mapping[str, float]) -> str:
    """Compute the weighted sum of two-decimal scores, rounded to two decimals."""
    return weighted_ratio(
        {to_minor_units(score, 2): weight for score, weight in weights.items()},
        "100",
        2,
    )
