"""Load the DuckDB reference statements in the ``sql`` directories, which give each query's expected result in tests.

A statement is a single SELECT over the input tables. A ``-- uses: a, b`` line declares dependencies on other
statements by name; an entry ``b = c`` overrides ``b`` with statement ``c`` in all of its dependencies.
The ``ROUNDED{n; d; places}`` macro expands to the ratio of two integers, rounded half away from zero.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def available() -> dict[str, Path]:
    """Return the SQL file paths keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def statement(name: str) -> str:
    """Return the SQL for a statement, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str, source: str) -> None:
        if alias in ctes:
            return
        dependencies = _get_dependencies(source)
        if source != name and any(
            dep_alias != dep_source for dep_alias, dep_source in dependencies.items()
        ):
            # Give a statement with overrides its own nested CTEs so they do not leak into the outer query.
            ctes[alias] = statement(source)
            return
        for dep_alias, dep_source in dependencies.items():
            add_cte(dep_alias, dep_source)
        ctes[alias] = re.sub(
            r"ROUNDED\{([^{}]*)\}", _exact_rounding_sql, available()[source].read_text()
        )

    add_cte(name, name)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _get_dependencies(name: str) -> dict[str, str]:
    uses_match = re.search(
        r"^-- uses: (.+)$", available()[name].read_text(), flags=re.MULTILINE
    )
    entries = (
        (entry.split(" = ") for entry in uses_match[1].split(", "))
        if uses_match
        else ()
    )
    return {entry[0]: entry[-1] for entry in entries}


def _exact_rounding_sql(call: re.Match) -> str:
    numerator, denominator, places = (
        argument.strip() for argument in call[1].split(";")
    )
    num = f"({numerator})::HUGEINT"
    denom = f"nullif(({denominator})::HUGEINT, 0)"
    factor = 10 ** int(places)
    scaled_ratio = f"sign({num}) * sign({denom}) * ((2 * abs({num}) * {factor} + abs({denom})) // (2 * abs({denom})))"
    return f"(({scaled_ratio})::DOUBLE / {factor})"
