"""Data quality checks expressed as aggregates, so a whole suite runs in about one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from marketloom.functions.expressions import sql_literal, aliased_columns
from marketloom.operators.joins import cross_join_summaries, union_by_name
from marketloom.operators.reshaping import explode_rows


@dataclass(frozen=True)
class Expectation:
    """A pass condition: ``comparison`` is appended to the observed value; ``wording`` is SQL for its display text."""

    comparison: str
    wording: str


EXPECT_ZERO = Expectation("= 0", "'0'")
EXPECT_POSITIVE = Expectation("> 0", "'> 0'")


def at_least(count: int) -> Expectation:
    """Expect an observed value of ``count`` or more."""
    return Expectation(f">= {count:d}", f"'>= {count:d}'")


def at_most(limit: float) -> Expectation:
    """Expect an observed value of ``limit`` or less."""
    return Expectation(f"<= {limit:g}", f"'<= {limit:g}'")


@dataclass(frozen=True)
class Check:
    """A data quality check. ``observed`` is an aggregate expression over the DataFrame named by ``scope``.

    Row-level checks set ``broken_by`` to a predicate matching the failing rows; other checks apply to a whole model.
    """

    name: str
    severity: str
    observed: str
    expectation: Expectation
    details: str
    scope: str = "rows"
    broken_by: str | None = None


def expect_no_rows(
    name: str,
    severity: str,
    conditions: Sequence[str],
    details: str,
    scope: str = "rows",
) -> Check:
    """Build a check that counts rows matching any of the conditions and expects zero."""
    failure_predicate = " OR ".join(conditions)
    return Check(
        name,
        severity,
        f"count_if({failure_predicate})",
        EXPECT_ZERO,
        details,
        scope,
        failure_predicate,
    )


def expect_no_violations(
    name: str, severity: str, conditions: Sequence[str], details: str
) -> Check:
    """Build a check like ``expect_no_rows``, but count a row once for each condition it matches."""
    observed = " + ".join(f"count_if({condition})" for condition in conditions)
    return Check(
        name,
        severity,
        observed,
        EXPECT_ZERO,
        details,
        broken_by=" OR ".join(conditions),
    )


def column_conditions(columns: Sequence[str], condition: str) -> list[str]:
    """Build one predicate per column from a condition such as ``IS NULL``."""
    return [f"{column} {condition}" for column in columns]


@dataclass(frozen=True)
class CheckSuite:
    """The checks for one model. ``context`` holds single-row DataFrames whose columns expectations can reference.

    ``observed`` holds the result of ``observe`` for scopes that have already been aggregated.
    """

    group: str
    object_name: str
    checks: Sequence[Check]
    scopes: Mapping[str, DataFrame]
    context: Sequence[DataFrame] = ()
    observed: Mapping[str, DataFrame] = field(default_factory=dict)

    def observe(self, scope: str, **extra_aggregates: str) -> DataFrame:
        """Return one row with the observed value of each check in ``scope``, plus any ``extra_aggregates``."""
        aggregates = {
            check.name: check.observed for check in self.checks if check.scope == scope
        }
        return self.scopes[scope].agg(
            *aliased_columns(**aggregates, **extra_aggregates)
        )

    def results(self) -> DataFrame:
        """Return one row per check. Failures are reported rather than raised, and a null observed value fails."""
        pending_observations = (
            self.observe(scope) for scope in self.scopes if scope not in self.observed
        )
        results = [
            {
                "check_group": sql_literal(self.group),
                "check_name": sql_literal(check.name),
                "severity": sql_literal(check.severity),
                "object_name": sql_literal(self.object_name),
                "status": f"IF({check.name} {check.expectation.comparison}, 'PASS', 'FAIL')",
                "observed_value": f"string({check.name})",
                "expected_value": check.expectation.wording,
                "details": sql_literal(check.details),
            }
            for check in self.checks
        ]
        return explode_rows(
            cross_join_summaries(
                *self.observed.values(), *pending_observations, *self.context
            ),
            results,
        )

    def broken_rows(self, keys: Sequence[str], severity: str) -> DataFrame:
        """Return ``keys`` and ``check_name`` for each row-level check violation of the given severity."""
        violation_dfs = []
        for scope, df in self.scopes.items():
            checks = [
                c
                for c in self.checks
                if c.broken_by and (c.scope, c.severity) == (scope, severity)
            ]
            if checks:
                name_exprs = ", ".join(
                    f"IF({check.broken_by}, {sql_literal(check.name)}, NULL)"
                    for check in checks
                )
                violation_dfs.append(
                    df.selectExpr(*keys, f"explode(array({name_exprs})) AS check_name")
                )
        return union_by_name(*violation_dfs).where("check_name IS NOT NULL")
