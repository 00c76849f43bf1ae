"""Execute refresh steps and record their results in the run log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import astuple, dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from marketloom.errors import RefreshError
from marketloom.operators.reshaping import create_literal_df
from marketloom.session import run_concurrently
from marketloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("admin", "extract", "upload", "raw", "staging", "intermediate", "marts", "dq")

RUN_LOG = "run_log"
_RUN_LOG_SCHEMA = (
    "run_id string, layer string, object_name string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "status string, rows_processed bigint, message string"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the ``timestamp_ntz`` columns."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Step:
    """A pipeline step. ``build`` writes one object and returns it, or its row count if counting would be expensive.

    Steps with the same ``layer`` and ``phase`` run concurrently.
    """

    layer: str
    object_name: str
    build: Callable[[], DataFrame | int]
    phase: int = 0


@dataclass(frozen=True)
class RunOptions:
    """Layer selection and execution options. ``only`` takes precedence over ``skip``."""

    only: Collection[str] = ()
    skip: Collection[str] = ()
    keep_going: bool = False
    dry_run: bool = False

    def __post_init__(self) -> None:
        unknown_layers = {*self.only, *self.skip} - set(LAYERS)
        if unknown_layers:
            raise ValueError(
                f"unknown layers {sorted(unknown_layers)}; choose from {', '.join(LAYERS)}"
            )

    def selects(self, step: Step) -> bool:
        return step.layer in self.only if self.only else step.layer not in self.skip


@dataclass(frozen=True)
class StepResult:
    """The result of running one step. Timestamps are in UTC."""

    layer: str
    object_name: str
    started_at: datetime
    finished_at: datetime
    status: str
    rows_processed: int | None = None
    message: str | None = None


@dataclass
class Run:
    """A refresh run, with its planned steps and the results of those executed."""

    run_id: str
    planned: list[Step]
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    outcomes: list[StepResult] = field(default_factory=list)

    @property
    def failures(self) -> list[StepResult]:
        return [outcome for outcome in self.outcomes if outcome.status != "SUCCESS"]

    def raise_for_failures(self) -> None:
        """Raise a ``RefreshError`` listing the failed steps, if any."""
        if self.failures:
            error_messages = (
                f"{failure.layer}/{failure.object_name}: {failure.message}"
                for failure in self.failures
            )
            raise RefreshError(
                f"run {self.run_id} failed at " + "; ".join(error_messages)
            )


def run_steps(
    run_id: str,
    steps: Sequence[Step],
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
) -> Run:
    """Run the selected steps in order. A dry run lists the steps without executing them.

    Results are appended to the run log after each phase, so it shows where to resume even if the application is killed.
    """
    run = Run(run_id, planned=[step for step in steps if options.selects(step)])
    log.info(
        "run %s started at %s with %d steps", run_id, run.started_at, len(run.planned)
    )
    for _, phase_steps in groupby(
        [] if options.dry_run else run.planned, lambda step: (step.layer, step.phase)
    ):
        outcomes = run_concurrently(
            warehouse.spark, [partial(_run_step, step) for step in phase_steps]
        )
        run.outcomes += outcomes
        log_entries = [(run_id, *astuple(outcome)) for outcome in outcomes]
        warehouse.append(
            RUN_LOG, create_literal_df(warehouse.spark, log_entries, _RUN_LOG_SCHEMA)
        )
        if run.failures and not options.keep_going:
            break
    run.finished_at = utc_now()
    log.info(
        "run %s finished at %s with %d failures",
        run_id,
        run.finished_at,
        len(run.failures),
    )
    return run


def _run_step(step: Step) -> StepResult:
    started_at = utc_now()
    try:
        output = step.build()
        row_count = output if isinstance(output, int) else output.count()
    except Exception as error:
        log.exception("%s/%s failed", step.layer, step.object_name)
        message = f"{type(error).__name__}: {error}"
        return StepResult(
            step.layer,
            step.object_name,
            started_at,
            utc_now(),
            "FAILED",
            message=message,
        )
    log.info("%s/%s has %d rows", step.layer, step.object_name, row_count)
    return StepResult(
        step.layer, step.object_name, started_at, utc_now(), "SUCCESS", row_count
    )
