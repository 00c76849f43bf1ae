"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.plans.exploration import queries as exploration
from marketloom.plans.ingest import queries as ingest
from marketloom.plans.models import queries as models
from marketloom.plans.quality import queries as quality
from marketloom.plans.refresh import queries as refresh
from marketloom.plans.reports import queries as reports
from marketloom.plans.studies import queries as studies
from marketloom.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingest,
        models,
        quality,
        exploration,
        reports,
        studies,
        refresh,
        streaming,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
