"""Command-line interface: ``python -m marketloom refresh | query | sql | list``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom.catalog import QUERIES
from marketloom.errors import MarketloomError
from marketloom.grain import TARGET_SECTORS
from marketloom.plans.ingest.census_slices import SliceFilter
from marketloom.plans.ingest.loan_exports import LoanFilter
from marketloom.plans.quality.status import STATUS_TABLE, register_suite_views
from marketloom.plans.refresh.runs import LAYERS, RunOptions
from marketloom.plans.refresh.steps import RefreshPipeline
from marketloom.session import build_session
from marketloom.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except MarketloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Score local markets for expansion."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh = subparsers.add_parser(
        "refresh", help="rebuild the warehouse from landed source files"
    )
    refresh.set_defaults(command=_run_refresh)
    refresh.add_argument("--data", required=True, help="folder with the landed files")
    refresh.add_argument(
        "--warehouse", required=True, help="folder for the stored tables"
    )
    refresh.add_argument(
        "--from-raw-tables",
        action="store_true",
        help="start from qcew_raw and loans_raw",
    )
    refresh.add_argument(
        "--years", nargs="+", type=int, default=SliceFilter.years, help="census years"
    )
    refresh.add_argument(
        "--sectors",
        nargs="+",
        default=TARGET_SECTORS,
        help="NAICS sectors of both sources",
    )
    refresh.add_argument(
        "--census-states", default="all", help="comma-separated state codes, or all"
    )
    refresh.add_argument(
        "--loan-state", default="all", help="a state abbreviation, or all"
    )
    refresh.add_argument(
        "--only", nargs="+", choices=LAYERS, default=(), help="run just these layers"
    )
    refresh.add_argument(
        "--skip",
        nargs="+",
        choices=LAYERS,
        default=(),
        help="ignored if --only is given",
    )
    refresh.add_argument(
        "--keep-going", action="store_true", help="go on after a failed step"
    )
    refresh.add_argument(
        "--dry-run", action="store_true", help="list the steps and write nothing"
    )

    query = subparsers.add_parser("query", help="run one query")
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data",
        required=True,
        help="folder with the input tables, or a refreshed warehouse",
    )
    query.add_argument("--warehouse", help="required for a query that stores tables")

    sql = subparsers.add_parser(
        "sql", help="run a Spark SQL statement on a warehouse's tables"
    )
    sql.set_defaults(command=_run_sql)
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True)

    for command in (query, sql):
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder and do not show it",
        )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run_refresh(arguments: argparse.Namespace) -> None:
    pipeline = RefreshPipeline(
        Warehouse(build_session(), arguments.warehouse),
        arguments.data,
        SliceFilter(arguments.years, arguments.sectors, arguments.census_states),
        LoanFilter(arguments.sectors, arguments.loan_state),
        from_raw_tables=arguments.from_raw_tables,
    )
    run = pipeline.run(
        RunOptions(
            arguments.only, arguments.skip, arguments.keep_going, arguments.dry_run
        )
    )
    statuses = {
        (outcome.layer, outcome.object_name): outcome.status for outcome in run.outcomes
    }
    for step in run.planned:
        print(
            f"{statuses.get((step.layer, step.object_name), 'NOT RUN'):8} {step.layer:13} {step.object_name}"
        )
    run.raise_for_failures()


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    writes_tables = "warehouse_dir" in inspect.signature(query).parameters
    if writes_tables and not arguments.warehouse:
        raise MarketloomError(
            f"{arguments.name} stores tables; say where with --warehouse"
        )
    options = {"warehouse_dir": arguments.warehouse} if writes_tables else {}
    _write_or_show(query(build_session(), arguments.data, **options), arguments.output)


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.register_views()
    if warehouse.has(STATUS_TABLE):
        register_suite_views(warehouse.read(STATUS_TABLE))
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
