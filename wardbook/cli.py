"""The command line: `python -m wardbook COMMAND ...`, or `__main__.py` under spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardbook.audits import queries as audit_queries
from wardbook.models import queries as model_queries
from wardbook.plans import build, cycle, feeds, loading, trials, upkeep, views
from wardbook.plans import queries as plan_queries
from wardbook.reports import queries as report_queries
from wardbook.schema import (
    APPOINTMENTS,
    BUSINESS_TABLES,
    CALLS,
    CHANGE_LOG,
    DELIVERY,
    DEPARTMENT_MOVES,
)
from wardbook.session import build_session
from wardbook.sources.database import Database, outcome
from wardbook.sources.tables import FORMATS, read_table
from wardbook.streaming import appointments, intake, monitoring, transactions, visits
from wardbook.streaming import queries as stream_queries
from wardbook.streaming.runner import read_stream


def _get_public_functions(*modules: ModuleType) -> list[Callable[..., Any]]:
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def _index_by_name(*functions: Callable[..., Any]) -> dict[str, Callable[..., Any]]:
    return {function.__name__: function for function in functions}


QUERIES = _index_by_name(
    *_get_public_functions(report_queries, audit_queries, model_queries),
    *_get_public_functions(plan_queries, trials, stream_queries),
)
WORKFLOWS = _index_by_name(
    *_get_public_functions(feeds),
    upkeep.close_stale_appointments,
    upkeep.standardise_lab_statuses,
    upkeep.expire_cancelled_appointments,
    upkeep.merge_duplicate_patients,
)
STREAMS = _index_by_name(
    appointments.track_slot_holders,
    appointments.track_department_trend,
    visits.merge_completions,
    visits.track_lab_reviews,
    visits.track_missing_notes,
    monitoring.track_hourly_calls,
    intake.route_documents,
    transactions.release_committed_changes,
)

# A job names the input that it wants by its parameter.
_INPUTS = {
    "calls": CALLS,
    "delivery": DELIVERY,
    "log": CHANGE_LOG,
    "moves": DEPARTMENT_MOVES,
    "appointments": APPOINTMENTS,
}


def _call_job(
    job: Callable[..., Any], read: Callable[..., DataFrame], **available: Any
) -> Any:
    """Call `job` with those of the `available` values, and of the feeds, that it asks for."""
    arguments = {}
    for name, parameter in inspect.signature(job).parameters.items():
        option = "feeds" if name in _INPUTS else name
        if (value := available.get(option)) is not None:
            is_feed = name in _INPUTS
            arguments[name] = (
                read(available["spark"], value, _INPUTS[name]) if is_feed else value
            )
        elif parameter.default is parameter.empty:
            raise SystemExit(f"{job.__name__} needs --{option}")
    return job(**arguments)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        rows.write.parquet(options.out)
    else:
        rows.show(options.rows, truncate=60)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    reports = build.build_and_report(
        spark, options.source, options.target, options.format
    )
    for name in reports.tables:
        print(name, *reports.folders(name))


def _cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    totals = _call_job(
        cycle.apply_feeds_and_report, read_table, spark=spark, **vars(options)
    )
    totals.show(totals.count(), truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        _call_job(QUERIES[options.name], read_table, spark=spark, **vars(options)),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(views.run_sql(spark, options.data_dir, options.statement), options)


def _apply(spark: SparkSession, options: argparse.Namespace) -> None:
    changes = _call_job(
        WORKFLOWS[options.name], read_table, spark=spark, **vars(options)
    )
    changes.outcomes.groupBy(outcome("accepted")).count().orderBy("outcome").show(
        truncate=False
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    db = Database.open(spark, options.database)
    query = _call_job(
        STREAMS[options.name], read_stream, spark=spark, db=db, **vars(options)
    )
    query.awaitTermination()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    for unused in loading.compact(spark, options.folder).superseded():
        print(unused)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardbook")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., None],
        summary: str,
        *arguments: str,
        jobs: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        added.set_defaults(run=run)
        if jobs:
            added.add_argument(
                "name", choices=jobs, metavar="NAME", help=", ".join(jobs)
            )
        for argument in arguments:
            added.add_argument(argument)
        return added

    building = command(
        _build, "make a database and its standard reports", "source", "target"
    )
    building.add_argument("--format", choices=FORMATS, default="parquet")
    cycling = command(
        _cycle, "load a database, apply all feeds and report", "source", "target"
    )
    query = command(
        _query, "run a report, audit, model or trial", "data_dir", jobs=sorted(QUERIES)
    )
    sql = command(
        _sql, "run Spark SQL on the tables and views", "data_dir", "statement"
    )
    apply = command(
        _apply, "change a database folder", "database", jobs=sorted(WORKFLOWS)
    )
    apply.add_argument("--table", choices=[table.name for table in BUSINESS_TABLES])
    stream = command(_stream, "follow a feed", "database", jobs=sorted(STREAMS))
    stream.add_argument(
        "--target", help="the folder for the tables that the stream keeps"
    )
    stream.add_argument(
        "--every", help='poll at this interval, such as "1 minute", and never stop'
    )
    command(
        _compact, "merge small parts, then list the files no longer in use", "folder"
    )

    for each in (query, sql):
        each.add_argument(
            "--out", help="write Parquet to this new folder instead of showing rows"
        )
        each.add_argument("--rows", type=int, default=20, help="how many rows to show")
    for each in (query, apply, cycling):
        each.add_argument(
            "--as-of", type=dt.date.fromisoformat, default=dt.date.today()
        )
    for each in (apply, stream, cycling):
        each.add_argument("--feeds", help="the plain folder that holds the feeds")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    options = _build_parser().parse_args(arguments)
    options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
