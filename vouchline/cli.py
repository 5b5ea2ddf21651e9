"""Run the referral program's jobs, streams, reports and models."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import SparkSession

from vouchline import models, plans, reports, streaming
from vouchline.plans.alerts import alerting, send_alerts
from vouchline.plans.daily import catch_up
from vouchline.plans.enroll import enroll
from vouchline.plans.exports import deliver
from vouchline.plans.history import archive, participants_as_of
from vouchline.plans.migration import enroll_in_database, post_payments
from vouchline.plans.pay import pay
from vouchline.plans.purge import purge
from vouchline.plans.refresh import refresh
from vouchline.plans.store import ProgramStore
from vouchline.plans.trip_tables import load_trip_extract
from vouchline.session import build_session
from vouchline.settings import Run, Version, load_run
from vouchline.sources.jdbc import Database, DatabaseTable
from vouchline.sources.schemas import INPUT_SCHEMAS
from vouchline.sources.tables import Tables, locations
from vouchline.streaming import (
    activity,
    enrollment,
    feeds,
    ingest,
    ledger,
    pricing,
    progress,
    shifts,
)

Arguments = argparse.Namespace


def utc_time(text: str) -> datetime:
    """An ISO time, which is taken as UTC unless it names its offset."""
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


ASSIGNMENT_KWARGS = {"action": "append", "type": assignment, "default": []}
DATABASE_OPTIONS = {
    "--jdbc-url": {},
    "--jdbc-option": {**ASSIGNMENT_KWARGS, "metavar": "NAME=VALUE"},
}
TABLE_OPTIONS = {
    "--tables": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds one <name>.parquet per input table",
    },
    "--table": {
        **ASSIGNMENT_KWARGS,
        "metavar": "NAME=PATH",
        "help": "a table that lies elsewhere",
    },
    "--from-store": {
        "metavar": "FOLDER",
        "help": "take the participants and the ledger from this store",
    },
    "--jdbc-table": {
        **ASSIGNMENT_KWARGS,
        "metavar": "NAME=TABLE",
        "help": "a table that lies in the database",
    },
    **DATABASE_OPTIONS,
}
SENDER_KWARGS = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
STORE_OPTIONS = {
    "--store": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds the program's own tables",
    },
    "--alert-sender": {**SENDER_KWARGS, "help": "tells the team what went wrong"},
}
# The standard parameters of the library's functions, and the options that make up each.
OPTIONS = {
    "source": TABLE_OPTIONS,
    "tables": TABLE_OPTIONS,
    "store": STORE_OPTIONS,
    "store_dir": STORE_OPTIONS,
    "run": {
        "--as-of": {
            "required": True,
            "type": utc_time,
            "help": "the run's time in UTC",
        },
        "--version": {
            "type": Version,
            "choices": list(Version),
            "default": Version.V2,
            "help": "of the rules",
        },
        "--settings": {
            "metavar": "FILE",
            "help": "TOML file with day counts, campaigns and the cohort",
        },
    },
    "as_of": {
        "--as-of": {"required": True, "type": utc_time, "help": "a past time in UTC"}
    },
    "database": DATABASE_OPTIONS,
    "target": {
        "--target": {
            "required": True,
            "metavar": "TABLE",
            "help": "the participants in the database",
        }
    },
}
JOBS = (
    enroll,
    refresh,
    pay,
    archive,
    purge,
    enroll_in_database,
    post_payments,
    progress.follow_active_participants,
)
STREAMS = (activity, enrollment, ingest, ledger, pricing, progress, shifts)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vouchline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with _alerting_context(spark, arguments):
        arguments.action(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vouchline", description=__doc__)
    parser.set_defaults(alert_sender=None, as_of=None)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        name: str, function: Callable, action: Callable, described: object = None
    ) -> argparse.ArgumentParser:
        """A command with the options that make up the standard parameters of ``function``."""
        text = inspect.getdoc(described or function)
        command = commands.add_parser(
            _to_kebab_case(name), help=text.splitlines()[0], description=text
        )
        command.set_defaults(action=action)
        groups = (
            OPTIONS.get(parameter, {})
            for parameter in inspect.signature(function).parameters
        )
        for flag, details in {
            flag: details for group in groups for flag, details in group.items()
        }.items():
            command.add_argument(flag, **details)
        for parameter, default in _get_numeric_parameters(function).items():
            command.add_argument(
                f"--{_to_kebab_case(parameter)}", type=type(default), default=default
            )
        return command

    for job in JOBS:
        add(job.__name__, job, partial(_call, job))
    add(
        "leftovers",
        _list_leftovers,
        partial(_call, _list_leftovers),
        described=ProgramStore.leftovers,
    )
    command = add("catch-up", catch_up, _catch_up)
    command.add_argument(
        "--first-day",
        required=True,
        type=date.fromisoformat,
        help="the last is that of --as-of",
    )
    command = add("deliver", deliver, _deliver)
    command.add_argument(
        "--sender", required=True, type=pkgutil.resolve_name, metavar="MODULE:FUNCTION"
    )
    command.add_argument("--senders", type=int, help="how many tasks send at once")
    command = add("load-trip-extract", load_trip_extract, _load_extract)
    command.add_argument("--extract", required=True, metavar="FOLDER")

    for module in STREAMS:
        name = module.__name__.rpartition(".")[2]
        command = add(
            f"stream-{name}",
            module.start,
            partial(_stream, module.start),
            described=module,
        )
        command.add_argument(
            "--every",
            help="such as '1 minute'; without it the stream stops once it has caught up",
        )
        for table in _get_feed_names(module.start):
            command.add_argument(
                f"--{_to_kebab_case(table)}-feed", required=True, metavar="FOLDER"
            )

    for query in (*discover_table_queries(), participants_as_of):
        command = add(query.__name__, query, partial(_run_query, query))
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the result, instead of a preview",
        )
    return parser


def discover_table_queries() -> Iterator[Callable]:
    """Every function of the library that takes a session and the tables' location and returns a DataFrame."""
    for package in (plans, streaming, reports, models):
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for _, function in inspect.getmembers(
                import_module(found.name), inspect.isfunction
            ):
                leading = list(inspect.signature(function).parameters)[:2]
                if function.__module__ == found.name and leading == ["spark", "source"]:
                    yield function


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_numeric_parameters(function: Callable) -> dict[str, int | float]:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, int | float)
    }


def _get_feed_names(start: Callable) -> list[str]:
    return [
        name for name in inspect.signature(start).parameters if name in INPUT_SCHEMAS
    ]


def _resolve_source(spark: SparkSession, arguments: Arguments) -> dict:
    stored = (
        ProgramStore(spark, arguments.from_store).as_inputs()
        if arguments.from_store
        else {}
    )
    in_database = {
        name: DatabaseTable(_build_database(arguments), table)
        for name, table in arguments.jdbc_table
    }
    return locations(arguments.tables, **(stored | dict(arguments.table) | in_database))


def _build_database(arguments: Arguments) -> Database:
    if not arguments.jdbc_url:
        raise SystemExit("name the database with --jdbc-url")
    return Database(arguments.jdbc_url, dict(arguments.jdbc_option))


def _load_run_config(arguments: Arguments) -> Run:
    return load_run(arguments.as_of, arguments.version, arguments.settings)


def _call(function: Callable, spark: SparkSession, arguments: Arguments, **given):
    """Call ``function`` with ``given``, its numbers and those of the standard parameters that it takes."""
    builders = {
        "spark": lambda: spark,
        "source": lambda: _resolve_source(spark, arguments),
        "tables": lambda: Tables(spark, _resolve_source(spark, arguments)),
        "run": lambda: _load_run_config(arguments),
        "store": lambda: ProgramStore(spark, arguments.store),
        "as_of": lambda: arguments.as_of,
        "alert": lambda: arguments.alert_sender,
        "store_dir": lambda: arguments.store,
        "database": lambda: _build_database(arguments),
        "target": lambda: DatabaseTable(_build_database(arguments), arguments.target),
    }
    standard = {
        name: builders[name]()
        for name in inspect.signature(function).parameters
        if name in builders
    }
    numbers = {
        name: getattr(arguments, name) for name in _get_numeric_parameters(function)
    }
    return function(**standard, **numbers, **given)


def _alerting_context(
    spark: SparkSession, arguments: Arguments
) -> AbstractContextManager:
    if arguments.alert_sender is None:
        return nullcontext()
    as_of = arguments.as_of or Run().now().as_of
    return alerting(
        arguments.command,
        as_of,
        ProgramStore(spark, arguments.store),
        arguments.alert_sender,
    )


def _list_leftovers(store: ProgramStore) -> None:
    for folder in store.leftovers():
        print(folder)


def _catch_up(spark: SparkSession, arguments: Arguments) -> None:
    _call(
        catch_up,
        spark,
        arguments,
        first_day=arguments.first_day,
        last_day=arguments.as_of.date(),
    )


def _deliver(spark: SparkSession, arguments: Arguments) -> None:
    store = ProgramStore(spark, arguments.store)
    limits = arguments.senders, arguments.wave_size
    deliver(store.outbox(), arguments.sender, store, *limits).groupBy(
        "status"
    ).count().show()
    if arguments.alert_sender:
        send_alerts(store, arguments.alert_sender, *limits)


def _load_extract(spark: SparkSession, arguments: Arguments) -> None:
    load_trip_extract(spark, arguments.extract, arguments.store).groupBy(
        "status"
    ).count().show()


def _stream(start: Callable, spark: SparkSession, arguments: Arguments) -> None:
    folders = {
        table: getattr(arguments, f"{table}_feed") for table in _get_feed_names(start)
    }
    streams = {
        table: feeds.read_feed(spark, folder, INPUT_SCHEMAS[table])
        for table, folder in folders.items()
    }
    feeds.await_queries(
        _call(start, spark, arguments, every=arguments.every, **streams)
    )


def _run_query(query: Callable, spark: SparkSession, arguments: Arguments) -> None:
    result = _call(query, spark, arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
