"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs import feed_export
from signalbox.jobs.folder_load import load_feed_folder
from signalbox.jobs.layout import write_clustered
from signalbox.jobs.poll_load import ingest_polls, build_poll_report
from signalbox.jobs.sql import register_views, run_script
from signalbox.operators.snapshots import FEEDS
from signalbox.plans.catalog import QUERIES
from signalbox.session import build_session
from signalbox.sources.polls import read_landed_polls
from signalbox.sources.store import Store
from signalbox.sources.tables import ChosenTimetable, read_tables_by_name
from signalbox.streaming.snapshots import stream_polls


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _resolve_location(options: argparse.Namespace) -> str | ChosenTimetable:
    if options.delivery is None and options.publisher is None:
        return options.location
    return ChosenTimetable(options.location, options.delivery, options.publisher)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def load_feed(options: argparse.Namespace) -> int:
    """Load a folder of GTFS files into a store. Exits with 1 if a file fails validation."""
    report_df = load_feed_folder(Store(_get_session(), options.store), options.feed_dir)
    _output_result(report_df, options)
    return 0 if report_df.filter("status = 'failed'").isEmpty() else 1


def export_feed(options: argparse.Namespace) -> None:
    """Export the timetable at a location to a store as CSV files without orphans, and print their folder."""
    spark = _get_session()
    tables = read_tables_by_name(
        spark, _resolve_location(options), list(feed_export.EXPORT_FOREIGN_KEYS)
    )
    print(feed_export.export_feed(Store(spark, options.store), tables))


def ingest(options: argparse.Namespace) -> None:
    """Ingest realtime responses from a landing folder into a store."""
    store = Store(_get_session(), options.store)
    feed = FEEDS[options.feed]
    ingest_polls(store, feed, read_landed_polls(store.spark, options.landing_dir))
    _output_result(build_poll_report(store.current(), feed), options)


def follow(options: argparse.Namespace) -> None:
    """Stream realtime responses from a folder into a store, resuming where the last run stopped."""
    store = Store(_get_session(), options.store)
    polls_df = read_landed_polls(store.spark, options.landing_dir, streaming=True)
    stream = stream_polls(
        store,
        FEEDS[options.feed],
        polls_df,
        options.every,
        options.landing_dir,
        options.compact,
    )
    stream.awaitTermination()


def cluster(options: argparse.Namespace) -> None:
    """Cluster a store's tables for fast lookups, compacting their small files."""
    write_clustered(Store(_get_session(), options.store))


def unused(options: argparse.Namespace) -> None:
    """List the folders of a store that its latest version no longer uses."""
    for folder in Store(_get_session(), options.store).unused_folders():
        print(folder)


def sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL script on the tables at a location."""
    spark = _get_session()
    register_views(spark, _resolve_location(options))
    script = (
        sys.stdin.read()
        if options.script == "-"
        else Path(options.script).read_text(encoding="utf-8")
    )
    for result_df in run_script(spark, script):
        if result_df.columns:
            result_df.show(options.rows, truncate=False)


def run(options: argparse.Namespace) -> None:
    """Run a built-in query on the tables at a location."""
    query = QUERIES[options.query]
    kwargs = _parse_query_arguments(query, options.parameters)
    _output_result(query(_get_session(), _resolve_location(options), **kwargs), options)


def queries(options: argparse.Namespace) -> None:
    """List the built-in queries and their parameters."""
    for name, query in QUERIES.items():
        parameters = "".join(
            f" [{parameter}=]" for parameter in _get_parameter_defaults(query)
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(query).splitlines()[0]}")


def _get_parameter_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    _spark, _location, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _parse_query_arguments(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs, converting each value to its default's type. Lists are comma-separated."""
    defaults = _get_parameter_defaults(query)
    kwargs = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in defaults:
            raise SystemExit(
                f"{query.__name__} takes no parameter '{assignment}'; it takes {list(defaults)}"
            )
        convert = {int: int, float: float, tuple: lambda value: value.split(",")}.get(
            type(defaults[name]), str
        )
        kwargs[name] = convert(raw_value)
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "store": {"help": "root folder of the store"},
        "location": {"help": "a store, or a folder of <table>.parquet tables"},
        "feed_dir": {
            "help": "folder with agency.txt, stops.txt and the other GTFS files"
        },
        "feed": {"choices": FEEDS},
        "landing_dir": {
            "help": "folder of responses named <fetch time in epoch microseconds>[-<poll id>].json"
        },
        "script": {"help": "file with SQL statements, or - for standard input"},
        "query": {
            "choices": QUERIES,
            "metavar": "query",
            "help": "a name listed by 'signalbox queries'",
        },
        "parameters": {"nargs": "*", "metavar": "name=value"},
        "--every": {
            "help": "keep running at this interval, such as '2 minutes'; by default, catch up and stop"
        },
        "--compact": {
            "action": "store_true",
            "help": "compact each day once a later one has begun",
        },
        "--delivery": {
            "type": int,
            "help": "in a store of several deliveries, the one to use",
        },
        "--publisher": {
            "help": "in a store of several deliveries, use this publisher's newest sound one"
        },
        "--rows": {
            "type": int,
            "default": 50,
            "help": "how many rows of a result to print",
        },
        "--save": {
            "help": "write the whole result to this new Parquet folder instead of printing it"
        },
    }
    commands = {
        load_feed: ["feed_dir", "store", "--rows", "--save"],
        export_feed: ["location", "store", "--delivery", "--publisher"],
        ingest: ["feed", "landing_dir", "store", "--rows", "--save"],
        follow: ["feed", "landing_dir", "store", "--every", "--compact"],
        sql: ["location", "script", "--delivery", "--publisher", "--rows"],
        run: [
            "query",
            "location",
            "parameters",
            "--delivery",
            "--publisher",
            "--rows",
            "--save",
        ],
        queries: [],
        cluster: ["store"],
        unused: ["store"],
    }
    parser = argparse.ArgumentParser(
        prog="signalbox", description="Transit timetables and realtime feeds on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in commands.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in argument_names:
            subparser.add_argument(name, **argument_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0
