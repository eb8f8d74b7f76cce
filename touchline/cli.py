"""Link a football event log to a player roster, and report on the result."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from touchline import plans
from touchline.operators.feeds import FeedFormat, build_from_files
from touchline.operators.quality import split_roster
from touchline.operators.report_run import publish_reports, load_saved_reports
from touchline.operators.table_build import SavedBuild
from touchline.session import build_session
from touchline.sources.csv_files import read_csv_stream
from touchline.sources.schemas import FEED_SCHEMAS, MATCH_EVENTS_SCHEMA
from touchline.sources.warehouse import DEFAULT_DATABASE, Warehouse
from touchline.streaming.backfill import catch_up
from touchline.streaming.jobs import EventLoader

log = logging.getLogger(__name__)

_FEED_FLAGS = {"roster": "roster", "match_events": "events", "games": "games"}
_BOOLEAN_VALUES = {"true": True, "yes": True, "false": False, "no": False}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    options.command(options)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public ``touchline.plans`` functions that require just ``spark, data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(job).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = job
    return jobs


def _build(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.output, options.database)
    paths = [getattr(options, flag) for flag in _FEED_FLAGS.values()]
    build_from_files(*paths, warehouse, options.build_id, _parse_feed_formats(options))
    if options.reports:
        saved_build = SavedBuild(warehouse)
        publish_reports(warehouse, saved_build.team_totals, saved_build.roster).show(
            truncate=False
        )


def _load(options: argparse.Namespace) -> None:
    for feed, feed_format in _parse_feed_formats(options).items():
        df = feed_format.read(
            build_session(), getattr(options, _FEED_FLAGS[feed]), FEED_SCHEMAS[feed]
        )
        if feed == "roster":
            df, rejected_df = split_roster(df)
            rejected_df.write.parquet(f"{options.output}/roster_set_aside.parquet")
            log.info(
                "%d roster rows have no usable id, and are set aside",
                rejected_df.count(),
            )
        df.write.parquet(f"{options.output}/{feed}.parquet")


def _report(options: argparse.Namespace) -> None:
    reports = load_saved_reports(build_session(), options.build)
    if options.report not in reports:
        raise SystemExit(f"choose a report from: {', '.join(reports)}")
    report = reports[options.report]
    _output_result(
        report(**_parse_settings(report, options.set)), options.report, options.output
    )


def _run(options: argparse.Namespace) -> None:
    job = available_jobs()[options.job]
    settings = _parse_settings(job, options.set)
    output = options.output
    if output and "output" in inspect.signature(job).parameters:
        settings["output"], output = output, None
    _output_result(job(build_session(), options.data, **settings), options.job, output)


def _output_result(result_df: DataFrame, name: str, output: str | None) -> None:
    if output:
        result_df = Warehouse(result_df.sparkSession, output).publish(name, result_df)
    result_df.show(truncate=40)


def _parse_feed_formats(options: argparse.Namespace) -> dict[str, FeedFormat]:
    base_format = FeedFormat(by_header=options.by_header)
    return {
        feed: replace(
            base_format,
            **_parse_settings(FeedFormat, getattr(options, f"{flag}_format")),
        )
        for feed, flag in _FEED_FLAGS.items()
    }


def _parse_settings(func: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into kwargs, inferring types from the parameter defaults."""
    type_parsers = {
        bool: _BOOLEAN_VALUES.__getitem__,
        int: int,
        str: str,
        tuple: lambda text: text.split(","),
    }
    parameters = inspect.signature(func).parameters.values()
    param_types = {param.name: type(param.default) for param in parameters}
    param_parsers = {
        name: type_parsers[type_]
        for name, type_ in param_types.items()
        if type_ in type_parsers
    }
    try:
        pairs = [assignment.split("=", 1) for assignment in assignments]
        return {name: param_parsers[name](value) for name, value in pairs}
    except (KeyError, ValueError):
        valid_names = ", ".join(param_parsers) or "none"
        raise SystemExit(
            f"cannot use {' '.join(assignments)}; known settings: {valid_names}"
        ) from None


def _watch(options: argparse.Namespace) -> None:
    spark = build_session()
    stream_df = read_csv_stream(spark, options.inbox, MATCH_EVENTS_SCHEMA)
    writer = EventLoader(spark, options.output).writer(stream_df)
    if options.once:
        catch_up(writer)
    else:
        writer.trigger(processingTime=options.every).start().awaitTermination()


def _list(_: argparse.Namespace) -> None:
    for name, job in available_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    assignment_kwargs = {
        "nargs": "+",
        "action": "extend",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    feed_parser = argparse.ArgumentParser(add_help=False)
    for flag in _FEED_FLAGS.values():
        feed_parser.add_argument(
            f"--{flag}", required=True, help=f"file or folder of the {flag}"
        )
        feed_parser.add_argument(
            f"--{flag}-format", **assignment_kwargs, help="e.g. 'delimiter=;' header=no"
        )
    feed_parser.add_argument(
        "--by-header", action="store_true", help="find columns by name, not place"
    )
    feed_parser.add_argument("--output", required=True, help="folder for the tables")

    build_parser = subparsers.add_parser(
        "build", parents=[feed_parser], help="link CSV files and summarize them"
    )
    build_parser.add_argument(
        "--database", help=f"where SQL finds the tables; {DEFAULT_DATABASE} if free"
    )
    build_parser.add_argument(
        "--build-id", help="names the inputs; a rerun with the same id resumes"
    )
    build_parser.add_argument(
        "--reports", action="store_true", help="also save the standing reports"
    )
    build_parser.set_defaults(command=_build)

    load_parser = subparsers.add_parser(
        "load", parents=[feed_parser], help="turn CSV files into raw tables"
    )
    load_parser.set_defaults(command=_load)

    report_parser = subparsers.add_parser(
        "report", help="answer one standing report from a saved build"
    )
    report_parser.add_argument("report", metavar="REPORT", help="such as top_positions")
    report_parser.add_argument(
        "--build", required=True, help="the output folder of a build"
    )
    report_parser.set_defaults(command=_report)

    run_parser = subparsers.add_parser(
        "run", help="run one job on raw tables or on a saved build"
    )
    run_parser.add_argument(
        "job", choices=available_jobs(), metavar="JOB", help="see the list command"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of the input tables, or of a build"
    )
    run_parser.set_defaults(command=_run)

    for subparser in (report_parser, run_parser):
        subparser.add_argument(
            "--set", **assignment_kwargs, help="parameters, such as count=5 above=3"
        )
        subparser.add_argument("--output", help="folder to save the result in")

    watch_parser = subparsers.add_parser(
        "watch", help="load event CSV files as they land in a folder"
    )
    watch_parser.add_argument(
        "--inbox", required=True, help="folder in which the files land"
    )
    watch_parser.add_argument(
        "--output", required=True, help="folder for the rows and the progress"
    )
    watch_parser.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="load what has landed, then stop"
    )
    watch_parser.set_defaults(command=_watch)

    subparsers.add_parser("list", help="describe the jobs").set_defaults(command=_list)
    return parser
