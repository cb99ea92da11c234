"""Command-line interface. Run ``lexibind --help`` to list the commands."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lexibind import curation, jobs, learning, streaming
from lexibind.jobs.review import apply_approved_aliases
from lexibind.jobs.runs import plan_source_tables, run_selected_families
from lexibind.jobs.undo import code_reversibly, undo_misled_rows
from lexibind.plans.deliveries import Delivery
from lexibind.plans.levels import FAMILY_TABLES, Levels
from lexibind.plans.sync import sync_databases
from lexibind.session import build_session
from lexibind.sources.databases import Databases
from lexibind.sources.scratch import scratch_space
from lexibind.sources.store import Store
from lexibind.streaming.feed import Feed, Pace
from lexibind.streaming.following import StreamingCoder

MAX_DISPLAY_ROWS = 100


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: functions in the job packages whose first parameters are ``spark`` and ``data_dir``."""
    modules = [
        import_module(module_info.name)
        for package in (jobs, curation, learning, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result to ``--output`` or show the first rows."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(available_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lexibind").setLevel(logging.INFO)
    with scratch_space():
        try:
            result = options.action(build_session(options.local_cores), options)
        except ValueError as error:
            parser.exit(2, f"{parser.prog}: {error}\n")
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=40)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_selected_families(
        spark,
        options.data,
        options.store,
        options.run_time,
        options.sources,
        _levels_from_options(options),
        options.sources_per_release,
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    databases = Databases(**json.loads(options.databases.read_text()))
    return sync_databases(
        spark,
        databases,
        options.sources,
        _levels_from_options(options),
        options.run_time,
        options.work,
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Delivery.from_folder(spark, options.delivery).add_to(
        Store(spark, options.data, options.store)
    )
    return plan_source_tables(spark, options.data, options.store)


def _approve(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reader = spark.read.options(
        header=True, enforceSchema=False, multiLine=True, escape='"', mode="FAILFAST"
    )
    approvals = reader.csv(options.approvals, schema="name string, org_id bigint")
    return apply_approved_aliases(
        Store(spark, options.data, options.store), approvals, options.run_time
    )


def _trace(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    code_reversibly(Store(spark, options.data, options.store), options.run_time)
    return plan_source_tables(spark, options.data, options.store)


def _undo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return undo_misled_rows(Store(spark, options.data, options.store), options.run_time)


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    coder = StreamingCoder(
        Feed(
            spark,
            options.data,
            options.store,
            Pace(every=options.every),
            options.vocabularies,
        )
    )
    with coder.watch_imports() as query:
        query.processAllAvailable()
        if options.every:
            query.awaitTermination()
    return coder.coded_rows()


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = available_jobs()[options.name]
    all_kwargs = {
        "run_time": options.run_time,
        "pace": Pace(every=options.every),
        "vocabulary_dir": options.vocabularies,
    }
    job_kwargs = {
        name: value
        for name, value in all_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    return job(spark, options.data, options.store, **job_kwargs)


def _levels_from_options(options: argparse.Namespace) -> Levels:
    level_by_family = {family: getattr(options, family) for family in FAMILY_TABLES}
    return Levels(**level_by_family, overall=options.level, cohort=options.cohort)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        help="the stamp of coded rows, in UTC (default: now); repeat a stopped run's time to resume it",
    )
    common.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    common.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )

    paths = argparse.ArgumentParser(add_help=False, parents=[common])
    paths.add_argument("--data", required=True, help="the folder of imported tables")
    paths.add_argument(
        "--store", required=True, help="the folder of published tables; made if need be"
    )

    selection = argparse.ArgumentParser(add_help=False)
    selection.add_argument(
        "--sources", type=int, nargs="+", help="source ids (default: all registered)"
    )
    selection.add_argument(
        "--level",
        type=int,
        default=0,
        choices=[1, 2],
        help="one level for all families",
    )
    for family in FAMILY_TABLES:
        selection.add_argument(
            f"--{family}",
            type=int,
            default=0,
            help="0 skip, 1 pending rows, 2 all rows",
        )
    selection.add_argument(
        "--cohort", action="store_true", help="recode only records flagged for testing"
    )

    parser = argparse.ArgumentParser(
        prog="lexibind", description="Code metadata against vocabularies."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run = subparsers.add_parser(
        "run", parents=[paths, selection], help="code sources end to end"
    )
    run.add_argument(
        "--sources-per-release", type=int, help="publish after every so many sources"
    )
    run.set_defaults(action=_run)

    sync = subparsers.add_parser(
        "sync", parents=[selection, common], help="code sources in their databases"
    )
    sync.add_argument(
        "--databases",
        type=Path,
        required=True,
        help="a JSON file of connection settings",
    )
    sync.add_argument(
        "--work",
        help="a folder that keeps the outcome, so that a stopped sync can be resumed",
    )
    sync.set_defaults(action=_sync)

    deliver = subparsers.add_parser(
        "deliver", parents=[paths], help="add newly imported tables to the store"
    )
    deliver.add_argument(
        "delivery", help="a folder laid out like --data, with any of its tables"
    )
    deliver.set_defaults(action=_deliver)

    approve = subparsers.add_parser(
        "approve", parents=[paths], help="add aliases and code what they unlock"
    )
    approve.add_argument("approvals", help="a CSV file with the header name,org_id")
    approve.set_defaults(action=_approve)

    trace = subparsers.add_parser(
        "trace", parents=[paths], help="code pending names and sites reversibly"
    )
    trace.set_defaults(action=_trace)

    undo = subparsers.add_parser(
        "undo", parents=[paths], help="redo traced rows whose alias has been corrected"
    )
    undo.set_defaults(action=_undo)

    follow = subparsers.add_parser(
        "follow",
        parents=[paths],
        help="code arriving names and places, release by release",
    )
    follow.add_argument(
        "--vocabularies",
        required=True,
        help="the store in which vocabularies are published",
    )
    follow.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    follow.set_defaults(action=_follow)

    job = subparsers.add_parser(
        "job", parents=[paths], help="run one job, report or stream"
    )
    job.add_argument(
        "name",
        choices=sorted(available_jobs()),
        metavar="NAME",
        help="see the jobs command",
    )
    job.add_argument(
        "--every", help="keep a stream running at this interval, such as '5 minutes'"
    )
    job.add_argument(
        "--vocabularies",
        help="the store from which a stream takes its vocabularies (default: --store)",
    )
    job.set_defaults(action=_job)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser
