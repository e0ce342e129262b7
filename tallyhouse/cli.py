"""The command line: one command per job, to be started by whatever schedules the warehouse.

A command that checks or compares something exits with 1 if it finds a fault.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.times import as_utc
from tallyhouse.jobs.checks import CheckResult, run_checks, run_configured_checks
from tallyhouse.jobs.cleanup import clean_schemas
from tallyhouse.jobs.comparison import run_comparison
from tallyhouse.jobs.history_table import HistoryTable
from tallyhouse.jobs.node_kinds import project_from_settings
from tallyhouse.jobs.project import Project
from tallyhouse.jobs.refresh import RefreshJob
from tallyhouse.jobs.seeds import load_seed_files
from tallyhouse.jobs.snapshots import Monitor, run_snapshot_and_checks
from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.operators.gate import is_full_refresh_active
from tallyhouse.operators.history import RETENTION_MONTHS
from tallyhouse.operators.lineage import select_build
from tallyhouse.operators.messages import Publisher
from tallyhouse.operators.orphans import get_managed_relations
from tallyhouse.plans import streams
from tallyhouse.plans.index import all_plans, discover_plans
from tallyhouse.session import get_session
from tallyhouse.sources.catalog import create_schema, read_source, create_staging_view
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import (
    COUNTER_COLUMNS,
    read_table_or_empty,
    read_table,
    read_tables,
    table_path,
)

logger = logging.getLogger(__name__)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command that ``argv`` names in a new session, and return the exit status."""
    options = parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return options.run(get_session(), options) or 0


def snapshot(spark: SparkSession, options: Options) -> int:
    """Count a table, merge the counters into its history, prune that and check it."""
    rows = read_source(spark, options.source)
    return _get_exit_code(
        run_snapshot_and_checks(rows, options.monitor, options.at, options.store)
    )


def check(spark: SparkSession, options: Options) -> int:
    """Check all snapshots with a monitor's checks, or else with their own from check_rules."""
    stored = HistoryTable(spark, f"{options.store}/history")
    today = options.at.date()
    history = (
        stored.read()
        if stored.exists
        else read_table(spark, options.data, "counter_history")
    )
    if options.monitor is None:
        settings = read_table(spark, options.data, "check_rules")
        return _get_exit_code(
            run_configured_checks(
                history, settings, COUNTER_COLUMNS, today, options.store
            )
        )
    store = StoredTable(spark, f"{options.store}/violations")
    return _get_exit_code(
        run_checks(
            history, options.monitor.checks, today, store, options.monitor.default_check
        )
    )


def merge(spark: SparkSession, options: Options) -> None:
    """Merge the waiting counter runs into the stored history, which starts as counter_history, and prune it."""
    history = HistoryTable(spark, f"{options.store}/history")
    if not history.exists:
        history.replace(read_table(spark, options.data, "counter_history").distinct())
    history.merge_runs(read_table(spark, options.data, "counter_batches"))
    history.prune(options.at.date(), options.keep_months)


def refresh(spark: SparkSession, options: Options) -> None:
    """Decide which nodes to refresh, rebuild those of a project, and announce the refreshed tables."""
    warehouse = None if options.project is None else _warehouse(spark, options)
    job = RefreshJob(
        spark,
        f"{options.store}/{options.schedule}",
        Publisher(options.environment),
        warehouse,
    )
    if warehouse is None:
        nodes, task_runs = read_tables(
            spark, options.data, "manifest_nodes", "task_runs"
        )
    else:
        nodes, task_runs = (
            read_table_or_empty(spark, options.data, name)
            for name in ("manifest_nodes", "task_runs")
        )
        nodes = nodes.unionByName(
            warehouse.project.registry(spark).join(nodes, "node_name", "left_anti")
        )
    if options.schedule == "daily":
        job.run_daily(nodes, task_runs, options.at)
        return
    dag_runs = read_table(spark, options.data, "dag_runs")
    if (
        options.schedule == "cascade"
        and not options.ignore_full_refresh
        and is_full_refresh_active(dag_runs)
    ):
        logger.info("A full refresh is under way, so the messages stay where they are.")
        return
    with job.new_messages(table_path(options.data, "refresh_messages")) as messages:
        if options.schedule == "hourly":
            job.run_hourly(messages, nodes, dag_runs, task_runs, options.at)
        else:
            job.run_cascade(messages, nodes, task_runs, options.at)


def select(spark: SparkSession, options: Options) -> None:
    """List what a build of the nodes that meet a SQL condition takes."""
    nodes = read_table(spark, options.data, "manifest_nodes")
    _show_or_write(
        select_build(nodes, expr(options.condition), options.upstream), options
    )


def build(spark: SparkSession, options: Options) -> None:
    """Build the nodes of a project file in dependency order."""
    _warehouse(spark, options).build(options.at, options.only, options.upstream)


def rebuild(spark: SparkSession, options: Options) -> int:
    """Refresh some nodes of a project and all downstream of them, as far as their tags and periods allow."""
    runs = _warehouse(spark, options).refresh(options.at, options.nodes)
    _show_or_write(runs, options)
    return 0 if runs.filter("state = 'failed'").isEmpty() else 1


def registry(spark: SparkSession, options: Options) -> None:
    """List the nodes of a project file as rows of manifest_nodes."""
    _show_or_write(options.project.registry(spark), options)


def seed(spark: SparkSession, options: Options) -> None:
    """Load CSV files into a typed table of the schema seeds."""
    column_types = dict(column.split(":") for column in options.columns)
    rows = load_seed_files(
        spark,
        options.files,
        options.name,
        column_types,
        options.store,
        options.delimiter,
    )
    logger.info(
        "Loaded %d lines and rejected %d.", rows.loaded.count(), rows.rejected.count()
    )


def stage(spark: SparkSession, options: Options) -> None:
    """Create the staging view of a source."""
    create_schema(spark, options.schema)
    create_staging_view(spark, options.source, options.name, options.schema)


def compare(spark: SparkSession, options: Options) -> int:
    """Compare a table with its rebuilt version by rows, bytes and columns."""
    origin = read_source(spark, options.source)
    rebuilt = read_source(spark, options.rebuilt)
    metrics = run_comparison(
        origin, rebuilt, f"{options.source} with {options.rebuilt}"
    )
    return 0 if metrics.filter("NOT ok").isEmpty() else 1


def cleanup(spark: SparkSession, options: Options) -> None:
    """List the relations that no node owns and, with --no-dry-run, drop them."""
    project = options.project
    nodes = (
        read_table(spark, options.data, "manifest_nodes")
        if project is None
        else project.registry(spark)
    )
    managed = get_managed_relations(nodes)
    log = StoredTable(spark, f"{options.store}/commands")
    listed = clean_schemas(
        options.schemas,
        managed,
        log,
        options.at,
        options.dry_run,
        options.drop_external,
    )
    _show_or_write(
        listed.filter("command IS NOT NULL").select("command", "dropped"), options
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Let a streaming job work off the files that have arrived since its last run."""
    discover_plans(streams)[options.job](spark, options.data, options.store)


def report(spark: SparkSession, options: Options) -> None:
    """Run one of the ready-made plans."""
    _show_or_write(all_plans()[options.plan](spark, options.data), options)


def show(spark: SparkSession, options: Options) -> None:
    """Read a table that a job has stored, or list the folders that it no longer needs."""
    table = StoredTable(spark, options.table)
    if options.unused:
        print(*table.unused_folders(), sep="\n")
    else:
        _show_or_write(table.read(), options)


def expire(spark: SparkSession, options: Options) -> None:
    """Let stored logs forget the days and runs before a date."""
    for table in options.tables:
        StoredTable(spark, table).expire(options.before)


def parse_args(argv: Sequence[str] | None) -> Options:
    """The parsed arguments. ``run`` is the function of the chosen command."""
    switch = argparse.BooleanOptionalAction
    now = as_utc(datetime.now(timezone.utc))
    shared = {
        "source": {"help": "a catalog table or, if it holds a slash, a Parquet path"},
        "project": {
            "type": _project,
            "help": "a JSON file with the schema and the nodes",
        },
        "--data": {"required": True, "help": "the folder with the input tables"},
        "--store": {
            "required": True,
            "help": "the folder in which this job keeps its tables",
        },
        "--at": {
            "type": _moment,
            "default": now,
            "help": "the run time in UTC; a retry repeats it (default: now)",
        },
        "--environment": {
            "default": Publisher().environment,
            "help": "the environment that events name",
        },
        "--upstream": {
            "action": switch,
            "default": True,
            "help": "include what the chosen nodes are built from",
        },
        "--output": {
            "help": "a new folder for the whole result as Parquet (default: print its first rows)"
        },
    }
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared_names: str) -> Callable:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in shared_names:
            subparser.add_argument(name, **shared[name])
        return subparser.add_argument

    add = command(snapshot, "source", "--store", "--at")
    add(
        "--monitor",
        type=_monitor,
        required=True,
        help="a JSON file that says what to count and check",
    )

    add = command(check, "--data", "--store", "--at")
    add(
        "--monitor",
        type=_monitor,
        help="a JSON file whose checks apply to all snapshots",
    )

    add = command(merge, "--data", "--store", "--at")
    add(
        "--keep-months",
        type=int,
        default=RETENTION_MONTHS,
        help="how long closed versions are kept",
    )

    add = command(refresh, "--data", "--store", "--at", "--environment")
    add("schedule", choices=["daily", "hourly", "cascade"])
    add(
        "--project",
        type=_project,
        help="rebuild this project's chosen nodes; manifest_nodes need not list them",
    )
    add(
        "--ignore-full-refresh",
        action="store_true",
        help="cascade even while a full refresh is under way",
    )

    add = command(select, "--data", "--upstream", "--output")
    add(
        "condition",
        help="a condition on manifest_nodes, like \"array_contains(tags, 'reporting')\"",
    )

    add = command(build, "project", "--store", "--at", "--environment", "--upstream")
    add("--only", nargs="+", metavar="NODE", help="the nodes to build (default: all)")

    add = command(rebuild, "project", "--store", "--at", "--environment", "--output")
    add("nodes", nargs="+", help="the requested nodes")

    command(registry, "project", "--output")

    add = command(seed, "--store")
    add("name", help="the name of the table")
    add("files", nargs="+", help="CSV files that start with a header line")
    add(
        "--columns",
        nargs="+",
        required=True,
        metavar="NAME:TYPE",
        help="all fields, in order",
    )
    add("--delimiter", default=",")

    add = command(stage, "source")
    add("name", help="the name of the view")
    add("--schema", default="source_tables")

    add = command(compare, "source")
    add("rebuilt", **shared["source"])

    add = command(cleanup, "--store", "--at", "--output")
    owners = commands.choices["cleanup"].add_mutually_exclusive_group(required=True)
    owners.add_argument(
        "--data", help="the folder whose manifest_nodes says what to keep"
    )
    owners.add_argument(
        "--project", type=_project, help="the project file that says what to keep"
    )
    add("schemas", nargs="+", help="the schemas of the session's catalog to clean")
    add("--dry-run", action=switch, default=True)
    add("--drop-external", action="store_true", help="drop external tables too")

    add = command(stream, "--data", "--store")
    add("job", choices=list(discover_plans(streams)))

    add = command(report, "--data", "--output")
    add("plan", choices=list(all_plans()), metavar="plan", help="one of %(choices)s")

    add = command(show, "--output")
    add("table", help="the folder of the table")
    add(
        "--unused",
        action="store_true",
        help="list the folders of replaced and unfinished writes",
    )

    add = command(expire)
    add("tables", nargs="+", help="the folders of the tables")
    add(
        "--before", type=date.fromisoformat, required=True, help="the first day to keep"
    )

    return parser.parse_args(argv)


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _monitor(path: str) -> Monitor:
    try:
        return Monitor.from_settings(_read_json_file(path))
    except (KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error!r}") from error


def _project(path: str) -> Project:
    try:
        return project_from_settings(_read_json_file(path))
    except (KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error!r}") from error


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(
        spark, options.store, options.project, Publisher(options.environment)
    )


def _get_exit_code(result: CheckResult) -> int:
    if result.passed:
        return 0
    result.failures.show(truncate=False)
    return 1


def _show_or_write(rows: DataFrame, options: Options) -> None:
    if options.output is None:
        rows.show(50, truncate=False)
    else:
        rows.write.parquet(options.output)
