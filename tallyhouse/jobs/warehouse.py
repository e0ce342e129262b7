"""Build a project's nodes in dependency order and record the run history."""

import json
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.nodes import (
    DAILY_EXCLUDED_TAGS,
    HOURLY_EXCLUDED_TAGS,
    HOURLY_TASK_PREFIX,
    TASK_SUFFIX,
    is_within_min_refresh_period,
)
from tallyhouse.functions.times import as_utc, instant, format_run_key
from tallyhouse.jobs.cleanup import clean_schemas
from tallyhouse.jobs.node_kinds import CheckFailedError
from tallyhouse.jobs.project import Node, Project
from tallyhouse.operators.gate import DAILY_DAG, HOURLY_DAG
from tallyhouse.operators.messages import Publisher
from tallyhouse.operators.orphans import get_managed_relations
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.task_runs import get_last_successes
from tallyhouse.sources import catalog
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS, create_dataframe

logger = logging.getLogger(__name__)

_NOTICES_SCHEMA = "dag_id string, task_id string, run_id string, notice string"


class Schedule(NamedTuple):
    """Settings for a build schedule: DAG ID, task ID prefix, excluded tags and maximum attempts per node."""

    dag_id: str
    task_prefix: str = ""
    excluded_tags: Sequence[str] = ()
    tries: int = 1

    def task_id(self, node: Node) -> str:
        """Return the task ID used for ``node`` in the run history."""
        suffix = (
            TASK_SUFFIX if node.resource_type == "model" else f"_{node.resource_type}"
        )
        return self.task_prefix + node.name + suffix


MANUAL = Schedule("manual_build")
DAILY = Schedule(DAILY_DAG, excluded_tags=DAILY_EXCLUDED_TAGS, tries=2)
HOURLY = Schedule(HOURLY_DAG, HOURLY_TASK_PREFIX, HOURLY_EXCLUDED_TAGS, tries=2)


class Outcome(NamedTuple):
    """A node's build result: ``success``, ``failed``, ``upstream_failed``, ``skipped`` or ``excluded``."""

    state: str
    tries: int = 0
    error: Exception | None = None


class BuildError(RuntimeError):
    """Raised when one or more nodes failed. Nodes that do not depend on them were still built."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Sequence[str]):
        super().__init__(
            f"Failed: {sorted(failed)}. Not built because of that: {sorted(skipped)}."
        )
        self.failed = failed
        self.skipped = skipped


class Warehouse:
    """Builds a project, storing node data and build logs under one folder.

    There are three log tables: ``task_runs`` holds each node's outcome per run, ``events`` holds one
    message per built table, and ``notices`` holds one notification per failed node.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        project: Project,
        publisher: Publisher = Publisher(),
    ):
        self.spark = spark
        self.project = project
        self._folder = folder
        self._publisher = publisher

    def log(self, name: str) -> StoredTable:
        """Return the log table ``name`` in its current state."""
        return StoredTable(self.spark, f"{self._folder}/{name}")

    def task_runs(self) -> DataFrame:
        """Return the run history, which is empty before the first build."""
        return self.log("task_runs").read_or_empty(
            create_dataframe(self.spark, SCHEMAS["task_runs"], [])
        )

    def path_of(self, name: str) -> str:
        """Return the storage path of the node ``name``, which is independent of its schema and alias."""
        return f"{self._folder}/nodes/{name}"

    def sql(self, query: str, *params: object) -> DataFrame:
        """Run a query in the project's schema, binding ``params`` to its ``?`` placeholders."""
        with catalog.using_schema(self.spark, self.project.schema):
            return self.spark.sql(query, list(params))

    def read(self, name: str) -> DataFrame:
        """Read a built node as a DataFrame."""
        return self.spark.table(str(self.project.relation(name)))

    def build(
        self,
        run_at: datetime,
        only: Collection[str] | None = None,
        upstream: bool = True,
    ) -> None:
        """Build all nodes, or ``only`` the named ones, optionally including ``upstream`` nodes and their checks.

        Tags and minimum refresh periods are ignored. A failure blocks only its downstream nodes, and a
        ``BuildError`` is raised at the end. Calling again with the same ``run_at`` resumes the run
        without rebuilding completed nodes or republishing their events.
        """
        nodes = self.project.select(only, upstream)
        outcomes = self._run(
            nodes, {node.name for node in nodes}, set(), run_at, MANUAL
        )
        if failed := {
            name: outcome.error for name, outcome in outcomes.items() if outcome.error
        }:
            upstream_failed = [
                name
                for name, outcome in outcomes.items()
                if outcome.state == "upstream_failed"
            ]
            raise BuildError(failed, upstream_failed) from next(iter(failed.values()))

    def refresh(
        self,
        tick: datetime,
        requested: Collection[str],
        schedule: Schedule = HOURLY,
        downstream: bool = True,
    ) -> DataFrame:
        """Rebuild the ``requested`` nodes and those ``downstream`` of them, and return this tick's ``task_runs``.

        A node is ``excluded`` if it has one of the schedule's excluded tags. It is ``skipped`` if it
        succeeded within its minimum refresh period, or if it was not requested and none of its inputs
        was rebuilt. A node that exhausts its retries keeps its previous build and gets a failure
        notification, while independent nodes continue. A recorded tick is complete even if nodes
        failed; rerunning it or an earlier tick is a no-op.
        """
        partition = _run_partition_name(tick, schedule)
        if format_run_key(tick) > self.log("task_runs").notes.get(schedule.dag_id, ""):
            nodes = self.project.select(requested, downstream=downstream)
            self._run(nodes, requested, self._throttled(nodes, tick), tick, schedule)
        return self.log("task_runs").read([partition])

    def clean(self, run_at: datetime, dry_run: bool = True) -> DataFrame:
        """Drop orphaned relations from the project's schemas, except external tables owned by others.

        Returns the report from ``clean_schemas`` and logs the statements to the ``commands`` table.
        """
        managed_relations = get_managed_relations(self.project.registry(self.spark))
        return clean_schemas(
            self.project.schemas,
            managed_relations,
            self.log("commands"),
            run_at,
            dry_run,
        )

    def inventory(self) -> DataFrame:
        """Return each node's current row count and whether it has a published event, omitting table functions."""
        published_nodes = {
            partition.partition(" ")[2] for partition in self.log("events").parts
        }
        count_dfs = [
            self.read(node.name).agg(
                lit(node.name).alias("node_name"),
                lit(node.materialized).alias("materialized"),
                count("*").alias("row_count"),
                lit(node.name in published_nodes).alias("announced"),
            )
            for node in self.project.nodes
            if node.materialized != "table_function"
        ]
        return reduce(DataFrame.union, count_dfs)

    def _throttled(self, nodes: Sequence[Node], tick: datetime) -> set[str]:
        """Return the names of nodes that succeeded within their minimum refresh period, on any schedule."""
        tasks = [
            {
                "node_name": node.name,
                "task_id": schedule.task_id(node),
                "min_period_hours": node.min_period_hours,
            }
            for node in nodes
            if node.min_period_hours
            for schedule in (MANUAL, DAILY, HOURLY)
        ]
        if not tasks or not self.log("task_runs").exists:
            return set()
        min_periods = create_dataframe(
            self.spark,
            "node_name string, task_id string, min_period_hours double",
            tasks,
        )
        last_successes = lookup_join(
            min_periods, get_last_successes(self.task_runs(), "task_id"), "task_id"
        )
        return {
            row.node_name
            for row in last_successes.filter(
                is_within_min_refresh_period(col("last_success"), instant(tick))
            ).collect()
        }

    def _run(
        self,
        nodes: Sequence[Node],
        requested: Collection[str],
        throttled: set[str],
        run_at: datetime,
        schedule: Schedule,
    ) -> dict[str, Outcome]:
        outcomes: dict[str, Outcome] = {}
        for node in nodes:
            upstream_states = {
                outcomes[name].state for name in node.inputs if name in outcomes
            }
            if set(node.tags) & set(schedule.excluded_tags):
                outcomes[node.name] = Outcome("excluded")
            elif upstream_states & {"failed", "upstream_failed"}:
                outcomes[node.name] = Outcome("upstream_failed")
            elif node.name in throttled or (
                node.name not in requested and "success" not in upstream_states
            ):
                outcomes[node.name] = Outcome("skipped")
            else:
                outcomes[node.name] = self._attempt(node, run_at, schedule.tries)
            if outcomes[node.name].state == "success" and node.materialized == "table":
                self._announce(node, run_at)
        self._record(
            {schedule.task_id(node): outcomes[node.name] for node in nodes},
            run_at,
            schedule,
        )
        return outcomes

    def _attempt(self, node: Node, run_at: datetime, max_attempts: int) -> Outcome:
        target = self.project.target(node, self.spark, self.path_of(node.name), run_at)
        catalog.create_schema(
            self.spark,
            target.relation.schema,
            f"{self._folder}/schemas/{target.relation.schema}",
        )
        for attempt in range(1, max_attempts + 1):
            try:
                with catalog.using_schema(
                    self.spark, target.relation.schema
                ), self._labelled(node):
                    node.build(target)
                return Outcome("success", attempt)
            except CheckFailedError as error:
                logger.warning("%s: %s", node.name, error)
                return Outcome("failed", attempt, error)
            except Exception as error:
                logger.warning(
                    "Try %d at building %s failed: %s",
                    attempt,
                    node.name,
                    _summarize_error(error),
                )
                outcome = Outcome("failed", attempt, error)
        return outcome

    def _announce(self, node: Node, run_at: datetime) -> None:
        event = self._publisher.events(
            self.spark.range(1, numPartitions=1), lit(node.name), instant(run_at)
        )
        self.log("events").append_once(event, f"{format_run_key(run_at)} {node.name}")

    def _record(
        self, outcomes: Mapping[str, Outcome], run_at: datetime, schedule: Schedule
    ) -> None:
        """Write failure notifications, then task outcomes. The second write marks the run as complete."""
        partition = _run_partition_name(run_at, schedule)
        run_at_utc = as_utc(run_at)
        task_runs, notices = [], []
        for task_id, (state, attempts, error) in outcomes.items():
            task_key = {
                "task_id": task_id,
                "dag_id": schedule.dag_id,
                "run_id": format_run_key(run_at),
            }
            timestamps = dict.fromkeys(
                ["start_date", "end_date"], run_at_utc if attempts else None
            )
            task_runs.append(
                {**task_key, "try_number": attempts, "state": state, **timestamps}
            )
            if error is not None:
                message = f"Task {task_id} of {schedule.dag_id} failed in the run for {run_at_utc}: {_summarize_error(error)}"
                notices.append(
                    {**task_key, "notice": f"[{self._publisher.environment}] {message}"}
                )
        if notices:
            self.log("notices").write(
                create_dataframe(self.spark, _NOTICES_SCHEMA, notices).coalesce(1),
                partition,
                [partition],
            )
        task_runs_df = create_dataframe(
            self.spark, SCHEMAS["task_runs"], task_runs
        ).coalesce(1)
        self.log("task_runs").write(
            task_runs_df,
            partition,
            [partition],
            notes={schedule.dag_id: format_run_key(run_at)},
        )

    @contextmanager
    def _labelled(self, node: Node) -> Iterator[None]:
        """Label the node's Spark jobs, so that their cost can be attributed from the event log."""
        sc = self.spark.sparkContext
        previous_description = sc.getLocalProperty("spark.job.description")
        sc.setJobDescription(
            json.dumps({"job_type": "transform_process", "additional_info": node.name})
        )
        try:
            yield
        finally:
            sc.setJobDescription(previous_description)


def _run_partition_name(run_at: datetime, schedule: Schedule) -> str:
    return f"{format_run_key(run_at)} {schedule.dag_id}"


def _summarize_error(error: Exception) -> str:
    return str(error).strip().partition("\n")[0] or type(error).__name__
