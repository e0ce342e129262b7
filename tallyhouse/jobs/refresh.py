"""Daily and hourly refresh jobs: select nodes to rebuild, log the decisions and publish refresh events.

Each step reads the previous step's stored output and commits one partition, named by run key, to its own
table. Retries skip existing partitions, so decisions and events are never lost or duplicated.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from tallyhouse.functions.times import (
    instant,
    next_scheduled_run,
    add_micros,
    format_run_key,
)
from tallyhouse.jobs.warehouse import DAILY, HOURLY, Schedule, Warehouse
from tallyhouse.operators.gate import get_open_ticks, with_next_tick
from tallyhouse.operators.messages import (
    Publisher,
    route_messages,
    filter_malformed_messages,
)
from tallyhouse.operators.refresh import (
    cascade_decisions,
    full_refresh_decisions,
    requested_refresh_decisions,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.workspace import materialize

_LAST_RUN = "last_run"


class RefreshJob:
    """A refresh job for a single schedule, with its state tables in a dedicated folder.

    With a ``warehouse``, the selected nodes of its project are rebuilt. The warehouse publishes the
    refresh events, failures do not block later runs, and its run history is included in throttling.
    Without one, builds are handled externally and assumed to succeed.

    Attributes:
        decisions: Log of each run's refresh decisions.
        events: One outgoing message per refreshed table, unless a warehouse publishes them.
        pulled: All consumed messages, with their tick and outcome.
        quarantine: Messages with a malformed payload.
        refused: Rejected requests for unknown or excluded tables.
        drained: Fully consumed files, which ``new_messages`` skips.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        publisher: Publisher = Publisher(),
        warehouse: Warehouse | None = None,
    ):
        self._spark = spark
        self._publisher = publisher
        self._warehouse = warehouse
        self.decisions = StoredTable(spark, f"{folder}/decisions")
        self.events = StoredTable(spark, f"{folder}/events")
        self.pulled = StoredTable(spark, f"{folder}/pulled")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.refused = StoredTable(spark, f"{folder}/refused")
        self.drained = StoredTable(spark, f"{folder}/drained")

    @contextmanager
    def new_messages(self, path: str) -> Iterator[DataFrame]:
        """Yield the messages from Parquet files at ``path`` that are not yet marked as fully consumed.

        On exit, fully consumed files are recorded, so the work per tick scales with new data rather
        than the whole archive. An overwritten file is treated as new.
        """
        files = self._spark.read.load(path, "binaryFile").select(
            "path", "length", "modificationTime"
        )
        files = materialize(files.withColumn("file", col("_metadata.file_path")))
        pending_files = files.join(
            self.drained.read_or_empty(files), files.columns, "left_anti"
        )
        reader = self._spark.read.schema(SCHEMAS["refresh_messages"])
        messages = reader.parquet(*(row.path for row in pending_files.collect()))
        yield messages
        remaining_files = (
            self._unseen(messages.withColumn("file", col("_metadata.file_path")))
            .select("file")
            .distinct()
        )
        self.drained.write(
            pending_files.join(remaining_files, "file", "left_anti"), "files"
        )

    def run_daily(
        self, nodes: DataFrame, task_runs: DataFrame, run_at: datetime
    ) -> DataFrame:
        """Run the full refresh at ``run_at`` and return the logged decision for every node."""
        run_key = format_run_key(run_at)
        if run_key not in self.decisions.parts:
            decisions = full_refresh_decisions(nodes, self._with_own(task_runs), run_at)
            self._log(decisions.withColumn("tick", instant(run_at)), run_key)
        if run_key not in self.events.parts:
            self._carry_out(run_key, DAILY)
        return self.decisions.read([run_key])

    def run_hourly(
        self,
        messages: DataFrame,
        nodes: DataFrame,
        dag_runs: DataFrame,
        task_runs: DataFrame,
        through: datetime = datetime.max,
    ) -> DataFrame:
        """Refresh the requested models at every unprocessed open tick, up to and including ``through``.

        Handles a single tick or a backlog. Messages are deferred while a full refresh is running, and
        late-arriving messages are assigned to the next tick. Returns all decisions logged so far.
        """
        tick = col("tick")
        is_due = (tick > instant(self._pulled_through)) & (tick <= instant(through))
        ticks = materialize(get_open_ticks(dag_runs).filter(is_due))
        self._pull(
            with_next_tick(route_messages(self._unseen(messages), nodes), ticks), ticks
        )
        self._work_off(
            lambda requests: requested_refresh_decisions(
                requests, nodes, self._with_own(task_runs)
            )
        )
        return self.decisions.read()

    def run_cascade(
        self,
        messages: DataFrame,
        nodes: DataFrame,
        task_runs: DataFrame,
        through: datetime = datetime.max,
    ) -> DataFrame:
        """Like ``run_hourly``, but run at every scheduled tick and cascade to downstream nodes."""
        tick = next_scheduled_run(
            greatest("publish_time", add_micros(instant(self._pulled_through), 1))
        )
        due_messages = self._unseen(messages.filter(tick <= instant(through)))
        self._pull(
            route_messages(due_messages, nodes).withColumn("tick", tick),
            due_messages.select(tick.alias("tick")),
        )
        self._work_off(
            lambda requests: cascade_decisions(
                requests, nodes, self._with_own(task_runs)
            )
        )
        return self.decisions.read()

    @property
    def _pulled_through(self) -> datetime:
        """The high-water mark: the last tick for which messages were pulled."""
        return (
            datetime.fromisoformat(self.pulled.notes[_LAST_RUN])
            if self.pulled.exists
            else datetime.min
        )

    def _unseen(self, messages: DataFrame) -> DataFrame:
        """Filter out messages consumed by earlier runs. Partitions that predate the oldest message are not read."""
        if not self.pulled.exists:
            return messages
        min_publish_time = (
            messages.agg(F.min("publish_time")).first()[0] or datetime.max
        )
        consumed = self.pulled.read(
            {
                key
                for key in self.pulled.parts
                if key >= format_run_key(min_publish_time)
            }
        )
        return messages.join(consumed, "message_id", "left_anti")

    def _pull(self, routed_messages: DataFrame, ticks: DataFrame) -> None:
        """Commit the routed messages as a single run, keyed by the latest of ``ticks``."""
        run_key = format_run_key(
            ticks.agg(F.max("tick")).first()[0] or self._pulled_through
        )
        if run_key != self.pulled.notes.get(_LAST_RUN):
            self.pulled.write(routed_messages, run_key, notes={_LAST_RUN: run_key})

    def _work_off(self, make_decisions: Callable[[DataFrame], DataFrame]) -> None:
        """Run the remaining steps for each pulled batch whose events are not yet published."""
        outcome = col("outcome")
        last_published_run = self.events.notes.get(_LAST_RUN, "")
        for run_key in (
            partition
            for partition in self.pulled.parts
            if partition > last_published_run
        ):
            messages = self.pulled.read([run_key])
            self.quarantine.append_once(filter_malformed_messages(messages), run_key)
            rejected = messages.filter(outcome.isin("unknown_table", "excluded"))
            rejected_counts = rejected.groupBy("tick", "table_name", outcome).agg(
                count("*").alias("requests")
            )
            self.refused.append_once(rejected_counts, run_key)
            if run_key not in self.decisions.parts:
                self._log(
                    make_decisions(messages.filter(outcome == "accepted")), run_key
                )
            self._carry_out(run_key, HOURLY)

    def _with_own(self, task_runs: DataFrame) -> DataFrame:
        return (
            task_runs
            if self._warehouse is None
            else task_runs.unionByName(self._warehouse.task_runs())
        )

    def _log(self, decisions: DataFrame, run_key: str) -> None:
        """Write the decisions. With a warehouse, drop ``announced``, since it depends on builds that have not run."""
        self.decisions.write(
            decisions if self._warehouse is None else decisions.drop("announced"),
            run_key,
        )

    def _carry_out(self, run_key: str, schedule: Schedule) -> None:
        decisions = self.decisions.read([run_key])
        if self._warehouse is None:
            to_publish = decisions.filter("announced")
        else:
            in_project = col("table_name").isin(
                [node.name for node in self._warehouse.project.nodes]
            )
            to_refresh = (
                decisions.filter((col("decision") == "run") & in_project)
                .select("table_name")
                .distinct()
            )
            table_names = [name for (name,) in to_refresh.collect()]
            self._warehouse.refresh(
                datetime.fromisoformat(run_key), table_names, schedule, downstream=False
            )
            to_publish = decisions.filter("false")
        events = self._publisher.events(
            to_publish, col("table_name"), col("tick"), ["unique_id"]
        )
        self.events.write(events, run_key, notes={_LAST_RUN: run_key})
