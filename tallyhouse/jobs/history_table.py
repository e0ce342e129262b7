"""Persistent storage for SCD Type 2 history."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from tallyhouse.functions.times import (
    as_utc,
    format_date,
    instant,
    month_start,
    format_run_key,
)
from tallyhouse.operators import history
from tallyhouse.sources.catalog import publish_table
from tallyhouse.sources.stored import StoredTable

_OPEN_PARTITION = "open"
_CLOSED_PARTITION_PREFIX = "closed-"
_LAST_RUN = "last_run"


class HistoryTable:
    """A history table with open versions in one partition and closed versions partitioned by ``valid_to`` month.

    Merges therefore rewrite only the open partition, and pruning rewrites only the cutoff month.
    Each is a single atomic commit, so readers and interrupted jobs never see a partial write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = StoredTable(spark, path)

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self._table.exists

    def read(self) -> DataFrame:
        """Read all stored versions."""
        return self._table.read()

    def publish(self, schema: str, name: str) -> None:
        """Publish the table's current contents as the catalog table ``schema.name``."""
        publish_table(self._spark, schema, name, self._table)

    def replace(self, versions_df: DataFrame) -> DataFrame:
        """Overwrite the table with ``versions_df`` and return the persisted rows."""
        return self._table.overwrite(versions_df, _partition_expr())

    def has_run(self, run_at: datetime) -> bool:
        """Return whether ``merge_state`` has completed for ``run_at`` or a later run."""
        return format_run_key(run_at) <= self._table.notes.get(_LAST_RUN, "")

    def merge_state(
        self,
        state: DataFrame,
        key: Sequence[str],
        run_at: datetime,
        updated_at: str = "updated_at",
        close_deleted: bool = True,
        keep_months: int | None = None,
        changed_since: datetime = datetime.min,
    ) -> None:
        """Merge ``state`` using ``history.merge_open_versions``. The first run creates the table; reruns are no-ops.

        If ``keep_months`` is set, expired versions are pruned in the same commit. Pass ``changed_since``
        to skip versions already closed by that time, but only if no change timestamp precedes it.
        """
        if self.has_run(run_at):
            return
        template_df = history.as_open_versions(state, updated_at)
        changed_since_utc = as_utc(changed_since)
        open_df = self._table.read_or_empty(template_df, [_OPEN_PARTITION])
        recent_partitions = [
            partition
            for partition in self._table.parts
            if partition != _OPEN_PARTITION
            and partition >= _month_partition_name(changed_since_utc.date())
        ]
        closed_df = self._table.read_or_empty(template_df, recent_partitions).filter(
            col("valid_to") > instant(changed_since_utc)
        )
        merged_df = history.merge_open_versions(
            open_df, closed_df, state, key, run_at, updated_at, close_deleted
        )
        partitions_to_replace = [_OPEN_PARTITION]
        if keep_months is not None:
            cutoff = history.retention_cutoff(as_utc(run_at).date(), keep_months)
            partitions_to_replace += self._parts_before(cutoff)
            cutoff_month_df = self._table.read_or_empty(
                template_df,
                {_month_partition_name(cutoff)}.intersection(partitions_to_replace),
            )
            merged_df = history.prune(
                merged_df.unionByName(cutoff_month_df, allowMissingColumns=True), cutoff
            )
        self._table.write(
            merged_df,
            _partition_expr(),
            partitions_to_replace,
            notes={_LAST_RUN: format_run_key(run_at)},
        )

    def merge_runs(self, batches_df: DataFrame) -> None:
        """Merge pending counter runs for multiple snapshots, skipping runs that are already merged."""
        template_df = history.as_open_versions(batches_df)
        pending_runs = history.find_pending_runs(
            self._table.read_or_empty(template_df), batches_df
        )
        merged_df = history.merge_runs(
            self._table.read_or_empty(template_df, [_OPEN_PARTITION]),
            batches_df,
            pending_runs,
        )
        self._table.write(merged_df, _partition_expr(), replacing=[_OPEN_PARTITION])

    def prune(
        self, today: date, retention_months: int = history.RETENTION_MONTHS
    ) -> None:
        """Remove versions closed more than ``retention_months`` calendar months before ``today``."""
        cutoff = history.retention_cutoff(today, retention_months)
        if partitions_to_replace := self._parts_before(cutoff):
            retained_df = history.prune(
                self._table.read(
                    {_month_partition_name(cutoff)}.intersection(partitions_to_replace)
                ),
                cutoff,
            )
            self._table.write(
                retained_df, _partition_expr(), replacing=partitions_to_replace
            )

    def _parts_before(self, cutoff: date) -> list[str]:
        """Return the partitions that may contain versions closed before ``cutoff``."""
        return [
            partition
            for partition in self._table.parts
            if partition != _OPEN_PARTITION
            and partition < f"{_CLOSED_PARTITION_PREFIX}{cutoff}"
        ]


def _month_partition_name(day: date) -> str:
    return f"{_CLOSED_PARTITION_PREFIX}{day.replace(day=1)}"


def _partition_expr() -> Column:
    return coalesce(
        concat(
            lit(_CLOSED_PARTITION_PREFIX), format_date(month_start(col("valid_to")))
        ),
        lit(_OPEN_PARTITION),
    )
