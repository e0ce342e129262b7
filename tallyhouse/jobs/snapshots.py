"""Maintain a monitored table's counters, either as a validated history or as current state only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.times import as_utc, format_run_key
from tallyhouse.jobs.checks import CheckResult, store_failures
from tallyhouse.jobs.history_table import HistoryTable
from tallyhouse.operators.checks import Check, find_failed_rules
from tallyhouse.operators.control import build_control_snapshot
from tallyhouse.operators.history import COHORT_KEY, RETENTION_MONTHS, build_state_pairs
from tallyhouse.operators.incremental import (
    apply_changes,
    count_rows_as_of,
    recount_cohorts,
    find_changed_cohorts,
)
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.sources.buckets import BucketSpec, collect_partition_names
from tallyhouse.sources.stored import StoredTable

_COUNTED_AT = "counted_at"


@dataclass(frozen=True)
class Monitor:
    """Monitoring config for a table: snapshot spec, data quality checks and retention period."""

    name: str
    spec: SnapshotSpec
    checks: Sequence[Check] = ()
    default_check: Check = Check()
    retention_months: int = RETENTION_MONTHS

    @classmethod
    def from_settings(cls, settings: Mapping) -> "Monitor":
        """Create a monitor from a parsed JSON config whose keys match its fields, including nested ones."""
        nested_fields = {
            "spec": SnapshotSpec(**settings["spec"]),
            "checks": [Check(**check) for check in settings.get("checks", ())],
            "default_check": Check(**settings.get("default_check", {})),
        }
        return cls(**{**settings, **nested_fields})


def run_snapshot(
    df: DataFrame, monitor: Monitor, run_at: datetime, history: HistoryTable
) -> None:
    """Compute counters for ``df``, merge them into the monitor's dedicated ``history`` and prune old versions.

    Idempotent: reruns and retries of interrupted runs do not create duplicate versions.
    """
    snapshot = build_control_snapshot(df, monitor.spec, run_at).select(
        lit(monitor.name).alias("snapshot_name"), "*"
    )
    history.merge_state(
        snapshot,
        COHORT_KEY,
        run_at,
        keep_months=monitor.retention_months,
        changed_since=run_at,
    )


def check_snapshot(
    history: HistoryTable,
    monitor: Monitor,
    run_at: datetime,
    failures_table: StoredTable,
) -> CheckResult:
    """Run the monitor's checks and write one row per cohort, counter and failed rule to ``failures_table``.

    The first run passes because it has no baseline to compare against.
    """
    pairs = build_state_pairs(history.read(), may_hold_copies=False)
    run_date = as_utc(run_at).date()
    checks = [check.with_default(monitor.default_check) for check in monitor.checks]
    return store_failures(
        find_failed_rules(pairs, checks, lit(run_date), monitor.spec.cohort_columns),
        failures_table,
        run_date,
    )


def run_snapshot_and_checks(
    df: DataFrame, monitor: Monitor, run_at: datetime, folder: str
) -> CheckResult:
    """Take a snapshot, merge it into the history, prune old versions and run the checks.

    The ``history`` and ``failures`` tables are stored under the monitor's name, so monitors can share ``folder``.
    """
    spark = df.sparkSession
    monitor_folder = f"{folder}/{monitor.name}"
    history = HistoryTable(spark, f"{monitor_folder}/history")
    run_snapshot(df, monitor, run_at, history)
    return check_snapshot(
        history, monitor, run_at, StoredTable(spark, f"{monitor_folder}/failures")
    )


def run_incremental_count(
    df: DataFrame,
    spec: SnapshotSpec,
    run_at: datetime,
    folder: str,
    bucket_by: Sequence[str] = (),
) -> None:
    """Incrementally update the ``counters`` table in ``folder`` as of ``run_at``.

    The first run does a full count. Later runs recount only the changed cohorts, log them in the
    ``changes`` table under the run key, and rewrite only the affected buckets. ``bucket_by`` lists the
    grouping columns in which changes cluster, such as a month. It defaults to all grouping columns
    and must not change between runs. A rerun is a no-op.
    """
    counters = StoredTable(df.sparkSession, f"{folder}/counters")
    run_key = format_run_key(run_at)
    partition_expr = BucketSpec(
        df.sparkSession, folder, bucket_by or spec.grouping_columns
    ).part()
    if not counters.exists:
        counters.overwrite(
            count_rows_as_of(df, spec, run_at),
            partition_expr,
            notes={_COUNTED_AT: run_key},
        )
        return
    watermark = datetime.fromisoformat(counters.notes[_COUNTED_AT])
    if as_utc(run_at) <= watermark:
        return
    changed_cohorts = find_changed_cohorts(df, spec, watermark, run_at)
    changelog = StoredTable(df.sparkSession, f"{folder}/changes")
    partitions = collect_partition_names(changed_cohorts, partition_expr)
    changelog.write(
        recount_cohorts(df, changed_cohorts, counters.read(partitions), spec, run_at),
        run_key,
        replacing=[run_key],
    )
    counters.write(
        apply_changes(counters.read(partitions), changelog.read([run_key]), spec),
        partition_expr,
        partitions,
        notes={_COUNTED_AT: run_key},
    )
