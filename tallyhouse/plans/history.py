"""Maintenance and reporting plans for the SCD Type 2 counter history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.jobs.history_table import HistoryTable
from tallyhouse.operators import history, history_reports
from tallyhouse.operators.history import COHORT_KEY
from tallyhouse.operators.incremental import is_present_at
from tallyhouse.plans.settings import NOW, TODAY
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import COUNTER_COLUMNS, read_table
from tallyhouse.sources.workspace import new_scratch_path


def merged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending counter runs into the history table and return the result."""
    table = HistoryTable(spark, new_scratch_path(spark, "history"))
    table.replace(read_table(spark, data_dir, "counter_history").distinct())
    table.merge_runs(read_table(spark, data_dir, "counter_batches"))
    return table.read().select(
        *COHORT_KEY, "valid_from", "valid_to", "label", "event_month", *COUNTER_COLUMNS
    )


def source_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the history of each event's amount from its loads and deletions."""
    events = read_table(spark, data_dir, "member_events")
    versions = history.build_history_from_loads(events, ["event_id"], ["amount_cents"])
    return StoredTable(spark, new_scratch_path(spark, "event-history")).overwrite(
        versions
    )


def changed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event history after merging two table snapshots, from January and the end of April.

    Each event takes its amount from its latest load. An existing event gets a new version only if it was
    reloaded between the snapshots. A deleted event has its version closed.
    """
    events = read_table(spark, data_dir, "member_events")
    table = HistoryTable(spark, new_scratch_path(spark, "history"))
    for run_at in (datetime(2025, 1, 1), datetime(2025, 4, 30)):
        grouped = events.filter(is_present_at(run_at)).groupBy("event_id")
        state = grouped.agg(
            F.max(struct("loaded_at", "amount_cents")).alias("latest")
        ).select("event_id", "latest.*")
        table.merge_state(state, ["event_id"], run_at, updated_at="loaded_at")
    return table.read().select("event_id", "valid_from", "valid_to", "amount_cents")


def pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune versions closed more than two months ago and return the remaining history."""
    table = HistoryTable(spark, new_scratch_path(spark, "history"))
    table.replace(read_table(spark, data_dir, "counter_history"))
    table.prune(TODAY)
    return table.read().select(
        *COHORT_KEY, "valid_from", "valid_to", "label", "all_count"
    )


def latest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's row count between its latest closed version and its open version."""
    pairs = history.build_state_pairs(read_table(spark, data_dir, "counter_history"))
    previous = col("previous_state.all_count")
    current = col("current_state.all_count")
    return pairs.select(
        *history.pair_key_columns(pairs),
        col("previous_state.valid_to").alias("previous_to"),
        "previous_state.label",
        "previous_state.event_month",
        previous.alias("previous_all_count"),
        current.alias("current_all_count"),
        (current - previous).alias("change"),
    )


def points_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all counters as of the 1st and 15th of March and April, and as of ``NOW``."""
    as_of_times = [datetime(2025, month, day) for month in (3, 4) for day in (1, 15)]
    versions = history.versions_as_of(
        read_table(spark, data_dir, "counter_history"), [*as_of_times, NOW]
    )
    return versions.select(
        "as_of", *COHORT_KEY, "valid_from", "label", "event_month", *COUNTER_COLUMNS
    )


def damaged_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohorts whose versions fail the SCD Type 2 integrity checks."""
    return history_reports.audit_integrity(
        read_table(spark, data_dir, "counter_history")
    )


def cohort_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cohorts are new, have disappeared or have reappeared."""
    return history_reports.cohort_lifecycle(
        read_table(spark, data_dir, "counter_history")
    )


def compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive unchanged versions and write the compacted history."""
    versions = history_reports.compact_unchanged_versions(
        read_table(spark, data_dir, "counter_history"), COUNTER_COLUMNS
    )
    return HistoryTable(spark, new_scratch_path(spark, "compacted-history")).replace(
        versions
    )


def reconciled_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly counts against the total for each stored run."""
    return history_reports.reconcile_levels(
        read_table(spark, data_dir, "counter_history"), "client_id"
    )
