"""Catalog maintenance, and reconciliation of origin tables with their rebuilt versions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.cleanup import run_cleanup
from tallyhouse.jobs.comparison import run_comparison
from tallyhouse.operators import comparison, orphans
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.operators.sketches import estimate_overlap
from tallyhouse.plans.settings import (
    BOOKED_MONTH,
    MONTH_AND_TOTAL,
    MONTH_LIMIT,
    NOW,
    TOTAL_LIMIT,
    live_events,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_with_inferred_schema, read_table, read_tables
from tallyhouse.sources.workspace import new_scratch_path


def orphan_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DROP statements from a dry run of the weekly cleanup, including external tables."""
    entries, nodes = read_tables(spark, data_dir, "catalog_entries", "manifest_nodes")
    managed_relations = orphans.get_managed_relations(nodes)
    cleanup_log = StoredTable(spark, new_scratch_path(spark, "cleanup-log"))
    return run_cleanup(
        entries,
        managed_relations,
        cleanup_log,
        NOW,
        dry_run=True,
        drop_external=True,
        match_case=True,
    )


def cleanup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per schema, what a cleanup that skips external tables would keep and drop."""
    entries, nodes = read_tables(spark, data_dir, "catalog_entries", "manifest_nodes")
    return orphans.preview_cleanup(
        entries,
        orphans.get_managed_relations(nodes),
        drop_external=False,
        match_case=True,
    )


def missing_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return managed relations that are missing from the catalog or have the wrong type."""
    return orphans.validate_expected_relations(
        *read_tables(spark, data_dir, "manifest_nodes", "catalog_entries")
    )


def rebuilt_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table in the ``legacy`` catalog with its rebuilt versions using catalog metadata."""
    return comparison.compare_catalogs(
        read_table(spark, data_dir, "catalog_entries"), "legacy"
    )


def event_table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``legacy_events`` with ``member_events`` by row count, size in bytes and columns."""
    origin, rebuilt = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("legacy_events", "member_events")
    )
    return run_comparison(origin, rebuilt, "legacy_events with member_events")


def differing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose rows differ between ``legacy_events`` and the non-deleted ``member_events``."""
    value_cols = [
        "amount_cents",
        "client_id",
        "event_date",
        "event_month",
        "event_type",
        "member_id",
    ]
    return comparison.find_mismatched_keys(
        *_read_origin_and_rebuilt(spark, data_dir), ["event_id"], value_cols
    )


def drifting_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard counters of both event tables and flag drift."""
    event_tables = _read_origin_and_rebuilt(spark, data_dir)
    return comparison.compare_counters(
        *event_tables, MONTH_AND_TOTAL, TOTAL_LIMIT, MONTH_LIMIT
    )


def shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of events present in both event tables, by month and in total."""
    spec = SnapshotSpec(MONTH_AND_TOTAL.levels, computed=BOOKED_MONTH)
    return estimate_overlap(
        *_read_origin_and_rebuilt(spark, data_dir), spec, "event_id"
    )


def _read_origin_and_rebuilt(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "legacy_events"), live_events(spark, data_dir)
