"""Control snapshots of the monitored tables."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.jobs.history_table import HistoryTable
from tallyhouse.jobs.snapshots import (
    run_incremental_count,
    run_snapshot,
    run_snapshot_and_checks,
)
from tallyhouse.operators.backfill import backfill_nightly_counters
from tallyhouse.operators.control import (
    build_control_snapshot,
    count_levels,
    count_tables,
)
from tallyhouse.operators.incremental import is_present_at
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.operators.sketches import (
    estimate_levels,
    build_monthly_sketches,
    rolling_estimates,
)
from tallyhouse.plans.settings import (
    BOOKED_MONTH,
    MEMBER_EVENTS_MONITOR,
    MONTH_AND_TOTAL,
    NOW,
    TODAY,
    live_events,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_with_inferred_schema, read_table
from tallyhouse.sources.workspace import new_scratch_path


def month_and_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard snapshot: row and distinct counts by month and in total, excluding future events."""
    return build_control_snapshot(
        live_events(spark, data_dir), MEMBER_EVENTS_MONITOR.spec, NOW
    )


def many_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counters at five overlapping aggregation levels in a single scan."""
    spec = SnapshotSpec(
        levels={
            "owner": ["owner_hex"],
            "client_month": ["client_id", "event_month"],
            "month_type": ["event_month", "event_type"],
            "type": ["event_type"],
            "total": [],
        },
        distinct=["event_id", "member_id"],
        computed={**BOOKED_MONTH, "owner_hex": "lower(hex(data_owner_id))"},
    )
    counts = count_levels(live_events(spark, data_dir), spec)
    return counts.select(
        "label", "owner_hex", "client_id", "event_month", "event_type", *spec.counters
    )


def custom_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct counts and custom aggregates per client and in total."""
    spec = SnapshotSpec(
        levels={"client": ["client_id"], "total": []},
        distinct=["member_id", "refund_members"],
        computed={"refund_members": "if(event_type = 'refund', member_id, NULL)"},
        aggregates={
            "ownerless": "count_if(data_owner_id IS NULL)",
            "amount_sum": "sum(amount_cents)",
            "amount_max": "max(amount_cents)",
            "amount_mean": "avg(amount_cents)",
            "last_loaded": "max(loaded_at)",
        },
    )
    return count_levels(live_events(spark, data_dir), spec)


def filtered_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quarterly snapshots of claims or large amounts, and of rows deleted before they were loaded."""
    spec = SnapshotSpec(
        levels={"quarter": ["event_quarter"], "total": []},
        distinct=["event_id", "client_id"],
        computed={"event_quarter": "trunc(date(event_month), 'quarter')"},
    )
    events = read_table(spark, data_dir, "member_events")

    def build_snapshot(name: str, *filters: str) -> DataFrame:
        snapshot = build_control_snapshot(events, replace(spec, filters=filters), NOW)
        return snapshot.select(
            lit(name).alias("snapshot_name"), *spec.cohort_columns, *spec.counters
        )

    claims_or_large = build_snapshot(
        "claims_or_large",
        "deleted_at IS NULL",
        "event_type = 'claim' OR amount_cents >= 10000",
        "date(event_date) <= date(snapshot_time)",
    )
    return claims_or_large.union(
        build_snapshot("deleted_early", "deleted_at < loaded_at")
    )


def member_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a high-cardinality snapshot by member and by member and month, with nearly one cohort per row."""
    spec = SnapshotSpec(
        levels={"member": ["member_id"], "member_month": ["member_id", "event_month"]},
        distinct=["event_id", "event_type"],
        computed=BOOKED_MONTH,
    )
    snapshot = build_control_snapshot(live_events(spark, data_dir), spec, NOW)
    return snapshot.select(
        "label", "member_id", "event_month", *spec.counters, "row_cohort", "row_id"
    )


def many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return period and total counters for four tables with different schemas, in long format."""
    table_configs = {
        "orders": (
            "trunc(date(o_orderdate), 'month')",
            ["o_orderkey", "o_custkey", "o_orderstatus"],
        ),
        "lineitem": (
            "trunc(date(l_shipdate), 'month')",
            ["l_orderkey", "l_partkey", "l_suppkey"],
        ),
        "events": ("date(ts)", ["event_id", "user_id", "event_type"]),
        "member_events": (BOOKED_MONTH["event_month"], MONTH_AND_TOTAL.distinct),
    }
    levels = {"period": ["period"], "total": []}
    return count_tables(
        {
            name: (
                read_with_inferred_schema(spark, data_dir, name),
                SnapshotSpec(levels, columns, {"period": period}),
            )
            for name, (period, columns) in table_configs.items()
        }
    )


def joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and snapshot the ``order_lines`` view. Unmatched line items appear as null cohorts."""
    line_items, orders, customers, nations = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "nation")
    )
    # Enrich orders first so that the much larger lineitem table is shuffled only once.
    enriched_customers = customers.join(
        nations, col("c_nationkey") == col("n_nationkey"), "left"
    )
    enriched_orders = orders.join(
        enriched_customers, col("o_custkey") == col("c_custkey"), "left"
    )
    order_lines = line_items.join(
        enriched_orders, col("l_orderkey") == col("o_orderkey"), "left"
    )
    order_lines.createOrReplaceTempView("order_lines")
    spec = SnapshotSpec(
        levels={
            "nation": ["n_name"],
            "nation_year": ["n_name", "order_year"],
            "total": [],
        },
        distinct=["o_orderkey", "c_custkey", "l_partkey"],
        computed={"order_year": "year(o_orderdate)"},
    )
    return count_levels(spark.table("order_lines"), spec)


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the standard snapshot as of each night since March 1."""
    event_day = col("event_date").cast("date").cast("timestamp_ntz")
    return backfill_nightly_counters(
        read_table(spark, data_dir, "member_events").filter(
            col("event_date").isNotNull()
        ),
        MONTH_AND_TOTAL,
        first_day=date(2025, 3, 1),
        last_day=TODAY,
        counted_from=greatest("loaded_at", event_day),
        counted_until=col("deleted_at"),
    )


def incremental_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohorts changed by a weekly incremental update of the monthly counters per client."""
    spec = SnapshotSpec(
        {"client_month": ["client_id", "event_month"]},
        ["event_id", "member_id"],
        BOOKED_MONTH,
    )
    events = read_table(spark, data_dir, "member_events")
    folder = new_scratch_path(spark, "incremental")
    for run_at in (datetime(2025, 4, 19), datetime(2025, 4, 26)):
        run_incremental_count(events, spec, run_at, folder, bucket_by=["event_month"])
    return StoredTable(spark, f"{folder}/changes").read()


def scheduled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard snapshot five times, merging and pruning each time, and return the stored history."""
    events = read_table(spark, data_dir, "member_events")
    history = HistoryTable(spark, new_scratch_path(spark, "history"))
    for month, day in ((1, 1), (2, 1), (3, 1), (4, 1), (4, 30)):
        run_at = datetime(2025, month, day)
        run_snapshot(
            events.filter(is_present_at(run_at)), MEMBER_EVENTS_MONITOR, run_at, history
        )
    return history.read().select(
        "label",
        "event_month",
        "valid_from",
        "valid_to",
        *MONTH_AND_TOTAL.counters,
        "row_id",
    )


def build_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot, merge, prune and check steps twice, and return the second run's stored failures."""
    events = read_table(spark, data_dir, "member_events")
    folder = new_scratch_path(spark, "monitor")
    for run_at in (datetime(2025, 4, 1), datetime(2025, 4, 30)):
        result = run_snapshot_and_checks(
            events.filter(is_present_at(run_at)), MEMBER_EVENTS_MONITOR, run_at, folder
        )
    return result.failures.select(
        "label", "event_month", "counter", "rule", "previous_value", "current_value"
    )


def estimated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot with approximate distinct counts by month, by month and type, and in total."""
    spec = SnapshotSpec(
        levels={
            "month": ["event_month"],
            "month_type": ["event_month", "event_type"],
            "total": [],
        },
        distinct=["event_id", "client_id", "member_id"],
        computed=BOOKED_MONTH,
    )
    return estimate_levels(live_events(spark, data_dir), spec)


def rolling_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients and members over rolling 1, 3 and 12 months from stored monthly sketches."""
    columns = ["client_id", "member_id"]
    table = StoredTable(spark, new_scratch_path(spark, "monthly-summaries"))
    sketches = table.overwrite(
        build_monthly_sketches(live_events(spark, data_dir), "event_month", columns)
    )
    return rolling_estimates(sketches, "event_month", columns, spans=[1, 3, 12])
