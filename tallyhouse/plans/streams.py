"""Plans that run each streaming job until it has processed all available input.

Pass the ``folder`` of an earlier run to resume from its checkpoint and process only new files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.history import COHORT_KEY
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.operators.messages import TABLE_ATTRIBUTE, Publisher
from tallyhouse.plans.settings import (
    BOOKED_MONTH,
    MONTH_AND_TOTAL,
    MONTH_LIMIT,
    TOTAL_LIMIT,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import COUNTER_COLUMNS, read_table, stream_table
from tallyhouse.sources.workspace import new_scratch_path
from tallyhouse.streaming.counters import start_counter_stream
from tallyhouse.streaming.events import build_refresh_events, start_event_stream
from tallyhouse.streaming.history import start_alert_stream, start_history_stream
from tallyhouse.streaming.overdue import start_overdue_stream
from tallyhouse.streaming.requests import start_request_stream
from tallyhouse.streaming.throttle import start_throttle_stream


def hourly_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate refresh requests into one per scheduled run and known model."""
    folder = folder or new_scratch_path(spark, "request-stream")
    messages, nodes = _read_messages_and_nodes(spark, data_dir)
    start_request_stream(messages, nodes, folder).awaitTermination()
    return StoredTable(spark, f"{folder}/requests").read()


def throttled_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decide whether to run or throttle each request, based on its model's minimum refresh interval."""
    folder = folder or new_scratch_path(spark, "throttle-stream")
    messages, nodes = _read_messages_and_nodes(spark, data_dir)
    start_throttle_stream(messages, nodes, folder).awaitTermination()
    return StoredTable(spark, f"{folder}/decisions").read()


def published_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish and return an event for each successful table refresh."""
    folder = folder or new_scratch_path(spark, "event-stream")
    nodes = read_table(spark, data_dir, "manifest_nodes")
    events = build_refresh_events(
        stream_table(spark, data_dir, "task_runs"), nodes, Publisher()
    )
    start_event_stream(events, folder).awaitTermination()
    published = spark.read.schema(events.schema).parquet(f"{folder}/events")
    attributes = col("attributes")
    return published.select(
        "task_id",
        "dag_id",
        "run_id",
        attributes[TABLE_ATTRIBUTE].alias("table_name"),
        attributes["app-environment"].alias("app_environment"),
        attributes["sent-at"].alias("sent_at"),
        col("payload").cast("string").alias("body"),
    )


def overdue_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the requests for which no successful build started within three hours."""
    folder = folder or new_scratch_path(spark, "overdue-stream")
    messages, nodes = _read_messages_and_nodes(spark, data_dir)
    task_runs = stream_table(spark, data_dir, "task_runs")
    start_overdue_stream(
        messages, task_runs, nodes, timedelta(hours=3), folder
    ).awaitTermination()
    return StoredTable(spark, f"{folder}/overdue").read()


def running_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the standard counters and latest load time for each cohort of non-deleted events."""
    folder = folder or new_scratch_path(spark, "counter-stream")
    spec = SnapshotSpec(
        MONTH_AND_TOTAL.levels,
        MONTH_AND_TOTAL.distinct,
        BOOKED_MONTH,
        aggregates={"last_loaded": "max(loaded_at)"},
        filters=["deleted_at IS NULL"],
    )
    start_counter_stream(
        stream_table(spark, data_dir, "member_events"), spec, folder
    ).awaitTermination()
    return StoredTable(spark, f"{folder}/counters").read()


def streamed_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the versioned history of the counter runs, handling out-of-order arrivals."""
    folder = folder or new_scratch_path(spark, "history-stream")
    start_history_stream(
        stream_table(spark, data_dir, "counter_batches"), folder
    ).awaitTermination()
    history = StoredTable(spark, f"{folder}/history").read()
    return history.select(
        *COHORT_KEY, "valid_from", "valid_to", "label", "event_month", *COUNTER_COLUMNS
    )


def drift_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return alerts for row count drift and missing cohorts between consecutive counter runs."""
    folder = folder or new_scratch_path(spark, "alert-stream")
    counter_batches = stream_table(spark, data_dir, "counter_batches")
    start_alert_stream(
        counter_batches, TOTAL_LIMIT, MONTH_LIMIT, folder
    ).awaitTermination()
    return StoredTable(spark, f"{folder}/failures").read()


def _read_messages_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "refresh_messages"), read_table(
        spark, data_dir, "manifest_nodes"
    )
