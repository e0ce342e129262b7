"""Plans for refresh schedules, refresh messages and run logs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.messages import run_decode
from tallyhouse.jobs.refresh import RefreshJob
from tallyhouse.operators import gate, messages, refresh, task_runs
from tallyhouse.plans.settings import NOW
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.workspace import new_scratch_path


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged decisions for a full refresh starting at ``NOW``."""
    nodes, runs = read_tables(spark, data_dir, "manifest_nodes", "task_runs")
    decisions = RefreshJob(spark, new_scratch_path(spark, "daily-refresh")).run_daily(
        nodes, runs, NOW
    )
    return decisions.select("unique_id", "decision", "last_success", "announced")


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged hourly refresh decisions for every scheduler tick in the backlog."""
    inputs = read_tables(
        spark, data_dir, "refresh_messages", "manifest_nodes", "dag_runs", "task_runs"
    )
    return (
        RefreshJob(spark, new_scratch_path(spark, "hourly-refresh"))
        .run_hourly(*inputs)
        .drop("table_name")
    )


def hourly_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each hour's refresh requests to downstream nodes and return the logged decisions."""
    inputs = read_tables(
        spark, data_dir, "refresh_messages", "manifest_nodes", "task_runs"
    )
    decisions = RefreshJob(
        spark, new_scratch_path(spark, "refresh-cascade")
    ).run_cascade(*inputs)
    return decisions.select("tick", "unique_id", "distance", "decision")


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message as a typed row. Malformed messages are also quarantined."""
    decoded = run_decode(
        read_table(spark, data_dir, "refresh_messages"),
        new_scratch_path(spark, "messages"),
    )
    content_columns = [
        "event_type",
        "table_name",
        "status",
        "payload_table",
        "payload_bytes",
    ]
    return decoded.select("message_id", "publish_time", "deliveries", *content_columns)


def routing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by day, table and routing outcome (accepted or the skip reason)."""
    routed = messages.route_messages(
        *read_tables(spark, data_dir, "refresh_messages", "manifest_nodes")
    )
    return messages.count_daily_outcomes(routed)


def message_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the message backlog into pull batches and count the tables requested in each."""
    return messages.summarize_pull_batches(
        read_table(spark, data_dir, "refresh_messages")
    )


def last_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's last successful run and latest state across all DAGs."""
    return task_runs.model_run_summary(read_table(spark, data_dir, "task_runs"))


def throttle_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model's minimum refresh interval allows a run at ``NOW``, with the reason."""
    return refresh.throttle_decisions(
        *read_tables(spark, data_dir, "manifest_nodes", "task_runs"), NOW
    )


def gate_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hourly run's message backlog size and whether a full refresh blocked the run."""
    return gate.backlog_by_tick(
        *read_tables(spark, data_dir, "dag_runs", "refresh_messages")
    )


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's latency from a refresh request to the next successful build."""
    return task_runs.request_wait_times(
        *read_tables(spark, data_dir, "refresh_messages", "task_runs")
    )


def throttle_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refreshes that violated their model's minimum refresh interval."""
    return task_runs.find_throttle_violations(
        *read_tables(spark, data_dir, "task_runs", "manifest_nodes")
    )


def failing_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently failing tasks and when each started failing."""
    return task_runs.find_unresolved_failures(
        *read_tables(spark, data_dir, "task_runs", "dag_runs")
    )


def failure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a notification for each currently failing task."""
    return task_runs.format_failure_notifications(
        failing_tasks(spark, data_dir), messages.Publisher().environment
    )
