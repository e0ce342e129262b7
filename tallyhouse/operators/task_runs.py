"""Derive each model's last success, failures and refresh timing from the task run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.nodes import (
    has_min_refresh_period,
    is_model,
    is_within_min_refresh_period,
    model_name,
)
from tallyhouse.functions.times import (
    EPOCH,
    hours_between,
    instant,
    format_iso_seconds,
    micros_between,
)
from tallyhouse.operators.messages import is_request, parse_deliveries
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.timeline import Timeline


def start_date_if_state(state: str) -> Column:
    """Return ``start_date`` if the run ended in ``state``, otherwise null."""
    return when(col("state") == state, col("start_date"))


def get_successful_runs(task_runs: DataFrame) -> DataFrame:
    """Return successful runs with a non-null ``start_date``, adding the ``node_name`` of the model they built."""
    successful_runs = task_runs.filter(
        (col("state") == "success") & col("start_date").isNotNull()
    )
    return successful_runs.withColumn("node_name", model_name(col("task_id")))


def get_last_successes(task_runs: DataFrame, group_col: str) -> DataFrame:
    """Return the latest successful start time per ``task_id`` (one schedule) or ``node_name`` (all schedules)."""
    return (
        get_successful_runs(task_runs)
        .groupBy(group_col)
        .agg(F.max("start_date").alias("last_success"))
    )


def model_run_summary(task_runs: DataFrame) -> DataFrame:
    """Summarize each model's run counts, last success and latest run state across all schedules."""
    start = col("start_date")
    descending_start_key = micros_between(start, instant(EPOCH)).alias("age")
    run = struct(descending_start_key, "dag_id", "run_id", "task_id", "state")
    latest_run = F.min(when(start.isNotNull(), run))
    return task_runs.groupBy(model_name(col("task_id")).alias("model_name")).agg(
        count("*").alias("runs"),
        count_if(col("state") == "success").alias("successes"),
        F.max(start_date_if_state("success")).alias("last_success"),
        F.max(start).alias("latest_start"),
        latest_run["state"].alias("latest_state"),
        latest_run["dag_id"].alias("latest_dag"),
    )


def find_failing_models(nodes: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Return the models that have failed in any schedule since their last success."""
    last_failure = F.max(start_date_if_state("failed"))
    last_success = F.max(start_date_if_state("success"))
    failing_models = (
        task_runs.groupBy(model_name(col("task_id")).alias("node_name"))
        .agg(
            coalesce(last_failure > last_success, last_failure.isNotNull()).alias(
                "_broken"
            )
        )
        .filter("_broken")
    )
    return lookup_join(
        nodes.filter(is_model()), failing_models, "node_name", "left_semi"
    )


def find_unresolved_failures(task_runs: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Summarize each task's failures since its last success: count, time range and latest failed run."""
    task_keys = ["dag_id", "task_id"]
    start = col("start_date")
    last_successes = (
        get_successful_runs(task_runs)
        .groupBy(*task_keys)
        .agg(F.max(start).alias("last_success"))
    )
    failed_runs = task_runs.filter((col("state") == "failed") & start.isNotNull())
    failure_summary = (
        lookup_join(failed_runs, last_successes, task_keys)
        .filter(col("last_success").isNull() | (start > col("last_success")))
        .groupBy(*task_keys)
        .agg(
            count("*").alias("failures"),
            F.sum("try_number").alias("tries"),
            F.min(start).alias("first_failed"),
            F.max(start).alias("last_failed"),
            F.max("last_success").alias("last_success"),
            F.max(struct(start, "run_id"))["run_id"].alias("last_run_id"),
        )
    )
    logical_dates = dag_runs.groupBy("dag_id", col("run_id").alias("last_run_id")).agg(
        F.max("execution_date").alias("execution_date")
    )
    return lookup_join(failure_summary, logical_dates, ["dag_id", "last_run_id"])


def format_failure_notifications(failures: DataFrame, environment: str) -> DataFrame:
    """Format a chat or email notification (``notice``) for each row of ``find_unresolved_failures``."""
    notification = format_string(
        "[%s] Task %s of %s failed in the run for %s. Failures since %s: %d.",
        lit(environment),
        "task_id",
        "dag_id",
        coalesce(format_iso_seconds(col("execution_date")), "last_run_id"),
        format_iso_seconds(col("first_failed")),
        "failures",
    )
    return failures.select(
        "dag_id", "task_id", "last_run_id", notification.alias("notice")
    )


def find_throttle_violations(task_runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find refreshes that started within the model's minimum period of the previous one, across all schedules."""
    policies = nodes.filter(is_model() & has_min_refresh_period()).select(
        "unique_id", "node_name", "min_period_hours"
    )
    runs = lookup_join(get_successful_runs(task_runs), policies, "node_name", "inner")
    timeline = Timeline.of(
        runs.select("unique_id", "min_period_hours", "start_date"),
        ["unique_id"],
        "start_date",
    )
    runs_with_previous = timeline.distinct().with_neighbours([], _previous=-1).rows
    previous_start = col("_previous.start_date")
    started_at = col("start_date")
    return runs_with_previous.filter(
        is_within_min_refresh_period(previous_start, started_at)
    ).select(
        "unique_id",
        started_at.alias("started_at"),
        previous_start.alias("previous_start"),
        hours_between(previous_start, started_at).alias("gap_hours"),
    )


def request_wait_times(messages: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Summarize the latency from request to next successful build for each requested table."""
    deliveries = parse_deliveries(messages)
    builds = get_successful_runs(task_runs).withColumnsRenamed(
        {"node_name": "table_name", "start_date": "served_at"}
    )
    table_names = (
        deliveries.select("table_name").union(builds.select("table_name")).dropna()
    )
    timeline = Timeline.of(
        deliveries.filter(is_request()),
        ["table_name"],
        "publish_time",
        sized_by=table_names,
    )
    request_counts = timeline.per_instant(
        count_distinct("message_id").alias("requests")
    )

    publish_time = col("publish_time")
    is_served = col("served_at").isNotNull()
    wait_micros = micros_between(publish_time, col("served_at"))
    served_count = F.sum(when(is_served, col("requests")).otherwise(0))
    total_wait_micros = F.sum(wait_micros.cast("decimal(19,0)") * col("requests")).cast(
        "double"
    )
    return (
        request_counts.with_first_from(builds, "served_at")
        .rows.groupBy("table_name")
        .agg(
            F.sum("requests").alias("requests"),
            served_count.alias("served"),
            (try_divide(total_wait_micros, served_count) / 1e6).alias(
                "mean_wait_seconds"
            ),
            (F.max(wait_micros) / 1e6).alias("max_wait_seconds"),
            F.min(when(~is_served, publish_time)).alias("oldest_unserved"),
        )
    )
