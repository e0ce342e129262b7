"""Determine which hourly runs (ticks) may pull messages, and assign each message to its next tick.

The DAG run log grows by one row per hour regardless of warehouse size, so it is safe to sort in
an unpartitioned window. Messages are never sorted this way.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.times import HOUR, time_bucket
from tallyhouse.operators.skew import lookup_join

# The daily and hourly DAG ids, and the states of an unfinished DAG run.
DAILY_DAG = "full_update_dag"
HOURLY_DAG = "pubsub_dag"
ACTIVE_STATES = ("running", "queued")


def is_full_refresh_active(dag_runs: DataFrame) -> bool:
    """Return whether the full refresh with the latest logical date is currently queued or running."""
    (state,) = (
        dag_runs.filter(col("dag_id") == DAILY_DAG)
        .agg(max_by("state", "execution_date"))
        .first()
    )
    return state in ACTIVE_STATES


def gate_status_by_tick(dag_runs: DataFrame) -> DataFrame:
    """Return the ``gate`` status at each ``tick``: ``open``, or ``shut`` if blocked by a full refresh.

    Of the full refreshes queued by that tick, only the one with the latest logical date is considered.
    """
    tick = col("tick")
    ticks = dag_runs.filter(col("dag_id") == HOURLY_DAG).select(
        col("start_date").alias("tick")
    )
    refreshes = dag_runs.filter(col("dag_id") == DAILY_DAG).select(
        col("queued_at").alias("tick"),
        struct("execution_date", "end_date").alias("_refresh"),
    )
    latest_refresh = col("_latest")
    is_open = latest_refresh.isNull() | (latest_refresh["end_date"] <= tick)
    return (
        ticks.unionByName(refreshes, allowMissingColumns=True)
        .filter(tick.isNotNull())
        .withColumn("_latest", F.max("_refresh").over(Window.orderBy(tick)))
        .filter(col("_refresh").isNull())
        .select(
            tick,
            latest_refresh["execution_date"].alias("latest_execution_date"),
            when(is_open, "open").otherwise("shut").alias("gate"),
        )
        .distinct()
    )


def get_open_ticks(dag_runs: DataFrame) -> DataFrame:
    """Return the ticks at which messages were pulled."""
    return gate_status_by_tick(dag_runs).filter(col("gate") == "open").select("tick")


def with_next_tick(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the first tick at or after each ``publish_time``, dropping messages published after the last tick.

    Each tick is exploded into one row per hour since the previous tick, which turns the range join into
    an equi-join on the hour. Messages published before the first tick are assigned to its hour bucket.
    """
    publish_time = col("publish_time")
    prev_tick = col("_since")
    tick = col("tick")
    hours = sequence(
        time_bucket(coalesce(prev_tick, tick), HOUR), time_bucket(tick, HOUR)
    )
    periods = ticks.select(tick, lag(tick).over(Window.orderBy(tick)).alias("_since"))
    first_hour = ticks.agg(time_bucket(F.min(tick), HOUR)).scalar()
    bucketed = messages.withColumn(
        "_hour", greatest(time_bucket(publish_time, HOUR), first_hour)
    )
    return (
        lookup_join(
            bucketed, periods.withColumn("_hour", explode(hours)), "_hour", "inner"
        )
        .filter(
            (publish_time <= tick) & (prev_tick.isNull() | (publish_time > prev_tick))
        )
        .drop("_hour", "_since")
    )


def backlog_by_tick(dag_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``gate_status_by_tick`` with the number of messages ``waiting`` since the previous open tick."""
    gate_status = gate_status_by_tick(dag_runs)
    unique_messages = messages.select("message_id", "publish_time").distinct()
    arrivals = (
        with_next_tick(unique_messages, gate_status)
        .groupBy("tick")
        .agg(count("*").alias("_arrived"))
    )
    preceding_window = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    backlog_window = Window.partitionBy("_pulls").orderBy("tick")
    return (
        gate_status.join(arrivals, "tick", "left")
        .withColumn("_pulls", count_if(col("gate") == "open").over(preceding_window))
        .select(
            *gate_status.columns,
            coalesce(F.sum("_arrived").over(backlog_window), lit(0)).alias("waiting")
        )
    )
