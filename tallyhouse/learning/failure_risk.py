"""Predict the failure probability of a task run, using only data available the day before it.

The baseline is the task's historical failure rate, smoothed towards the rate of its node kind. Failures
also come in streaks, so the odds are multiplied by a learned odds ratio based on its last two active days.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    last,
    lit,
    when,
)

from tallyhouse.functions.times import instant
from tallyhouse.learning.tasks import task_name, with_node_kind
from tallyhouse.operators.skew import lookup_join, materialize_for_join
from tallyhouse.sources.workspace import materialize

# Prior failure rate, used when there is no history.
DEFAULT_FAILURE_RATE = 0.03

# Smoothing pseudocounts: the weight of each prior, in runs.
_PRIOR_RUNS = 15
_PRIOR_OUTCOMES = 2


def predict_failure_risk(
    task_runs: DataFrame, nodes: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Train on runs that ended before ``training_cutoff`` and predict ``risk`` for runs started at or after it."""
    start = col("start_date")
    cutoff = instant(training_cutoff)
    finished_runs = task_runs.filter(
        col("state").isin("success", "failed") & start.isNotNull()
    )
    runs = finished_runs.withColumns(
        {
            "task": task_name(),
            "failed": col("state") == "failed",
            "day": start.cast("date"),
            "known_at": when(col("end_date").isNotNull(), greatest(start, "end_date")),
        }
    )
    runs = materialize(
        with_node_kind(
            lookup_join(runs, _compute_task_history(runs), ["task", "day"]), nodes
        )
    )
    is_training = col("known_at") < cutoff

    kind_rate = _smoothed_rate(
        count_if("failed"), count("*"), lit(DEFAULT_FAILURE_RATE)
    )
    rates_by_kind = materialize_for_join(
        runs.filter(is_training)
        .groupBy("kind", "dag_id")
        .agg(kind_rate.alias("kind_rate"))
    )
    task_rate = _smoothed_rate(
        col("past_failures"),
        col("past_runs"),
        coalesce("kind_rate", lit(DEFAULT_FAILURE_RATE)),
    )
    runs_with_rate = lookup_join(runs, rates_by_kind, ["kind", "dag_id"]).withColumn(
        "rate", task_rate
    )

    # A streak is 0, 1 or 2, so at most three rows are broadcast.
    odds_ratios = broadcast(
        _compute_streak_odds_ratios(runs_with_rate.filter(is_training))
    )
    scoring_runs = lookup_join(
        runs_with_rate.filter(start >= cutoff), odds_ratios, "streak"
    )
    weighted_rate = col("rate") * coalesce("factor", lit(1.0))
    return scoring_runs.select(
        "task_id",
        "dag_id",
        "run_id",
        "failed",
        (weighted_rate / (weighted_rate + 1 - col("rate"))).alias("risk"),
    )


def _smoothed_rate(
    failure_count: Column, run_count: Column, prior_rate: Column
) -> Column:
    return (failure_count + prior_rate * _PRIOR_RUNS) / (run_count + _PRIOR_RUNS)


def _compute_task_history(runs: DataFrame) -> DataFrame:
    """Aggregate earlier days' outcomes per task and day. ``streak`` counts trailing all-failure days, up to two."""
    outcomes = runs.select(
        "task", col("known_at").cast("date").alias("day"), "failed"
    ).dropna()
    daily_counts = (
        outcomes.unionByName(runs.select("task", "day"), allowMissingColumns=True)
        .groupBy("task", "day")
        .agg(count("failed").alias("runs"), count_if("failed").alias("failures"))
    )
    history_window = (
        Window.partitionBy("task")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def last_active_day_value(value: Column) -> Column:
        return coalesce(
            last(when(col("runs") > 0, value), ignorenulls=True).over(history_window),
            lit(0),
        )

    all_failed = (col("failures") == col("runs")).cast("int")
    return daily_counts.withColumn(
        "_after_bad_day", last_active_day_value(all_failed)
    ).select(
        "task",
        "day",
        coalesce(F.sum("runs").over(history_window), lit(0)).alias("past_runs"),
        coalesce(F.sum("failures").over(history_window), lit(0)).alias("past_failures"),
        last_active_day_value(all_failed * (1 + col("_after_bad_day"))).alias("streak"),
    )


def _compute_streak_odds_ratios(training_runs: DataFrame) -> DataFrame:
    """Compute, per streak length, the ratio of observed failure odds to the odds expected from baseline rates."""

    def smoothed_odds(failure_count: Column) -> Column:
        return (failure_count + _PRIOR_OUTCOMES) / (
            count("*") - failure_count + _PRIOR_OUTCOMES
        )

    # Sum as decimals so the result does not depend on row order.
    expected_failures = F.sum(col("rate").cast("decimal(8,7)")).cast("double")
    return training_runs.groupBy("streak").agg(
        (smoothed_odds(count_if("failed")) / smoothed_odds(expected_failures)).alias(
            "factor"
        )
    )
