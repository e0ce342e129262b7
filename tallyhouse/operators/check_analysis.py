"""Tune change limits against snapshot history and explain why a limit triggered an alert."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
)

from tallyhouse.functions.rules import (
    relative_change_or_null,
    reaches_change_limit,
    relative_change,
)
from tallyhouse.functions.times import month_start
from tallyhouse.operators.history import version_timeline
from tallyhouse.operators.incremental import is_present_at

# Bounds the relative rank error of approximate quantiles to 1/2000.
_QUANTILE_ACCURACY = 2000


def with_previous_counters(history_df: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Add the previous version's ``counters`` as ``earlier``, dropping each cohort's first version."""
    versions = version_timeline(history_df, "label", *counters).distinct()
    return versions.with_neighbours(counters, earlier=-1).rows.filter(
        "earlier IS NOT NULL"
    )


def backtest_limits(
    history_df: DataFrame, percents: Sequence[int], counter: str = "all_count"
) -> DataFrame:
    """Count version transitions, alerts and runs with alerts per snapshot, level and candidate limit."""
    change = col("_change")
    per_run_df = (
        with_previous_counters(history_df, [counter])
        .withColumn("_change", relative_change(col("earlier")[counter], col(counter)))
        .groupBy("snapshot_name", "label", "valid_from")
        .agg(
            count("*").alias("steps"),
            array(*(count_if(change >= percent / 100) for percent in percents)).alias(
                "_alerts"
            ),
        )
    )
    alerts_per_limit = explode(map_from_arrays(lit(list(percents)), "_alerts"))
    return (
        per_run_df.select("*", alerts_per_limit.alias("limit_percent", "alerts"))
        .groupBy("snapshot_name", "label", "limit_percent")
        .agg(
            F.sum("steps").alias("steps"),
            F.sum("alerts").alias("alerts"),
            count_if(col("alerts") > 0).alias("alert_runs"),
        )
    )


def change_quantiles(
    history_df: DataFrame, counters: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named ``quantiles`` of run-to-run relative change per level and counter."""
    changes = [
        relative_change_or_null(col("earlier")[name], col(name)).alias(name)
        for name in counters
    ]
    estimates = percentile_approx(
        "change", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        with_previous_counters(history_df, counters)
        .select("label", *changes)
        .unpivot("label", list(counters), "counter", "change")
        .filter(col("change").isNotNull())
        .groupBy("label", "counter")
        .agg(
            count("*").alias("changes"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def top_contributors(
    df: DataFrame,
    time_column: str,
    contributor_column: str,
    previous_at: datetime,
    current_at: datetime,
    limit: float,
    top: int,
) -> DataFrame:
    """Rank the largest contributors for each month whose row count changed by ``limit`` or more.

    Returns the ``top`` values of ``contributor_column`` by absolute ``change``, with their
    ``rank`` and the month's total change.
    """
    in_previous = is_present_at(previous_at)
    in_current = is_present_at(current_at)
    previous = col("previous_rows")
    current = col("current_rows")
    counts_df = (
        df.filter(col(time_column).isNotNull() & (in_previous | in_current))
        .groupBy(month_start(col(time_column)).alias(time_column), contributor_column)
        .agg(
            count_if(in_previous).alias("previous_rows"),
            count_if(in_current).alias("current_rows"),
        )
    )
    failing_months_df = (
        counts_df.groupBy(time_column)
        .agg(
            F.sum(previous).alias("previous_rows"), F.sum(current).alias("current_rows")
        )
        .filter((previous > 0) & reaches_change_limit(previous, current, limit))
        .select(time_column, (current - previous).alias("month_change"))
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy(time_column).orderBy(
        F.abs("change").desc(), asc_nulls_last(contributor_column)
    )
    changed_df = counts_df.withColumn("change", current - previous).filter(
        col("change") != 0
    )
    top_df = changed_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top
    )
    return top_df.join(failing_months_df, time_column).select(
        time_column,
        "rank",
        contributor_column,
        previous,
        current,
        "change",
        "month_change",
    )
