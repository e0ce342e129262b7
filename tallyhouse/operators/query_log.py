"""Analyze the query log for query costs and the data exposed by table-function calls.

Calls are never replayed against the table. It is aggregated once, by owner or by day, and all calls
are evaluated against that aggregate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.text import lower_hex
from tallyhouse.operators.skew import lookup_join


def cost_by_label(query_log: DataFrame) -> DataFrame:
    """Return the query count, billed bytes and share of the daily total per day, job type and node."""
    labels = col("job_labels")
    costs = query_log.groupBy(
        col("created_at").cast("date").alias("job_day"),
        labels["job_type"].alias("job_type"),
        coalesce(labels["additional_info"], labels["node_id"]).alias("node"),
    ).agg(
        count("*").alias("jobs"),
        count_if(col("bytes_billed").isNull()).alias("unpriced"),
        _sum_or_zero("bytes_billed"),
    )
    daily_totals = query_log.groupBy(
        col("created_at").cast("date").alias("job_day")
    ).agg(F.sum("bytes_billed").alias("_day_bytes"))
    share = try_divide("bytes_billed", "_day_bytes")
    return lookup_join(costs, daily_totals, "job_day").select(
        *costs.columns, share.alias("day_share")
    )


def evaluate_owner_calls(calls: DataFrame, df: DataFrame) -> DataFrame:
    """Return the owner count, row count and total amount matching the ``owner_ids`` of each call (``job_id``)."""
    owner_totals = (
        df.filter(col("data_owner_id").isNotNull())
        .groupBy("data_owner_id")
        .agg(
            count("*").alias("row_count"),
            _sum_or_zero("amount_cents"),
            F.max("event_date").alias("last_event"),
        )
        .withColumn("_owner", lower_hex(col("data_owner_id")))
    )
    requested_owners = calls.select(
        "job_id", explode_outer(array_distinct("owner_ids")).alias("_owner")
    )
    return (
        lookup_join(requested_owners, owner_totals, "_owner")
        .groupBy("job_id")
        .agg(
            count("row_count").alias("owners_matched"),
            _sum_or_zero("row_count"),
            _sum_or_zero("amount_cents"),
            F.max("last_event").alias("last_event"),
        )
    )


def evaluate_date_range_calls(calls: DataFrame, df: DataFrame) -> DataFrame:
    """Return each call's row count, active days and total amount from ``start_date`` to ``end_date`` inclusive.

    A range total is the running total through its end minus the running total before its start, so each
    call needs two lookups regardless of range length. The running totals have one row per calendar day.
    """
    measures = {
        "row_count": count("*"),
        "active_days": lit(1),
        "amount_cents": F.sum("amount_cents"),
    }
    daily_totals = (
        df.filter(col("event_date").isNotNull())
        .groupBy(col("event_date").cast("date").alias("day"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    boundary_dates = calls.select(explode(array("start_date", "end_date")).alias("day"))
    calendar = (
        daily_totals.unionByName(boundary_dates, allowMissingColumns=True)
        .groupBy("day")
        .agg(*map(_sum_or_zero, measures))
    )
    running_totals = {
        name: F.sum(col(name).cast("decimal(20,0)")).over(Window.orderBy("day"))
        for name in measures
    }
    totals = calendar.select(
        "day",
        struct(*(total.alias(name) for name, total in running_totals.items())).alias(
            "through"
        ),
        struct(
            *((total - col(name)).alias(name) for name, total in running_totals.items())
        ).alias("before"),
    )
    joined = lookup_join(
        calls, totals.select(col("day").alias("start_date"), "before"), "start_date"
    )
    joined = lookup_join(
        joined, totals.select(col("day").alias("end_date"), "through"), "end_date"
    )

    def sum_over_range(name: str) -> Column:
        difference = col("through")[name] - col("before")[name]
        return when(
            col("start_date") <= col("end_date"), difference.cast("long")
        ).otherwise(0)

    return joined.select(
        "job_id", *(sum_over_range(name).alias(name) for name in measures)
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0)).alias(column)
