"""Approximate distinct counts from mergeable sketches, for tables too large to count exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tallyhouse.functions.times import month_start
from tallyhouse.operators.levels import (
    ROW_COUNT,
    SnapshotSpec,
    group_by_levels,
    key_name,
    filter_and_key_rows,
    sum_counters,
    with_zero_total,
)

# 2**14 buckets give a standard error of 0.8%, so a 5% error is six standard deviations away.
PRECISION = 14


def estimate_levels(df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Build a control snapshot with exact row counts and approximate distinct counts.

    Each row updates one sketch per counter at the finest grain; the sketches are then merged for each level.
    """
    if spec.aggregates:
        raise ValueError(
            "An estimated snapshot takes row counts and distinct counts only."
        )
    base_sketches = (
        filter_and_key_rows(df, spec)
        .groupBy(*map(key_name, spec.grouping_columns))
        .agg(
            count("*").alias(ROW_COUNT),
            *(_sketch_agg(spec.value(c)).alias(c) for c in spec.distinct),
        )
    )
    estimates = {
        ROW_COUNT: F.sum(ROW_COUNT),
        **{name: _union_estimate(name) for name in spec.distinct},
    }
    return sum_counters(
        with_zero_total(group_by_levels(base_sketches, spec, estimates), spec), spec
    )


def build_monthly_sketches(
    df: DataFrame, time_col: str, distinct_cols: Sequence[str]
) -> DataFrame:
    """Aggregate by month of ``time_col`` into a row count and a sketch (at most 16 kB) per counted column."""
    return (
        df.filter(col(time_col).isNotNull())
        .groupBy(month_start(col(time_col)).alias(time_col))
        .agg(
            count("*").alias(ROW_COUNT),
            *(_sketch_agg(col(name)).alias(name) for name in distinct_cols),
        )
    )


def rolling_estimates(
    sketches: DataFrame,
    time_col: str,
    distinct_cols: Sequence[str],
    spans: Sequence[int],
) -> DataFrame:
    """Compute rolling counts over the ``span_months`` calendar months ending with each month in ``sketches``."""
    return (
        sketches.withColumn("span_months", explode(lit(sorted(set(spans)))))
        .withColumn("_age", explode(sequence(lit(0), col("span_months") - 1)))
        .groupBy(add_months(time_col, "_age").alias(time_col), "span_months")
        .agg(
            F.min("_age").alias("_least_age"),
            F.sum(ROW_COUNT).alias(ROW_COUNT),
            *(_union_estimate(name).alias(name) for name in distinct_cols),
        )
        .filter(col("_least_age") == 0)
        .drop("_least_age")
    )


def estimate_overlap(
    origin: DataFrame, rebuilt: DataFrame, spec: SnapshotSpec, key_col: str
) -> DataFrame:
    """Estimate the distinct keys in each table and in their intersection, per cohort of ``spec``."""

    def build_sketches(df: DataFrame, side: str) -> DataFrame:
        grouped = filter_and_key_rows(df, spec).groupBy(
            *map(key_name, spec.grouping_columns)
        )
        return grouped.agg(
            theta_sketch_agg(_hash_value(col(key_col)), PRECISION).alias(side)
        )

    base_sketches = build_sketches(origin, "origin").unionByName(
        build_sketches(rebuilt, "rebuilt"), allowMissingColumns=True
    )
    union_aggs = {
        side: theta_union_agg(side, PRECISION) for side in ("origin", "rebuilt")
    }
    origin_keys = theta_sketch_estimate("origin")
    rebuilt_keys = theta_sketch_estimate("rebuilt")
    shared_keys = theta_sketch_estimate(theta_intersection("origin", "rebuilt"))
    estimates = {
        "origin_keys": origin_keys,
        "rebuilt_keys": rebuilt_keys,
        "shared_keys": least(shared_keys, origin_keys, rebuilt_keys),
    }
    cohorts = group_by_levels(base_sketches, spec, union_aggs).withColumns(estimates)
    return (
        with_zero_total(cohorts, spec)
        .groupBy(*spec.cohort_columns)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in estimates))
    )


def _hash_value(value: Column) -> Column:
    """Hash non-null values, since sketches support only a few types and ignore empty strings."""
    return when(value.isNotNull(), xxhash64(value))


def _sketch_agg(value: Column) -> Column:
    return hll_sketch_agg(_hash_value(value), PRECISION)


def _union_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))
