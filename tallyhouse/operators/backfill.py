"""Backfill nightly snapshots in a single scan of a table that records each row's validity interval."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    grouping,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.times import add_micros
from tallyhouse.operators.levels import (
    ROW_COUNT,
    SnapshotSpec,
    group_by_levels,
    filter_and_key_rows,
    sum_counters,
    with_zero_total,
)

# Each block of nights is stored as a bitmask in one non-negative long.
_BLOCK_NIGHTS = 62


def backfill_nightly_counters(
    df: DataFrame,
    spec: SnapshotSpec,
    first_day: date,
    last_day: date,
    counted_from: Column,
    counted_until: Column,
) -> DataFrame:
    """Compute exact counters as of 00:00 (``run_at``) on every day from ``first_day`` to ``last_day``.

    A row is counted during the timestamp interval ``[counted_from, counted_until)``. A null start
    excludes the row, and a null end leaves the interval open-ended.

    To avoid exploding rows per night, each row stores its nights as a bitmask, and a value's nights
    are the bitwise OR of its rows' masks. Only the counts aggregated per mask are exploded into nights.
    """
    if spec.aggregates:
        raise ValueError("A backfill takes row counts and distinct counts only.")
    num_nights = (last_day - first_day).days + 1
    if num_nights < 1:
        raise ValueError("The last day of a backfill must not lie before the first.")

    masked_df = _with_night_masks(
        filter_and_key_rows(df, spec),
        first_day,
        num_nights,
        counted_from,
        counted_until,
    )
    value_columns = {name: f"_value_{name}" for name in spec.distinct}
    masked_df = masked_df.withColumns(
        {column: spec.value(name) for name, column in value_columns.items()}
    )
    indicators = {
        name: (grouping(column) == 0) & col(column).isNotNull()
        for name, column in value_columns.items()
    }
    per_value_df = group_by_levels(
        masked_df,
        spec,
        {
            "_nights": bit_or("_mask"),
            ROW_COUNT: when(grouping("_row_mask") == 0, count("*")).otherwise(0),
            **{name: is_value.cast("long") for name, is_value in indicators.items()},
        },
        splits=["_row_mask", *value_columns.values()],
        per=["_block"],
    )
    bit_index = explode(sequence(lit(0), lit(_BLOCK_NIGHTS - 1)))
    nightly_df = (
        sum_counters(per_value_df, spec, "_block", "_nights")
        .withColumn("_bit", bit_index)
        .filter(bit_get("_nights", "_bit") == 1)
        .withColumn("_night", col("_block") * _BLOCK_NIGHTS + col("_bit"))
    )
    nightly_df = with_zero_total(
        nightly_df, spec, _night=explode(sequence(lit(0), lit(num_nights - 1)))
    )
    run_at = date_add(lit(first_day), "_night").cast("timestamp_ntz")
    return sum_counters(nightly_df, spec, "_night").select(
        run_at.alias("run_at"), *spec.cohort_columns, *spec.counters
    )


def _with_night_masks(
    df: DataFrame,
    first_day: date,
    num_nights: int,
    counted_from: Column,
    counted_until: Column,
) -> DataFrame:
    """Return one row per source row and overlapping block, with a bitmask of the nights on which it is counted."""

    def ceil_to_night(timestamp: Column) -> Column:
        return datediff(add_micros(timestamp, -1).cast("date"), lit(first_day)) + 1

    def to_block(night: Column) -> Column:
        return floor(night / _BLOCK_NIGHTS).cast("int")

    def to_bit(night_column: str) -> Column:
        position = col(night_column) - col("_block") * _BLOCK_NIGHTS
        clamped_position = least(greatest(position, lit(0)), lit(_BLOCK_NIGHTS))
        return call_function("shiftleft", lit(1).cast("long"), clamped_position)

    return (
        df.filter(counted_from.isNotNull())
        .withColumn("_start", greatest(ceil_to_night(counted_from), lit(0)))
        .withColumn("_end", least(ceil_to_night(counted_until), lit(num_nights)))
        .filter(col("_start") < col("_end"))
        .withColumn(
            "_block",
            explode(sequence(to_block(col("_start")), to_block(col("_end") - 1))),
        )
        .withColumn("_mask", to_bit("_end") - to_bit("_start"))
        .withColumn("_row_mask", col("_mask"))
    )
