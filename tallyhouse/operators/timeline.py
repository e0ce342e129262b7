"""Skew-tolerant window operations, partitioned by key and ordered by time.

A standard window sorts all rows of a key in one task. ``Timeline`` uses standard windows for
ordinary keys, where consecutive windows share a single shuffle. Hot keys, if any, take a separate,
more expensive path: their rows are split into buckets at time quantiles, the buckets are processed
in parallel, and the results are combined using a few boundary or summary rows per bucket.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.times import EPOCH, instant, seconds_between
from tallyhouse.operators.skew import detect_hot_keys
from tallyhouse.sources.workspace import materialize

_BUCKETS_PER_TASK = 8

# A function that supports partial aggregation (F.max, F.min or F.sum), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows partitioned by ``key`` and ordered by the non-null timestamp column ``time``."""

    key: Sequence[str]
    time: str
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        time_col: str,
        sized_by: DataFrame | None = None,
    ) -> "Timeline":
        """Split ``df`` into ordinary and hot keys, detecting skew in ``sized_by`` if given, else in ``df``."""
        is_hot = detect_hot_keys(df if sized_by is None else sized_by, key)
        if is_hot is None:
            return cls(key, time_col, df)
        return cls(key, time_col, df.filter(~is_hot), df.filter(is_hot), is_hot)

    @property
    def rows(self) -> DataFrame:
        """The union of ordinary and hot-key rows, including any added columns."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def distinct(self) -> "Timeline":
        """Deduplicate rows by key and time."""
        previous_time = lag(self.time).over(
            Window.partitionBy(*self.key).orderBy(self.time)
        )
        is_new = ~previous_time.eqNullSafe(col(self.time))
        return self._advance(
            ordinary=lambda df: df.withColumn("_is_new", is_new)
            .filter("_is_new")
            .drop("_is_new"),
            hot=lambda df: df.dropDuplicates([*self.key, self.time]),
        )

    def per_instant(self, *aggregates: Column) -> "Timeline":
        """Group rows by key and time and compute ``aggregates``."""
        return self._advance(
            ordinary=lambda df: df.repartition(*self.key)
            .groupBy(*self.key, self.time)
            .agg(*aggregates),
            hot=lambda df: df.groupBy(*self.key, self.time).agg(*aggregates),
        )

    def with_neighbours(self, columns: Sequence[str], **offsets: int) -> "Timeline":
        """Add a lead column for each named offset (or a lag column, if the offset is negative).

        Each is a struct of the time and ``columns``, or null if the key has no row at that offset.
        Rows must be unique by key and time.
        """
        row_struct = struct(self.time, *columns)
        key_window = Window.partitionBy(*self.key).orderBy(self.time)
        bucket_window = Window.partitionBy(*self.key, "_slice").orderBy(self.time)

        def lead_by_key(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: lead(row_struct, n).over(key_window)
                    for name, n in offsets.items()
                }
            )

        def lead_by_bucket(df: DataFrame) -> DataFrame:
            """Find neighbours per bucket, then across buckets for boundary rows, the only rows that need it."""
            max_offset = max(map(abs, offsets.values()))
            is_boundary = (
                lag(self.time, max_offset).over(bucket_window).isNull()
                | lead(self.time, max_offset).over(bucket_window).isNull()
            )
            within_bucket = {
                name: lead(row_struct, n).over(bucket_window)
                for name, n in offsets.items()
            }
            across_buckets = {
                name: coalesce(name, lead(row_struct, n).over(key_window))
                for name, n in offsets.items()
            }
            bucketed = _with_time_bucket(df, self.time).withColumns(
                {"_at_end": is_boundary, **within_bucket}
            )
            boundary_rows = bucketed.filter("_at_end").withColumns(across_buckets)
            return (
                bucketed.filter("NOT _at_end")
                .union(boundary_rows)
                .drop("_slice", "_at_end")
            )

        return self._advance(lead_by_key, lead_by_bucket)

    def with_running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add each named running aggregate over the key's preceding rows; null for its first row.

        Rows must be unique by key and time, since buckets are assigned by time alone.
        """
        return self._sweep(aggregates, asc, ())

    def with_last_before(self, markers: DataFrame, marker_col: str) -> "Timeline":
        """Add the key's latest ``marker_col`` timestamp strictly before each row (backward as-of join)."""
        return self._with_nearest(markers, marker_col, F.max, asc)

    def with_first_from(self, markers: DataFrame, marker_col: str) -> "Timeline":
        """Add the key's earliest ``marker_col`` timestamp at or after each row (forward as-of join)."""
        return self._with_nearest(markers, marker_col, F.min, desc)

    def _with_nearest(
        self,
        markers: DataFrame,
        marker_col: str,
        agg_func: Callable,
        direction: Callable,
    ) -> "Timeline":
        """Run an as-of join as a running aggregate over rows and markers. Markers sort last on tied times."""
        markers = markers.select(
            *self.key, col(marker_col).alias(self.time), lit(True).alias("_is_mark")
        )

        def union_markers(df: DataFrame, marker_rows: DataFrame) -> DataFrame:
            return df.withColumn("_is_mark", lit(False)).unionByName(
                marker_rows, allowMissingColumns=True
            )

        def drop_markers(df: DataFrame) -> DataFrame:
            return df.filter("NOT _is_mark").drop("_is_mark")

        combined = self._advance(
            ordinary=lambda df: union_markers(
                df, markers if self.hot is None else markers.filter(~self.is_hot)
            ),
            hot=lambda df: union_markers(df, markers.filter(self.is_hot).distinct()),
        )
        aggregate = (agg_func, when(col("_is_mark"), col(self.time)))
        return combined._sweep(
            {marker_col: aggregate}, direction, ["_is_mark"]
        )._advance(drop_markers, drop_markers)

    def _sweep(
        self,
        aggregates: Mapping[str, RunningAggregate],
        direction: Callable,
        tiebreakers: Sequence[str],
    ) -> "Timeline":
        input_exprs = {name: value for name, (_, value) in aggregates.items()}
        agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
        sort_order = [direction(column) for column in (self.time, *tiebreakers)]

        def aggregate_preceding(
            df: DataFrame, partition_cols: Sequence[str], *order_by: Column
        ) -> DataFrame:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return df.withColumns(
                {name: expr.over(window) for name, expr in agg_exprs.items()}
            )

        def aggregate_by_bucket(df: DataFrame) -> DataFrame:
            """Seed each bucket with a null-time row that holds the aggregate of all preceding buckets."""
            bucketed = _with_time_bucket(df.withColumns(input_exprs), self.time)
            bucket_key = [*self.key, "_slice"]
            partial_aggs = bucketed.groupBy(bucket_key).agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
            seed_rows = aggregate_preceding(partial_aggs, self.key, direction("_slice"))
            seeded = bucketed.unionByName(seed_rows, allowMissingColumns=True)
            is_data_row = col(self.time).isNotNull()
            return (
                aggregate_preceding(seeded, bucket_key, is_data_row, *sort_order)
                .filter(is_data_row)
                .drop("_slice")
            )

        return self._advance(
            lambda df: aggregate_preceding(
                df.withColumns(input_exprs), self.key, *sort_order
            ),
            aggregate_by_bucket,
        )

    def _advance(self, ordinary: Transform, hot: Transform) -> "Timeline":
        return replace(
            self,
            ordinary=ordinary(self.ordinary),
            hot=None if self.hot is None else hot(self.hot),
        )


def with_global_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, a 1-based global row number. Rows must be unique by the ``order_by`` columns.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. Range boundaries are sampled, so the numbered rows are materialized
    before use: a recomputation could partition them differently.
    """
    numbered = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
        )
    )
    # One row per partition, so this is small enough both for one task and for a broadcast.
    partition_offsets = (
        numbered.groupBy("_range")
        .agg(count("*").alias("_size"), F.max("_number").alias("_last"))
        .select(
            "_range",
            (F.sum("_size").over(Window.orderBy("_range")) - col("_last")).alias(
                "_shift"
            ),
        )
    )
    position = col("_number") + col("_shift")
    return numbered.join(broadcast(partition_offsets), "_range").select(
        *df.columns, position.alias("position")
    )


def _with_time_bucket(df: DataFrame, time_col: str) -> DataFrame:
    """Materialize ``df`` and add its time bucket index as ``_slice``. Buckets have similar row counts."""
    materialized = materialize(
        df.withColumn("_at", seconds_between(instant(EPOCH), col(time_col)))
    )
    num_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = materialized.approxQuantile(
        "_at", [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    # Bucketizer needs at least one finite split, even for empty input.
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return (
        Bucketizer(splits=splits, inputCol="_at", outputCol="_slice")
        .transform(materialized)
        .drop("_at")
    )
