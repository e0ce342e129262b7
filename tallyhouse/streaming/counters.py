"""Exact control counters for a table, updated incrementally as rows stream in."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    grouping,
    isnotnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.levels import (
    ROW_COUNT,
    SnapshotSpec,
    group_by_levels,
    filter_and_key_rows,
    sum_counters,
)
from tallyhouse.sources.buckets import BucketSpec, collect_partition_names
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.batches import create_checkpointed_writer

_LAST_BATCH_KEY = "last_batch"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_counter_stream(
    stream_df: DataFrame, spec: SnapshotSpec, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``counters`` table in ``output_dir`` to match a batch aggregation of all rows so far.

    Exact distinct counts require keeping every value in the state store. Each micro-batch looks up only
    its own values and increments the stored counters for the new ones. It rewrites only the buckets of
    the affected cohorts and commits its batch ID with them, so replays are idempotent.
    """

    def upsert_counters(updates_df: DataFrame, batch_id: int) -> None:
        # Materialize even on replay, or the state store would not commit the batch.
        changes_df = materialize(sum_counters(updates_df, spec))
        table = StoredTable(updates_df.sparkSession, f"{output_dir}/counters")
        if batch_id > int(table.notes.get(_LAST_BATCH_KEY, -1)):
            partition_col = BucketSpec(
                updates_df.sparkSession, output_dir, spec.cohort_columns
            ).part()
            partitions = collect_partition_names(changes_df, partition_col)
            counters_df = _merge_counter_updates(
                table.read_or_empty(changes_df, partitions), changes_df, spec
            )
            table.write(
                counters_df,
                partition_col,
                partitions,
                notes={_LAST_BATCH_KEY: str(batch_id)},
            )

    writer = create_checkpointed_writer(
        _build_counter_updates(stream_df, spec), output_dir, every
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.outputMode("update").foreachBatch(upsert_counters).start()


def _build_counter_updates(stream_df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Emit each cohort's running row count and aggregates, plus a row per distinct value flagged 1 if new.

    In a streaming query, ``current_timestamp`` is the batch timestamp, even on replay. A value is
    therefore new exactly when its first-seen and last-seen timestamps are equal.
    """
    value_columns = {f"_value_{name}": spec.value(name) for name in spec.distinct}
    is_new = F.min("_batch_time") == F.max("_batch_time")
    counter_exprs = {
        name: ((grouping(value_col) == 0) & isnotnull(value_col) & is_new).cast("long")
        for name, value_col in zip(spec.distinct, value_columns)
    }
    for name, aggregate in {ROW_COUNT: "count(*)", **spec.aggregates}.items():
        counter_exprs[name] = when(grouping("_whole") == 0, expr(aggregate))
    keyed_df = filter_and_key_rows(stream_df, spec).withColumns(
        {**value_columns, "_whole": lit(True), "_batch_time": current_timestamp()}
    )
    return group_by_levels(keyed_df, spec, counter_exprs, ["_whole", *value_columns])


def _merge_counter_updates(
    counters_df: DataFrame, changes_df: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Merge ``changes_df`` into ``counters_df``, summing distinct counts and taking other counters' latest values."""
    combined_df = counters_df.withColumn("_is_newer", lit(False)).unionByName(
        changes_df.withColumn("_is_newer", lit(True))
    )
    agg_exprs = [
        F.sum(name) if name in spec.distinct else max_by(name, "_is_newer")
        for name in spec.counters
    ]
    return (
        combined_df.groupBy(*spec.cohort_columns)
        .agg(*agg_exprs)
        .toDF(*spec.cohort_columns, *spec.counters)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in this context, unless a provider is already set."""
    configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
