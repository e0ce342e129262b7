"""Helpers for joining, grouping and clustering data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.sizes import row_size_bytes
from tallyhouse.sources.workspace import materialize_and_observe

# Keys with more rows than this are treated as hot and split across tasks.
MAX_ROWS_PER_KEY_CONF = "spark.tallyhouse.maxRowsPerKey"
DEFAULT_MAX_ROWS_PER_KEY = 100_000

_NUM_HASH_BUCKETS = 2**14

# Size limit for explicit broadcasts, and the in-memory overhead per row.
MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 48


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on columns of the same name, using null-safe equality.

    Adaptive query execution can split a skewed partition only if both sides of the join come
    directly from a shuffle. With plain equality, that fails when ``lookup_df`` was just aggregated
    by the join key, because Spark reuses its partitioning. Null-safe keys force a new shuffle, so
    this join is always either broadcast (after Spark's size check) or eligible for skew join optimization.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    materialized_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most ``max_bytes``.

    Without the hint, Spark only knows the size after it has shuffled the large side of the join.
    """
    (size_bytes,) = materialized_df.agg(_size_in_memory(materialized_df)).first()
    return (
        broadcast(materialized_df)
        if (size_bytes or 0) <= max_bytes
        else materialized_df
    )


def materialize_for_join(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Combine ``materialize`` and ``broadcast_if_small`` in a single pass."""
    materialized_df, size_bytes = materialize_and_observe(df, _size_in_memory(df))
    return broadcast(materialized_df) if size_bytes <= max_bytes else materialized_df


def max_rows_per_key(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is considered hot."""
    return int(spark.conf.get(MAX_ROWS_PER_KEY_CONF, str(DEFAULT_MAX_ROWS_PER_KEY)))


def detect_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows with a hot key, or ``None`` if there are no hot keys.

    Runs one job over the key columns. Rows are counted in a fixed number of hash buckets, so neither
    the shuffle nor the result grows with the data. A bucket is hot if it exceeds both the threshold and
    twice its even share of rows; other keys in that bucket are treated as hot too. This limits each
    task to the threshold or 1/8,192 of the rows, whichever is greater.
    """
    bucket = pmod(xxhash64(*key_cols), lit(_NUM_HASH_BUCKETS))
    bucket_counts = df.groupBy(bucket).count()
    large_buckets = dict(
        bucket_counts.filter(col("count") > max_rows_per_key(df.sparkSession)).collect()
    )
    even_share = sum(large_buckets.values()) / _NUM_HASH_BUCKETS
    hot_buckets = [
        bucket_id
        for bucket_id, row_count in large_buckets.items()
        if row_count > 2 * even_share
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def repartition_unless_skewed(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``key_cols`` so that later aggregations within those keys reuse a single shuffle.

    If any key is hot, ``df`` is returned unchanged and each aggregation shuffles by its own finer-grained key.
    """
    return df.repartition(*key_cols) if detect_hot_keys(df, key_cols) is None else df


def cluster_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by ``columns`` so that each value spans few files, enabling data skipping.

    Hot values are split by source partition id. Unlike a random salt, this is deterministic across
    task retries, and unlike a row hash, it also splits exact duplicates.
    """
    if not columns:
        return df
    return df.repartitionByRange(*columns, spark_partition_id()).sortWithinPartitions(
        *columns
    )


def _size_in_memory(df: DataFrame) -> Column:
    return F.sum(row_size_bytes(df.schema) + _ROW_OVERHEAD_BYTES)
