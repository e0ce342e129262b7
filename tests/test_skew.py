"""Tests that skew handling preserves results and keeps partitions balanced when there are hot keys."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.times import instant, add_micros
from tallyhouse.operators.skew import (
    MAX_ROWS_PER_KEY_CONF,
    broadcast_if_small,
    cluster_by_columns,
    repartition_unless_skewed,
    detect_hot_keys,
    lookup_join,
)
from tallyhouse.operators.timeline import Timeline, with_global_position
from tests.building import april, make_df
from tests.comparing import assert_rows, executed_plan

READINGS_SCHEMA = "key string, at timestamp_ntz, value int"
NUM_ROWS = 30_000


def generate_readings(seed):
    """Generate rows sorted by key and timestamp.

    Timestamps fall around the Unix epoch, several per minute, including on and near minute boundaries.
    """
    rng = random.Random(seed)
    offset_seconds = [
        rng.randint(-20, 20) * 60 + rng.choice([0, 1e-6, -1e-6, 10, 20, 30, 40])
        for _ in range(400)
    ]
    keys = [
        "lone",
        "pair",
        "pair",
        *rng.choices(["a", None], [5, 1], k=len(offset_seconds)),
    ]
    key_time_pairs = {
        (key, datetime(1970, 1, 1) + timedelta(seconds=offset))
        for key, offset in zip(keys, offset_seconds)
    }
    sorted_pairs = sorted(key_time_pairs, key=lambda row: (str(row[0]), row[1]))
    return [(*row, rng.choice([None, *range(50)])) for row in sorted_pairs]


@pytest.fixture
def lopsided(spark):
    """A skewed DataFrame in which a third of the rows have key 0.

    AQE partition coalescing is disabled so that the row distribution across tasks stays visible.
    """
    session = spark.newSession()
    session.conf.set(MAX_ROWS_PER_KEY_CONF, 1000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    timestamp = add_micros(instant(april(1)), col("id") * 1_000_000)
    return session.range(NUM_ROWS, numPartitions=12).withColumns(
        {"key": key, "at": timestamp}
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. Hashing all columns prevents column pruning."""
    partitions = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), F.max(xxhash64("*")))
        .collect()
    )
    return max(partition.size for partition in partitions) / sum(
        partition.size for partition in partitions
    )


def test_with_neighbours_matches_lag_and_lead_over_sorted_list(either_spark):
    rows = generate_readings(1)

    def get_neighbour(index, offset):
        neighbour = rows[index + offset] if 0 <= index + offset < len(rows) else None
        return (
            neighbour[1:]
            if neighbour and neighbour[0] == rows[index][0]
            else (None, None)
        )

    df = make_df(either_spark, READINGS_SCHEMA, rows + rows[:50])
    result_df = (
        Timeline.of(df, ["key"], "at")
        .distinct()
        .with_neighbours(["value"], before=-2, after=1)
        .rows
    )
    expected = [
        (*row, *get_neighbour(index, -2), *get_neighbour(index, 1))
        for index, row in enumerate(rows)
    ]
    assert_rows(result_df.select(*df.columns, "before.*", "after.*"), expected)


def test_running_aggregates_cover_exactly_the_preceding_rows(either_spark):
    rows = generate_readings(2)
    expected = []
    for key, timestamp, value in rows:
        prior_values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] < timestamp and row[2] is not None
        ]
        expected.append(
            (
                key,
                timestamp,
                value,
                sum(prior_values) if prior_values else None,
                max(prior_values, default=None),
            )
        )

    df = make_df(either_spark, READINGS_SCHEMA, rows)
    value = col("value")
    timeline = Timeline.of(df, ["key"], "at")
    assert_rows(
        timeline.with_running(total=(F.sum, value), peak=(F.max, value)).rows, expected
    )


def test_as_of_lookups_match_brute_force_search(either_spark):
    rows = generate_readings(3) * 2
    markers = generate_readings(4)[::3] * 2
    expected_backward, expected_forward = [], []
    for key, timestamp, value in rows:
        marker_times = [marker[1] for marker in markers if marker[0] == key]
        expected_backward.append(
            (
                key,
                timestamp,
                value,
                max((ts for ts in marker_times if ts < timestamp), default=None),
            )
        )
        expected_forward.append(
            (
                key,
                timestamp,
                value,
                min((ts for ts in marker_times if ts >= timestamp), default=None),
            )
        )

    df = make_df(either_spark, READINGS_SCHEMA, rows)
    markers_df = make_df(either_spark, READINGS_SCHEMA, markers).withColumnRenamed(
        "at", "mark"
    )
    timeline = Timeline.of(df, ["key"], "at")
    assert_rows(timeline.with_last_before(markers_df, "mark").rows, expected_backward)
    assert_rows(timeline.with_first_from(markers_df, "mark").rows, expected_forward)


def test_detect_hot_keys_flags_hot_key_and_returns_none_without_skew(lopsided):
    flagged_df = lopsided.filter(detect_hot_keys(lopsided, ["key"]))
    assert flagged_df.filter("key = 0").count() == NUM_ROWS / 3
    assert flagged_df.filter("key <> 0").count() < 20
    assert detect_hot_keys(lopsided, ["id"]) is None


def test_hot_key_is_split_across_partitions(lopsided):
    timeline = Timeline.of(lopsided, ["key"], "at")
    assert max_partition_fraction(lopsided.repartition("key")) > 1 / 3
    assert (
        max_partition_fraction(timeline.with_neighbours(["id"], before=-1).rows) < 0.2
    )
    assert (
        max_partition_fraction(timeline.with_running(total=(F.sum, col("id"))).rows)
        < 0.2
    )
    assert (
        max_partition_fraction(repartition_unless_skewed(lopsided, ["key"]).distinct())
        < 0.2
    )


def test_timeline_handles_hot_key_absent_from_input(lopsided):
    timeline = Timeline.of(lopsided.filter("id = 1"), ["key"], "at", sized_by=lopsided)
    assert_rows(
        timeline.with_running(total=(F.sum, col("id"))).rows.select("id", "total"),
        [(1, None)],
    )


def test_clustering_splits_identical_hot_key_rows_and_colocates_other_keys(lopsided):
    clustered_df = cluster_by_columns(
        lopsided.select(floor(col("key") / 10).alias("key")), ["key"]
    )
    assert max_partition_fraction(clustered_df) < 0.2
    partition_counts_df = (
        clustered_df.withColumn("home", spark_partition_id())
        .groupBy("key")
        .agg(count_distinct("home").alias("n"))
    )
    assert_rows(partition_counts_df.filter("n > 2").select("key"), [(0,)])


def test_global_positions_are_consecutive_across_partitions(lopsided):
    numbered_df = with_global_position(lopsided, ["at"])
    assert max_partition_fraction(numbered_df) < 0.2
    assert numbered_df.filter("position <> id + 1").isEmpty()


def test_lookup_join_with_unmaterialized_aggregate_uses_aqe_skew_join(lopsided):
    conf = lopsided.sparkSession.conf
    conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    assert "skew=true" in executed_plan(
        lookup_join(lopsided, lopsided.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize("keys, is_broadcast", [(10, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    lopsided, keys, is_broadcast
):
    lopsided.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = broadcast_if_small(lopsided.sparkSession.range(keys), max_bytes=10_000)
    result_df = lookup_join(lopsided, lookup_df, "id", "left_semi")
    assert ("BroadcastHashJoin" in executed_plan(result_df)) is is_broadcast
    assert result_df.count() == keys
