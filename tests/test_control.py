"""Tests for control snapshots, backfills and incremental counts."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.jobs.snapshots import run_incremental_count
from tallyhouse.operators.backfill import backfill_nightly_counters
from tallyhouse.operators.control import build_control_snapshot, count_levels
from tallyhouse.operators.incremental import count_rows_as_of
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.plans.snapshots import member_cohorts
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table
from tests.building import april, make_df
from tests.comparing import assert_rows, executed_plan
from tests.stopping import run_with_injected_crashes

SHOP_LEVELS = {"shop": ["shop"], "total": []}


def reference_counters(rows):
    """Compute the expected ``SHOP_LEVELS`` row and distinct counts for ``(shop, *values)`` rows."""
    cohorts = defaultdict(list)
    for shop, *values in rows:
        cohorts["shop", shop].append(values)
        cohorts["total", None].append(values)
    return [
        (
            *cohort,
            len(cohort_rows),
            *(len(set(column) - {None}) for column in zip(*cohort_rows)),
        )
        for cohort, cohort_rows in cohorts.items()
    ]


def measure_words_per_task(counts_df):
    """Execute ``counts_df`` and return the mean number of bitmap words per task after partial aggregation."""
    counts_df.collect()
    node = counts_df._jdf.queryExecution().executedPlan().executedPlan()
    while not (
        node.nodeName() == "Exchange" and "spark_grouping_id" in node.simpleString(100)
    ):
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("shuffleRecordsWritten").value() / node.numMappers()


@pytest.fixture
def cramped(spark):
    """Return a session that treats every table as large and targets small partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "", "a"]),
            st.none() | st.integers(-130, 130) | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.integers(-128, 127),
            st.none() | st.text("aA ", max_size=2),
            st.none() | st.binary(max_size=1),
        ),
        min_size=20,
    )
)
def test_counters_match_reference_implementation(spark, rows):
    df = make_df(
        spark, "shop string, big bigint, tiny tinyint, text string, raw binary", rows
    )
    assert_rows(
        count_levels(df, SnapshotSpec(SHOP_LEVELS, ["big", "tiny", "text", "raw"])),
        reference_counters(rows),
    )


def test_bitmap_words_per_task_stay_bounded_as_joined_input_grows(cramped):
    def measure_at_size(size):
        sales_df = cramped.range(size).selectExpr(
            "id", "xxhash64(id) AS receipt", "xxhash64(id, 1) AS card"
        )
        shops_df = cramped.range(size).selectExpr("id", "id % 2 AS shop")
        counts_df = count_levels(
            sales_df.join(shops_df, "id", "left"),
            SnapshotSpec(SHOP_LEVELS, ["receipt", "card"]),
        )
        shop_counts = [size // 2] * 3
        assert_rows(
            counts_df,
            [
                ("shop", 0, *shop_counts),
                ("shop", 1, *shop_counts),
                ("total", None, size, size, size),
            ],
        )
        return measure_words_per_task(counts_df)

    assert measure_at_size(80_000) < 1.5 * measure_at_size(16_000)


@pytest.mark.parametrize(
    "aggregates", [{}, {"top": "max(big)", "texts": "count(DISTINCT text)"}]
)
def test_rebalancing_preserves_counters(spark, cramped, aggregates):
    def compute_counts(session):
        df = session.range(30_000).selectExpr(
            "nullif(id % 3, 0) AS shop",
            "id % 5 AS till",
            "if(id % 2 = 0, 7, nullif(id - 999, 2)) AS big",
            "tinyint(id % 200 - 100) AS tiny",
            "string(nullif(id % 70, 1)) AS text",
            "array(0d, double('-0.0'), double('nan'), NULL)[int(id % 4)] AS ratio",
            "if(id % 2 = 0, map(1, id % 7, 2, 0), map(2, 0, 1, id % 7)) AS tags",
        )
        levels = {**SHOP_LEVELS, "till": ["shop", "till"]}
        return count_levels(
            df, SnapshotSpec(levels, df.columns[2:], aggregates=aggregates)
        )

    rebalanced_df = compute_counts(cramped)
    baseline_df = compute_counts(spark)
    assert "REBALANCE" in executed_plan(
        rebalanced_df
    ) and "REBALANCE" not in executed_plan(baseline_df)
    assert_rows(rebalanced_df, baseline_df.collect())
    assert ("total", None, None, 30_000, 15_000, 200, 69, 2, 7) in [
        row[:9] for row in rebalanced_df.collect()
    ]


@pytest.mark.parametrize(
    "levels, is_dealt",
    [(SHOP_LEVELS, False), ({**SHOP_LEVELS, "till": ["till"]}, True)],
)
def test_simple_scan_is_rebalanced_for_three_or_more_levels(cramped, levels, is_dealt):
    df = (
        cramped.range(100)
        .filter("id > 0")
        .selectExpr("id", "id % 2 AS shop", "id % 3 AS till")
    )
    assert (
        "REBALANCE" in executed_plan(count_levels(df, SnapshotSpec(levels, ["id"])))
    ) is is_dealt


@pytest.mark.parametrize(
    "spec, total",
    [
        (SnapshotSpec(SHOP_LEVELS), ("total", None, 0)),
        (SnapshotSpec(SHOP_LEVELS, ["price"]), ("total", None, 0, 0)),
        (
            SnapshotSpec(SHOP_LEVELS, ["price"], aggregates={"top": "max(price)"}),
            ("total", None, 0, 0, None),
        ),
        (SnapshotSpec({"total": []}, ["price"]), ("total", 0, 0)),
        (SnapshotSpec({"total": []}), ("total", 0)),
    ],
)
def test_empty_input_produces_total_row(spark, spec, total):
    assert_rows(
        count_levels(make_df(spark, "shop string, price int", []), spec), [total]
    )


def test_combining_filters_preserves_or_grouping(spark):
    df = make_df(
        spark,
        "shop string, price int",
        [("a", 1), ("a", 9), ("b", 9), ("c", 9), (None, 9)],
    )
    spec = SnapshotSpec(
        {"total": []}, filters=["shop = 'a' OR shop = 'b'", "price > 5"]
    )
    assert_rows(count_levels(df, spec), [("total", 2)])


def test_aggregates_use_source_column_shadowed_by_computed_grouping_key(spark):
    df = make_df(spark, "shop string", [("a",), ("A",)])
    spec = SnapshotSpec(
        SHOP_LEVELS,
        computed={"shop": "lower(shop)"},
        aggregates={"spellings": "count(DISTINCT shop)"},
    )
    assert_rows(count_levels(df, spec), [("shop", "a", 2, 2), ("total", None, 2, 2)])


@pytest.mark.parametrize(
    "fields, complaint",
    [
        ({"levels": {}}, "at least one level"),
        ({"levels": {"one": ["a", "b"], "two": ["b", "a"]}}, "same grouping columns"),
        ({"levels": SHOP_LEVELS, "distinct": ["shop"]}, "several columns named"),
        (
            {"levels": SHOP_LEVELS, "aggregates": {"label": "count(*)"}},
            "several columns named",
        ),
    ],
)
def test_ambiguous_spec_is_rejected(fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        SnapshotSpec(**fields)


def test_cohort_id_is_stable_across_runs_data_and_added_levels(spark):
    def get_cohort_ids(rows, levels, run_at):
        snapshot_df = build_control_snapshot(
            make_df(spark, "shop string, till int", rows), SnapshotSpec(levels), run_at
        )
        return dict(snapshot_df.select("row_cohort", "row_id").collect())

    first_ids = get_cohort_ids([(None, 1), ("null", 1)], SHOP_LEVELS, april(1))
    second_ids = get_cohort_ids(
        [(None, 2), ("null", 3), ("b", 3)],
        {**SHOP_LEVELS, "till": ["till", "shop"]},
        april(2),
    )
    assert set(first_ids) == {
        '{"label":"shop","shop":null}',
        '{"label":"shop","shop":"null"}',
        '{"label":"total"}',
    }
    assert first_ids.items() <= second_ids.items()
    assert '{"label":"till","shop":"b","till":3}' in second_ids


def test_cohort_ids_are_unique_at_high_cardinality(spark, sample_dir):
    cohort_count, id_count = (
        member_cohorts(spark, sample_dir)
        .agg(count("*"), count_distinct("row_id"))
        .first()
    )
    assert cohort_count == id_count > 10_000


def test_long_backfill_matches_nightly_reference_counts(spark):
    nights = [datetime(2025, 1, 1) + timedelta(days=i) for i in range(130)]
    timestamps = [None, datetime(1960, 1, 1), datetime(2030, 1, 1)]
    timestamps += [
        nights[i] + timedelta(microseconds=offset)
        for i in (0, 61, 62, 129)
        for offset in (0, 1)
    ]
    intervals = [(start, end) for start in timestamps for end in timestamps]
    rows = [("ab"[i % 2], i % 37, *interval) for i, interval in enumerate(intervals)]

    def get_rows_as_of(night):
        return [
            (shop, till)
            for shop, till, start, end in rows
            if start and start <= night < (end or datetime.max)
        ]

    df = make_df(
        spark, "shop string, till int, came timestamp_ntz, gone timestamp_ntz", rows
    )
    spec = SnapshotSpec(SHOP_LEVELS, ["till"])
    backfill_df = backfill_nightly_counters(
        df, spec, date(2025, 1, 1), nights[-1].date(), col("came"), col("gone")
    )
    assert_rows(
        backfill_df,
        [
            (night, *counters)
            for night in nights
            for counters in reference_counters(get_rows_as_of(night))
        ],
    )


def test_incremental_counts_match_full_recount_after_crashes_and_reruns(
    spark, awkward_dir, tmp_path
):
    events_df = read_table(spark, awkward_dir, "member_events")
    spec = SnapshotSpec({"client_type": ["client_id", "event_type"]}, ["event_id"])
    run_incremental_count(events_df, spec, april(1), tmp_path)
    run_with_injected_crashes(
        lambda: run_incremental_count(events_df, spec, april(26), tmp_path)
    )
    for rerun_at in (april(26), april(1)):
        run_incremental_count(events_df, spec, rerun_at, tmp_path)

    assert_rows(
        StoredTable(spark, tmp_path / "counters").read(),
        count_rows_as_of(events_df, spec, april(26)).collect(),
    )
    changes_table = StoredTable(spark, tmp_path / "changes")
    assert len(changes_table.parts) == 1
    assert {row.action for row in changes_table.read().collect()} == {
        "insert",
        "update",
        "delete",
    }
