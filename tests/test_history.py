"""Tests for merging into and pruning an SCD Type 2 history table."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.jobs.history_table import HistoryTable
from tallyhouse.operators.history import merge_state, retention_cutoff
from tallyhouse.plans.history import changed_events
from tallyhouse.sources.stored import StoredTable
from tests.building import add_file, april, make_counter_row, make_df, make_history_row
from tests.comparing import assert_rows
from tests.stopping import stopped_before_commit

PRICES_SCHEMA = "item string, price int, updated_at timestamp_ntz"


@pytest.fixture
def history(spark, tmp_path):
    return HistoryTable(spark, tmp_path)


@pytest.fixture
def merge(spark, history):
    def merge_prices(run_at, *rows, **options):
        history.merge_state(
            make_df(spark, PRICES_SCHEMA, rows), ["item"], run_at, **options
        )

    return merge_prices


def read_price_history(history):
    return history.read().select("item", "price", "valid_from", "valid_to")


def counts(history):
    return history.read().select("row_id", "valid_from", "valid_to", "all_count")


def test_only_newer_row_supersedes_open_version(history, merge):
    merge(
        april(2),
        ("newer", 1, april(2)),
        ("same", 1, april(2)),
        ("older", 1, april(2)),
        (None, 1, april(2)),
    )
    merge(
        april(9),
        ("newer", 2, april(3)),
        ("same", 2, april(2)),
        ("older", 2, april(1)),
        (None, 2, april(4)),
    )
    assert_rows(
        read_price_history(history),
        [
            ("newer", 1, april(2), april(3)),
            ("newer", 2, april(3), None),
            ("same", 1, april(2), None),
            ("older", 1, april(2), None),
            (None, 1, april(2), april(4)),
            (None, 2, april(4), None),
        ],
    )


def test_deleted_key_is_closed_and_reinserted_after_gap(history, merge):
    merge(april(1), ("tea", 1, april(1)))
    merge(april(2))
    merge(april(3), ("tea", 1, april(3)))
    assert_rows(
        read_price_history(history),
        [("tea", 1, april(1), april(2)), ("tea", 1, april(3), None)],
    )


def test_key_reinserted_unchanged_preserves_gap_and_opens_new_version(history, merge):
    merge(april(1), ("tea", 1, april(1)))
    merge(april(4))
    merge(april(6), ("tea", 1, april(1)))
    merge(april(7), ("tea", 1, april(1)))
    assert_rows(
        read_price_history(history),
        [("tea", 1, april(1), april(4)), ("tea", 1, april(6), None)],
    )
    merge(april(8), ("tea", 2, april(5)))
    assert_rows(
        read_price_history(history).filter("valid_to IS NULL"),
        [("tea", 2, april(8), None)],
    )


def test_dataframe_merge_behaves_like_stored_table_merge(spark):
    history_schema = (
        f"{PRICES_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    history_df = make_df(
        spark, history_schema, [("tea", 1, april(1), april(1), april(4))]
    )
    merged_df = merge_state(
        history_df,
        make_df(spark, PRICES_SCHEMA, [("tea", 1, april(1))]),
        ["item"],
        april(6),
    )
    assert_rows(
        merged_df.select("valid_from", "valid_to"),
        [(april(1), april(4)), (april(6), None)],
    )


def test_corrected_event_uses_amount_from_latest_load(spark, tmp_path):
    loads = [(datetime(2024, 12, 1), 900), (april(1), 100)]
    add_file(
        tmp_path,
        "member_events",
        [
            {"event_id": 1, "loaded_at": ts, "amount_cents": cents}
            for ts, cents in loads
        ],
    )
    assert_rows(
        changed_events(spark, tmp_path),
        [(1, loads[0][0], april(1), 900), (1, april(1), None, 100)],
    )


def test_deleted_key_can_be_left_open(history, merge):
    merge(april(1), ("tea", 1, april(1)))
    merge(april(2), close_deleted=False)
    assert_rows(read_price_history(history), [("tea", 1, april(1), None)])


def test_repeated_or_stale_run_is_noop(history, merge):
    merge(april(2), ("tea", 1, april(2)))
    merge(april(2), ("tea", 1, april(2)))
    merge(april(1), ("rum", 1, april(1)))
    assert_rows(read_price_history(history), [("tea", 1, april(2), None)])


def test_merge_rejects_duplicate_keys(history, merge):
    with pytest.raises(SparkRuntimeException, match="tea"):
        merge(april(1), ("tea", 1, april(1)), ("tea", 2, april(1)))
    assert not history.exists


def test_added_column_is_null_in_earlier_versions(spark, history, merge):
    merge(april(1), ("tea", 1, april(1)))
    merge(april(2), ("tea", 2, april(2)))
    history.merge_state(
        make_df(spark, f"{PRICES_SCHEMA}, tax int", [("tea", 3, april(3), 7)]),
        ["item"],
        april(3),
    )
    assert_rows(history.read().select("price", "tax"), [(1, None), (2, None), (3, 7)])


def test_merging_pending_runs_is_chronological_atomic_and_idempotent(
    spark, history, tmp_path
):
    history.replace(
        make_df(spark, "counter_history", [make_history_row(1, april(2), None, 10)])
    )
    pending_rows = [
        make_counter_row(1, april(4), 40),
        make_counter_row(2, april(3), 30),
        make_counter_row(1, april(2), 10),
    ]
    batches_df = make_df(spark, "counter_batches", pending_rows * 2)

    with stopped_before_commit():
        history.merge_runs(batches_df)
    assert_rows(counts(HistoryTable(spark, tmp_path)), [(1, april(2), None, 10)])

    for _ in range(2):
        history.merge_runs(batches_df)
        expected = [
            (1, april(2), april(3), 10),
            (2, april(3), april(4), 30),
            (1, april(4), None, 40),
        ]
        assert_rows(counts(history), expected)


def test_pruning_is_atomic_and_retains_versions_open_or_closed_at_cutoff(
    spark, history, tmp_path
):
    valid_from = datetime(2020, 1, 1)
    cutoff = datetime(2025, 2, 28)
    end_times = [
        None,
        cutoff,
        april(1),
        datetime(2025, 2, 27, 23, 59, 59, 999_999),
        datetime(2025, 1, 31),
    ]
    history.replace(
        make_df(
            spark,
            "counter_history",
            [
                make_history_row(i, valid_from, end, 1)
                for i, end in enumerate(end_times)
            ],
        )
    )
    (april_partition_dir,) = StoredTable(spark, tmp_path).folders(["closed-2025-04-01"])

    with stopped_before_commit():
        history.prune(date(2025, 4, 30))
    assert HistoryTable(spark, tmp_path).read().count() == 5

    for _ in range(2):
        history.prune(date(2025, 4, 30))
        assert_rows(
            history.read().select("valid_to"), [(None,), (cutoff,), (april(1),)]
        )
    assert StoredTable(spark, tmp_path).folders(["closed-2025-04-01"]) == [
        april_partition_dir
    ]


def test_pruned_and_superseded_partitions_are_reported_as_unused(
    spark, history, tmp_path
):
    end_times = [None, april(1), datetime(2025, 1, 31)]
    history.replace(
        make_df(
            spark,
            "counter_history",
            [make_history_row(1, datetime(2020, 1, 1), end, 1) for end in end_times],
        )
    )
    replaced_dirs = StoredTable(spark, tmp_path).folders(["closed-2025-01-01", "open"])
    history.prune(date(2025, 4, 30))
    history.merge_runs(
        make_df(spark, "counter_batches", [make_counter_row(1, april(9), 2)])
    )
    assert set(replaced_dirs) <= set(StoredTable(spark, tmp_path).unused_folders())
    assert not set(StoredTable(spark, tmp_path).folders()) & set(
        StoredTable(spark, tmp_path).unused_folders()
    )


@pytest.mark.parametrize(
    "today, cutoff",
    [
        (date(2025, 4, 30), date(2025, 2, 28)),
        (date(2024, 4, 30), date(2024, 2, 29)),
        (date(2025, 1, 15), date(2024, 11, 15)),
    ],
)
def test_retention_cutoff_is_two_calendar_months_earlier(today, cutoff):
    assert retention_cutoff(today) == cutoff
