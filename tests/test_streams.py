"""Tests for streaming queries with late data, duplicates, partial deliveries and crashes."""

from pathlib import Path

import pytest

from tallyhouse.jobs.snapshots import run_incremental_count
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.plans import streams, streams_sql
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.counters import start_counter_stream
from tallyhouse.streaming.requests import start_request_stream
from tests.building import (
    add_file,
    april,
    make_counter_row,
    make_df,
    make_node,
    make_request,
    make_task_run,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.stopping import run_with_injected_crashes

STREAMED_TABLES = ["refresh_messages", "task_runs", "member_events", "counter_batches"]


def remove_last_batch_commit(stream_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(stream_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "plan, sql",
    [
        (streams.hourly_requests, streams_sql.HOURLY_REQUESTS),
        (streams.throttled_requests, streams_sql.THROTTLED_REQUESTS),
        (streams.published_events, streams_sql.PUBLISHED_EVENTS),
        (streams.overdue_requests, streams_sql.OVERDUE_REQUESTS),
        (streams.running_counters, streams_sql.RUNNING_COUNTERS),
        (streams.streamed_history, streams_sql.STREAMED_HISTORY),
        (streams.drift_alerts, streams_sql.DRIFT_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_is_unaffected_by_batching_crashes_and_replays(
    spark, awkward_tables, tmp_path, plan, sql
):
    data_dir = tmp_path / "data"
    stream_dir = tmp_path / "stream"
    add_file(data_dir, "manifest_nodes", awkward_tables["manifest_nodes"])

    def add_batch(batch_index):
        for name in STREAMED_TABLES:
            add_file(data_dir, name, awkward_tables[name][batch_index::3])

    add_batch(0)
    plan(spark, data_dir, stream_dir)
    add_batch(1)
    run_with_injected_crashes(lambda: plan(spark, data_dir, stream_dir))
    remove_last_batch_commit(stream_dir)
    add_batch(2)
    assert_matches_sql(plan(spark, data_dir, stream_dir), sql, data_dir)


def test_batch_size_is_limited_and_redelivered_messages_are_deduplicated(
    spark, tmp_path
):
    messages = [
        make_request(1, "sales", april(1, 23, 30)),
        make_request(2, "sales", april(1), b"made up, and not JSON"),
    ]
    for _ in range(2):
        add_file(tmp_path, "refresh_messages", messages)
    messages_df = stream_table(spark, tmp_path, "refresh_messages", files_per_batch=1)
    query = start_request_stream(
        messages_df, make_df(spark, "manifest_nodes", [make_node("sales")]), tmp_path
    )
    query.awaitTermination()

    assert [progress.batchId for progress in query.recentProgress] == [0, 1]
    assert_rows(
        StoredTable(spark, tmp_path / "requests").read().select("due_at", "requests"),
        [(april(2, 0, 10), 1)],
    )
    assert_rows(
        StoredTable(spark, tmp_path / "quarantine").read().select("message_id"), [(2,)]
    )


def test_processing_time_trigger_keeps_table_up_to_date(spark, tmp_path):
    def ingest_and_get_counters(*event_ids):
        add_file(
            tmp_path,
            "member_events",
            [{"event_id": event_id} for event_id in event_ids],
        )
        # The first call may return based on a directory listing taken before the file was added.
        query.processAllAvailable()
        query.processAllAvailable()
        return StoredTable(spark, tmp_path / "counters").read()

    add_file(tmp_path, "member_events", [])
    events_df = stream_table(spark, tmp_path, "member_events")
    spec = SnapshotSpec({"total": []}, ["event_id"])
    query = start_counter_stream(events_df, spec, tmp_path, every="100 milliseconds")
    try:
        assert_rows(ingest_and_get_counters(1, 2, 2), [("total", 3, 2)])
        assert_rows(ingest_and_get_counters(2, 3, 900), [("total", 6, 4)])
    finally:
        query.stop()


def test_throttle_state_survives_restart_and_is_corrected_by_late_request(
    spark, tmp_path
):
    add_file(
        tmp_path,
        "manifest_nodes",
        [make_node(name, min_period_hours=72.0) for name in ("sales", "stock")],
    )

    def ingest_and_get_decisions(*messages):
        add_file(tmp_path, "refresh_messages", messages)
        decisions_df = streams.throttled_requests(spark, tmp_path, tmp_path / "stream")
        return [row.decision for row in decisions_df.orderBy("message_id").collect()]

    assert ingest_and_get_decisions(
        make_request(1, "sales", april(3)), make_request(2, "stock", april(3))
    ) == ["run", "run"]
    assert ingest_and_get_decisions(make_request(3, "sales", april(5))) == [
        "run",
        "run",
        "throttled",
    ]
    assert ingest_and_get_decisions(make_request(4, "sales", april(2))) == [
        "throttled",
        "run",
        "run",
        "run",
    ]


def test_alert_is_retracted_when_late_rows_or_missing_run_arrive(spark, tmp_path):
    def ingest_and_get_alerts(*rows):
        add_file(tmp_path, "counter_batches", rows)
        return streams.drift_alerts(spark, tmp_path, tmp_path / "stream").select(
            "row_id", "current_count"
        )

    initial_rows = [
        make_counter_row(1, april(1), 100),
        make_counter_row(2, april(1), 100),
        make_counter_row(1, april(9), 120),
    ]
    assert_rows(ingest_and_get_alerts(*initial_rows), [(1, 120), (2, None)])
    assert_rows(ingest_and_get_alerts(make_counter_row(2, april(9), 100)), [(1, 120)])
    assert_rows(
        ingest_and_get_alerts(
            make_counter_row(1, april(5), 110), make_counter_row(2, april(5), 100)
        ),
        [],
    )


def test_task_run_matches_requests_across_midnight_in_any_arrival_order(
    spark, tmp_path
):
    add_file(tmp_path, "manifest_nodes", [make_node("sales")])

    def ingest_and_get_overdue(messages, task_runs):
        add_file(tmp_path, "refresh_messages", messages)
        add_file(tmp_path, "task_runs", task_runs)
        return streams.overdue_requests(spark, tmp_path, tmp_path / "stream").select(
            "message_id"
        )

    assert_rows(
        ingest_and_get_overdue([make_request(1, "sales", april(1, 22))], []), [(1,)]
    )
    assert_rows(
        ingest_and_get_overdue([], [make_task_run("sales_run", april(2, 1))]), []
    )
    assert_rows(
        ingest_and_get_overdue(
            [
                make_request(2, "sales", april(1, 23)),
                make_request(3, "sales", april(1, 21)),
            ],
            [],
        ),
        [(3,)],
    )


def count_rewritten_folders(spark, path, action):
    """Run ``action`` and return the number of table folders it replaced and the original folder count."""
    original_folders = set(StoredTable(spark, path).folders())
    action()
    return len(original_folders - set(StoredTable(spark, path).folders())), len(
        original_folders
    )


def test_small_batch_updates_only_affected_state_and_counters(spark, tmp_path):
    def run_stream():
        spec = SnapshotSpec({"client": ["client_id"]}, ["event_id"])
        query = start_counter_stream(
            stream_table(spark, tmp_path, "member_events"), spec, tmp_path
        )
        query.awaitTermination()
        state_metrics.append(query.recentProgress[0].stateOperators[0])

    state_metrics = []
    add_file(
        tmp_path,
        "member_events",
        [
            {"event_id": event_id, "client_id": event_id % 100}
            for event_id in range(5000)
        ],
    )
    run_stream()
    add_file(
        tmp_path,
        "member_events",
        [{"event_id": event_id, "client_id": 7} for event_id in (7, 9999)],
    )
    assert count_rewritten_folders(spark, tmp_path / "counters", run_stream) == (1, 8)
    assert (state_metrics[1].numRowsUpdated, state_metrics[1].numRowsTotal) == (3, 5101)
    assert_rows(
        StoredTable(spark, tmp_path / "counters").read().filter("all_count > 50"),
        [("client", 7, 52, 51)],
    )


def test_late_run_rewrites_only_its_snapshot_bucket_for_nearby_days(spark, tmp_path):
    runs = [
        make_counter_row(1, april(day), 100, snapshot_name=f"s{i}")
        for i in range(60)
        for day in (1, 2, 3)
    ]
    add_file(tmp_path, "counter_batches", runs)
    streams.drift_alerts(spark, tmp_path, tmp_path)
    add_file(
        tmp_path,
        "counter_batches",
        [make_counter_row(1, april(2, 12), 1, snapshot_name="s0")],
    )
    assert count_rewritten_folders(
        spark,
        tmp_path / "history",
        lambda: streams.drift_alerts(spark, tmp_path, tmp_path),
    ) == (1, 24)
    assert StoredTable(spark, tmp_path / "history").read().count() == 181


def test_late_request_rewrites_only_its_model_bucket(spark, tmp_path):
    def run_stream():
        streams.throttled_requests(spark, tmp_path, tmp_path)

    add_file(tmp_path, "manifest_nodes", [make_node(f"m{i}") for i in range(60)])
    add_file(
        tmp_path,
        "refresh_messages",
        [make_request(i, f"m{i % 60}", april(1 + i // 60)) for i in range(180)],
    )
    run_stream()
    add_file(tmp_path, "refresh_messages", [make_request(999, "m0", april(2, 12))])
    assert count_rewritten_folders(spark, tmp_path / "decisions", run_stream) == (2, 24)


def test_incremental_count_rewrites_only_affected_cohort_buckets(spark, tmp_path):
    events = [
        {"client_id": client_id, "loaded_at": april(1)} for client_id in range(100)
    ]
    events_df = make_df(
        spark, "member_events", [*events, {"client_id": 7, "loaded_at": april(2)}]
    )
    spec = SnapshotSpec({"client": ["client_id"]})
    path = tmp_path / "counters"
    run_incremental_count(events_df, spec, april(1), tmp_path)
    assert count_rewritten_folders(
        spark, path, lambda: run_incremental_count(events_df, spec, april(2), tmp_path)
    ) == (1, 8)
    assert_rows(
        StoredTable(spark, path).read(),
        [(client_id, 1 + (client_id == 7)) for client_id in range(100)],
    )
