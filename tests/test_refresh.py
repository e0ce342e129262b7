"""Tests for refresh scheduling and throttling."""

import random
import time
from datetime import timedelta

import pytest

from tallyhouse.jobs.node_kinds import Table
from tallyhouse.jobs.project import Project
from tallyhouse.jobs.refresh import RefreshJob
from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.operators.gate import is_full_refresh_active
from tallyhouse.operators.throttle import throttle_requests
from tallyhouse.sources.catalog import list_relations
from tests.building import (
    add_file,
    april,
    make_df,
    make_node,
    make_request,
    make_task_run,
)
from tests.comparing import assert_rows
from tests.stopping import run_with_injected_crashes

MESSAGES = [
    make_request(1, "sales", april(1, 1)),
    make_request(1, "sales", april(1, 1)),
    make_request(2, "sales", april(1, 1), payload=b"made-up text that is not JSON"),
    make_request(3, "nothing", april(1, 1)),
    make_request(4, "manual", april(1, 1)),
    make_request(5, "stock", april(1, 2)),
    make_request(6, "stock", april(1, 3, 10)),
]


@pytest.fixture
def nodes(spark):
    rows = [
        make_node("sales"),
        make_node("summary", "sales", materialized="view"),
        make_node("stock", min_period_hours=12.0),
        make_node("reorders", "stock"),
        make_node("manual", "sales", tags=["updated_only_manually"]),
    ]
    return make_df(spark, "manifest_nodes", rows)


@pytest.fixture
def task_runs(spark):
    return make_df(
        spark,
        "task_runs",
        [
            make_task_run(task, april(1))
            for task in ("stock_run", "run_models.stock_run")
        ],
    )


@pytest.fixture
def dag_runs(spark):
    """Hourly ticks from 01:10 to 04:10, with a full refresh blocking the 02:10 tick."""
    ticks = [
        {"dag_id": "pubsub_dag", "start_date": april(1, hour, 10)}
        for hour in (1, 2, 3, 4)
    ]
    full_refresh = {
        "dag_id": "full_update_dag",
        "execution_date": april(1),
        "queued_at": april(1, 2),
        "end_date": april(1, 3),
    }
    return make_df(spark, "dag_runs", [*ticks, full_refresh])


def read_published_events(spark, job_dir):
    return RefreshJob(spark, job_dir).events.read().select("unique_id", "publish_time")


def test_daily_refresh_logs_and_publishes_exactly_once_despite_crashes(
    spark, nodes, task_runs, tmp_path
):
    def run_refresh():
        return RefreshJob(spark, tmp_path).run_daily(nodes, task_runs, april(1, 6))

    run_with_injected_crashes(run_refresh)
    run_refresh()
    assert dict(
        RefreshJob(spark, tmp_path)
        .decisions.read()
        .select("unique_id", "decision")
        .collect()
    ) == {
        "sales": "run",
        "summary": "run",
        "stock": "throttled",
        "reorders": "upstream_skipped",
        "manual": "excluded",
    }
    assert RefreshJob(spark, tmp_path).decisions.read().count() == 5
    assert_rows(read_published_events(spark, tmp_path), [("sales", april(1, 6))])


def test_failed_model_does_not_block_later_ticks_and_only_built_models_publish_events(
    spark, tmp_path, schema_name
):
    project = Project(
        schema_name,
        [
            Table("sales", "SELECT * FROM no_such_table"),
            Table("stock", "SELECT 1 AS n"),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), project)
    nodes_df = make_df(
        spark,
        "manifest_nodes",
        [
            make_node("sales"),
            make_node("stock", min_period_hours=24.0),
            make_node("elsewhere"),
        ],
    )
    requests = [("sales", 1), ("stock", 2), ("elsewhere", 2), ("stock", 3)]
    messages_df = make_df(
        spark,
        "refresh_messages",
        [
            make_request(i, name, april(1, hour))
            for i, (name, hour) in enumerate(requests)
        ],
    )
    for hour in (1, 2, 3):
        job = RefreshJob(spark, tmp_path, warehouse=warehouse)
        decisions_df = job.run_cascade(
            messages_df,
            nodes_df,
            make_df(spark, "task_runs", []),
            through=april(1, hour, 10),
        )

    assert_rows(
        decisions_df.filter("unique_id = 'stock'").select("decision"),
        [("run",), ("throttled",)],
    )
    assert_rows(
        warehouse.task_runs().select("state", "try_number"),
        [("failed", 2), ("success", 1)],
    )
    assert_rows(
        warehouse.log("events").read().select("publish_time"), [(april(1, 2, 10),)]
    )
    assert_rows(read_published_events(spark, tmp_path), [])
    assert_rows(
        list_relations(spark, [schema_name]).select("relation_name"), [("stock",)]
    )


def test_hourly_refresh_accounts_for_every_message_despite_crashes(
    spark, nodes, dag_runs, task_runs, tmp_path
):
    inputs = make_df(spark, "refresh_messages", MESSAGES), nodes, dag_runs, task_runs
    decisions_df = run_with_injected_crashes(
        lambda: RefreshJob(spark, tmp_path).run_hourly(*inputs)
    )
    assert_rows(
        decisions_df.select("tick", "unique_id", "requests", "decision"),
        [
            (april(1, 1, 10), "sales", 1, "run"),
            (april(1, 3, 10), "stock", 2, "throttled"),
        ],
    )
    job = RefreshJob(spark, tmp_path)
    assert_rows(job.quarantine.read().select("message_id"), [(2,)])
    rejected_df = job.refused.read().select("table_name", "outcome")
    assert_rows(rejected_df, [("nothing", "unknown_table"), ("manual", "excluded")])
    assert_rows(read_published_events(spark, tmp_path), [("sales", april(1, 1, 10))])


def test_late_message_is_processed_at_next_unblocked_tick(
    spark, nodes, dag_runs, task_runs, tmp_path
):
    def run_refresh(messages, through):
        messages_df = make_df(spark, "refresh_messages", messages)
        RefreshJob(spark, tmp_path).run_hourly(
            messages_df, nodes, dag_runs, task_runs, through
        )

    run_refresh(MESSAGES, through=april(1, 1, 10))
    for hour in (2, 4):
        run_refresh(
            [*MESSAGES, make_request(7, "sales", april(1))], through=april(1, hour, 10)
        )
    assert_rows(
        read_published_events(spark, tmp_path),
        [("sales", april(1, 1, 10)), ("sales", april(1, 3, 10))],
    )
    assert RefreshJob(spark, tmp_path).pulled.read().count() == 7


def test_tick_reads_only_files_with_unprocessed_messages(
    spark, nodes, dag_runs, task_runs, tmp_path
):
    def run_tick(hour, *new_files):
        for messages in new_files:
            add_file(tmp_path / "in box", "refresh_messages", messages)
        job = RefreshJob(spark, tmp_path)
        with job.new_messages(
            f"{tmp_path}/in box/refresh_messages.parquet"
        ) as messages:
            job.run_hourly(messages, nodes, dag_runs, task_runs, april(1, hour, 10))
            return sorted(row.message_id for row in messages.collect())

    assert run_tick(
        1, [make_request(1, "sales", april(1))], [make_request(2, "sales", april(1, 3))]
    ) == [1, 2]
    assert run_tick(2, [make_request(3, "sales", april(1))]) == [2, 3]
    assert run_tick(3) == [2, 3]
    assert run_tick(4) == []
    assert RefreshJob(spark, tmp_path).pulled.read().count() == 3


def test_cascade_resumes_after_interruption(spark, nodes, task_runs, tmp_path):
    inputs = make_df(spark, "refresh_messages", MESSAGES), nodes, task_runs
    RefreshJob(spark, tmp_path).run_cascade(*inputs, through=april(1, 2))
    decisions_df = run_with_injected_crashes(
        lambda: RefreshJob(spark, tmp_path).run_cascade(*inputs)
    )
    assert_rows(
        decisions_df.select("tick", "unique_id", "distance", "decision"),
        [
            (april(1, 1, 10), "sales", 0, "run"),
            (april(1, 1, 10), "summary", 1, "run"),
            (april(1, 2, 10), "stock", 0, "throttled"),
            (april(1, 3, 10), "stock", 0, "throttled"),
        ],
    )
    assert_rows(read_published_events(spark, tmp_path), [("sales", april(1, 1, 10))])


@pytest.mark.parametrize(
    "states, active",
    [
        ([], False),
        (["running", "success"], False),
        (["success", "queued"], True),
        (["failed", "running"], True),
    ],
)
def test_is_full_refresh_active_checks_only_latest_run(spark, states, active):
    runs = [{"dag_id": "pubsub_dag", "execution_date": april(9), "state": "running"}]
    for day, state in enumerate(states, start=1):
        runs.append(
            {"dag_id": "full_update_dag", "execution_date": april(day), "state": state}
        )
    assert is_full_refresh_active(make_df(spark, "dag_runs", runs)) is active


def test_throttling_matches_sequential_reference(either_spark):
    rng = random.Random(3)
    periods = {
        "free": None,
        "zero": 0.0,
        "nan": float("nan"),
        "once": float("inf"),
        "third": 1 / 3,
        "tenth": 0.1,
    }
    requests = [("rare", 2.0, 0, april(1)), ("rare", 2.0, 1, april(1, 1))]
    for message_id in range(600):
        delay = timedelta(
            minutes=2 * rng.randrange(60), microseconds=rng.choice([-1, 0, 0, 1])
        )
        requests.append(
            (*rng.choice(list(periods.items())), message_id, april(1) + delay)
        )

    last_run_by_model, expected = {}, []
    for model, period, message_id, publish_time in sorted(
        requests, key=lambda row: (row[3], row[2])
    ):
        last_run = last_run_by_model.get(model)
        is_throttled = (
            last_run
            and period
            and (publish_time - last_run) / timedelta(hours=1) < period
        )
        expected.append(
            (
                model,
                message_id,
                publish_time,
                "throttled" if is_throttled else "run",
                last_run,
            )
        )
        if not is_throttled:
            last_run_by_model[model] = publish_time

    schema = "unique_id string, min_period_hours double, message_id bigint, publish_time timestamp_ntz"
    assert_rows(throttle_requests(make_df(either_spark, schema, requests)), expected)


def test_throttling_scales_to_long_run_chains_and_request_bursts(spark):
    publish_time_expr = "TIMESTAMP_NTZ '2025-04-01' + INTERVAL 1 HOUR * if(id < 99000, id, 0) AS publish_time"
    model_exprs = ["'busy' AS unique_id", "1d AS min_period_hours"]
    requests_df = spark.range(400_000).selectExpr(
        *model_exprs, "id AS message_id", publish_time_expr
    )
    start_time = time.monotonic()
    assert_rows(
        throttle_requests(requests_df).groupBy("decision").count(),
        [("run", 99_000), ("throttled", 301_000)],
    )
    assert time.monotonic() - start_time < 30
