"""Tests for the CLI commands, using the example configuration files."""

import json
import shlex
from pathlib import Path

import pytest

from tallyhouse.cli import parse_args
from tallyhouse.sources.stored import StoredTable
from tests.building import add_file, april, make_node
from tests.comparing import assert_rows

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Return a command runner that expands ``{data}``, ``{store}`` and ``{examples}`` to directory paths."""

    def run_command(command):
        argv = [
            arg.format(data=sample_dir, store=tmp_path, examples=EXAMPLES)
            for arg in shlex.split(command)
        ]
        options = parse_args(argv)
        return options.run(spark, options) or 0

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, tmp_path / name).read()


def test_snapshot_fails_when_row_count_drops(run, stored, awkward_dir):
    common_args = "--monitor {examples}/monitor.json --store {store}"
    assert (
        run(f"snapshot {{data}}/member_events.parquet {common_args} --at 2025-04-29")
        == 0
    )
    assert (
        run(
            f"snapshot {awkward_dir}/member_events.parquet {common_args} --at 2025-04-30T02:00+02:00"
        )
        == 1
    )
    compared_df = (
        stored("member_events_ctl_snapshot/failures")
        .select("previous_from", "current_from")
        .dropna()
        .distinct()
    )
    assert_rows(compared_df, [(april(29), april(30))])


def test_check_loads_rules_from_file_or_table(run, stored):
    assert (
        run(
            "check --data {data} --store {store} --at 2025-04-30 --monitor {examples}/monitor.json"
        )
        == 1
    )
    assert run("check --data {data} --store {store} --at 2025-04-30") == 1
    assert "failed_checks_event_id" in stored("violations").columns
    assert "check_no" in stored("failures").columns


def test_merge_prunes_and_show_exports(run, spark, tmp_path, capsys):
    assert (
        run("merge --data {data} --store {store} --at 2025-06-15 --keep-months 1") == 0
    )
    assert run("show {store}/history --output {store}/export") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/export").select("valid_to").distinct(),
        [(None,)],
    )
    run("show {store}/history --unused")
    assert f"{tmp_path}/history/data/" in capsys.readouterr().out


@pytest.mark.parametrize(
    "schedule", ["daily", "hourly", "cascade --ignore-full-refresh"]
)
def test_refresh_publishes_no_events_after_run_time(run, stored, schedule):
    assert (
        run(
            f"refresh {schedule} --data {{data}} --store {{store}} --at 2025-04-15 --environment Test"
        )
        == 0
    )
    events = stored(f"{schedule.split()[0]}/events").collect()
    assert {event.attributes["app-environment"] for event in events} == {"test"}
    assert max(event.publish_time for event in events) <= april(15)


def test_refresh_rebuild_and_cleanup_share_project_file(
    run, spark, stored, tmp_path, schema_name
):
    def write_project(*names):
        model = {
            "kind": "table",
            "sql": "SELECT hour(:run_at) AS n",
            "min_period_hours": 24,
        }
        project = {
            "schema": schema_name,
            "nodes": [{"name": name, **model} for name in names],
        }
        (tmp_path / "project.json").write_text(json.dumps(project))

    write_project("sales", "stock")
    refresh_command = (
        "refresh daily --data {store} --store {store} --project {store}/project.json"
    )
    for hour in ("01", "02"):
        assert run(f"{refresh_command} --at 2025-04-01T{hour}:00") == 0
    assert (
        run("rebuild {store}/project.json stock --store {store} --at 2025-04-02T03:00")
        == 0
    )
    assert [
        spark.table(f"{schema_name}.{name}").first().n for name in ("sales", "stock")
    ] == [1, 3]
    assert stored("events").count() == 3

    write_project("sales")
    assert run("registry {store}/project.json --output {store}/registry") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/registry").select(
            "node_name", "min_period_hours"
        ),
        [("sales", 24.0)],
    )
    assert (
        run(
            f"cleanup {schema_name} --project {{store}}/project.json --store {{store}} --no-dry-run"
        )
        == 0
    )
    assert [
        table.name
        for table in spark.catalog.listTables(schema_name)
        if not table.isTemporary
    ] == ["sales"]


def test_expired_events_are_not_republished(run, stored):
    refresh_command = "refresh hourly --data {data} --store {store} --at 2025-04-15"
    run(refresh_command)
    assert (
        run("expire {store}/hourly/events {store}/hourly/decisions --before 2025-04-16")
        == 0
    )
    run(refresh_command)
    assert stored("hourly/events").isEmpty()


def test_build_and_cleanup_share_the_catalog(run, spark, sample_dir, tmp_path):
    (tmp_path / "project.json").write_text(
        (EXAMPLES / "project.json").read_text().replace("data/", f"{sample_dir}/")
    )
    assert run("build {store}/project.json --store {store}") == 0
    assert not spark.table("mart.active_clients").isEmpty()

    add_file(
        tmp_path,
        "manifest_nodes",
        [make_node("live_events", catalog_name="spark_catalog")],
    )
    assert run("cleanup mart --data {store} --store {store} --no-dry-run") == 0
    assert [
        table.name
        for table in spark.catalog.listTables("mart")
        if not table.isTemporary
    ] == ["live_events"]
    assert spark.catalog.functionExists("mart.tf_live_events")
    assert not spark.catalog.functionExists("mart.events_between")


def test_seed_stage_and_compare(run, spark, tmp_path):
    (tmp_path / "plans.csv").write_text("name;price\ngold;9\n")
    assert (
        run(
            "seed plans {store}/plans.csv --store {store} --delimiter ';' --columns name:string price:bigint"
        )
        == 0
    )
    assert run("stage seeds.plans plans") == 0
    assert_rows(spark.sql("SELECT name, price FROM source_tables.plans"), [("gold", 9)])
    assert run("compare seeds.plans source_tables.plans") == 0
    assert run("compare seeds.plans {data}/member_events.parquet") == 1


def test_stream_writes_tables_to_store(run, stored):
    assert run("stream running_counters --data {data} --store {store}") == 0
    assert stored("counters").filter("label = 'total'").count() == 1


def test_select_and_report_print_their_rows(run, capsys):
    run("select \"array_contains(tags, 'reporting')\" --data {data} --no-upstream")
    assert "|target" in capsys.readouterr().out
    run("report history.damaged_cohorts --data {data}")
    assert "extra_copies" in capsys.readouterr().out


def test_invalid_monitor_config_is_a_usage_error(run, tmp_path, capsys):
    (tmp_path / "monitor.json").write_text(
        '{"name": "m", "spec": {"levels": {"one": [], "two": []}}}'
    )
    with pytest.raises(SystemExit):
        run("snapshot sales --monitor {store}/monitor.json --store {store}")
    assert "same grouping columns" in capsys.readouterr().err
