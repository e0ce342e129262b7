"""Tests for building, refreshing and redeploying projects."""

from dataclasses import replace
from datetime import date
from graphlib import CycleError

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from tallyhouse.jobs.node_kinds import (
    History,
    Snapshot,
    Source,
    Table,
    TableFunction,
    View,
    node_from_settings,
)
from tallyhouse.jobs.project import Project
from tallyhouse.jobs.warehouse import BuildError, Warehouse
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.operators.orphans import validate_expected_relations
from tallyhouse.sources.catalog import list_relations
from tallyhouse.sources.stored import StoredTable
from tests.building import add_file, april, make_df
from tests.comparing import assert_rows, executed_plan
from tests.stopping import run_with_injected_crashes

SALES_SCHEMA = "Sale_ID bigint, data_owner_id binary, sold_at timestamp_ntz"
FAILING_QUERY = "SELECT CAST(raise_error('no luck') AS BIGINT) AS sale_id"


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def warehouse_of(session, tmp_path, schema_name):
    """Return a factory that opens the test's warehouse with a project of the given nodes."""
    return lambda *nodes: Warehouse(session, str(tmp_path), Project(schema_name, nodes))


@pytest.fixture
def built(warehouse_of):
    def build(nodes, run_at, **options):
        warehouse = warehouse_of(*nodes)
        warehouse.build(run_at, **options)
        return warehouse

    return build


@pytest.fixture
def source(spark, tmp_path):
    add_file(
        tmp_path,
        "sales",
        [(1, b"\xab", april(1)), (2, b"", april(2, 23)), (3, None, april(3))],
        SALES_SCHEMA,
    )
    return Source("staged", f"{tmp_path}/sales.parquet")


def make_passthrough_table(input_name, name, **options):
    return Table(name, f"SELECT * FROM {input_name}", inputs=[input_name], **options)


def read_published_events(warehouse):
    return (
        warehouse.log("events")
        .read()
        .select(col("attributes")["table-name"], "publish_time")
    )


def test_staging_view_reflects_new_rows_but_not_new_columns(spark, built, tmp_path):
    path = f"{tmp_path}/raw"
    spark.sql("SELECT 1 AS Sale_ID").write.parquet(path)
    warehouse = built([Source("staged", path)], april(1))
    spark.sql("SELECT 'x' AS note, 2 AS Sale_ID").write.mode("overwrite").parquet(path)
    assert [row.asDict() for row in warehouse.read("staged").collect()] == [
        {"sale_id": 2}
    ]


def test_table_function_reads_current_rows_and_pushes_down_filters(
    built, source, tmp_path
):
    query = "SELECT sale_id FROM staged WHERE date(sold_at) >= since AND date(sold_at) <= until"
    warehouse = built(
        [
            TableFunction("sold", query, "since DATE, until DATE", inputs=["staged"]),
            source,
        ],
        april(1),
    )
    add_file(tmp_path, "sales", [(4, None, april(2))], SALES_SCHEMA)

    result_df = warehouse.sql(
        "SELECT * FROM sold(?, ?)", date(2025, 4, 2), date(2025, 4, 2)
    )
    assert_rows(result_df, [(2,), (4,)])
    assert "GreaterThanOrEqual(sold_at" in executed_plan(result_df)
    assert_rows(warehouse.sql("SELECT * FROM sold(NULL, DATE '2025-04-30')"), [])


def test_owner_filter_returns_all_columns_for_listed_owners(built, source):
    warehouse = built(
        [source, make_passthrough_table("staged", "sales", owner_filter=True)], april(1)
    )
    assert_rows(
        warehouse.sql("SELECT * FROM tf_sales(array('ab', 'ab', NULL))"),
        [(1, b"\xab", april(1))],
    )
    mixed_ids_df = warehouse.sql(
        "SELECT sale_id FROM tf_sales(array('zz', 'ab', '0', '', 'FF', 'c0 ff'))"
    )
    assert_rows(mixed_ids_df, [(1,), (2,)])
    for unmatched_ids in (
        "array('AB')",
        "array('ab ab')",
        "array(NULL)",
        "array()",
        "NULL",
    ):
        assert_rows(warehouse.sql(f"SELECT * FROM tf_sales({unmatched_ids})"), [])


def test_owner_filter_is_pushed_down_to_scan(built, source):
    warehouse = built(
        [source, make_passthrough_table("staged", "sales", owner_filter=True)], april(1)
    )
    plan = executed_plan(warehouse.sql("SELECT * FROM tf_sales(array(?))", "ab"))
    assert "GreaterThanOrEqual(data_owner_id" in plan


def test_large_owner_list_uses_broadcast_hash_join(built, source):
    warehouse = built(
        [source, make_passthrough_table("staged", "sales", owner_filter=True)], april(1)
    )
    result_df = warehouse.sql(
        f"SELECT sale_id FROM tf_sales(array{(*(f'{n:04x}' for n in range(3000)), 'ab')})"
    )
    assert "BroadcastHashJoin" in executed_plan(
        result_df
    ) and "array_contains" not in executed_plan(result_df)
    assert_rows(result_df, [(1,)])


def test_clustered_table_files_have_non_overlapping_ranges(session, built):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    unsorted_query = "SELECT pmod(hash(id), 500) AS client_id FROM range(20000)"
    warehouse = built(
        [Table("sales", unsorted_query, cluster_by=["client_id"])], april(1)
    )
    per_file = warehouse.read("sales").groupBy(input_file_name())
    ranges = sorted(
        row[1:]
        for row in per_file.agg(F.min("client_id"), F.max("client_id")).collect()
    )
    assert len(ranges) == 8
    assert all(
        prev_range[1] <= next_range[0]
        for prev_range, next_range in zip(ranges, ranges[1:])
    )


def test_failure_skips_only_downstream_nodes_and_retry_builds_only_incomplete_nodes(
    built, warehouse_of, source
):
    counters = Snapshot("counters", SnapshotSpec({"total": []}), inputs=["sound"])
    nodes = [
        make_passthrough_table("shaky", "behind"),
        counters,
        make_passthrough_table("staged", "sound"),
        source,
    ]
    with pytest.raises(BuildError) as exc_info:
        built([*nodes, Table("shaky", FAILING_QUERY)], april(1))
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        ["shaky"],
        ["behind"],
    )
    assert_rows(read_published_events(warehouse_of()), [("sound", april(1))])

    warehouse = built([*nodes, make_passthrough_table("staged", "shaky")], april(1))
    assert_rows(
        read_published_events(warehouse),
        [(name, april(1)) for name in ("sound", "shaky", "behind")],
    )
    for completed_table in ("sound", "counters/history"):
        assert (
            StoredTable(
                warehouse.spark, warehouse.path_of(completed_table)
            ).unused_folders()
            == []
        )
    assert_rows(warehouse.read("counters").select("all_count"), [(3,)])


def test_rebuild_replaces_table_only_on_success(built, source):
    view = View("ids", "SELECT sale_id FROM sales", inputs=["sales"])
    warehouse = built(
        [source, Table("sales", "SELECT sale_id FROM staged", inputs=["staged"]), view],
        april(1),
    )
    with pytest.raises(BuildError):
        built([Table("sales", FAILING_QUERY)], april(2))
    assert_rows(warehouse.read("ids"), [(1,), (2,), (3,)])

    built([Table("sales", "SELECT 9L AS sale_id")], april(3))
    assert_rows(warehouse.read("ids"), [(9,)])
    assert_rows(
        read_published_events(warehouse), [("sales", april(1)), ("sales", april(3))]
    )


def test_failed_check_blocks_downstream_nodes_and_is_visible_in_other_sessions(
    spark, built, tmp_path, schema_name
):
    path = tmp_path / "tiers.csv"
    check_settings = {
        "checks": [{"all_not_decreased": True}],
        "default_check": {"ctl_values_list": ["all_count"]},
    }
    node_settings = [
        {
            "kind": "seed",
            "name": "tiers",
            "files": [str(path)],
            "column_types": {"tier": "string"},
        },
        {
            "kind": "snapshot",
            "name": "guard",
            "inputs": ["tiers"],
            "spec": {"levels": {"all": []}},
            **check_settings,
        },
        {
            "kind": "view",
            "name": "counts",
            "inputs": ["guard"],
            "sql": "SELECT all_count, valid_to FROM guard",
        },
        {
            "kind": "table",
            "name": "offers",
            "inputs": ["guard"],
            "sql": "SELECT tier FROM tiers",
        },
    ]
    nodes = [node_from_settings(settings) for settings in node_settings]
    audit_table = f"{schema_name}_audit.guard"
    path.write_text("tier\ngold\nbasic\n")
    warehouse = built(nodes, april(1))
    assert_rows(spark.newSession().table(audit_table), [])
    path.write_text("tier\ngold\n")
    for _ in range(2):
        with pytest.raises(BuildError, match="guard"):
            built(nodes, april(2))
    assert_rows(warehouse.read("offers"), [("gold",), ("basic",)])
    assert_rows(
        spark.newSession().sql(f"SELECT * FROM {schema_name}.counts"),
        [(2, april(2)), (1, None)],
    )
    assert_rows(
        spark.newSession().sql(
            f"SELECT previous_value, current_value FROM {audit_table}"
        ),
        [(2, 1)],
    )


def test_history_versions_model_by_key_and_change_timestamp(built):
    prices = Table(
        "prices",
        "SELECT 'tea' AS item, day(:run_at) AS price, :run_at AS priced_at WHERE day(:run_at) < 3",
    )
    for day in (1, 2, 2, 3):
        warehouse = built(
            [prices, History("past", ["item"], "priced_at", inputs=["prices"])],
            april(day),
        )
    versions_df = warehouse.read("past").select("price", "valid_from", "valid_to")
    assert_rows(versions_df, [(1, april(1), april(2)), (2, april(2), april(3))])


def test_refresh_continues_after_model_failure_and_records_task_states(
    warehouse_of, source
):
    warehouse = warehouse_of(
        source,
        Table("shaky", "SELECT 1 / (hour(:run_at) - 2) AS n", inputs=["staged"]),
        make_passthrough_table("shaky", "behind"),
        make_passthrough_table("staged", "slow", min_period_hours=2),
        View("shown", "SELECT * FROM slow", inputs=["slow"]),
        make_passthrough_table("staged", "manual", tags=["updated_only_manually"]),
    )
    for hour in (1, 2, 2, 1, 3):
        run_with_injected_crashes(
            lambda: warehouse.refresh(april(1, hour), ["staged"]), spared="/nodes/"
        )
    runs = warehouse.task_runs().orderBy("run_id").collect()
    states = {node.name: [] for node in warehouse.project.nodes}
    for run in runs:
        states[run.task_id.removeprefix("run_models.").removesuffix("_run")].append(
            f"{run.state} {run.try_number}"
        )
    assert states == {
        "staged": ["success 1"] * 3,
        "shaky": ["success 1", "failed 2", "success 1"],
        "behind": ["success 1", "upstream_failed 0", "success 1"],
        "slow": ["success 1", "skipped 0", "success 1"],
        "shown": ["success 1", "skipped 0", "success 1"],
        "manual": ["excluded 0"] * 3,
    }
    expected = [
        (name, april(1, hour))
        for name in ("shaky", "behind", "slow")
        for hour in (1, 3)
    ]
    assert_rows(read_published_events(warehouse), expected)
    (notice,) = warehouse.log("notices").read().collect()
    assert "shaky" in notice.notice and "DIVIDE_BY_ZERO" in notice.notice


def test_redeploy_moves_and_renames_relations_and_cleanup_drops_only_orphans(
    spark, built, source, schema_name
):
    removed_table, retained_table = (
        make_passthrough_table("staged", name, owner_filter=True)
        for name in ("gone", "kept")
    )
    view = View(
        "reader",
        "WITH ids AS (SELECT sale_id FROM kept) SELECT * FROM ids",
        inputs=["kept"],
    )
    built([source, removed_table, retained_table, view], april(1))
    spark.sql(
        f"CREATE TABLE {schema_name}.foreign USING parquet LOCATION '{source.source}'"
    )
    warehouse = built(
        [
            source,
            replace(retained_table, schema=f"{schema_name}_new", alias="renamed"),
            view,
        ],
        april(2),
    )

    assert_rows(warehouse.clean(april(2)).filter("dropped"), [])
    dropped_df = (
        warehouse.clean(april(2), dry_run=False)
        .filter("dropped")
        .select("relation_name")
    )
    assert_rows(dropped_df, [("gone",), ("tf_gone",), ("kept",), ("tf_kept",)])
    assert_rows(warehouse.clean(april(3), dry_run=False).filter("dropped"), [])
    assert (
        spark.table(f"{schema_name}.foreign").count()
        == warehouse.read("reader").count()
        == 3
    )

    registry_df = warehouse.project.registry(spark)
    assert registry_df.dtypes == make_df(spark, "manifest_nodes", []).dtypes
    assert_rows(
        validate_expected_relations(
            registry_df, list_relations(spark, warehouse.project.schemas)
        ),
        [],
    )
    with pytest.raises(BuildError):
        built([Table("foreign", "SELECT 1 AS n")], april(4))


def test_model_materialization_can_switch_between_table_and_view(built):
    for day, node_class in enumerate([Table, View, Table], start=1):
        warehouse = built([node_class("model", f"SELECT {day} AS n")], april(day))
        assert_rows(warehouse.read("model"), [(day,)])
    with pytest.raises(BuildError):
        built([View("model", "SELECT no_such_column")], april(4))
    assert_rows(warehouse.read("model"), [(3,)])


def test_table_function_resolves_cross_schema_input_by_node_name(
    built, source, schema_name
):
    function = TableFunction(
        "sale",
        "SELECT sale_id FROM staged WHERE sale_id = n",
        "n INT",
        inputs=["staged"],
    )
    warehouse = built(
        [replace(source, schema=f"{schema_name}_raw"), function], april(1)
    )
    assert_rows(warehouse.sql("SELECT * FROM sale(2)"), [(2,)])


def test_builds_selected_nodes_with_or_without_upstream_dependencies(built, source):
    nodes = [
        source,
        make_passthrough_table("staged", "first"),
        make_passthrough_table("first", "second"),
        make_passthrough_table("staged", "aside"),
    ]
    built(nodes, april(1), only=["second"])
    warehouse = built(nodes, april(2), only=["second"], upstream=False)
    assert_rows(
        read_published_events(warehouse),
        [("first", april(1)), ("second", april(1)), ("second", april(2))],
    )


def test_invalid_project_is_rejected_before_any_node_is_built(
    spark, built, source, schema_name
):
    with pytest.raises(CycleError):
        built(
            [
                source,
                make_passthrough_table("egg", "hen"),
                make_passthrough_table("hen", "egg"),
            ],
            april(1),
        )
    with pytest.raises(ValueError, match="nowhere"):
        built([source, make_passthrough_table("nowhere", "lost")], april(1))
    with pytest.raises(ValueError, match="same name"):
        built([source, source], april(1))
    with pytest.raises(ValueError, match="stored under the same"):
        built([source, View("other", "SELECT 1 AS n", alias="Staged")], april(1))
    assert not spark.catalog.tableExists(f"{schema_name}.staged")
