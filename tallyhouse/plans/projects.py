"""Small projects over ``member_events`` that are built end to end at successive run times.

Each call uses unique schemas to isolate it from other calls.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import format_run_key
from tallyhouse.jobs.node_kinds import (
    AUDIT_SUFFIX,
    CheckFailedError,
    History,
    Snapshot,
    Source,
    Table,
    View,
)
from tallyhouse.jobs.project import Node, Project
from tallyhouse.jobs.warehouse import BuildError, Warehouse
from tallyhouse.operators.checks import Check
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.plans.settings import BOOKED_MONTH, MONTH_CHECK, TOTAL_LIMIT
from tallyhouse.sources.catalog import query_at
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.workspace import new_scratch_path

IS_PRESENT = "loaded_at <= :run_at AND (deleted_at IS NULL OR deleted_at > :run_at)"

GATED_NODES = (
    Table(
        "present",
        f"SELECT event_month, client_id FROM events WHERE {IS_PRESENT}",
        inputs=["events"],
    ),
    Snapshot(
        "counters",
        SnapshotSpec(
            {"month": ["event_month"], "total": []}, ["client_id"], BOOKED_MONTH
        ),
        checks=[Check("total", all_diff_limit=TOTAL_LIMIT), MONTH_CHECK],
        default_check=Check(ctl_values_list=["all_count", "client_id"]),
        inputs=["present"],
    ),
    View(
        "current_counters",
        "SELECT * FROM counters WHERE valid_to IS NULL",
        inputs=["counters"],
    ),
    Table("approved", "SELECT * FROM current_counters", inputs=["current_counters"]),
)

_GATE_REPORT = """
    SELECT :run_at AS run_at, label, event_month, max(current_count) AS current_count, bool_or(failed) AS failed,
           max(approved_count) AS approved_count
    FROM (
        SELECT label, event_month, all_count AS current_count, false AS failed, NULL AS approved_count
        FROM {schema}.current_counters
        UNION ALL SELECT label, event_month, NULL, true, NULL FROM {audit}.counters WHERE checked_on = date(:run_at)
        UNION ALL SELECT label, event_month, NULL, false, all_count FROM {schema}.approved
    )
    GROUP BY label, event_month"""

_CLIENTS = f"""
    SELECT client_id, count_if({IS_PRESENT}) AS client_rows,
           max(greatest(if(loaded_at <= :run_at, loaded_at, NULL), if(deleted_at <= :run_at, deleted_at, NULL)))
               AS changed_at
    FROM events WHERE client_id IS NOT NULL
    GROUP BY client_id HAVING client_rows > 0"""

# Each client has at most one version per build, and adaptive query execution can split skewed client partitions.
_VERSIONED_EVENTS = """
    SELECT event_id, events.client_id, event_date, valid_from, valid_to, client_rows
    FROM events LEFT JOIN client_history AS history
      ON events.client_id = history.client_id AND valid_from <= event_date
     AND (valid_to IS NULL OR valid_to > event_date)"""

VERSIONED_NODES = (
    Table("clients", _CLIENTS, inputs=["events"]),
    History(
        "client_history", key=["client_id"], updated_at="changed_at", inputs=["clients"]
    ),
    View("versioned_events", _VERSIONED_EVENTS, inputs=["events", "client_history"]),
)


def gated_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four builds of a table gated by snapshot checks, reporting cohort state from a new session after each.

    The table retains the last approved counters while any cohort fails its drift check.
    """
    warehouse = _create_temp_warehouse(spark, data_dir, "gated", GATED_NODES)
    schema = warehouse.project.schema
    for run_at in (
        datetime(2025, 2, 1),
        datetime(2025, 3, 1),
        datetime(2025, 4, 1),
        datetime(2025, 4, 30),
    ):
        try:
            warehouse.build(run_at, only=["approved"])
        except BuildError as error:
            if not all(
                isinstance(cause, CheckFailedError) for cause in error.failed.values()
            ):
                raise
        report = query_at(
            spark.newSession(),
            _GATE_REPORT.format(schema=schema, audit=schema + AUDIT_SUFFIX),
            run_at,
        )
        warehouse.log("reports").write(report, format_run_key(run_at))
    return warehouse.log("reports").read()


def versioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version each client's row count over five builds, and join each event to the version valid at event time."""
    warehouse = _create_temp_warehouse(spark, data_dir, "versioned", VERSIONED_NODES)
    for run_at in (
        *(datetime(year, 1, 1) for year in range(2022, 2026)),
        datetime(2025, 4, 30),
    ):
        warehouse.build(run_at)
    return warehouse.read("versioned_events")


def _create_temp_warehouse(
    spark: SparkSession, data_dir: str, purpose: str, nodes: Iterable[Node]
) -> Warehouse:
    events = Source("events", table_path(data_dir, "member_events"))
    return Warehouse(
        spark,
        new_scratch_path(spark, purpose),
        Project(f"{purpose}_{uuid.uuid4().hex}", [events, *nodes]),
    )
