"""Warehouse node types: sources, seeds, SQL models and snapshots."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from tallyhouse.functions.times import format_run_key
from tallyhouse.jobs.history_table import HistoryTable
from tallyhouse.jobs.project import Node, Project, Target
from tallyhouse.jobs.seeds import load_seed
from tallyhouse.jobs.snapshots import Monitor, check_snapshot, run_snapshot
from tallyhouse.operators.checks import Check
from tallyhouse.operators.history import RETENTION_MONTHS
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.operators.orphans import OWNER_FILTER_HOOK
from tallyhouse.operators.skew import cluster_by_columns
from tallyhouse.sources import catalog
from tallyhouse.sources.seeds import read_lines
from tallyhouse.sources.stored import StoredTable

# A snapshot's check failures are published under the same table name, in a schema with this suffix.
AUDIT_SUFFIX = "_audit"

_BUILT_AT = "built_at"


class CheckFailedError(ValueError):
    """Raised when a snapshot was written but its counters fail their data quality checks."""


@dataclass(frozen=True)
class Source(Node):
    """A staging view over an externally populated catalog table or Parquet path."""

    materialized: ClassVar[str] = "view"

    source: str

    def build(self, target: Target) -> None:
        catalog.create_staging_view(
            target.spark, self.source, target.relation.name, target.relation.schema
        )


@dataclass(frozen=True)
class Seed(Node):
    """A table reloaded from CSV files on every build."""

    resource_type: ClassVar[str] = "seed"
    materialized: ClassVar[str] = "seed"

    files: Sequence[str]
    column_types: Mapping[str, str]
    delimiter: str = ","

    def build(self, target: Target) -> None:
        schema, name = target.relation
        load_seed(
            read_lines(target.spark, self.files),
            name,
            self.column_types,
            target.folder,
            self.delimiter,
            schema,
        )


@dataclass(frozen=True)
class View(Node):
    """A SQL model materialized as a view."""

    materialized: ClassVar[str] = "view"

    sql: str

    def build(self, target: Target) -> None:
        catalog.create_view(
            target.spark,
            target.relation.name,
            target.bound(self.sql),
            target.relation.schema,
        )


@dataclass(frozen=True)
class Table(Node):
    """A SQL model materialized as a fully overwritten table. The run timestamp is available as ``:run_at``.

    If ``owner_filter`` is set, each build also creates the function ``tf_<table name>`` in the same schema.
    """

    materialized: ClassVar[str] = "table"

    sql: str
    cluster_by: Sequence[str] = ()
    owner_filter: bool = False

    def build(self, target: Target) -> None:
        spark = target.spark
        run_key = format_run_key(target.run_at)
        table = StoredTable(spark, target.folder)
        if table.notes.get(_BUILT_AT) != run_key:
            df = catalog.query_at(spark, target.bound(self.sql), target.run_at)
            table.overwrite(
                cluster_by_columns(df, self.cluster_by), notes={_BUILT_AT: run_key}
            )
        catalog.publish_table(spark, *target.relation, table)
        if self.owner_filter:
            catalog.create_owner_filter(
                spark, target.relation.name, target.relation.schema
            )

    def registry_columns(self) -> dict:
        return {
            "cluster_by": ", ".join(self.cluster_by) or None,
            "post_hooks": [OWNER_FILTER_HOOK] * self.owner_filter,
        }


@dataclass(frozen=True)
class TableFunction(Node):
    """A SQL model registered as a table-valued function with typed ``arguments``."""

    materialized: ClassVar[str] = "table_function"

    sql: str
    arguments: str = ""

    def build(self, target: Target) -> None:
        schema, name = target.relation
        catalog.create_table_function(
            target.spark, name, self.arguments, target.bound(self.sql), schema
        )

    def registry_columns(self) -> dict:
        return {"function_arguments": self.arguments}


@dataclass(frozen=True)
class Snapshot(Node):
    """Versioned control counters for a single input. Failed ``checks`` are published to the audit schema.

    A failed check fails the node, which blocks its downstream nodes.
    """

    resource_type: ClassVar[str] = "snapshot"
    materialized: ClassVar[str] = "snapshot"

    spec: SnapshotSpec
    checks: Sequence[Check] = ()
    default_check: Check = Check()
    retention_months: int = RETENTION_MONTHS

    def build(self, target: Target) -> None:
        spark, (schema, name) = target.spark, target.relation
        monitor = Monitor(
            self.name, self.spec, self.checks, self.default_check, self.retention_months
        )
        history = HistoryTable(spark, f"{target.folder}/history")
        run_snapshot(_read_single_input(target), monitor, target.run_at, history)
        history.publish(schema, name)
        if not self.checks:
            return
        failures_table = StoredTable(spark, f"{target.folder}/failures")
        result = check_snapshot(history, monitor, target.run_at, failures_table)
        catalog.create_schema(spark, schema + AUDIT_SUFFIX, target.folder)
        catalog.publish_table(spark, schema + AUDIT_SUFFIX, name, failures_table)
        if not result.passed:
            raise CheckFailedError(
                f"{result.count} checks fail; see {schema}{AUDIT_SUFFIX}.{name}."
            )


@dataclass(frozen=True)
class History(Node):
    """SCD Type 2 history of a single input, versioned by ``key`` and the ``updated_at`` column.

    Keys missing from the input are closed unless ``close_deleted`` is false. Versions are only pruned
    if ``retention_months`` is set.
    """

    resource_type: ClassVar[str] = "snapshot"
    materialized: ClassVar[str] = "snapshot"

    key: Sequence[str]
    updated_at: str = "updated_at"
    close_deleted: bool = True
    retention_months: int | None = None

    def build(self, target: Target) -> None:
        history = HistoryTable(target.spark, f"{target.folder}/history")
        source_df = _read_single_input(target)
        history.merge_state(
            source_df,
            self.key,
            target.run_at,
            self.updated_at,
            self.close_deleted,
            self.retention_months,
        )
        history.publish(*target.relation)


NODE_KINDS = {
    "source": Source,
    "seed": Seed,
    "view": View,
    "table": Table,
    "table_function": TableFunction,
    "snapshot": Snapshot,
    "history": History,
}


def project_from_settings(settings: Mapping) -> Project:
    """Create a project from a parsed JSON config containing ``schema`` and ``nodes``."""
    return Project(
        settings["schema"], [node_from_settings(node) for node in settings["nodes"]]
    )


def node_from_settings(settings: Mapping) -> Node:
    """Create a node from a parsed JSON config containing a ``kind`` from ``NODE_KINDS`` and that class's fields."""
    fields = dict(settings)
    if (kind := fields.pop("kind", None)) not in NODE_KINDS:
        raise ValueError(
            f"The kind of node {fields.get('name')!r} must be one of {list(NODE_KINDS)}."
        )
    if kind == "snapshot":
        fields["spec"] = SnapshotSpec(**fields["spec"])
        fields["checks"] = [Check(**check) for check in fields.get("checks", ())]
        fields["default_check"] = Check(**fields.get("default_check", {}))
    return NODE_KINDS[kind](**fields)


def _read_single_input(target: Target) -> DataFrame:
    if len(target.inputs) != 1:
        raise ValueError(
            f"The snapshot {target.relation.name} needs exactly one input."
        )
    (relation,) = target.inputs.values()
    return target.spark.table(str(relation))
