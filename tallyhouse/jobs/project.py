"""Project definition: the single source of truth for nodes, their relations and their refresh settings."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime
from graphlib import TopologicalSorter
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import quote_identifier
from tallyhouse.sources.tables import SCHEMAS, create_dataframe


class Relation(NamedTuple):
    """A schema-qualified catalog name. ``str()`` returns the quoted SQL identifier."""

    schema: str
    name: str

    def __str__(self) -> str:
        return quote_identifier(self.schema, self.name)


@dataclass(frozen=True)
class Target:
    """A node's build context: output location, run timestamp and input relations keyed by node name."""

    spark: SparkSession
    relation: Relation
    folder: str
    run_at: datetime
    inputs: Mapping[str, Relation]

    def bound(self, sql: str) -> str:
        """Add CTEs to ``sql`` as needed so that inputs resolve by node name, regardless of schema or alias."""
        aliased = {
            name: relation
            for name, relation in self.inputs.items()
            if relation != (self.relation.schema, name)
        }
        ctes = ", ".join(
            f"{quote_identifier(name)} AS (SELECT * FROM {relation})"
            for name, relation in aliased.items()
        )
        return f"WITH {ctes} SELECT * FROM (\n{sql}\n)" if aliased else sql


@dataclass(frozen=True)
class Node(ABC):
    """Base class for a buildable node in the project DAG.

    Attributes:
        inputs: Names of the upstream nodes it reads.
        schema: Output schema. Defaults to the project's schema.
        alias: Name in the catalog. Defaults to the node name.
        tags: Free-form labels, some of which exclude the node from a refresh.
        min_period_hours: Minimum interval between refreshes.
    """

    resource_type: ClassVar[str] = "model"
    materialized: ClassVar[str]

    name: str
    _: KW_ONLY
    inputs: Sequence[str] = ()
    schema: str | None = None
    alias: str | None = None
    tags: Sequence[str] = ()
    min_period_hours: float | None = None

    @abstractmethod
    def build(self, target: Target) -> None:
        """Materialize the node as the target relation, skipping work already committed for this run."""

    def registry_columns(self) -> dict:
        """Return the additional registry columns specific to this node type."""
        return {}


class Project:
    """A DAG of nodes that are built together, with a default ``schema``.

    Cycles, unknown inputs, and duplicate node names or relations are rejected on construction.
    """

    def __init__(self, schema: str, nodes: Sequence[Node]):
        self.schema = schema
        self._by_name = {node.name: node for node in nodes}
        if len({str(self.relation(node.name)).lower() for node in nodes}) < len(nodes):
            raise ValueError(
                "Two nodes have the same name, or are stored under the same."
            )
        build_order = list(
            TopologicalSorter({node.name: node.inputs for node in nodes}).static_order()
        )
        self.nodes = [self._by_name[name] for name in self._known(build_order)]

    @property
    def schemas(self) -> list[str]:
        """The distinct schemas used by the project's nodes."""
        return sorted({self.relation(node.name).schema for node in self.nodes})

    def relation(self, name: str) -> Relation:
        """Return the catalog relation of the node ``name``."""
        node = self._by_name[name]
        return Relation(node.schema or self.schema, node.alias or node.name)

    def target(
        self, node: Node, spark: SparkSession, folder: str, run_at: datetime
    ) -> Target:
        """Return the build context for ``node``. Table function inputs are omitted: SQL calls them by catalog name."""
        input_names = (
            name
            for name in node.inputs
            if self._by_name[name].materialized != "table_function"
        )
        return Target(
            spark,
            self.relation(node.name),
            folder,
            run_at,
            {name: self.relation(name) for name in input_names},
        )

    def select(
        self,
        names: Collection[str] | None,
        upstream: bool = False,
        downstream: bool = False,
    ) -> list[Node]:
        """Return the named nodes (all if ``None``) in build order, optionally with upstream or downstream nodes."""
        selected = set(self._by_name if names is None else self._known(names))
        for node in self.nodes if downstream else ():
            if not selected.isdisjoint(node.inputs):
                selected.add(node.name)
        for node in reversed(self.nodes) if upstream else ():
            if node.name in selected:
                selected.update(node.inputs)
        return [node for node in self.nodes if node.name in selected]

    def registry(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a ``manifest_nodes`` DataFrame, used by refreshes, lineage reports and cleanups."""
        unique_ids = {
            node.name: f"{node.resource_type}.{self.schema}.{node.name}"
            for node in self.nodes
        }
        catalog_name = spark.catalog.currentCatalog()
        rows = [
            {
                "unique_id": unique_ids[node.name],
                "node_name": node.name,
                "resource_type": node.resource_type,
                "catalog_name": catalog_name,
                "schema_name": self.relation(node.name).schema,
                "alias_name": node.alias,
                "materialized": node.materialized,
                "tags": list(node.tags),
                "depends_on": [unique_ids[name] for name in node.inputs],
                "min_period_hours": node.min_period_hours,
                **node.registry_columns(),
            }
            for node in self.nodes
        ]
        return create_dataframe(spark, SCHEMAS["manifest_nodes"], rows)

    def _known(self, names: Collection[str]) -> Collection[str]:
        if unknown := sorted(set(names) - set(self._by_name)):
            raise ValueError(f"There are no nodes named {unknown}.")
        return names
