"""Lineage plans over the warehouse dependency graph."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nodes import has_any_tag, is_model
from tallyhouse.operators import lineage
from tallyhouse.sources.tables import read_table, read_tables


def all_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's direct and transitive upstream dependencies."""
    return lineage.find_ancestors(read_table(spark, data_dir, "manifest_nodes"))


def reporting_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nodes for a reporting build: the reporting models, their ancestors and the tests on both."""
    nodes = read_table(spark, data_dir, "manifest_nodes")
    return lineage.select_build(nodes, is_model() & has_any_tag(["reporting"]))


def build_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's build wave (topological level) and critical path."""
    return lineage.compute_build_waves(
        *read_tables(spark, data_dir, "manifest_nodes", "task_runs")
    )


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes downstream of a currently failing model."""
    return lineage.failure_impact(
        *read_tables(spark, data_dir, "manifest_nodes", "task_runs")
    )


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables that have not been refreshed since an upstream table was last built."""
    return lineage.find_stale_tables(
        *read_tables(spark, data_dir, "manifest_nodes", "task_runs")
    )
