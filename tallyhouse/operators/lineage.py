"""Lineage analysis on the dependency graph in the node registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from tallyhouse.functions.nodes import daily_task_id, is_built, is_model
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.graph import (
    longest_paths,
    find_reachable_nodes,
    reverse_edges,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.task_runs import (
    find_failing_models,
    get_last_successes,
    get_successful_runs,
)

# Materializations that persist data; all others are evaluated at query time.
STORED_KINDS = ("table", "incremental")


def dependency_edges(
    children: DataFrame, parents: DataFrame | None = None
) -> DataFrame:
    """Return the distinct edges from parent (``source``) to child (``target``).

    Entries of ``depends_on`` that are not in ``parents`` (by default ``children``) are ignored.
    """
    parent_ids = (children if parents is None else parents).select(
        col("unique_id").alias("source")
    )
    declared_edges = children.select(
        explode(array_distinct("depends_on")).alias("source"),
        col("unique_id").alias("target"),
    )
    return lookup_join(declared_edges, parent_ids, "source", "left_semi")


def find_ancestors(nodes: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Return each node's ancestors with their distance and type, optionally only for the nodes in ``of``."""
    parent_edges = dependency_edges(nodes if of is None else of, nodes)
    start_nodes = parent_edges.select(
        col("target").alias("unique_id"), col("source").alias("node")
    )
    ancestors = find_reachable_nodes(
        start_nodes, reverse_edges(dependency_edges(nodes))
    ).filter(col("node") != col("unique_id"))
    node_types = nodes.select(
        col("unique_id").alias("node"), col("resource_type").alias("ancestor_type")
    )
    return lookup_join(ancestors, node_types, "node").select(
        "unique_id",
        col("node").alias("ancestor_id"),
        (col("distance") + 1).alias("distance"),
        "ancestor_type",
    )


def select_build(
    nodes: DataFrame, selection: Column, with_ancestors: bool = True
) -> DataFrame:
    """Return the nodes needed to build the selection, with ``role`` set to ``target``, ``ancestor`` or ``test``."""
    targets = nodes.filter(selection).select(col("unique_id").alias("node"))
    if with_ancestors:
        required_nodes = find_reachable_nodes(
            targets, reverse_edges(dependency_edges(nodes))
        )
    else:
        required_nodes = targets.withColumn("distance", lit(0))
    role = when(col("distance") == 0, "target").otherwise("ancestor")
    build_nodes = required_nodes.select(
        col("node").alias("unique_id"), role.alias("role"), "distance"
    ).join(nodes.filter(is_built()), "unique_id", "left_semi")
    test_edges = dependency_edges(
        nodes.filter(col("resource_type") == "test"), build_nodes
    )
    tests = test_edges.select(
        col("target").alias("unique_id"), lit("test").alias("role")
    ).distinct()
    return build_nodes.unionByName(tests, allowMissingColumns=True)


def compute_build_waves(nodes: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Assign each node to a ``wave`` of parallel builds and compute its worst-case finish time.

    A model's duration is that of its slowest successful daily run. Nodes in or downstream of a cycle
    have a null wave.
    """
    duration = floor(seconds_between(col("start_date"), col("end_date")))
    max_durations = (
        get_successful_runs(task_runs)
        .groupBy("task_id")
        .agg(F.max(duration).alias("cost"))
    )
    tasks = nodes.select(
        col("unique_id").alias("node"),
        when(is_model(), daily_task_id(col("node_name"))).alias("task_id"),
    )
    costs = lookup_join(tasks, max_durations, "task_id").select(
        "node", greatest("cost", lit(0)).alias("cost")
    )
    return costs.join(
        longest_paths(costs, dependency_edges(nodes)), "node", "left"
    ).select(
        col("node").alias("unique_id"),
        col("depth").alias("wave"),
        col("cost").alias("own_seconds"),
        col("total_cost").alias("finish_seconds"),
        col("via").alias("slowest_parent"),
    )


def failure_impact(nodes: DataFrame, task_runs: DataFrame) -> DataFrame:
    """For each node downstream of a failing model, count its failing ancestors and find the nearest one."""
    children = dependency_edges(nodes, find_failing_models(nodes, task_runs)).toDF(
        "broken", "node"
    )
    return (
        find_reachable_nodes(children, dependency_edges(nodes))
        .filter(col("node") != col("broken"))
        .groupBy(col("node").alias("unique_id"))
        .agg(
            count("*").alias("broken_ancestors"),
            (F.min("distance") + 1).alias("distance"),
            F.min(struct("distance", "broken"))["broken"].alias("nearest_broken"),
        )
    )


def find_stale_tables(nodes: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Find persisted models that are older than a persisted model they read, directly or through views."""
    is_persisted = col("materialized").isin(*STORED_KINDS).eqNullSafe(True)
    models = nodes.filter(is_model())
    persisted_models = lookup_join(
        models.filter(is_persisted),
        get_last_successes(task_runs, "node_name"),
        "node_name",
    )
    build_times = persisted_models.select("unique_id", "last_success")

    direct_dependents = dependency_edges(models, models.filter(is_persisted)).toDF(
        "input", "node"
    )
    dependents = find_reachable_nodes(
        direct_dependents, dependency_edges(models, models.filter(~is_persisted))
    )
    inputs = lookup_join(
        dependents, build_times.toDF("input", "input_success"), "input"
    )
    input_success = col("input_success")
    return (
        lookup_join(
            inputs.withColumnRenamed("node", "unique_id"),
            build_times,
            "unique_id",
            "inner",
        )
        .filter(
            coalesce(input_success > col("last_success"), input_success.isNotNull())
        )
        .groupBy("unique_id", "last_success")
        .agg(
            count("*").alias("newer_inputs"),
            F.max(input_success).alias("newest_input_success"),
        )
    )
