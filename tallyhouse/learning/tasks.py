"""Task features that are available before the task runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, substring_index, when

from tallyhouse.functions.nodes import daily_task_id, is_model
from tallyhouse.operators.skew import lookup_join


def task_name() -> Column:
    """Return the task id without its task group prefix, so that it matches across both schedules."""
    return substring_index("task_id", ".", -1)


def with_node_kind(task_runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``task`` name and, if known, the ``kind`` of node that it builds."""
    non_model_task = concat_ws("_", "node_name", "resource_type")
    task = when(is_model(), daily_task_id(col("node_name"))).otherwise(non_model_task)
    task_kinds = nodes.groupBy(task.alias("task")).agg(
        F.min(coalesce("materialized", "resource_type")).alias("kind")
    )
    return lookup_join(task_runs.withColumn("task", task_name()), task_kinds, "task")
