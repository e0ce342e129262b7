"""Decide which nodes to rebuild based on their tags, dependencies and last successful run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.nodes import (
    DAILY_EXCLUDED_TAGS,
    HOURLY_EXCLUDED_TAGS,
    daily_task_id,
    has_any_tag,
    has_min_refresh_period,
    hourly_task_id,
    is_built,
    is_model,
    is_table,
    is_within_min_refresh_period,
)
from tallyhouse.functions.times import (
    HOUR,
    hours_between,
    instant,
    to_micros,
    next_scheduled_run,
    add_micros,
)
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.operators.lineage import dependency_edges
from tallyhouse.operators.messages import get_requestable_models
from tallyhouse.operators.skew import lookup_join, materialize_for_join
from tallyhouse.operators.task_runs import get_last_successes, get_successful_runs
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.workspace import materialize


def throttle_decisions(
    nodes: DataFrame, task_runs: DataFrame, now: datetime
) -> DataFrame:
    """Return whether each model's minimum refresh period allows a run at ``now``, with the ``reason``."""
    last_success = col("last_success")
    is_throttled = is_within_min_refresh_period(last_success, instant(now))
    reason = (
        when(~has_min_refresh_period(), "no_minimum")
        .when(last_success.isNull(), "never_succeeded")
        .when(is_throttled, "too_recent")
        .otherwise("due")
    )
    return lookup_join(
        nodes.filter(is_model()),
        get_last_successes(task_runs, "node_name"),
        "node_name",
    ).select(
        "unique_id",
        last_success,
        hours_between(last_success, instant(now)).alias("elapsed_hours"),
        reason.alias("reason"),
        when(is_throttled, "skip").otherwise("run").alias("decision"),
    )


def full_refresh_decisions(
    nodes: DataFrame, task_runs: DataFrame, now: datetime
) -> DataFrame:
    """Return the daily refresh decision for every model, seed and snapshot.

    A node is ``excluded`` by its tag, ``upstream_skipped`` if it has parents and none of them runs,
    ``throttled`` if its last daily success is too recent, and otherwise ``run``.
    """
    tasks = nodes.filter(is_built()).withColumn(
        "task_id", daily_task_id(col("node_name"))
    )
    last_success = when(is_model(), col("last_success"))
    flagged_nodes = materialize(
        lookup_join(tasks, get_last_successes(task_runs, "task_id"), "task_id").select(
            "unique_id",
            col("node_name").alias("table_name"),
            "materialized",
            "depends_on",
            last_success.alias("last_success"),
            has_any_tag(DAILY_EXCLUDED_TAGS).alias("_excluded"),
            is_within_min_refresh_period(last_success, instant(now)).alias(
                "_throttled"
            ),
        )
    )
    scheduled = flagged_nodes.filter(~col("_excluded"))
    edges = materialize(dependency_edges(scheduled))
    child_nodes = edges.select(col("target").alias("node"))
    roots = scheduled.select(col("unique_id").alias("node")).join(
        child_nodes, "node", "left_anti"
    )
    triggered = find_reachable_nodes(
        roots,
        edges,
        dead_ends=scheduled.filter("_throttled").select(col("unique_id").alias("node")),
    )
    decision = (
        when(col("_excluded"), "excluded")
        .when(col("distance").isNull(), "upstream_skipped")
        .when(col("_throttled"), "throttled")
        .otherwise("run")
    )
    joined = flagged_nodes.join(
        triggered.withColumnRenamed("node", "unique_id"), "unique_id", "left"
    )
    return joined.select(
        "unique_id", "table_name", "last_success", *_decision_columns(decision)
    )


def requested_refresh_decisions(
    requests: DataFrame, nodes: DataFrame, task_runs: DataFrame
) -> DataFrame:
    """Return ``run`` or ``throttled`` per ``tick`` and requested model, based on its last hourly success."""
    request_counts = requests.groupBy("tick", "table_name").agg(
        count("*").alias("requests")
    )
    requested = lookup_join(
        request_counts, get_requestable_models(nodes), "table_name", "inner"
    )
    tasks = requested.withColumn("task_id", hourly_task_id(col("table_name")))
    builds = get_successful_runs(task_runs).select(
        "task_id", col("start_date").alias("last_success")
    )
    timeline = Timeline.of(tasks, ["task_id"], "tick", sized_by=builds)
    decision = when(
        is_within_min_refresh_period(col("last_success"), col("tick")), "throttled"
    ).otherwise("run")
    return timeline.with_last_before(builds, "last_success").rows.select(
        "tick",
        "unique_id",
        "table_name",
        "requests",
        "last_success",
        *_decision_columns(decision)
    )


def cascade_decisions(
    requests: DataFrame, nodes: DataFrame, task_runs: DataFrame
) -> DataFrame:
    """Propagate each tick's requests downstream, stopping at excluded or throttled nodes.

    Returns one row per ``tick`` and reachable node, with its ``distance`` from a requested model. Ticks
    are the run times from ``times.next_scheduled_run``, and all are processed in a single traversal.
    """
    eligible = nodes.filter(is_built() & ~has_any_tag(HOURLY_EXCLUDED_TAGS))
    requested = lookup_join(
        requests.select("tick", "table_name").distinct(),
        get_requestable_models(nodes),
        "table_name",
        "inner",
    )
    throttled = materialize_for_join(_throttled_ticks(requests, nodes, task_runs))
    reachable = find_reachable_nodes(
        requested.select("tick", col("unique_id").alias("node")),
        dependency_edges(eligible),
        throttled,
    )
    flagged_nodes = reachable.join(
        throttled.withColumn("_throttled", lit(True)), ["tick", "node"], "left"
    )
    node_metadata = eligible.select(
        "unique_id", col("node_name").alias("table_name"), "materialized"
    )
    decision = when(col("_throttled"), "throttled").otherwise("run")
    return lookup_join(
        flagged_nodes.withColumnRenamed("node", "unique_id"), node_metadata, "unique_id"
    ).select(
        "tick", "unique_id", "table_name", "distance", *_decision_columns(decision)
    )


def _decision_columns(decision: Column) -> list[Column]:
    return [
        decision.alias("decision"),
        ((decision == "run") & is_table()).alias("announced"),
    ]


def _throttled_ticks(
    requests: DataFrame, nodes: DataFrame, task_runs: DataFrame
) -> DataFrame:
    """Return the (``tick``, ``node``) pairs at which a model is throttled.

    Only the last success before each tick matters, which leaves one row per model and hour. Each applies
    until the next such success, bounded by the minimum refresh period and the time range of the requests.
    """
    models = get_requestable_models(nodes).filter(has_min_refresh_period())
    tasks = models.withColumn("task_id", hourly_task_id(col("table_name")))
    last_successes = (
        lookup_join(get_successful_runs(task_runs), tasks, "task_id", "inner")
        .groupBy(
            col("unique_id").alias("node"),
            "min_period_hours",
            next_scheduled_run(add_micros(col("start_date"), 1)).alias("_first_tick"),
        )
        .agg(F.max("start_date").alias("last_success"))
    )

    def get_hour_offset(tick: Column) -> Column:
        return hours_between(col("_first_tick"), tick)

    superseded_at = lead("_first_tick").over(
        Window.partitionBy("node").orderBy("_first_tick")
    )
    min_tick, max_tick = (
        requests.agg(agg_func("tick")).scalar() for agg_func in (F.min, F.max)
    )
    empty_range_end = lit(-1)
    offset_bounds = {
        "_from": greatest(get_hour_offset(min_tick), lit(0)).cast("long"),
        "_to": least(
            get_hour_offset(superseded_at) - 1,
            coalesce(get_hour_offset(max_tick), empty_range_end),
            "min_period_hours",
        ).cast("long"),
    }
    return (
        last_successes.withColumns(offset_bounds)
        .filter(col("_from") <= col("_to"))
        .withColumn("_hours", explode(sequence("_from", "_to")))
        .withColumn(
            "tick", add_micros(col("_first_tick"), col("_hours") * to_micros(HOUR))
        )
        .filter(is_within_min_refresh_period(col("last_success"), col("tick")))
        .select("tick", "node")
    )
