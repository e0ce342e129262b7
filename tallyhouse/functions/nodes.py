"""Predicates and naming expressions for registry nodes and their build tasks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    isnan,
    left,
    length,
    lit,
    substring_index,
    when,
)

from tallyhouse.functions.times import hours_between

# Resource types that are materialized as warehouse relations.
BUILT_TYPES = ("model", "seed", "snapshot")

# Tags that exclude a node from the daily or hourly refresh.
DAILY_EXCLUDED_TAGS = ("updated_only_manually",)
HOURLY_EXCLUDED_TAGS = ("not_updated_by_pubsub", "updated_only_manually")

# A model's task ID is NAME_run in the daily schedule and run_models.NAME_run in the hourly schedule.
TASK_SUFFIX = "_run"
HOURLY_TASK_PREFIX = "run_models."

# A table's owner-filter function is named tf_NAME.
OWNER_FILTER_PREFIX = "tf_"


def is_model() -> Column:
    """Return true for registry rows that are models."""
    return col("resource_type") == "model"


def is_built() -> Column:
    """Return true for models, seeds and snapshots, and false for other types such as sources and tests."""
    return col("resource_type").isin(*BUILT_TYPES)


def is_table() -> Column:
    """Return true for nodes with ``table`` materialization. Only these publish refresh events."""
    return col("materialized").eqNullSafe("table")


def has_any_tag(tags: Sequence[str]) -> Column:
    """Return true if the node has any of ``tags`` (exact match). Never null, so it is safe to negate."""
    return arrays_overlap("tags", lit(list(tags)).cast("array<string>")).eqNullSafe(
        True
    )


def relation_name() -> Column:
    """Return the node's relation name: its alias if set, otherwise its node name."""
    return when(col("alias_name") != "", col("alias_name")).otherwise(col("node_name"))


def daily_task_id(node_name: Column) -> Column:
    """Return a model's task ID in the daily schedule."""
    return concat(node_name, lit(TASK_SUFFIX))


def hourly_task_id(node_name: Column) -> Column:
    """Return a model's task ID in the hourly schedule."""
    return concat(lit(HOURLY_TASK_PREFIX), daily_task_id(node_name))


def model_name(task_id: Column) -> Column:
    """Extract the model name from a daily or hourly task ID."""
    without_suffix = left(task_id, length(task_id) - len(TASK_SUFFIX))
    return substring_index(
        when(task_id.endswith(TASK_SUFFIX), without_suffix).otherwise(task_id), ".", -1
    )


def has_min_refresh_period() -> Column:
    """Return true if ``min_period_hours`` is positive. Null, NaN, zero and negative values mean no limit."""
    period = col("min_period_hours")
    return period.isNotNull() & ~isnan(period) & (period > 0)


def is_within_min_refresh_period(last_refresh: Column, now: Column) -> Column:
    """Return true if strictly less than ``min_period_hours`` has elapsed since ``last_refresh``. Never null."""
    within_period = hours_between(last_refresh, now) < col("min_period_hours")
    return has_min_refresh_period() & within_period.eqNullSafe(True)
