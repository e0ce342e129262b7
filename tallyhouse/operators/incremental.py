"""Incrementally recount cohorts with inserted or deleted rows, using load and soft-delete timestamps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.times import instant
from tallyhouse.operators.control import count_levels
from tallyhouse.operators.levels import (
    ROW_COUNT,
    SnapshotSpec,
    key_name,
    filter_and_key_rows,
)
from tallyhouse.operators.skew import broadcast_if_small, lookup_join
from tallyhouse.sources.workspace import materialize


def is_present_at(timestamp: datetime) -> Column:
    """Return a predicate matching rows that were loaded and not yet deleted as of ``timestamp``."""
    not_yet_deleted = col("deleted_at").isNull() | (
        col("deleted_at") > instant(timestamp)
    )
    return (col("loaded_at") <= instant(timestamp)) & not_yet_deleted


def count_rows_as_of(df: DataFrame, spec: SnapshotSpec, run_at: datetime) -> DataFrame:
    """Return the grouping columns and counters of the rows present at ``run_at``, for a single level."""
    if len(spec.levels) != 1 or spec.total_label is not None:
        raise ValueError(
            "Incremental counters take exactly one level, which is not the grand total."
        )
    return count_levels(df.filter(is_present_at(run_at)), spec).drop("label")


def find_changed_cohorts(
    df: DataFrame, spec: SnapshotSpec, last_run_at: datetime, run_at: datetime
) -> DataFrame:
    """Materialize the cohorts that gained or lost rows between ``last_run_at`` and ``run_at``."""
    was_present = is_present_at(last_run_at)
    is_present = is_present_at(run_at)
    # Use two explicit cases so that Parquet predicate pushdown can skip unchanged row groups.
    changed_rows = filter_and_key_rows(df, spec).filter(
        (was_present & ~is_present) | (is_present & ~was_present)
    )
    grouping_cols = [col(key_name(name)).alias(name) for name in spec.grouping_columns]
    return materialize(changed_rows.select(grouping_cols).distinct())


def recount_cohorts(
    df: DataFrame,
    changed_cohorts: DataFrame,
    counters: DataFrame,
    spec: SnapshotSpec,
    run_at: datetime,
) -> DataFrame:
    """Compute the changes that bring the ``changed_cohorts`` in ``counters`` up to date as of ``run_at``.

    Returns one row per cohort with its new counters and an ``action``: ``insert``, ``update``, or
    ``delete`` (with zero counts) if it has no rows left.
    """
    grouping_cols = spec.grouping_columns
    join_keys = [key_name(column) for column in grouping_cols]
    lookup = broadcast_if_small(changed_cohorts)
    recounted = count_rows_as_of(
        lookup_join(
            filter_and_key_rows(df, spec),
            lookup.toDF(*join_keys),
            join_keys,
            "left_semi",
        ),
        spec,
        run_at,
    )
    existing = lookup_join(
        counters.select(*grouping_cols, lit(True).alias("_known")),
        lookup,
        grouping_cols,
        "left_semi",
    )

    changes = lookup_join(
        lookup_join(changed_cohorts, recounted, grouping_cols), existing, grouping_cols
    )
    action = (
        when(col(ROW_COUNT).isNull(), "delete")
        .when(col("_known"), "update")
        .otherwise("insert")
    )
    return changes.select(
        *grouping_cols, action.alias("action"), *spec.counters
    ).fillna(0, [ROW_COUNT, *spec.distinct])


def apply_changes(
    counters: DataFrame, changes: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Upsert the changed cohorts into ``counters`` and remove those marked for deletion."""
    unchanged = lookup_join(
        counters,
        changes.select(*spec.grouping_columns),
        spec.grouping_columns,
        "left_anti",
    )
    return unchanged.unionByName(
        changes.filter(col("action") != "delete").drop("action")
    )
