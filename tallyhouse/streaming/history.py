"""Versioned history and drift alerts from counter runs that may be late, duplicated or split across batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.rules import limit_for_label, reaches_change_limit
from tallyhouse.operators.history import (
    COHORT_KEY,
    as_open_versions,
    run_periods,
    runs_to_versions,
)
from tallyhouse.operators.skew import lookup_join, materialize_for_join
from tallyhouse.sources.buckets import BucketSpec, collect_partition_names
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.batches import (
    create_checkpointed_writer,
    for_each_batch,
    overwrite_partitions,
)

_RUN_KEY_COLUMNS = ["snapshot_name", "updated_at"]


def start_history_stream(
    counters_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``history`` table in ``output_dir`` as if all runs had been merged in chronological order."""
    return for_each_batch(
        create_checkpointed_writer(counters_df, output_dir, every),
        lambda batch_df, _: _merge(output_dir, batch_df),
    )


def start_alert_stream(
    counters_df: DataFrame,
    total_limit: float,
    level_limit: float,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``failures`` table of row counts that drifted or went missing between consecutive runs.

    Alerts are recomputed from the stored history for the partitions each micro-batch changes, so
    alerts caused by an incomplete or missing run are retracted when the late data arrives.
    """
    previous_count = col("previous_count")
    current_count = col("current_count")
    limit = limit_for_label(col("label"), total_limit, level_limit)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bucket_spec, partitions = _merge(output_dir, batch_df)
        history_table = StoredTable(batch_df.sparkSession, f"{output_dir}/history")
        closed_versions_df = history_table.read(partitions).filter(
            col("valid_to").isNotNull()
        )
        previous_df = closed_versions_df.withColumnsRenamed(
            {
                "valid_from": "previous_at",
                "valid_to": "run_at",
                "all_count": "previous_count",
            }
        )
        current_df = history_table.read(
            collect_partition_names(
                closed_versions_df, bucket_spec.part(col("valid_to"))
            )
        ).select(
            *COHORT_KEY,
            col("valid_from").alias("run_at"),
            col("all_count").alias("current_count"),
        )
        alerts_df = (
            previous_df.join(current_df, [*COHORT_KEY, "run_at"], "left")
            .filter(
                current_count.isNull()
                | reaches_change_limit(previous_count, current_count, limit)
            )
            .select(
                *COHORT_KEY,
                "run_at",
                "previous_at",
                "label",
                previous_count,
                current_count,
            )
        )
        failures_table = StoredTable(batch_df.sparkSession, f"{output_dir}/failures")
        overwrite_partitions(
            failures_table, alerts_df, bucket_spec.part(col("previous_at")), partitions
        )

    row_counts_df = counters_df.select(*COHORT_KEY, "updated_at", "label", "all_count")
    return for_each_batch(
        create_checkpointed_writer(row_counts_df, output_dir, every), process_batch
    )


def _merge(output_dir: str, batch_df: DataFrame) -> tuple[BucketSpec, list[str]]:
    """Merge a micro-batch into the history table and return the bucket spec and rewritten partitions.

    The history is partitioned by date and snapshot bucket. The rewritten partitions hold the batch's runs
    and their immediate predecessors, whose ``valid_to`` may change. The ``runs`` table locates them
    without scanning the history. Other snapshots in these partitions are copied unchanged.
    """
    runs_table = StoredTable(batch_df.sparkSession, f"{output_dir}/runs")
    history_table = StoredTable(batch_df.sparkSession, f"{output_dir}/history")
    bucket_spec = BucketSpec(batch_df.sparkSession, output_dir, ["snapshot_name"])
    incoming_runs_df = materialize(batch_df.select(*_RUN_KEY_COLUMNS).distinct())
    snapshots_df = materialize_for_join(
        incoming_runs_df.select("snapshot_name").distinct()
    )
    bucket_runs_df = runs_table.read_or_empty(
        incoming_runs_df, collect_partition_names(incoming_runs_df, bucket_spec.part())
    )
    existing_runs_df = lookup_join(
        bucket_runs_df, snapshots_df, "snapshot_name", "left_semi"
    )
    runs_table.write(
        incoming_runs_df.join(existing_runs_df, _RUN_KEY_COLUMNS, "left_anti"),
        bucket_spec.part(),
    )
    periods_df = materialize(run_periods(existing_runs_df.union(incoming_runs_df)))

    boundaries_df = periods_df.select(
        "snapshot_name",
        col("updated_at").alias("valid_from"),
        explode(array("updated_at", "valid_to")).alias("updated_at"),
    )
    partition_col = bucket_spec.part(col("valid_from"))
    partitions = collect_partition_names(
        boundaries_df.join(incoming_runs_df, _RUN_KEY_COLUMNS, "left_semi"),
        partition_col,
    )
    history_df = history_table.read_or_empty(as_open_versions(batch_df), partitions)
    affected_df, unaffected_df = (
        lookup_join(history_df, snapshots_df, "snapshot_name", how)
        for how in ("left_semi", "left_anti")
    )
    merged_df = runs_to_versions(
        batch_df.union(affected_df.select(*batch_df.columns)), periods_df
    )
    overwrite_partitions(
        history_table, merged_df.unionByName(unaffected_df), partition_col, partitions
    )
    return bucket_spec, partitions
