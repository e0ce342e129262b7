"""Throttling of the request stream by each model's minimum period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.messages import get_request_deliveries, get_requestable_models
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.throttle import throttle_requests
from tallyhouse.sources.buckets import BucketSpec, collect_partition_names
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.batches import (
    create_checkpointed_writer,
    for_each_batch,
    overwrite_partitions,
)

_REQUEST_COLUMNS = ["unique_id", "publish_time", "message_id"]


def start_throttle_stream(
    messages_df: DataFrame,
    nodes_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``decisions`` table in ``output_dir``: ``run`` or ``throttled`` per model and request.

    A late request can change all later decisions for its model, so each micro-batch recomputes its models'
    decisions from its earliest date onward and rewrites those dates in the affected buckets only. The
    ``clocks`` table stores each model's last run per day, which is the initial state for that replay.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        decisions_table = StoredTable(batch_df.sparkSession, f"{output_dir}/decisions")
        last_runs_table = StoredTable(batch_df.sparkSession, f"{output_dir}/clocks")
        partition_col = BucketSpec(
            batch_df.sparkSession, output_dir, ["unique_id"]
        ).part(col("publish_time"))
        models_df = lookup_join(
            batch_df.select("table_name").distinct(),
            get_requestable_models(nodes_df),
            "table_name",
            "inner",
        )
        incoming_df = lookup_join(
            batch_df.distinct(), get_requestable_models(nodes_df), "table_name", "inner"
        )

        incoming_partitions = collect_partition_names(incoming_df, partition_col)
        earliest_by_bucket = {
            _parse_partition_bucket(name): name
            for name in reversed(incoming_partitions)
        }
        bucket_partitions = {
            name
            for name in (
                *incoming_partitions,
                *decisions_table.parts,
                *last_runs_table.parts,
            )
            if _parse_partition_bucket(name) in earliest_by_bucket
        }
        unchanged_partitions = {
            name
            for name in bucket_partitions
            if name < earliest_by_bucket[_parse_partition_bucket(name)]
        }
        replay_partitions = bucket_partitions - unchanged_partitions
        existing_decisions_df = decisions_table.read_or_empty(
            incoming_df.select(*_REQUEST_COLUMNS), replay_partitions
        )
        last_runs_df = _get_latest_requests(
            last_runs_table.read_or_empty(incoming_df, unchanged_partitions)
        )

        existing_requests_df = lookup_join(
            existing_decisions_df.select(*_REQUEST_COLUMNS).union(last_runs_df),
            models_df,
            "unique_id",
            "inner",
        )
        replay_df = (
            incoming_df.unionByName(existing_requests_df)
            .select(*_REQUEST_COLUMNS, "min_period_hours")
            .distinct()
        )
        new_decisions_df = throttle_requests(replay_df).filter(
            partition_col.isin(replay_partitions)
        )
        unaffected_df = lookup_join(
            existing_decisions_df, models_df, "unique_id", "left_anti"
        )
        overwrite_partitions(
            decisions_table,
            new_decisions_df.unionByName(unaffected_df, allowMissingColumns=True),
            partition_col,
            replay_partitions,
        )

        runs_df = (
            decisions_table.read(replay_partitions)
            .filter(col("decision") == "run")
            .withColumn("_part", partition_col)
        )
        overwrite_partitions(
            last_runs_table,
            _get_latest_requests(runs_df, "_part"),
            partition_col,
            replay_partitions,
        )

    return for_each_batch(
        create_checkpointed_writer(
            get_request_deliveries(messages_df), output_dir, every
        ),
        process_batch,
    )


def _parse_partition_bucket(partition_name: str) -> str:
    return partition_name.partition(" ")[2]


def _get_latest_requests(requests_df: DataFrame, *group_columns: str) -> DataFrame:
    latest_request = F.max(struct("publish_time", "message_id")).alias("last")
    return (
        requests_df.groupBy("unique_id", *group_columns)
        .agg(latest_request)
        .select("unique_id", "last.*")
    )
