"""Outgoing refresh events from the stream of task results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.nodes import is_model, is_table, model_name
from tallyhouse.operators.messages import Publisher
from tallyhouse.operators.skew import lookup_join
from tallyhouse.streaming.batches import create_checkpointed_writer


def build_refresh_events(
    task_runs_df: DataFrame, nodes_df: DataFrame, publisher: Publisher
) -> DataFrame:
    """Build one message per successfully completed run of a table model. Supports batch and streaming input."""
    successful_runs_df = task_runs_df.filter(
        (col("state") == "success") & col("end_date").isNotNull()
    )
    node_runs_df = successful_runs_df.withColumn(
        "node_name", model_name(col("task_id"))
    )
    table_runs_df = lookup_join(
        node_runs_df, nodes_df.filter(is_model() & is_table()), "node_name", "left_semi"
    )
    return publisher.events(
        table_runs_df,
        col("node_name"),
        col("end_date"),
        ["task_id", "dag_id", "run_id"],
    )


def start_event_stream(
    events_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream from ``build_refresh_events`` to the ``events`` Parquet sink with exactly-once semantics."""
    return (
        create_checkpointed_writer(events_df, output_dir, every)
        .format("parquet")
        .start(f"{output_dir}/events")
    )
