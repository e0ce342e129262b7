"""Aggregation of the message stream into one refresh request per scheduled run and model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import format_date, next_scheduled_run
from tallyhouse.operators.messages import (
    is_request,
    filter_by_requestable_models,
    parse_deliveries,
    filter_malformed_messages,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.batches import (
    append_new_rows,
    create_checkpointed_writer,
    collect_date_partitions,
    for_each_batch,
)


def start_request_stream(
    messages_df: DataFrame,
    nodes_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``requests`` table in ``output_dir`` with one row per ``due_at`` and ``table_name``.

    Malformed messages go to the ``quarantine`` table. The ``accepted`` table tracks the messages
    already counted, to deduplicate redeliveries.
    """
    due_at = next_scheduled_run(col("publish_time"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        quarantine_table, accepted_table, requests_table = (
            StoredTable(batch_df.sparkSession, f"{output_dir}/{name}")
            for name in ("quarantine", "accepted", "requests")
        )
        dates = collect_date_partitions(batch_df, due_at)
        append_new_rows(
            quarantine_table,
            filter_malformed_messages(batch_df).dropDuplicates(["message_id"]),
            ["message_id"],
            due_at,
            dates,
        )
        requests_df = (
            batch_df.filter(is_request())
            .select("message_id", "publish_time", "table_name")
            .distinct()
        )
        append_new_rows(
            accepted_table,
            filter_by_requestable_models(requests_df, nodes_df),
            ["message_id"],
            due_at,
            dates,
        )
        grouped_requests = accepted_table.read(dates).groupBy(
            due_at.alias("due_at"), "table_name"
        )
        request_counts_df = grouped_requests.agg(
            count("*").alias("requests"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
        )
        requests_table.write(
            request_counts_df, format_date(col("due_at")), replacing=dates
        )

    return for_each_batch(
        create_checkpointed_writer(
            parse_deliveries(messages_df).drop("payload_table"), output_dir, every
        ),
        process_batch,
    )
