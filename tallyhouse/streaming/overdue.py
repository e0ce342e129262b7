"""Detection of requests that no successful build has served by their deadline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import format_date, to_micros, add_micros, time_bucket
from tallyhouse.operators.messages import (
    get_request_deliveries,
    filter_by_requestable_models,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.task_runs import get_successful_runs
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.batches import (
    append_new_rows,
    create_checkpointed_writer,
    collect_date_partitions,
    for_each_batch,
)

_DAY = timedelta(days=1)


def find_unserved_requests(
    requests_df: DataFrame, builds_df: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return requests whose table has no build with ``started_at`` between ``publish_time`` and ``deadline``.

    Timestamps are grouped into buckets of length ``timeout``, so a request's deadline falls in the next
    bucket. A request is served if the last build in its own bucket or the first in the next starts
    within its interval. Each request therefore joins to at most one row, regardless of the build count.
    """
    started_at = col("started_at")
    publish_time = col("publish_time")
    candidate_builds_df = (
        builds_df.withColumn("_back", explode(lit([0, 1])))
        .groupBy(
            "table_name",
            (time_bucket(started_at, timeout) - col("_back")).alias("_slice"),
        )
        .agg(
            F.max(when(col("_back") == 0, started_at)).alias("_last_inside"),
            F.min(when(col("_back") == 1, started_at)).alias("_first_after"),
        )
    )
    with_deadline_df = requests_df.withColumn(
        "deadline", add_micros(publish_time, to_micros(timeout))
    )
    is_served = (col("_last_inside") >= publish_time) | (
        col("_first_after") <= col("deadline")
    )
    return (
        lookup_join(
            with_deadline_df.withColumn("_slice", time_bucket(publish_time, timeout)),
            candidate_builds_df,
            ["table_name", "_slice"],
        )
        .filter(~is_served.eqNullSafe(True))
        .select(*with_deadline_df.columns)
    )


def start_overdue_stream(
    messages_df: DataFrame,
    task_runs_df: DataFrame,
    nodes_df: DataFrame,
    timeout: timedelta,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``overdue`` table in ``output_dir`` with each unserved request and its ``deadline``.

    A request stays in the table from its arrival until a build that serves it arrives, however late, so
    alerting should filter for rows whose deadline has passed. The ``builds`` table stores successful
    builds for matching against late-arriving requests.
    """
    requests_df = get_request_deliveries(messages_df)
    builds_df = get_successful_runs(task_runs_df).select(
        col("node_name").alias("table_name"), col("start_date").alias("started_at")
    )
    started_at = col("started_at")
    publish_time = col("publish_time")
    day_offsets = range(timeout // _DAY + 2)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        builds_table = StoredTable(batch_df.sparkSession, f"{output_dir}/builds")
        overdue_table = StoredTable(batch_df.sparkSession, f"{output_dir}/overdue")
        batch_dates = collect_date_partitions(
            batch_df, coalesce(publish_time, started_at)
        )
        request_dates = {
            _add_days(day, -offset) for day in batch_dates for offset in day_offsets
        }
        build_dates = {
            _add_days(day, offset) for day in request_dates for offset in day_offsets
        }

        new_builds_df = (
            batch_df.filter(started_at.isNotNull())
            .select(*builds_df.columns)
            .distinct()
        )
        append_new_rows(
            builds_table, new_builds_df, builds_df.columns, started_at, batch_dates
        )
        incoming_df = batch_df.filter(started_at.isNull()).select(*requests_df.columns)
        existing_df = overdue_table.read_or_empty(incoming_df, request_dates).select(
            *requests_df.columns
        )
        pending_df = filter_by_requestable_models(
            incoming_df.union(existing_df).distinct(), nodes_df
        )
        unserved_df = find_unserved_requests(
            pending_df, builds_table.read(build_dates), timeout
        )
        overdue_table.write(
            unserved_df, format_date(publish_time), replacing=request_dates
        )

    combined_df = requests_df.unionByName(builds_df, allowMissingColumns=True)
    return for_each_batch(
        create_checkpointed_writer(combined_df, output_dir, every), process_batch
    )


def _add_days(iso_date: str, days: int) -> str:
    return (date.fromisoformat(iso_date) + days * _DAY).isoformat()
