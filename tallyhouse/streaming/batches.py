"""Shared micro-batch helpers for the streaming jobs.

No job sets a watermark, because arbitrarily late rows must still be processed. Most jobs keep their
state in stored tables partitioned by date, or by date and key bucket, and each micro-batch reads and
rewrites only the affected partitions. Batch processing is idempotent, so a restart does not
produce duplicates.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.times import format_date
from tallyhouse.sources.buckets import collect_partition_names
from tallyhouse.sources.stored import StoredTable


def create_checkpointed_writer(
    stream_df: DataFrame, output_dir: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``output_dir``.

    If ``every`` is a trigger interval such as ``1 hour``, the query runs indefinitely. If it is
    ``None``, the query processes all available data and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )


def for_each_batch(
    writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Start the stream, calling ``process_batch`` with each micro-batch (cached to avoid rereads) and its ID."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return writer.foreachBatch(process_cached_batch).start()


def collect_date_partitions(df: DataFrame, timestamp: Column) -> list[str]:
    """Return the distinct dates of ``timestamp`` as sorted partition names."""
    return collect_partition_names(df, format_date(timestamp))


def overwrite_partitions(
    table: StoredTable,
    df: DataFrame,
    partition_col: Column,
    partitions: Collection[str],
) -> None:
    """Overwrite ``partitions`` with ``df``, rebalancing to one file per partition unless it would be too large."""
    table.write(
        df.withColumn("_part", partition_col).hint("rebalance", "_part").drop("_part"),
        partition_col,
        partitions,
    )


def append_new_rows(
    table: StoredTable,
    df: DataFrame,
    key_columns: Sequence[str],
    timestamp: Column,
    dates: Collection[str],
) -> None:
    """Append the rows of ``df`` whose key is not already in ``table``.

    ``df`` must be deduplicated and contain only rows from ``dates``. Duplicates have the same
    ``timestamp``, so only those date partitions are scanned.
    """
    new_df = (
        df.join(table.read(dates), list(key_columns), "left_anti").select(df.columns)
        if table.exists
        else df
    )
    table.write(new_df, format_date(timestamp))
