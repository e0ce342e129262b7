"""Convert between messages and Spark Kafka connector records, storing attributes as headers.

Read a single topic with ``includeHeaders`` set to true. Both functions accept batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    element_at,
    lit,
    map_entries,
    map_from_arrays,
    shiftleft,
    transform,
    unix_micros,
)

from tallyhouse.functions.times import EPOCH, instant, add_micros

# A message id packs the Kafka partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48


def from_records(records: DataFrame) -> DataFrame:
    """Convert one topic's Kafka records to messages. A replayed record gets the same message id."""
    headers = coalesce("headers", array())

    def get_last_header_value(key: Column) -> Column:
        return element_at(
            F.filter(headers, lambda header: header.key == key), -1
        ).value.cast("string")

    header_keys = array_distinct(headers.key)
    return records.select(
        (shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        add_micros(instant(EPOCH), unix_micros("timestamp")).alias("publish_time"),
        map_from_arrays(
            header_keys, transform(header_keys, get_last_header_value)
        ).alias("attributes"),
        coalesce("value", lit(b"")).alias("payload"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by message id so that consumers can deduplicate them."""
    return messages.select(
        col("message_id").cast("string").alias("key"),
        col("payload").alias("value"),
        map_entries("attributes")
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )
