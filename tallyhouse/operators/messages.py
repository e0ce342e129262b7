"""Parse incoming refresh requests and build outgoing refresh events.

Both have the columns ``message_id``, ``publish_time``, ``attributes`` and ``payload``. Rows with the
same id are deliveries of the same message. Payloads are parsed in the scan stage, so only malformed
ones are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    min_by,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.nodes import HOURLY_EXCLUDED_TAGS, has_any_tag, is_model
from tallyhouse.functions.payloads import payload_status, extract_string_field
from tallyhouse.functions.times import format_iso_seconds
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.timeline import with_global_position

# Routing attributes, the event type of a refresh request, and the payload field with the table name.
EVENT_TYPE_ATTRIBUTE = "event-type"
TABLE_ATTRIBUTE = "table-name"
REQUEST_EVENT_TYPE = "transform"
TABLE_MEMBER = "table_name"

# Maximum number of messages per subscription pull.
PULL_SIZE = 1000


@dataclass(frozen=True)
class Publisher:
    """Publisher metadata included in the attributes of outgoing events.

    Set ``event_type`` to the request event type to let another warehouse consume the events as requests.
    """

    environment: str = "staging"
    app_name: str = "tallyhouse"
    host: str = "spark"
    event: str = "table-refreshed"
    event_type: str = "refreshed"

    def events(
        self,
        refreshes: DataFrame,
        table_name: Column,
        sent_at: Column,
        id_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Build one message per row of ``refreshes``, with ``id_cols`` as the leading columns.

        The message id is a hash of the table name, send time and ``id_cols``, so consumers can deduplicate.
        """
        attributes = {
            "app-name": self.app_name,
            "app-environment": self.environment.lower(),
            "sent-at": format_iso_seconds(sent_at),
            "app-host": self.host,
            "event": self.event,
            EVENT_TYPE_ATTRIBUTE: self.event_type,
            TABLE_ATTRIBUTE: table_name,
        }
        return refreshes.select(
            *id_cols,
            xxhash64(table_name, sent_at, *id_cols).alias("message_id"),
            sent_at.alias("publish_time"),
            create_map(
                *(lit(item) for pair in attributes.items() for item in pair)
            ).alias("attributes"),
            to_json(struct(table_name.alias(TABLE_MEMBER)))
            .cast("binary")
            .alias("payload"),
        )


def parse_deliveries(messages: DataFrame) -> DataFrame:
    """Parse each delivery into typed columns. ``raw`` is populated only for malformed payloads."""
    payload = col("payload")
    is_valid = col("status") == "ok"
    raw = struct(map_entries("attributes").alias("attributes"), payload)
    return messages.withColumn("status", payload_status(payload)).select(
        "message_id",
        "publish_time",
        col("attributes")[EVENT_TYPE_ATTRIBUTE].alias("event_type"),
        col("attributes")[TABLE_ATTRIBUTE].alias("table_name"),
        "status",
        when(is_valid, extract_string_field(payload, TABLE_MEMBER)).alias(
            "payload_table"
        ),
        octet_length(payload).cast("long").alias("payload_bytes"),
        when(~is_valid, raw).alias("raw"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse and deduplicate messages, counting the ``deliveries`` of each."""
    deliveries = parse_deliveries(messages)
    return deliveries.groupBy(*deliveries.columns).agg(count("*").alias("deliveries"))


def filter_malformed_messages(decoded_messages: DataFrame) -> DataFrame:
    """Return messages with malformed payloads in their original form, with the reason in ``status``."""
    return decoded_messages.filter(col("status") != "ok").select(
        "message_id",
        "publish_time",
        map_from_entries("raw.attributes").alias("attributes"),
        "raw.payload",
        "status",
    )


def is_request() -> Column:
    """Check whether a decoded message is a refresh request, even if its table is unknown."""
    is_table_request = (col("event_type") == REQUEST_EVENT_TYPE) & (
        col("table_name") != ""
    )
    return is_table_request & (col("status") == "ok")


def get_request_deliveries(messages: DataFrame) -> DataFrame:
    """Return the ``message_id``, ``table_name`` and ``publish_time`` of each request delivery."""
    return (
        parse_deliveries(messages)
        .filter(is_request())
        .select("message_id", "table_name", "publish_time")
    )


def get_requestable_models(nodes: DataFrame) -> DataFrame:
    """Return the models that can be refreshed on request, with the ``table_name`` used to request them."""
    eligible = nodes.filter(is_model() & ~has_any_tag(HOURLY_EXCLUDED_TAGS))
    return eligible.select(
        "unique_id",
        col("node_name").alias("table_name"),
        "materialized",
        "min_period_hours",
    )


def filter_by_requestable_models(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the rows whose ``table_name`` matches a model that can be refreshed on request."""
    return lookup_join(
        requests, get_requestable_models(nodes), "table_name", "left_semi"
    )


def route_messages(messages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one decoded row per message, with ``outcome`` set to ``accepted`` or the rejection reason."""
    known_tables = (
        nodes.filter(is_model())
        .groupBy(col("node_name").alias("table_name"))
        .agg(bool_and(has_any_tag(HOURLY_EXCLUDED_TAGS)).alias("_excluded"))
    )
    outcome = (
        when(col("status") != "ok", "bad_payload")
        .when(~col("event_type").eqNullSafe(REQUEST_EVENT_TYPE), "other_event")
        .when(coalesce("table_name", lit("")) == "", "no_table")
        .when(col("_excluded").isNull(), "unknown_table")
        .when(col("_excluded"), "excluded")
        .otherwise("accepted")
    )
    deduplicated = (
        parse_deliveries(messages).drop("payload_table", "payload_bytes").distinct()
    )
    return (
        lookup_join(deduplicated, known_tables, "table_name")
        .withColumn("outcome", outcome)
        .drop("_excluded")
    )


def count_daily_outcomes(routed_messages: DataFrame) -> DataFrame:
    """Count the messages returned by ``route_messages`` per day, outcome and table."""
    day = col("publish_time").cast("date").alias("publish_day")
    return routed_messages.groupBy(day, "outcome", "table_name").agg(
        count("*").alias("messages")
    )


def summarize_pull_batches(messages: DataFrame, size: int = PULL_SIZE) -> DataFrame:
    """Split a backlog into batches of ``size`` in publish order and summarize each batch's requests."""
    requested_table = when(is_request(), col("table_name")).alias("requested")
    backlog = (
        parse_deliveries(messages)
        .select("publish_time", "message_id", requested_table)
        .distinct()
    )
    pull_no = call_function("div", col("position") - 1, lit(size)) + 1
    return (
        with_global_position(backlog, ["publish_time", "message_id"])
        .groupBy(pull_no.alias("pull_no"))
        .agg(
            count("*").alias("messages"),
            min_by("message_id", "position").alias("first_message_id"),
            max_by("message_id", "position").alias("last_message_id"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
            count("requested").alias("requests"),
            count_distinct("requested").alias("requested_tables"),
        )
    )
