"""Tests for parsing incoming messages and serializing outgoing ones. The malformed payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, current_timestamp

from tallyhouse.jobs.messages import run_decode
from tallyhouse.operators.messages import (
    REQUEST_EVENT_TYPE,
    Publisher,
    get_request_deliveries,
    summarize_pull_batches,
    parse_deliveries,
)
from tallyhouse.sources.broker import from_records, to_records
from tallyhouse.sources.stored import StoredTable
from tests.building import april, make_df, make_request
from tests.comparing import assert_rows

EDGE_CASE_PAYLOADS = [
    *(
        b"",
        b" ",
        b"1 2",
        b"1,2",
        b'1,"a":2',
        b"{}x",
        b"[1,]",
        b"01",
        b"1.",
        b"+1",
        b"-",
        b"1e999",
        b"nul",
    ),
    *(
        b"NaN",
        b"-Infinity",
        b"/**/1",
        b"{a:1}",
        b'"\\x"',
        b'"\t"',
        b'"\\u12"',
        b"\xef\xbb\xbf{}",
        b"{}\x00",
    ),
    *(
        b"\xc0\xaf",
        b'"\xed\xa0\x80"',
        b"9" * 2000,
        b"[" * 300 + b"]" * 300,
        b'1,"complete":true}',
    ),
    *(
        b'{"table_name": null}',
        b'{"table_name": ["a"]}',
        b'[{"table_name": "a"}]',
        b'{"table\\u005fname": "a"}',
    ),
    *(
        b'{"table_name": "a", "table_name": 1}',
        b'{"table_name": {"x": 1, "x": 2}, "table_name": "b"}',
    ),
    *(
        b'{"table_name": ""}',
        b'{"table_name": "null"}',
        b'{"table_name": "7"}',
        b'{"table_name": 1e999}',
    ),
    *(
        b'{"a": 01}',
        b'{"a": 1,}',
        b'{"a": -}',
        b'{"a": "\n"}',
        b'{"a": "\\"}',
        b'{"a": 1}\x85',
        b'{"a": True}',
    ),
    b'{"' + b"k" * 100_000 + b'": "' + b"v" * 1_000_000 + b'", "table_name": "long"}',
]


def reference_decode_payload(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        return "bad_encoding", None
    except ValueError:
        return "bad_json", None
    table_name = value.get("table_name") if isinstance(value, dict) else None
    return "ok", table_name if isinstance(table_name, str) else None


def test_payload_parsing_matches_strict_json_parser(spark):
    rng = random.Random(1)
    tokens = [
        b"{",
        b"}",
        b"[",
        b"]",
        b",",
        b":",
        b" ",
        b'"',
        b"1",
        b"true",
        b'"a"',
        b'{"table_name":',
    ]
    payloads = EDGE_CASE_PAYLOADS + [
        b"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    messages = [
        make_request(message_id, "t", april(1), payload)
        for message_id, payload in enumerate(payloads)
    ]
    decoded_df = parse_deliveries(make_df(spark, "refresh_messages", messages))
    expected = [
        (message_id, *reference_decode_payload(payload))
        for message_id, payload in enumerate(payloads)
    ]
    assert_rows(decoded_df.select("message_id", "status", "payload_table"), expected)


@pytest.mark.parametrize(
    "payload, table",
    [
        (b'{"' + b"k" * 100_000 + b'": [1], "table_name": "kept"}', "kept"),
        (
            b'{"table_name": "kept", "a": {"' + b"\\n" * 100_000 + b'" : "\\":"}}',
            "kept",
        ),
        (b'{"a": [], "table_name": "' + b"v" * 100_000 + b'"}', "v" * 100_000),
        (b'{"table_name":' + b"[" * 100_000 + b"]" * 100_000 + b"}", None),
        (
            b'{"table_name":' * 100_000
            + b'"deep"'
            + b"}" * 99_999
            + b', "table_name": "last"}',
            "last",
        ),
    ],
    ids=["long name", "long escaped name", "long value", "deep array", "deep object"],
)
def test_decodes_large_and_deeply_nested_payloads(spark, tmp_path, payload, table):
    decoded_df = run_decode(
        make_df(spark, "refresh_messages", [make_request(1, "t", april(1), payload)]),
        tmp_path,
    )
    assert_rows(decoded_df.select("status", "payload_table"), [("ok", table)])


def test_malformed_messages_are_deduplicated_and_quarantined_unchanged(spark, tmp_path):
    malformed = make_request(2, "t", april(1), b"\xff")
    run_decode(
        make_df(
            spark,
            "refresh_messages",
            [make_request(1, "t", april(1)), malformed, malformed],
        ),
        tmp_path,
    )
    (quarantined,) = StoredTable(spark, tmp_path / "quarantine").read().collect()
    assert quarantined.asDict() == {**malformed, "status": "bad_encoding"}


def test_pull_batches_are_ordered_by_publish_time_then_id(spark):
    backlog = [
        make_request(9, "a", april(1)),
        make_request(3, "a", april(2)),
        make_request(4, "", april(2)),
    ]
    backlog += [make_request(5, "b", april(2)), make_request(1, "c", april(3))]
    assert_rows(
        summarize_pull_batches(
            make_df(spark, "refresh_messages", backlog[::-1] * 2), size=2
        ),
        [
            (1, 2, 9, 3, april(1), april(2), 2, 1),
            (2, 2, 4, 5, april(2), april(2), 1, 1),
            (3, 1, 1, 1, april(3), april(3), 1, 1),
        ],
    )


def test_published_event_can_be_parsed_as_request(spark):
    refreshes_df = make_df(
        spark, "name string, at timestamp_ntz", [('é "q"', april(1, 2, 3, 999_999))]
    )
    events_df = Publisher("Production", event_type=REQUEST_EVENT_TYPE).events(
        refreshes_df, col("name"), col("at")
    )
    (event,) = events_df.collect()
    assert json.loads(event.payload) == {"table_name": 'é "q"'}
    assert event.attributes["app-environment"] == "production"
    assert event.attributes["sent-at"] == "2025-04-01T02:03:00+00:00"
    assert_rows(get_request_deliveries(events_df).select("table_name"), [('é "q"',)])


def test_messages_round_trip_through_broker_records(spark):
    message = make_request(7, "é", april(1), b"\xff")
    records_df = to_records(make_df(spark, "refresh_messages", [message])).selectExpr(
        "*",
        "0 AS partition",
        "7L AS offset",
        "TIMESTAMP '2025-04-01 00:00:00Z' AS timestamp",
    )
    assert from_records(records_df).first().asDict() == message


def test_reads_records_with_null_value_or_duplicate_headers(spark):
    schema = "partition int, offset bigint, value binary, headers array<struct<key: string, value: binary>>"
    records_df = make_df(
        spark,
        schema,
        [(0, 1, None, None), (1, 1, b"{}", [("a", b"first"), ("a", b"last")])],
    )
    empty_row, duplicate_header_row = from_records(
        records_df.withColumn("timestamp", current_timestamp())
    ).collect()
    assert (empty_row.attributes, empty_row.payload) == ({}, b"")
    assert duplicate_header_row.attributes == {"a": "last"}
    assert empty_row.message_id != duplicate_header_row.message_id
