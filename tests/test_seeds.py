"""Tests for loading CSV seeds. The malformed lines are synthetic test data."""

import base64
import csv
from datetime import date, datetime

import pytest

from tallyhouse.jobs.seeds import load_seed_files
from tallyhouse.sources.seeds import parse_lines, read_lines
from tests.building import make_df
from tests.comparing import assert_rows


def make_lines_df(spark, *lines):
    return make_df(
        spark,
        "owner_csv_lines",
        [("file", line_no, text) for line_no, text in enumerate(lines, start=1)],
    )


@pytest.mark.parametrize(
    "delimiter, quoting", [(",", csv.QUOTE_MINIMAL), ("|", csv.QUOTE_ALL)]
)
def test_csv_writer_output_round_trips(spark, tmp_path, delimiter, quoting):
    types = ["binary", "string", "bigint", "double", "boolean", "date", "timestamp_ntz"]
    rows = [
        (
            b"\x00\xff",
            ' "a", b|c\\ ',
            -7,
            1.5e-9,
            True,
            date(2024, 2, 29),
            datetime(2025, 3, 9, 2, 30, 0, 1),
        ),
        (
            b"abc",
            'é"' * 50_000,
            10**17,
            -2.0,
            False,
            date(1, 1, 1),
            datetime(1970, 1, 1),
        ),
        (b"x", None, None, None, None, None, None),
    ]
    path = tmp_path / "seed.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        encoded_rows = [(base64.b64encode(row[0]).decode(), *row[1:]) for row in rows]
        csv.writer(file, delimiter=delimiter, quoting=quoting).writerows(
            [types, *encoded_rows]
        )

    column_types = {f"a_{name}": name for name in types}
    seed = load_seed_files(
        spark, [str(path)], "all_types", column_types, str(tmp_path), delimiter
    )
    assert seed.rejected.isEmpty()
    assert_rows(spark.table("seeds.all_types").select(*column_types), rows)


def test_rejected_lines_include_rejection_reason(spark):
    expected_reasons = {
        '"open,1': "bad_quotes",
        '"AA=="x,1': "bad_quotes",
        "AA==": "wrong_field_count",
        "AA==,1,": "wrong_field_count",
        "AA,1": "bad_value: id",
        "AA==, 1": "bad_value: quota",
        "AA==,1\n": "bad_value: quota",
    }
    seed = parse_lines(
        make_lines_df(spark, "id,quota", "", '"",', *expected_reasons),
        {"id": "binary", "quota": "bigint"},
    )
    assert_rows(
        seed.rejected.select("line_text", "rejected_for"), expected_reasons.items()
    )
    assert_rows(seed.loaded, [("file", 3, None, None)])


def test_reload_overwrites_seed_even_when_schema_changes(spark, tmp_path):
    path = tmp_path / "seed.csv"
    for text, column_types in (
        ("n\n1\n2\n", {"n": "bigint"}),
        ("n,tier\n3,gold\n", {"n": "bigint", "tier": "string"}),
    ):
        path.write_text(text)
        load_seed_files(spark, [str(path)], "tiers", column_types, str(tmp_path))
    assert_rows(spark.sql("SELECT n, tier FROM seeds.tiers"), [(3, "gold")])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 3001))
        )
    lines_df = read_lines(session, [str(tmp_path)]).select("line_no", "line_text")
    assert_rows(lines_df, [(line_no, str(line_no)) for line_no in range(1, 3001)] * 2)


@pytest.mark.parametrize(
    "column_types, delimiter",
    [({"a": "geography"}, ","), ({"line_no": "bigint"}, ","), ({"a": "string"}, '"')],
)
def test_invalid_parse_options_are_rejected(spark, column_types, delimiter):
    with pytest.raises(ValueError):
        parse_lines(make_lines_df(spark), column_types, delimiter)
