"""Tests for comparing two arbitrary tables."""

from tallyhouse.jobs.comparison import run_comparison
from tallyhouse.operators.comparison import compare_tables, find_mismatched_keys
from tests.building import make_df
from tests.comparing import assert_rows


def test_comparison_logs_differences(spark):
    log_lines = []
    origin_df = spark.range(1500).selectExpr("id", "CAST(NULL AS STRING) AS note")
    run_comparison(
        origin_df,
        spark.range(750).selectExpr("id", "id AS extra"),
        "old with new",
        log_lines.append,
    )
    assert log_lines == [
        "Comparing old with new",
        "  rows     origin 1,500, rebuilt 750: origin has 750 more",
        "  bytes    origin 12,000, rebuilt 12,000: ok",
        "  columns  origin 2, rebuilt 2: missing note",
    ]


def test_logical_size_supports_nested_and_wide_schemas(spark):
    nested_df = spark.sql(
        "SELECT array('é', NULL) AS `a.b`, map(1, true) AS m, named_struct('d', DATE '2025-01-01') AS s"
    )
    wide_df = spark.range(2).selectExpr(*(f"id AS c{i}" for i in range(900)))
    sizes_df = (
        compare_tables(nested_df, wide_df)
        .filter("metric = 'bytes'")
        .select("origin_value", "rebuilt_value")
    )
    assert_rows(sizes_df, [((2 + 2) + (8 + 1) + 8, 2 * 900 * 8)])


def test_detects_all_row_mismatch_types(either_spark):
    origin_rows = [
        ("same", None, 1),
        ("gone", 1, 1),
        ("twice", 1, 1),
        ("edit", 1, 1),
        ("swap", 1, 2),
        ("swap", 2, 1),
    ]
    rebuilt_rows = [
        ("same", None, 1),
        ("new", 1, 1),
        ("edit", 1, None),
        ("swap", 1, 1),
        ("swap", 2, 2),
    ]
    rebuilt_rows += [("twice", 1, 1)] * 2
    input_dfs = [
        make_df(either_spark, "key string, a int, b int", rows)
        for rows in (origin_rows, rebuilt_rows)
    ]
    assert_rows(
        find_mismatched_keys(*input_dfs, ["key"], ["a", "b"]),
        [
            ("gone", "only_origin", 1, 0, []),
            ("new", "only_rebuilt", 0, 1, []),
            ("twice", "repeats_differ", 1, 2, []),
            ("edit", "values_differ", 1, 1, ["b"]),
            ("swap", "values_differ", 2, 2, []),
        ],
    )
