"""Tests that approximate results are within tolerance of the exact values in every row."""

import math

import pytest

from tallyhouse.plans import (
    catalog,
    catalog_sql,
    checks,
    checks_sql,
    snapshots,
    snapshots_sql,
)
from tests.comparing import run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_estimated_and_exact(estimates_df, exact_sql, data_dir, key_length):
    """Pair estimated and exact values by key. Both results must have the same keys, with no duplicates."""
    estimated_rows, (_, exact_rows) = estimates_df.collect(), run_sql(
        exact_sql, data_dir
    )
    exact_by_key = {row[:key_length]: row[key_length:] for row in exact_rows}
    assert len(estimated_rows) == len(exact_by_key)
    return [
        (row[key_length:], exact_by_key.pop(row[:key_length])) for row in estimated_rows
    ]


@pytest.mark.parametrize(
    "plan, exact_sql, key_length",
    [
        (snapshots.estimated_snapshot, snapshots_sql.EXACT_MONTH_TYPE_COUNTERS, 3),
        (snapshots.rolling_counters, snapshots_sql.EXACT_ROLLING_COUNTERS, 2),
    ],
    ids=["snapshot", "rolling"],
)
def test_row_counts_are_exact_and_distinct_counts_within_five_percent(
    spark, data_dir, plan, exact_sql, key_length
):
    for estimated, exact in pair_estimated_and_exact(
        plan(spark, data_dir), exact_sql, data_dir, key_length
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05)


def test_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    estimates_df = catalog.shared_events(spark, data_dir)
    for estimated, exact in pair_estimated_and_exact(
        estimates_df, catalog_sql.EXACT_SHARED_EVENTS, data_dir, 2
    ):
        origin_count, rebuilt_count, shared_count = exact
        assert estimated == pytest.approx(
            exact, abs=0.05 * (origin_count + rebuilt_count - shared_count)
        )
        assert 0 <= estimated[2] <= min(estimated[:2])


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates_df = checks.usual_changes(spark, data_dir)
    for (count, *quantiles), (changes,) in pair_estimated_and_exact(
        estimates_df, checks_sql.SORTED_CHANGES, data_dir, 2
    ):
        assert count == len(changes)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            allowed_range = changes[
                math.floor((probability - 0.005) * count) : math.ceil(
                    (probability + 0.005) * count
                )
            ]
            assert allowed_range[0] <= estimate <= allowed_range[-1]
