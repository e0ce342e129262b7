"""Tests for drift rules, their defaults, and the jobs that persist check failures."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallyhouse.jobs.checks import run_checks, run_configured_checks
from tallyhouse.jobs.history_table import HistoryTable
from tallyhouse.jobs.snapshots import Monitor, run_snapshot_and_checks
from tallyhouse.operators.checks import Check, find_failed_rules, find_violations
from tallyhouse.operators.history import build_state_pairs
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import COUNTER_COLUMNS
from tests.building import april, make_df, make_history_row
from tests.comparing import assert_rows
from tests.stopping import run_with_injected_crashes

TODAY = date(2025, 4, 2)


def make_history(spark, *count_pairs):
    """Build a history with one cohort per (previous, current) row count pair. ``None`` means absent from that run."""
    versions = []
    for row_id, (previous, current) in enumerate(count_pairs):
        versions += [
            make_history_row(row_id, april(1), april(2), previous),
            make_history_row(row_id, april(2), None, current),
        ]
    return make_df(
        spark,
        "counter_history",
        [row for row in versions if row["all_count"] is not None],
    )


@pytest.mark.parametrize(
    "rule, failing, passing",
    [
        (
            {"limit_range": {"all_count": (10, 20)}},
            [(15, 9), (15, 21)],
            [(0, 10), (0, 20), (5, None), (None, 99)],
        ),
        ({"limit_range": {"all_count": (0, None)}}, [(1, -1)], [(1, 0), (1, 2**62)]),
        (
            {"all_diff_limit": 0.25},
            [(4, 5), (4, 3), (0, 0), (0, 1), (4, None)],
            [(100, 124), (100, 76), (None, 1)],
        ),
        ({"all_diff_limit": 1.5}, [(2, 5)], [(4, None), (0, 9)]),
        ({"all_not_decreased": True}, [(2, 1)], [(2, 2), (2, 3), (2, None)]),
        ({"all_not_zero": True}, [(0, 0), (2, 0), (2, None)], [(0, 1), (None, 0)]),
        (
            {"all_diff_limit": 0, "limit_range": {"all_count": (None, None)}},
            [],
            [(1, 99), (1, None)],
        ),
    ],
)
def test_rules_at_boundary_values(spark, rule, failing, passing):
    pairs_df = build_state_pairs(make_history(spark, *failing, *passing))
    failures_df = find_failed_rules(
        pairs_df, [Check(ctl_values_list=["all_count"], **rule)], lit(TODAY)
    )
    assert_rows(failures_df.select("previous_value", "current_value"), failing)


def test_check_overrides_default_without_mutating_it():
    default = Check(
        limit_range={"a": (1, 2), "b": (1, 2)},
        ctl_values_list=["a"],
        all_diff_limit=1,
        all_not_zero=True,
    )
    merged = Check("total", {"b": (5, None)}, ["c"], all_not_zero=False).with_default(
        default
    )
    assert merged.limit_range == {"a": (1, 2), "b": (5, None)}
    assert set(merged.ctl_values_list) == {"a", "c"}
    assert (merged.all_diff_limit, merged.all_not_zero) == (1, False)
    assert Check("month").with_default(default).limit_range["b"] == (1, 2)


def test_checks_with_different_rules_share_one_report(spark):
    checks = [
        Check(
            "month",
            {"all_count": (9, None)},
            ["all_count"],
            0.1,
            True,
            True,
            name="strict",
        ),
        Check(
            "month", ctl_values_list=["client_id"], all_not_zero=True, name="clients"
        ),
        Check(
            "total",
            ctl_values_list=["client_id"],
            all_not_zero=True,
            name="other level",
        ),
        Check(
            "month",
            {"all_count": (9, None)},
            filters=["true OR true", "year(today) < 2025"],
            name="filtered",
        ),
    ]
    report_df = find_violations(
        build_state_pairs(make_history(spark, (10, 0))), checks, lit(TODAY)
    )
    assert_rows(
        report_df.select(
            "check_name", "failed_checks_all_count", "failed_checks_client_id"
        ),
        [
            (
                "strict",
                [
                    "limit_range: [9, None]",
                    "diff_limit: 0.1",
                    "not decreased",
                    "not zero",
                ],
                [],
            ),
            ("clients", [], ["not zero"]),
        ],
    )


def test_passes_when_no_checks_are_defined(spark, tmp_path):
    assert run_checks(
        make_history(spark, (10, 0)), [], TODAY, StoredTable(spark, tmp_path)
    ).passed


def test_rejects_unknown_counter_before_writing(spark, tmp_path):
    failures_table = StoredTable(spark, tmp_path)
    with pytest.raises(ValueError, match="visits"):
        run_checks(
            make_history(spark, (1, 1)),
            [Check(limit_range={"visits": (1, 2)})],
            TODAY,
            failures_table,
        )
    assert not failures_table.exists


def test_rerun_overwrites_failures_for_same_date_only(spark, tmp_path):
    failures_table = StoredTable(spark, tmp_path)
    checks = [Check(ctl_values_list=["all_count"], all_not_zero=True)]
    assert not run_checks(
        make_history(spark, (1, 0)), checks, date(2025, 4, 2), failures_table
    ).passed
    assert (
        run_checks(
            make_history(spark, (1, 0), (2, 0)),
            checks,
            date(2025, 4, 3),
            failures_table,
        ).count
        == 2
    )
    assert run_checks(
        make_history(spark, (1, 1)), checks, date(2025, 4, 3), failures_table
    ).passed
    assert_rows(failures_table.read().select("checked_on"), [(date(2025, 4, 2),)])


def test_configured_checks_report_unknown_counters_and_run_remaining_rules(
    spark, tmp_path
):
    default = {
        "snapshot_name": "s",
        "check_no": 0,
        "ctl_values_list": ["all_count", "visits"],
    }
    check = {
        "snapshot_name": "s",
        "check_no": 1,
        "label": "month",
        "all_not_zero": True,
    }
    rules_df = make_df(spark, "check_rules", [default, check])
    result = run_configured_checks(
        make_history(spark, (1, 0)), rules_df, COUNTER_COLUMNS, TODAY, tmp_path
    )
    assert_rows(result.failures.select("counter", "rule"), [("all_count", "not zero")])
    assert_rows(
        StoredTable(spark, tmp_path / "ignored_rules").read().select("counter"),
        [("visits",)],
    )


def test_monitor_passes_first_run_and_recovers_from_crashes_in_second(spark, tmp_path):
    check = Check(
        "total", {"all_count": (50, None)}, ["all_count"], all_not_decreased=True
    )
    monitor = Monitor("sales", SnapshotSpec({"total": []}), [check])
    assert run_snapshot_and_checks(spark.range(9), monitor, april(1), tmp_path).passed
    assert run_snapshot_and_checks(
        spark.range(1), replace(monitor, name="other"), april(2), tmp_path
    ).passed

    result = run_with_injected_crashes(
        lambda: run_snapshot_and_checks(spark.range(4), monitor, april(2), tmp_path)
    )
    failures_df = result.failures.select("rule", "previous_value", "current_value")
    assert_rows(failures_df, [("limit_range", 9, 4), ("not decreased", 9, 4)])
    history_df = (
        HistoryTable(spark, tmp_path / "sales/history")
        .read()
        .select("all_count", "valid_from", "valid_to")
    )
    assert_rows(history_df, [(9, april(1), april(2)), (4, april(2), None)])
