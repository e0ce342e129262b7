"""Tests for the physical plan properties that large-scale runs depend on."""

import re

import pytest

from tallyhouse.plans import checks, history, snapshots
from tests.comparing import executed_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    """Return a function that gets the physical plan with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return lambda plan: executed_plan(plan(session, sample_dir))


def test_snapshot_uses_single_scan_with_column_pruning_and_filter_pushdown(plan_of):
    (scan,) = re.findall("FileScan .*", plan_of(snapshots.month_and_total))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", scan)[1]
    assert (
        "IsNull(deleted_at)" in pushed_filters
        and "LessThan(event_date" in pushed_filters
    )
    assert "detail" not in scan and "member_id" not in scan


def test_extra_levels_add_no_scans_or_shuffles(plan_of):
    plan = plan_of(snapshots.many_levels)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "SinglePartition" not in plan


def test_check_shuffles_only_compared_versions(plan_of):
    plan = plan_of(checks.changed_too_much)
    assert plan.count("Exchange") == 2
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert "row_cohort" not in plan


@pytest.mark.parametrize(
    "report",
    [history.damaged_cohorts, history.cohort_lifecycles, history.reconciled_levels],
)
def test_history_report_uses_single_shuffle(plan_of, report):
    assert plan_of(report).count("Exchange") == 1
