"""Reference time and monitoring settings shared by the built-in plans."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.snapshots import Monitor
from tallyhouse.operators.checks import Check
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.sources.tables import read_table

# The export timestamp, which the plans use as the current time.
NOW = datetime(2025, 4, 30, 12)
TODAY = NOW.date()

# Drift thresholds (relative change) for the total and for a single month.
TOTAL_LIMIT = 0.1
MONTH_LIMIT = 0.15

BOOKED_MONTH = {"event_month": "trunc(date(event_month), 'month')"}

MONTH_AND_TOTAL = SnapshotSpec(
    levels={"month": ["event_month"], "total": []},
    distinct=["event_id", "client_id", "event_type"],
    computed=BOOKED_MONTH,
)

# The last three years, excluding the current and previous months, which are still receiving data.
SETTLED_MONTHS = (
    "previous_state.event_month >= add_months(trunc(today, 'month'), -36)",
    "previous_state.event_month < add_months(trunc(today, 'month'), -1)",
)

TOTAL_CHECK = Check(
    "total",
    {"event_type": (9, None), "event_id": (3000, None)},
    all_diff_limit=TOTAL_LIMIT,
)
MONTH_CHECK = Check("month", all_diff_limit=MONTH_LIMIT, filters=SETTLED_MONTHS)

MEMBER_EVENTS_MONITOR = Monitor(
    name="member_events_ctl_snapshot",
    spec=replace(MONTH_AND_TOTAL, filters=["date(event_date) <= date(snapshot_time)"]),
    checks=[TOTAL_CHECK, MONTH_CHECK],
    default_check=Check(ctl_values_list=MONTH_AND_TOTAL.counters),
)


def live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``member_events``, excluding soft-deleted rows."""
    return read_table(spark, data_dir, "member_events").filter("deleted_at IS NULL")
