"""Drift checks over the counter history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallyhouse.functions.rules import relative_change
from tallyhouse.jobs.checks import run_checks, run_configured_checks, run_nightly_checks
from tallyhouse.operators.check_analysis import (
    backtest_limits,
    change_quantiles,
    top_contributors,
)
from tallyhouse.operators.check_settings import validate_settings, resolve_rules
from tallyhouse.operators.checks import Check, find_failed_rules, summarize_checks
from tallyhouse.operators.history import COHORT_KEY, build_state_pairs
from tallyhouse.plans.settings import (
    MEMBER_EVENTS_MONITOR,
    MONTH_AND_TOTAL,
    MONTH_CHECK,
    MONTH_LIMIT,
    TODAY,
    TOTAL_CHECK,
    TOTAL_LIMIT,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import COUNTER_COLUMNS, read_table, read_tables
from tallyhouse.sources.workspace import new_scratch_path

_PAIR_KEY = [*COHORT_KEY, "previous_from", "current_from"]
_VALUE_COLUMNS = ["previous_value", "current_value"]


def standard_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the cohorts of any snapshot that violate the standard ranges or change limits."""
    total_check = replace(
        TOTAL_CHECK, limit_range={"member_id": (2000, None), **TOTAL_CHECK.limit_range}
    )
    result = run_checks(
        read_table(spark, data_dir, "counter_history"),
        [total_check, MONTH_CHECK],
        TODAY,
        StoredTable(spark, new_scratch_path(spark, "failures")),
        MEMBER_EVENTS_MONITOR.default_check,
    )
    return result.failures.drop("check_name", "checked_on")


def out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters outside an absolute range, labelled as below or above it."""
    ranges = {
        "all_count": (100, 500_000),
        "event_type": (9, None),
        "client_id": (None, 300),
    }
    lower_bound = coalesce(
        *(
            when(col("counter") == name, lit(bounds[0]))
            for name, bounds in ranges.items()
        )
    )
    side = when(col("current_value") < lower_bound, "below").otherwise("above")
    return _run_check(
        spark, data_dir, Check(limit_range=ranges), *_VALUE_COLUMNS, side.alias("side")
    )


def changed_too_much(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters that changed by at least 15%, in cohorts with enough rows and event types."""
    check = Check(
        ctl_values_list=COUNTER_COLUMNS,
        all_diff_limit=MONTH_LIMIT,
        filters=[
            "previous_state.all_count >= 50",
            "current_state.valid_from IS NULL OR current_state.event_type >= 5",
        ],
    )
    change = relative_change(col("previous_value"), col("current_value"))
    return _run_check(spark, data_dir, check, *_VALUE_COLUMNS, change.alias("change"))


def decreased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters that decreased since the previous run, with the size of the decrease."""
    check = Check(ctl_values_list=COUNTER_COLUMNS, all_not_decreased=True)
    decrease = col("previous_value") - col("current_value")
    return _run_check(
        spark, data_dir, check, "row_cohort", *_VALUE_COLUMNS, decrease.alias("lost")
    )


def zero_or_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters that are currently zero or null, including cohorts that no longer exist."""
    check = Check(ctl_values_list=MONTH_AND_TOTAL.counters, all_not_zero=True)
    reason = when(isnull("current_from"), "vanished").when(
        isnull("current_value"), "null"
    )
    return _run_check(
        spark,
        data_dir,
        check,
        *_VALUE_COLUMNS,
        reason.otherwise("zero").alias("reason"),
    )


def rules_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured check's effective rules after merging in its snapshot's defaults."""
    return resolve_rules(read_table(spark, data_dir, "check_rules"))


def faulty_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check configuration errors, including snapshots that have no checks."""
    settings, history = read_tables(spark, data_dir, "check_rules", "counter_history")
    return validate_settings(settings, history, COUNTER_COLUMNS)


def configured_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each snapshot's configured checks and return the persisted failures."""
    settings, history = read_tables(spark, data_dir, "check_rules", "counter_history")
    result = run_configured_checks(
        history, settings, COUNTER_COLUMNS, TODAY, new_scratch_path(spark, "checks")
    )
    return result.failures.select(
        "snapshot_name", "check_no", *_PAIR_KEY[1:], "counter", "rule", *_VALUE_COLUMNS
    )


def snapshot_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass or fail for each snapshot's total (change limit) and monthly (no decrease, non-zero) checks."""
    counters = ["all_count", "event_id"]
    checks = [
        Check("total", ctl_values_list=counters, all_diff_limit=TOTAL_LIMIT),
        Check(
            "month", ctl_values_list=counters, all_not_decreased=True, all_not_zero=True
        ),
    ]
    history = read_table(spark, data_dir, "counter_history")
    return summarize_checks(history, checks, lit(TODAY)).withColumnRenamed(
        "check_name", "label"
    )


def nightly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a week of nightly checks, rerun the last night, and return the failures table."""
    checks = [
        Check(
            name="rows_not_decreased",
            ctl_values_list=["all_count"],
            all_not_decreased=True,
        ),
        Check(
            name="clients_not_zero", ctl_values_list=["client_id"], all_not_zero=True
        ),
    ]
    nightly_times = [datetime(2025, 4, day, 12) for day in range(20, 27)]
    history = read_table(spark, data_dir, "counter_history")
    failures_table = StoredTable(spark, new_scratch_path(spark, "failures"))
    for check_times in (nightly_times, nightly_times[-1:]):
        run_nightly_checks(history, checks, check_times, failures_table)
    return failures_table.read().select(
        "checked_at", "check_name", *_PAIR_KEY, *_VALUE_COLUMNS
    )


def limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of six candidate change limits would have triggered."""
    return backtest_limits(
        read_table(spark, data_dir, "counter_history"), [5, 10, 15, 25, 50, 90]
    )


def usual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each counter's change between runs, as a basis for setting limits."""
    history = read_table(spark, data_dir, "counter_history")
    return change_quantiles(
        history, COUNTER_COLUMNS, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def failing_month_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five clients by absolute row count change for each month that drifted during April."""
    events = read_table(spark, data_dir, "member_events")
    previous_at = datetime(2025, 4, 1)
    current_at = datetime(2025, 4, 30)
    ranked = top_contributors(
        events, "event_month", "client_id", previous_at, current_at, MONTH_LIMIT, top=5
    )
    return ranked.withColumnRenamed("rank", "client_rank")


def _run_check(
    spark: SparkSession, data_dir: str, check: Check, *shown: Column | str
) -> DataFrame:
    state_pairs = build_state_pairs(read_table(spark, data_dir, "counter_history"))
    return find_failed_rules(
        state_pairs, [check], lit(TODAY), described_by=["row_cohort"]
    ).select(*_PAIR_KEY, "counter", *shown)
