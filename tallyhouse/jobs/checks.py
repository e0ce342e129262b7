"""Run drift checks and persist their failures. Rerunning for the same date overwrites that date's failures."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import as_utc, format_date
from tallyhouse.operators.check_settings import evaluate_rules, resolve_rules
from tallyhouse.operators.checks import Check, find_failed_rules, find_violations
from tallyhouse.operators.history import state_pairs_as_of, build_state_pairs
from tallyhouse.sources.stored import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The persisted failures and failure count of a check run."""

    failures: DataFrame
    count: int

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return self.count == 0


def store_failures(
    failures_df: DataFrame, failures_table: StoredTable, check_date: date
) -> CheckResult:
    """Overwrite only the ``check_date`` partition with ``failures_df``, adding ``checked_on``, and log the result."""
    partition = check_date.isoformat()
    # Pass the partition as a column so that an empty partition creates no directory.
    failures_table.write(
        failures_df.withColumn("checked_on", lit(check_date)),
        lit(partition),
        replacing=[partition],
    )
    return _build_check_result(failures_table, [partition])


def run_checks(
    history_df: DataFrame,
    checks: Sequence[Check],
    check_date: date,
    failures_table: StoredTable,
    default_check: Check = Check(),
) -> CheckResult:
    """Check the latest counters of every snapshot in ``history_df`` and persist the violating cohorts.

    Checks that reference a column missing from the history are rejected before execution.
    """
    resolved_checks = [check.with_default(default_check) for check in checks]
    return store_failures(
        find_violations(
            build_state_pairs(history_df), resolved_checks, lit(check_date)
        ),
        failures_table,
        check_date,
    )


def run_configured_checks(
    history_df: DataFrame,
    settings: DataFrame,
    counters: Sequence[str],
    check_date: date,
    output_dir: str,
) -> CheckResult:
    """Run the checks configured for each snapshot in the ``settings`` table.

    Failures are written to the ``failures`` table in ``output_dir``. Rules that reference unknown
    counters are skipped and reported in the ``ignored_rules`` table.
    """
    spark = history_df.sparkSession
    partition = check_date.isoformat()
    active_rules_df = resolve_rules(settings)
    ignored_rules_table = StoredTable(spark, f"{output_dir}/ignored_rules")
    if ignored_count := ignored_rules_table.overwrite(
        active_rules_df.filter(~col("counter").isin(*counters)), partition
    ).count():
        logger.warning(
            "%d rules name unknown counters; see %s/ignored_rules.",
            ignored_count,
            output_dir,
        )
    failures_df = evaluate_rules(
        build_state_pairs(history_df), active_rules_df, counters, check_date
    )
    return store_failures(
        failures_df, StoredTable(spark, f"{output_dir}/failures"), check_date
    )


def run_nightly_checks(
    history_df: DataFrame,
    checks: Sequence[Check],
    check_times: Sequence[datetime],
    failures_table: StoredTable,
) -> CheckResult:
    """Check the history as of each of ``check_times`` in one pass and persist the failures, partitioned by date."""
    failures_df = find_failed_rules(
        state_pairs_as_of(history_df, check_times),
        checks,
        today=col("checked_at").cast("date"),
    )
    partitions = sorted(
        {as_utc(check_time).date().isoformat() for check_time in check_times}
    )
    failures_table.write(
        failures_df, format_date(col("checked_at")), replacing=partitions
    )
    return _build_check_result(failures_table, partitions)


def _build_check_result(
    failures_table: StoredTable, partitions: Sequence[str]
) -> CheckResult:
    failures_df = failures_table.read(partitions)
    result = CheckResult(failures_df, failures_df.count())
    if result.passed:
        logger.info("The checks of %s passed.", ", ".join(partitions))
    else:
        logger.warning(
            "The checks of %s failed with %d rows.", ", ".join(partitions), result.count
        )
    return result
