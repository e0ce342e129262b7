"""Counter history reports: integrity audit, cohort lifecycle, compaction and level reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    when,
)

from tallyhouse.operators.history import (
    COHORT_KEY,
    deduplicate_versions,
    version_timeline,
)
from tallyhouse.operators.skew import repartition_unless_skewed
from tallyhouse.operators.timeline import Timeline


def audit_integrity(history: DataFrame) -> DataFrame:
    """Return cohorts with integrity violations that would distort a drift check, with a count per type.

    Violations are duplicate rows, multiple open versions, versions that do not end after they start
    (``backward``), and versions that start while an earlier one is still valid (``overlapping``).
    """
    timeline = version_timeline(history, "valid_to")
    versions = timeline.per_instant(
        F.max("valid_to").alias("valid_to"), count("*").alias("_copies")
    )
    overlaps = col("_earlier_open") | (col("_earlier_end") > col("valid_from"))
    cohort_stats = (
        _with_prior_version_ends(versions)
        .groupBy(*COHORT_KEY)
        .agg(
            count("*").alias("versions"),
            F.sum(col("_copies") - 1).alias("extra_copies"),
            count_if(col("valid_to").isNull()).alias("open_versions"),
            count_if(col("valid_to") <= col("valid_from")).alias("backward"),
            count_if(overlaps).alias("overlapping"),
        )
    )
    return cohort_stats.filter(
        "open_versions > 1 OR extra_copies > 0 OR backward > 0 OR overlapping > 0"
    )


def cohort_lifecycle(history: DataFrame) -> DataFrame:
    """Classify each cohort as ``new`` (not yet checked for drift), ``active`` or ``vanished``.

    ``comebacks`` counts the versions that started after a gap with no valid version.
    """
    starts_after_gap = ~col("_earlier_open") & (col("_earlier_end") < col("valid_from"))
    all_closed = bool_and(col("valid_to").isNotNull())
    status = (
        when(all_closed, "vanished")
        .when(count("valid_to") == 0, "new")
        .otherwise("active")
    )
    return (
        _with_prior_version_ends(
            version_timeline(history, "valid_to", "all_count").distinct()
        )
        .groupBy(*COHORT_KEY)
        .agg(
            status.alias("status"),
            count("*").alias("versions"),
            F.min("valid_from").alias("first_seen"),
            F.max("valid_from").alias("last_seen"),
            when(all_closed, F.max("valid_to")).alias("vanished_at"),
            count_if(starts_after_gap).alias("comebacks"),
            max_by("all_count", "valid_from").alias("last_all_count"),
        )
    )


def compact_unchanged_versions(
    history: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Merge contiguous versions with identical counters; ``versions`` is the number merged."""
    value_cols = ["valid_to", *counters]
    timeline = (
        version_timeline(history, *value_cols)
        .distinct()
        .with_neighbours(value_cols, _previous=-1)
    )
    extends_previous = col("_previous.valid_to").eqNullSafe(col("valid_from"))
    for counter in counters:
        extends_previous &= col("_previous")[counter].eqNullSafe(col(counter))
    group_start = when(~extends_previous, col("valid_from"))
    versions = timeline.with_running(_earlier_start=(F.max, group_start)).rows
    return (
        versions.groupBy(
            *COHORT_KEY,
            coalesce(group_start, "_earlier_start").alias("_start"),
            *counters
        )
        .agg(
            max_by("valid_to", "valid_from").alias("valid_to"),
            count("*").alias("versions"),
        )
        .select(
            *COHORT_KEY,
            col("_start").alias("valid_from"),
            "valid_to",
            "versions",
            *counters
        )
    )


def reconcile_levels(history: DataFrame, distinct_counter: str) -> DataFrame:
    """Reconcile each run's ``month`` level against its ``total`` level.

    Monthly row counts must sum to the total. The total for ``distinct_counter`` must lie between
    the largest monthly value and the sum of all monthly values.
    """

    def counter_at_level(label: str, counter: str) -> Column:
        return when(col("label") == label, col(counter))

    run_key = ["snapshot_name", "valid_from"]
    total_distinct = counter_at_level("total", distinct_counter)
    month_distinct = counter_at_level("month", distinct_counter)
    run_stats = (
        deduplicate_versions(repartition_unless_skewed(history, run_key))
        .groupBy(*run_key)
        .agg(
            F.max(counter_at_level("total", "all_count")).alias("total_count"),
            count_if(col("label") == "month").alias("months"),
            coalesce(F.sum(counter_at_level("month", "all_count")), lit(0)).alias(
                "month_sum"
            ),
            F.max(total_distinct)
            .between(F.max(month_distinct), F.sum(month_distinct))
            .alias("_possible"),
        )
        .withColumn("diff", col("total_count") - col("month_sum"))
    )
    status = (
        when(col("total_count").isNull(), "no_total")
        .when(col("diff") != 0, "rows_differ")
        .when(~col("_possible"), "distinct_impossible")
        .otherwise("ok")
    )
    return run_stats.withColumn("status", status).drop("_possible")


def _with_prior_version_ends(versions: Timeline) -> DataFrame:
    """Flag whether any earlier version of the cohort is open, and add the latest earlier ``valid_to``."""
    valid_to = col("valid_to")
    return versions.with_running(
        _earlier_open=(F.max, valid_to.isNull()), _earlier_end=(F.max, valid_to)
    ).rows
