"""Group drift failures into incidents, so that each root cause raises a single alert.

Failures are grouped if they occur on the same day, have the same shape, and share an upstream node
whose downstream failure rate that day is far above both the historical rate and the rate elsewhere that
day. Each failure is assigned to its most likely root cause; failures are never compared pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.rules import (
    limit_for_label,
    reaches_change_limit,
    relative_change,
)
from tallyhouse.functions.times import month_start
from tallyhouse.operators.history import version_timeline
from tallyhouse.operators.lineage import find_ancestors
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.tables import COUNTER_COLUMNS
from tallyhouse.sources.workspace import materialize

# Minimum log-likelihood ratio for a suspect node: a common cause makes its failures e**3 (about 20) times as likely.
MIN_EVIDENCE = 3.0

# A common cause affects most downstream snapshots, so a high-fan-out node with a few unrelated failures is not flagged.
MIN_AFFECTED_RATIO = 0.8

_FAILURE_KEYS = ["snapshot_name", "day", "shape"]
_SUSPECT_KEYS = ["day", "shape", "ancestor_id"]


def find_drift_incidents(
    history: DataFrame, nodes: DataFrame, total_limit: float, level_limit: float
) -> DataFrame:
    """Assign each row of ``find_drift_failures`` (one per snapshot and ``day``) to an incident.

    ``suspected_cause`` is the upstream node shared by the incident's ``snapshots``, or null for an
    isolated failure. ``raises_alert`` is true on exactly one row of each incident.
    """
    failures = materialize(find_drift_failures(history, total_limit, level_limit))
    snapshots = nodes.filter(col("resource_type") == "snapshot")
    snapshot_names = snapshots.select(
        "unique_id", col("node_name").alias("snapshot_name")
    )
    ancestors = (
        lookup_join(find_ancestors(nodes, of=snapshots), snapshot_names, "unique_id")
        .groupBy("snapshot_name", "ancestor_id")
        .agg(F.min("distance").alias("distance"))
    )
    runs = (
        history.select("snapshot_name", col("valid_to").cast("date").alias("day"))
        .dropna()
        .distinct()
    )

    candidates = lookup_join(
        failures.select(*_FAILURE_KEYS), ancestors, "snapshot_name", "inner"
    )
    root_causes = _select_root_causes(
        candidates, _find_suspect_nodes(candidates, failures, runs, ancestors)
    )
    incident_id = xxhash64("day", "shape", coalesce("suspected_cause", "snapshot_name"))
    assigned_failures = materialize(
        lookup_join(failures, root_causes, _FAILURE_KEYS).withColumn(
            "incident_id", incident_id
        )
    )
    incidents = assigned_failures.groupBy("incident_id").agg(
        F.count("*").alias("snapshots"), F.min("snapshot_name").alias("_speaker")
    )
    return lookup_join(assigned_failures, incidents, "incident_id").select(
        "incident_id",
        *failures.columns,
        when(col("snapshots") > 1, col("suspected_cause")).alias("suspected_cause"),
        "snapshots",
        (col("snapshot_name") == col("_speaker")).alias("raises_alert"),
    )


def find_drift_failures(
    history: DataFrame,
    total_limit: float,
    level_limit: float,
    counters: Sequence[str] = COUNTER_COLUMNS,
) -> DataFrame:
    """Return ``shape``, ``cohorts`` and ``largest_change`` for each snapshot and day on which any counter drifted.

    The shape names the first of ``counters`` that drifted and its direction, e.g. ``all_count loss`` or
    ``client_id surge``: losing rows also lowers the distinct counts, which is not a separate failure.
    A deleted cohort counts as a loss, but a null counter does not. The current and previous months
    are still incomplete and are skipped, and a count that only reverts to its pre-failure value is
    not a new failure.
    """
    versions = version_timeline(
        history, "valid_to", "label", "event_month", *counters
    ).distinct()
    transitions = versions.with_neighbours(counters, _previous=-1, _next=1).rows
    valid_to = col("valid_to")
    limit = limit_for_label(col("label"), total_limit, level_limit)
    has_successor = (col("_next.valid_from") <= valid_to).eqNullSafe(True)

    def detect_drift(rank: int, counter: str) -> Column:
        prev_count = col("_previous")[counter]
        count = col(counter)
        next_count = when(has_successor, col("_next")[counter])
        is_measured = count.isNotNull() & (next_count.isNotNull() | ~has_successor)
        shape = (
            when(next_count > count, f"{counter} surge")
            .otherwise(f"{counter} loss")
            .alias("shape")
        )
        has_drifted = (
            ~count.eqNullSafe(next_count)
            & reaches_change_limit(count, next_count, limit)
            & reaches_change_limit(prev_count, next_count, limit)
        )
        change = relative_change(count, next_count).alias("by")
        return when(
            is_measured & has_drifted, struct(lit(rank).alias("rank"), shape, change)
        )

    is_incomplete_month = (
        col("event_month") >= add_months(month_start(valid_to), -1)
    ).eqNullSafe(True)
    first_drift = coalesce(
        *(detect_drift(rank, counter) for rank, counter in enumerate(counters))
    )
    return (
        transitions.filter((valid_to > col("valid_from")) & ~is_incomplete_month)
        .select(
            "snapshot_name",
            valid_to.cast("date").alias("day"),
            first_drift.alias("drift"),
        )
        .dropna()
        .groupBy("snapshot_name", "day")
        .agg(
            F.min(struct("drift.rank", -col("drift.by"), "drift.shape"))["shape"].alias(
                "shape"
            ),
            F.count("*").alias("cohorts"),
            F.max("drift.by").alias("largest_change"),
        )
    )


def _find_suspect_nodes(
    candidates: DataFrame, failures: DataFrame, runs: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Find nodes with multiple downstream failures of the same day and shape, more than expected by chance."""
    downstream_failures = candidates.groupBy(*_SUSPECT_KEYS).agg(
        F.count("*").alias("failed"), avg("distance").alias("mean_distance")
    )
    downstream_failures = materialize(downstream_failures.filter(col("failed") > 1))
    downstream_snapshots = lookup_join(
        ancestors,
        downstream_failures.select("day", "ancestor_id").distinct(),
        "ancestor_id",
        "inner",
    )
    downstream_runs = lookup_join(
        downstream_snapshots, runs, ["snapshot_name", "day"], "left_semi"
    )
    node_stats = downstream_failures
    for df, join_keys, count_column in [
        (downstream_runs, ["day", "ancestor_id"], "ran"),
        (runs, ["day"], "ran_that_day"),
        (failures, ["day", "shape"], "failed_that_day"),
        (failures, ["shape"], "failed_ever"),
    ]:
        node_stats = lookup_join(
            node_stats,
            df.groupBy(join_keys).agg(F.count("*").alias(count_column)),
            join_keys,
        )
    background_rate = (col("failed_that_day") - col("failed")) / (
        col("ran_that_day") - col("ran") + 1
    )
    baseline_rate = greatest(
        background_rate, col("failed_ever") / (runs.agg(F.count("*")).scalar() + 1)
    )
    evidence = _log_likelihood_ratio(col("failed"), col("ran"), col("usual_rate"))
    return (
        node_stats.withColumn("usual_rate", baseline_rate)
        .withColumn("evidence", evidence)
        .filter(evidence >= MIN_EVIDENCE)
    )


def _select_root_causes(candidates: DataFrame, suspects: DataFrame) -> DataFrame:
    """Select each failure's top suspect, excluding nodes flagged only for failures that higher-ranked ones explain."""
    scored_candidates = materialize(
        lookup_join(candidates, suspects, _SUSPECT_KEYS, "inner")
    )

    def select_top_suspect(df: DataFrame) -> DataFrame:
        top_suspect = F.min(struct(-col("evidence"), "mean_distance", "ancestor_id"))
        return df.groupBy(*_FAILURE_KEYS).agg(
            top_suspect["ancestor_id"].alias("ancestor_id")
        )

    attributed_count = zeroifnull("count")
    attributed_evidence = _log_likelihood_ratio(
        attributed_count,
        col("ran") - col("failed") + attributed_count,
        col("usual_rate"),
    )
    candidates_with_counts = lookup_join(
        scored_candidates,
        select_top_suspect(scored_candidates).groupBy(*_SUSPECT_KEYS).count(),
        _SUSPECT_KEYS,
    )
    return select_top_suspect(
        candidates_with_counts.filter(
            (attributed_count == 0) | (attributed_evidence > 0)
        )
    ).withColumnRenamed("ancestor_id", "suspected_cause")


def _log_likelihood_ratio(
    failure_count: Column, run_count: Column, baseline_rate: Column
) -> Column:
    """Return the log-likelihood ratio of a common cause versus the baseline; 0 if the baseline rate is at least as high."""
    rate = greatest(try_divide(failure_count, run_count), lit(MIN_AFFECTED_RATIO))
    success_term = when(
        failure_count < run_count,
        (run_count - failure_count) * log((1 - rate) / (1 - baseline_rate)),
    ).otherwise(0.0)
    return when(
        rate > baseline_rate, failure_count * log(rate / baseline_rate) + success_term
    ).otherwise(0.0)
