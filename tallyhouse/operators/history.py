"""Merge, prune and query slowly changing dimension (SCD Type 2) history tables.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), and is open while
``valid_to`` is null. In a counter history, a cohort is keyed by ``snapshot_name`` and ``row_id``
and has one version per run.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import instant, subtract_months
from tallyhouse.operators.skew import detect_hot_keys, lookup_join
from tallyhouse.operators.timeline import Timeline

COHORT_KEY = ("snapshot_name", "row_id")

# Closed versions are kept for two calendar months.
RETENTION_MONTHS = 2


def deduplicate_versions(
    history: DataFrame, key: Sequence[str] = COHORT_KEY
) -> DataFrame:
    """Deduplicate on ``key`` and ``valid_from``, leaving one row per version."""
    return history.dropDuplicates([*key, "valid_from"])


def version_timeline(history: DataFrame, *columns: str) -> Timeline:
    """Build a per-cohort timeline of ``columns``, ordered by ``valid_from``."""
    return Timeline.of(
        history.select(*COHORT_KEY, "valid_from", *columns), COHORT_KEY, "valid_from"
    )


def as_open_versions(state: DataFrame, updated_at: str = "updated_at") -> DataFrame:
    """Convert the rows of ``state`` to open versions that start at their update time."""
    null_valid_to = lit(None).cast(state.schema[updated_at].dataType)
    return state.withColumns({"valid_from": col(updated_at), "valid_to": null_valid_to})


def merge_state(
    history: DataFrame,
    state: DataFrame,
    key: Sequence[str],
    run_at: datetime,
    updated_at: str = "updated_at",
    close_deleted: bool = True,
) -> DataFrame:
    """Merge ``state`` into ``history`` using ``merge_open_versions`` and return the full history."""
    closed = history.filter("valid_to IS NOT NULL")
    existing = history.filter("valid_to IS NULL")
    merged = merge_open_versions(
        existing, closed, state, key, run_at, updated_at, close_deleted
    )
    return closed.unionByName(merged, allowMissingColumns=True)


def merge_open_versions(
    existing: DataFrame,
    closed: DataFrame,
    state: DataFrame,
    key: Sequence[str],
    run_at: datetime,
    updated_at: str = "updated_at",
    close_deleted: bool = True,
) -> DataFrame:
    """Merge a table's full ``state`` into the ``existing`` open versions. Duplicate keys in ``state`` are an error.

    A row supersedes its key's open version if its update time is newer, and starts a version if none
    is open. With ``close_deleted``, open versions whose key is missing from ``state`` are closed at
    ``run_at``. A version starts at its update time, or at ``run_at`` if it would otherwise overlap an
    earlier version, e.g. when a key with a ``closed`` version reappears unchanged.
    """
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    update_time = col(updated_at)
    sides = {
        "held": existing,
        "incoming": as_open_versions(state, updated_at),
        "past": closed.groupBy(*key).agg(F.max(valid_to).alias("valid_to")),
    }
    is_existing = col("_side") == "held"
    is_incoming = col("_side") == "incoming"
    key_window = Window.partitionBy(*key)
    window_cols = {
        "_arrivals": count_if(is_incoming).over(key_window),
        "_new_change": F.max(when(is_incoming, update_time)).over(key_window),
        "_held_change": F.max(
            when(is_existing, coalesce(update_time, valid_from))
        ).over(key_window),
        "_held_from": F.max(when(is_existing, valid_from)).over(key_window),
        "_last_end": F.max(valid_to).over(key_window),
    }
    tagged = (df.withColumn("_side", lit(side)) for side, df in sides.items())
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged
    ).withColumns(window_cols)

    incoming_ts = col("_new_change")
    is_newer = coalesce(incoming_ts > col("_held_change"), incoming_ts.isNotNull())
    overlaps = (incoming_ts < col("_last_end")) | (incoming_ts <= col("_held_from"))
    new_valid_from = when(
        overlaps, greatest(instant(run_at), "_last_end", "_held_from")
    ).otherwise(incoming_ts)
    duplicate_key_error = raise_error(
        concat(lit("The state repeats the key "), to_json(struct(*key)))
    )
    new_valid_to = when(col("_arrivals") > 1, duplicate_key_error).when(
        is_existing & is_newer, new_valid_from
    )
    if close_deleted:
        new_valid_to = new_valid_to.when(
            col("_arrivals") == 0, greatest(instant(run_at), valid_from)
        )
    merged = combined.filter(is_existing | (is_incoming & is_newer)).withColumns(
        {
            "valid_from": when(is_existing, valid_from).otherwise(new_valid_from),
            "valid_to": new_valid_to,
        }
    )
    return merged.drop("_side", *window_cols)


def run_periods(runs: DataFrame) -> DataFrame:
    """Return each distinct run (``snapshot_name``, ``updated_at``) with the next run's time as ``valid_to``.

    The window processes only one row per run, regardless of snapshot size.
    """
    next_run = lead("updated_at").over(
        Window.partitionBy("snapshot_name").orderBy("updated_at")
    )
    return (
        runs.select("snapshot_name", "updated_at")
        .distinct()
        .withColumn("valid_to", next_run)
    )


def runs_to_versions(counter_rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Convert the rows of the runs in ``periods`` to versions that end when the next run starts."""
    versions = deduplicate_versions(
        counter_rows.withColumn("valid_from", col("updated_at"))
    )
    return lookup_join(versions, periods, ["snapshot_name", "updated_at"], "inner")


def find_pending_runs(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the ``run_periods`` of ``batches`` that are newer than their snapshot's latest version."""
    watermarks = history.groupBy("snapshot_name").agg(
        F.max("valid_from").alias("_merged_through")
    )
    is_pending = col("_merged_through").isNull() | (
        col("updated_at") > col("_merged_through")
    )
    return (
        run_periods(batches)
        .join(watermarks, "snapshot_name", "left")
        .filter(is_pending)
        .drop("_merged_through")
    )


def merge_runs(
    history: DataFrame, batches: DataFrame, pending_runs: DataFrame
) -> DataFrame:
    """Merge all runs from ``find_pending_runs`` into ``history`` in one pass, as if applied sequentially.

    Each run is a full snapshot, so the first closes all of that snapshot's open versions and each
    later run closes the previous one. This avoids joining cohorts to their previous versions.
    """
    first_runs = pending_runs.groupBy("snapshot_name").agg(
        F.min("updated_at").alias("valid_to")
    )
    open_versions = history.filter(col("valid_to").isNull()).drop("valid_to")
    return (
        history.filter(col("valid_to").isNotNull())
        .unionByName(lookup_join(open_versions, first_runs, "snapshot_name"))
        .unionByName(runs_to_versions(batches, pending_runs), allowMissingColumns=True)
    )


def retention_cutoff(today: date, months: int = RETENTION_MONTHS) -> date:
    """Return the earliest date for which closed versions are retained."""
    return subtract_months(today, months)


def prune(history: DataFrame, cutoff: date) -> DataFrame:
    """Drop versions that were closed before the start of the ``cutoff`` date."""
    cutoff_ts = instant(datetime(cutoff.year, cutoff.month, cutoff.day))
    return history.filter(col("valid_to").isNull() | (col("valid_to") >= cutoff_ts))


def build_state_pairs(
    history: DataFrame, key: Sequence[str] = COHORT_KEY, may_hold_copies: bool = True
) -> DataFrame:
    """Pair each key's latest closed version with its open version, as input for the drift checks.

    The versions are returned as the structs ``previous_state`` and ``current_state``. For a deleted key,
    all ``current_state`` fields are null. Keys with no closed version are omitted. A corrupt history, with
    ties in ``valid_to`` or multiple open versions, yields one pair per combination. With ``may_hold_copies``,
    the history is first scanned for hot keys to deduplicate; a history built by merges has no duplicates.
    """
    versions = _deduplicate_if_skewed(history, key) if may_hold_copies else history
    valid_to = col("valid_to")
    return _pair_versions(
        versions.filter(valid_to.isNotNull()), versions.filter(valid_to.isNull()), key
    )


def pair_key_columns(pairs: DataFrame) -> list[Column]:
    """Return the columns that uniquely identify a state pair: the key, ``previous_from`` and ``current_from``."""
    return [
        *(
            col(name)
            for name in pairs.columns
            if name not in ("previous_state", "current_state")
        ),
        col("previous_state.valid_from").alias("previous_from"),
        col("current_state.valid_from").alias("current_from"),
    ]


def state_pairs_as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the point-in-time result of ``build_state_pairs`` at each of ``timestamps`` (``checked_at``)."""
    versions = _deduplicate_if_skewed(history, COHORT_KEY)
    checked_at = col("checked_at")

    def is_closed_at(timestamp: Column) -> Column:
        return (
            col("valid_to").isNotNull()
            & (col("valid_to") <= timestamp)
            & (col("valid_from") <= timestamp)
        )

    # Drop versions already obsolete at the earliest timestamp before exploding rows per timestamp.
    is_already_closed = is_closed_at(instant(min(timestamps)))
    recent = versions.filter(~is_already_closed)
    candidates = _latest_closed_versions(
        versions.filter(is_already_closed), COHORT_KEY
    ).union(recent)
    closed = candidates.withColumn(
        "checked_at", _explode_timestamps(timestamps)
    ).filter(is_closed_at(checked_at))
    open_versions = recent.withColumn(
        "checked_at", _explode_timestamps(timestamps)
    ).filter(_is_valid_at(checked_at))
    null_valid_to = lit(None).cast(history.schema["valid_to"].dataType)
    return _pair_versions(
        closed,
        open_versions.withColumn("valid_to", null_valid_to),
        ["checked_at", *COHORT_KEY],
    )


def versions_as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each cohort's version at each of ``timestamps`` (``as_of``), keeping the latest if several overlap."""
    row_number = F.row_number().over(
        Window.partitionBy("as_of", *COHORT_KEY).orderBy(desc("valid_from"))
    )
    # Spark also applies the row number filter before the shuffle, which removes duplicates early.
    return (
        history.select(_explode_timestamps(timestamps).alias("as_of"), "*")
        .filter(_is_valid_at(col("as_of")))
        .withColumn("_recency", row_number)
        .filter(col("_recency") == 1)
        .drop("_recency")
    )


def build_history_from_loads(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build a history from a table that retains every load of a row, with ``loaded_at`` and ``deleted_at``.

    Rows with the same key and load time form one version, which takes the maximum of each of
    ``value_cols`` and is deleted only once all of those rows are. It ends at its deletion or at the
    key's next load, whichever comes first (``closed_by``), but never before it starts.
    """
    deleted_at = col("deleted_at")
    replaced_at = col("_next.loaded_at")
    loads = Timeline.of(df, key, "loaded_at").per_instant(
        when(bool_and(deleted_at.isNotNull()), F.max(deleted_at)).alias("deleted_at"),
        *(F.max(column).alias(column) for column in value_cols),
    )
    loads_with_next = loads.with_running(_earlier=(F.sum, lit(1))).with_neighbours(
        [], _next=1
    )
    end_time = least(deleted_at, replaced_at)
    return loads_with_next.rows.select(
        *key,
        col("loaded_at").alias("valid_from"),
        when(end_time.isNotNull(), greatest(end_time, "loaded_at")).alias("valid_to"),
        (zeroifnull("_earlier") + 1).cast("int").alias("version_no"),
        *value_cols,
        when(end_time == replaced_at, "update")
        .when(end_time.isNotNull(), "delete")
        .alias("closed_by"),
    )


def _deduplicate_if_skewed(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate only hot keys, where the risk of overloading a task justifies the extra shuffle."""
    is_hot = detect_hot_keys(history, key)
    return (
        history
        if is_hot is None
        else history.filter(~is_hot).union(
            deduplicate_versions(history.filter(is_hot), key)
        )
    )


def _latest_closed_versions(closed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest closed versions per key, including ties.

    Spark also applies the rank filter within each task, which avoids shuffling older versions.
    """
    rank = F.rank().over(Window.partitionBy(*key).orderBy(desc("valid_to")))
    return (
        closed.withColumn("_recency", rank)
        .filter(col("_recency") == 1)
        .drop("_recency")
    )


def _pair_versions(
    closed: DataFrame, open_versions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join each key's latest closed versions to its open versions.

    The structs are built last so that Spark can prune unused columns from the scan.
    """
    previous = deduplicate_versions(_latest_closed_versions(closed, key), key).alias(
        "previous"
    )
    current = deduplicate_versions(open_versions.repartition(*key), key).alias(
        "current"
    )
    states = [
        struct(f"{side}.*").alias(f"{side}_state") for side in ("previous", "current")
    ]
    return previous.join(current, list(key), "left").select(*key, *states)


def _is_valid_at(timestamp: Column) -> Column:
    return (col("valid_from") <= timestamp) & (
        col("valid_to").isNull() | (col("valid_to") > timestamp)
    )


def _explode_timestamps(timestamps: Sequence[datetime]) -> Column:
    return explode(array(*map(instant, sorted(set(timestamps)))))
