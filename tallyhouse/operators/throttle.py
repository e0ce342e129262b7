"""Request-based throttling: each request that runs resets its model's minimum refresh period.

Each run is the first request at least one full period after the previous run. For most models,
run times are found with a sequential scan of the request times. Models with too many requests
for a single task (hot keys) use pointer jumping with distributed joins instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tallyhouse.functions.nodes import (
    has_min_refresh_period,
    is_within_min_refresh_period,
)
from tallyhouse.functions.times import HOUR, to_micros, add_micros
from tallyhouse.operators.skew import lookup_join, max_rows_per_key
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.workspace import materialize

# Larger than the gap between any two timestamps, but small enough to add to one without overflow.
_MAX_PERIOD_HOURS = 1e8

_REQUEST_TIME_KEY = ["unique_id", "publish_time"]
_SCAN_CHUNK_SIZE = 128


def throttle_requests(requests: DataFrame) -> DataFrame:
    """Mark each request as run or throttled, in order of ``publish_time``, then ``message_id``.

    ``requests`` has one row per model (``unique_id``, ``min_period_hours``) and message. The result
    has the ``decision`` and ``last_run_at``, the time of the model's previous run. Requests are
    aggregated by model and timestamp before sorting, so a burst costs no more than a single request.
    """
    requests = materialize(requests)
    publish_time = col("publish_time")
    request_times = materialize(
        requests.groupBy(*_REQUEST_TIME_KEY, "min_period_hours").agg(
            F.min("message_id").alias("_first_id")
        )
    )
    rate_limited = request_times.filter(has_min_refresh_period()).drop("_first_id")
    flagged = lookup_join(
        request_times,
        _run_times(rate_limited).withColumn("_runs", lit(True)),
        _REQUEST_TIME_KEY,
    )
    flagged = flagged.withColumn(
        "_ran_at", when(col("_runs") | ~has_min_refresh_period(), publish_time)
    )
    timeline = Timeline.of(
        flagged.drop("min_period_hours"),
        ["unique_id"],
        "publish_time",
        sized_by=request_times,
    )
    run_history = timeline.with_running(_ran_before=(F.max, col("_ran_at"))).rows

    last_run_at = coalesce(
        when(col("message_id") > col("_first_id"), col("_ran_at")), "_ran_before"
    )
    decision = when(
        is_within_min_refresh_period(last_run_at, publish_time), "throttled"
    ).otherwise("run")
    return lookup_join(requests, run_history, _REQUEST_TIME_KEY).select(
        "unique_id",
        "message_id",
        publish_time,
        decision.alias("decision"),
        last_run_at.alias("last_run_at"),
    )


def _run_times(request_times: DataFrame) -> DataFrame:
    """Return the request times at which each model runs."""
    hot_keys = (
        request_times.groupBy("unique_id")
        .count()
        .filter(col("count") > max_rows_per_key(request_times.sparkSession))
    )
    if hot_keys.isEmpty():
        return _run_times_by_scan(request_times)
    ordinary_runs = _run_times_by_scan(
        lookup_join(request_times, hot_keys, "unique_id", "left_anti")
    )
    return ordinary_runs.union(
        _run_times_by_pointer_jumping(
            lookup_join(request_times, hot_keys, "unique_id", "left_semi")
        )
    )


def _run_times_by_scan(request_times: DataFrame) -> DataFrame:
    """Scan each model's sorted request times, keeping only the last run time as state.

    Appending to an array copies it, so the scan uses two passes. The first records only the last run
    time before each chunk. The second expands each chunk into its own row and collects its few runs.
    """

    def update_last_run(last_run_at: Column, request_time: Column) -> Column:
        return when(
            is_within_min_refresh_period(last_run_at, request_time), last_run_at
        ).otherwise(request_time)

    def last_element(array: Column) -> Column:
        return element_at(array, -1)

    def append_chunk_state(states: Column, chunk: Column) -> Column:
        return array_append(
            states, aggregate(chunk, last_element(states), update_last_run)
        )

    def append_if_due(runs: Column, request_time: Column) -> Column:
        return when(
            is_within_min_refresh_period(last_element(runs), request_time), runs
        ).otherwise(array_append(runs, request_time))

    model_cols = ["unique_id", "min_period_hours"]
    sorted_times = request_times.groupBy(model_cols).agg(
        sort_array(collect_list("publish_time")).alias("_times")
    )
    chunk_starts = sequence(lit(1), size("_times"), lit(_SCAN_CHUNK_SIZE))
    chunked = sorted_times.withColumn(
        "_stretch",
        transform(
            chunk_starts, lambda start: F.slice("_times", start, _SCAN_CHUNK_SIZE)
        ),
    )
    initial_states = F.array(lit(None).cast("timestamp_ntz"))
    with_states = chunked.withColumn(
        "_clock", aggregate("_stretch", initial_states, append_chunk_state)
    )
    chunks = with_states.select(*model_cols, inline(arrays_zip("_stretch", "_clock")))
    runs = F.slice(
        aggregate("_stretch", F.array("_clock"), append_if_due), 2, _SCAN_CHUNK_SIZE
    )
    return chunks.select("unique_id", explode(runs).alias("publish_time"))


def _run_times_by_pointer_jumping(request_times: DataFrame) -> DataFrame:
    """Link each request time to the next eligible one, then double the jump distance on each iteration."""
    request_times = materialize(request_times)
    due_times = request_times.withColumn(
        "_due", add_micros(col("publish_time"), _period_micros())
    )
    candidates = request_times.withColumnRenamed("publish_time", "_next")
    linked = Timeline.of(due_times, ["unique_id"], "_due").with_first_from(
        candidates, "_next"
    )
    pointers = linked.rows.select(*_REQUEST_TIME_KEY, "_next").dropna()
    runs = request_times.groupBy("unique_id").agg(
        F.min("publish_time").alias("publish_time")
    )
    while not (pointers := materialize(pointers)).isEmpty():
        runs = materialize(
            runs.union(
                lookup_join(pointers, runs, _REQUEST_TIME_KEY, "left_semi").select(
                    "unique_id", "_next"
                )
            )
        )
        two_hops = lookup_join(
            pointers,
            pointers.toDF("unique_id", "_next", "_beyond"),
            ["unique_id", "_next"],
            "inner",
        )
        pointers = two_hops.select(*_REQUEST_TIME_KEY, col("_beyond").alias("_next"))
    return runs


def _period_micros() -> Column:
    """Return the shortest unthrottled gap in microseconds, correcting for rounding of fractional hours."""
    period_hours = least("min_period_hours", lit(_MAX_PERIOD_HOURS))
    rounded_micros = F.round(period_hours * to_micros(HOUR)).cast("long")
    return when(
        rounded_micros / to_micros(HOUR) < period_hours, rounded_micros + 1
    ).otherwise(rounded_micros)
