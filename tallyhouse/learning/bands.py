"""Prediction bands for each cohort's next row count, replacing a single fixed change threshold.

The forecast extrapolates the cohort's recent growth, using medians to be robust to a single outlier run.
Band width is derived by backtesting the same forecast on the stored history, across peer cohorts with
the same level, age and history length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    months_between,
    percentile,
    rint,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import hours_between
from tallyhouse.operators.history import COHORT_KEY, find_pending_runs
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.workspace import materialize

# A band's half-width is a multiple of the typical relative error, clamped to a range. The typical
# error is a mid-range quantile, because the history contains the same anomalies we want to flag.
_ERROR_QUANTILE = 0.7
_BAND_WIDTH_FACTOR = 4
_NARROWEST, _WIDEST, _UNINFORMED = 0.02, 0.5, 0.08

# Tolerance in rows, so that a few late-arriving rows in a small cohort are not flagged as drift.
_BAND_MARGIN_ROWS = 2

# Recent months are still accumulating rows. From this age on, all months are treated alike.
_MATURITY_MONTHS = 2

# The lagged versions used by the forecast, newest first.
_LAG_COLUMNS = ("_back_1", "_back_2", "_back_3", "_back_4")

_BASE_COLUMNS = [*COHORT_KEY, "label", "event_month", "all_count"]
_PEER_GROUP_KEYS = ["label", "_months_old", "_record"]


def flag_next_runs(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each known cohort's ``expected`` count, band and anomaly flag for its snapshot's next pending run."""
    forecasts = _with_forecast(
        _with_recent_versions(history, _get_next_pending_runs(history, batches))
    )
    expected = col("expected")
    relative_margin = coalesce(col("_usual") * _BAND_WIDTH_FACTOR, lit(_UNINFORMED))
    margin = expected * least(greatest(relative_margin, lit(_NARROWEST)), lit(_WIDEST))
    margin = greatest(margin, least(lit(_BAND_MARGIN_ROWS), expected * _UNINFORMED))
    return _with_peer_error(forecasts.withColumnRenamed("all_count", "actual")).select(
        *COHORT_KEY,
        "actual",
        expected,
        (expected - margin).alias("low"),
        (expected + margin).alias("high"),
        (~col("actual").between(expected - margin, expected + margin)).alias("flagged"),
    )


def _get_next_pending_runs(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each snapshot's earliest pending run."""
    earliest_runs = (
        find_pending_runs(history, batches)
        .groupBy("snapshot_name")
        .agg(F.min("updated_at").alias("updated_at"))
    )
    return lookup_join(
        batches.select(*_BASE_COLUMNS, "updated_at").distinct(),
        earliest_runs,
        ["snapshot_name", "updated_at"],
        "left_semi",
    )


def _with_recent_versions(history: DataFrame, next_runs: DataFrame) -> DataFrame:
    """Union stored and pending (``_is_next``) versions, add lag columns and drop rows with no prior version."""
    versions = history.select(
        *_BASE_COLUMNS, "valid_from", lit(False).alias("_is_next")
    )
    versions = versions.union(next_runs.select(*_BASE_COLUMNS, "updated_at", lit(True)))
    timeline = Timeline.of(
        versions, COHORT_KEY, "valid_from", sized_by=history
    ).distinct()
    offsets = {name: -lag for lag, name in enumerate(_LAG_COLUMNS, start=1)}
    return timeline.with_neighbours(["all_count"], **offsets).rows.filter(
        col(_LAG_COLUMNS[0]).isNotNull()
    )


def _with_forecast(versions: DataFrame) -> DataFrame:
    """Add the ``expected`` count, forecast from the lagged versions, and the peer group keys."""
    valid_from = col("valid_from")
    lags = [col(name) for name in _LAG_COLUMNS]
    growth_rates = [
        (later.all_count - earlier.all_count)
        / hours_between(earlier.valid_from, later.valid_from)
        for later, earlier in zip(lags, lags[1:])
    ]
    projections = [
        lag.all_count + col("_trend") * hours_between(lag.valid_from, valid_from)
        for lag in lags[:3]
    ]
    age_months = floor(months_between(valid_from.cast("date"), "event_month"))
    return versions.withColumn(
        "_trend", zeroifnull(_median_of_three(*growth_rates))
    ).withColumns(
        {
            "expected": greatest(_median_of_three(*projections), lit(0.0)),
            "_record": sum(lag.isNotNull().cast("int") for lag in lags),
            "_months_old": when(
                age_months > _MATURITY_MONTHS, _MATURITY_MONTHS
            ).otherwise(age_months),
        }
    )


def _with_peer_error(forecasts: DataFrame) -> DataFrame:
    """Return the next run's forecasts, each with its peer group's typical backtest error as ``_usual``.

    Errors are capped at 1 and rounded to three decimals. Their cardinality is low, so only a histogram is kept.
    """
    actual = col("actual")
    expected = col("expected")
    is_next = col("_is_next")
    relative_error = least(
        F.abs(actual - expected) / greatest(expected, lit(1.0)), lit(1.0)
    )
    backtest_error = when(~is_next, rint(relative_error * 1000) / 1000).alias("_error")
    next_forecast = when(is_next, struct(*COHORT_KEY, actual, expected)).alias(
        "_upcoming"
    )
    histogram = materialize(
        forecasts.groupBy(*_PEER_GROUP_KEYS, backtest_error, next_forecast).count()
    )
    peer_errors = histogram.groupBy(*_PEER_GROUP_KEYS).agg(
        percentile("_error", _ERROR_QUANTILE, col("count")).alias("_usual")
    )
    return lookup_join(
        histogram.filter("_upcoming IS NOT NULL").select(
            *_PEER_GROUP_KEYS, "_upcoming.*"
        ),
        peer_errors,
        _PEER_GROUP_KEYS,
    )


def _median_of_three(newest: Column, middle: Column, oldest: Column) -> Column:
    """Return the median of three values, falling back to ``newest`` if ``oldest`` is null."""
    median = greatest(least(newest, middle), least(greatest(newest, middle), oldest))
    return when(oldest.isNull(), newest).otherwise(median)
