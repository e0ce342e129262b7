"""Tests for model accuracy on held-out data and the absence of target leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.functions.times import instant
from tallyhouse.learning.bands import flag_next_runs
from tallyhouse.learning.durations import DEFAULT_DURATION_SECONDS, predict_durations
from tallyhouse.learning.failure_risk import DEFAULT_FAILURE_RATE, predict_failure_risk
from tallyhouse.learning.incidents import find_drift_incidents
from tallyhouse.operators.lineage import find_ancestors
from tallyhouse.plans import forecasts
from tallyhouse.sources.tables import read_table
from tests.building import (
    april,
    make_counter_row,
    make_df,
    make_node,
    make_task_run,
    make_history_row,
)
from tests.comparing import assert_rows

PLANS = [
    forecasts.counter_bands,
    forecasts.task_durations,
    forecasts.failure_risks,
    forecasts.incidents,
]


@pytest.mark.parametrize("plan", PLANS)
def test_edge_cases_produce_finite_and_deterministic_results(
    spark, awkward_dir, empty_dir, plan
):
    rows = plan(spark, awkward_dir).collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert set(plan(other_session, awkward_dir).collect()) == set(rows)
    assert plan(spark, empty_dir).isEmpty()


def test_prediction_bands_are_narrow_and_cover_most_new_counts(spark, large_dir):
    rows = forecasts.counter_bands(spark, large_dir).collect()
    assert len(rows) > 3000
    assert all(row.low <= row.expected <= row.high for row in rows)
    assert all(row.flagged != (row.low <= row.actual <= row.high) for row in rows)
    assert mean(row.flagged for row in rows) <= 0.25
    assert median((row.high - row.low) / max(row.actual, 1) for row in rows) <= 0.2
    assert (
        median(abs(row.expected - row.actual) / max(row.actual, 1) for row in rows)
        <= 0.02
    )


def test_forecast_follows_trend_despite_outlier_without_target_leakage(either_spark):
    counts = {1: 1000, 2: 1100, 3: 1200, 4: 1300, 5: 7}
    history_rows = [
        make_history_row(row_id, april(day), None, count)
        for day, count in counts.items()
        for row_id in (1, 2)
    ]
    pending_rows = [
        make_counter_row(1, april(7), 1600),
        make_counter_row(2, april(7), 50),
        make_counter_row(3, april(7), 1),
    ]
    pending_rows += [
        make_counter_row(1, april(5), 7),
        make_counter_row(1, april(8), 1700),
    ]
    batches_df = make_df(either_spark, "counter_batches", pending_rows)
    bands_df = flag_next_runs(
        make_df(either_spark, "counter_history", history_rows), batches_df
    )
    assert_rows(
        bands_df.select("row_id", "expected", "flagged"),
        [(1, 1600.0, False), (2, 1600.0, True)],
    )


def test_duration_error_is_at_most_half_of_median_baseline(spark, large_dir):
    runs_df = read_table(spark, large_dir, "task_runs").where(
        "state = 'success' AND end_date > start_date"
    )
    train_df = runs_df.where(col("start_date") < instant(forecasts.TRAINING_CUTOFF))
    median_seconds = median(
        duration.total_seconds()
        for (duration,) in train_df.selectExpr("end_date - start_date").collect()
    )

    rows = forecasts.task_durations(spark, large_dir).collect()
    assert len(rows) == runs_df.count() - train_df.count()
    error = mean(
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in rows
    )
    assert (
        error
        <= mean(abs(math.log(median_seconds / row.actual_seconds)) for row in rows) / 2
    )


def test_failure_risk_meets_minimum_roc_auc(spark, large_dir):
    scored_pdf = forecasts.failure_risks(spark, large_dir).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    failure_count = scored_pdf.failed.sum()
    success_count = (~scored_pdf.failed).sum()
    mean_successes_outranked = (
        scored_pdf.risk.rank()[scored_pdf.failed].mean() - (failure_count + 1) / 2
    )
    assert mean_successes_outranked / success_count >= 0.65


def test_predictions_fall_back_to_defaults_without_training_data(spark):
    runs_df = make_df(
        spark, "task_runs", [make_task_run("new_run", april(9), end_date=april(9, 5))]
    )
    nodes_df = make_df(spark, "manifest_nodes", [])
    assert_rows(
        predict_durations(runs_df, nodes_df, april(1)).select("predicted_seconds"),
        [(DEFAULT_DURATION_SECONDS,)],
    )
    assert_rows(
        predict_failure_risk(runs_df, nodes_df, april(1)).select("risk"),
        [(DEFAULT_FAILURE_RATE,)],
    )


def test_failure_risk_ignores_runs_unfinished_at_prediction_time(spark):
    def make_runs(task, state):
        past_runs = [make_task_run(task, april(day)) for day in range(1, 5)]
        return [
            *past_runs,
            make_task_run(task, april(5), state, end_date=april(9)),
            make_task_run(task, april(8), state),
        ]

    runs_df = make_df(
        spark,
        "task_runs",
        make_runs("lucky_run", "success") + make_runs("unlucky_run", "failed"),
    )
    successful_run, failed_run = predict_failure_risk(
        runs_df, make_df(spark, "manifest_nodes", []), april(7)
    ).collect()
    assert successful_run.risk == failed_run.risk


def test_failures_with_shared_upstream_model_form_one_incident_and_others_stay_separate(
    spark,
):
    parents = {f"s{i:02d}": "orders" if i < 4 else "visits" for i in range(20)}
    nodes = [make_node("raw"), make_node("orders", "raw"), make_node("visits", "raw")]
    nodes += [
        make_node(name, parent, resource_type="snapshot")
        for name, parent in parents.items()
    ]
    anomalies = {
        ("s00", 5): 10,
        ("s01", 5): 30,
        ("s02", 5): 20,
        ("s03", 5): 0,
        ("s10", 5): 900,
        ("s00", 8): 10,
    }
    history_rows = [
        make_history_row(
            1,
            april(day),
            april(day + 1) if day < 10 else None,
            anomalies.get((name, day), 100),
        )
        | {"snapshot_name": name}
        for name in parents
        for day in range(1, 11)
    ]
    incidents_df = find_drift_incidents(
        make_df(spark, "counter_history", history_rows),
        make_df(spark, "manifest_nodes", nodes),
        0.1,
        0.15,
    )
    assert_rows(
        incidents_df.where("raises_alert").select(
            "day", "shape", "suspected_cause", "snapshots"
        ),
        [
            (date(2025, 4, 5), "all_count loss", "orders", 4),
            (date(2025, 4, 5), "all_count surge", None, 1),
            (date(2025, 4, 8), "all_count loss", None, 1),
        ],
    )


def test_injected_anomalies_are_grouped_into_incidents_with_few_false_positives(
    spark, large_dir
):
    history_df, nodes_df = (
        read_table(spark, large_dir, name)
        for name in ("counter_history", "manifest_nodes")
    )
    snapshots_df = nodes_df.where("resource_type = 'snapshot'")
    snapshots_by_ancestor = defaultdict(set)
    for row in (
        find_ancestors(nodes_df, of=snapshots_df)
        .join(snapshots_df, "unique_id")
        .collect()
    ):
        snapshots_by_ancestor[row.ancestor_id].add(row.node_name)
    runs = set(
        map(
            tuple,
            history_df.selectExpr("snapshot_name", "date(valid_to)")
            .distinct()
            .collect(),
        )
    )

    # Inject anomalies downstream of some models: two identical same-day drops, a surge, and a distinct-count-only drop.
    anomalies, corrupted_runs = [], set()
    anomaly_specs = [
        ("all_count", 0.4, 11),
        ("all_count", 0.4, 11),
        ("all_count", 3, 17),
        ("client_id", 0.5, 24),
    ]
    for counter, factor, day in anomaly_specs:
        day = april(day).date()
        run_groups = (
            {(name, day) for name in names} & runs
            for _, names in sorted(snapshots_by_ancestor.items())
        )
        affected_runs = next(
            group
            for group in run_groups
            if 3 <= len(group) <= 20 and group.isdisjoint(corrupted_runs)
        )
        is_affected = col("snapshot_name").isin([name for name, _ in affected_runs]) & (
            col("valid_from").cast("date") >= day
        )
        history_df = history_df.withColumn(
            counter,
            (col(counter) * when(is_affected, factor).otherwise(1)).cast("long"),
        )
        anomalies.append((counter, affected_runs))
        corrupted_runs |= affected_runs
    incidents_by_run = {
        (row.snapshot_name, row.day): row
        for row in find_drift_incidents(history_df, nodes_df, 0.1, 0.15).collect()
    }

    for counter, affected_runs in anomalies:
        ((incident_id, matched_count),) = Counter(
            incidents_by_run[run].incident_id for run in affected_runs
        ).most_common(1)
        incident_rows = [
            row for row in incidents_by_run.values() if row.incident_id == incident_id
        ]
        assert matched_count >= 0.75 * len(
            affected_runs
        ) and matched_count >= 0.75 * len(incident_rows)
        assert incident_rows[0].shape.startswith(counter)
    assert (
        mean(
            row.snapshots > 1
            for run, row in incidents_by_run.items()
            if run not in corrupted_runs
        )
        < 0.05
    )
