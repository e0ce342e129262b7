"""Forecasting and anomaly detection on the counter history and task runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.bands import flag_next_runs
from tallyhouse.learning.durations import predict_durations
from tallyhouse.learning.failure_risk import predict_failure_risk
from tallyhouse.learning.incidents import find_drift_incidents
from tallyhouse.plans.settings import MONTH_LIMIT, TOTAL_LIMIT
from tallyhouse.sources.tables import read_tables

# Task runs at or after this timestamp are held out from training and scored.
TRAINING_CUTOFF = datetime(2025, 4, 26)


def counter_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's next row count with the expected range learned from its history."""
    return flag_next_runs(
        *read_tables(spark, data_dir, "counter_history", "counter_batches")
    )


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each successful task run in the holdout set."""
    return predict_durations(
        *read_tables(spark, data_dir, "task_runs", "manifest_nodes"), TRAINING_CUTOFF
    )


def failure_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout task run's predicted failure risk at start time, and whether it failed."""
    return predict_failure_risk(
        *read_tables(spark, data_dir, "task_runs", "manifest_nodes"), TRAINING_CUTOFF
    )


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all historical drift failures into incidents by likely root cause."""
    history, nodes = read_tables(spark, data_dir, "counter_history", "manifest_nodes")
    return find_drift_incidents(history, nodes, TOTAL_LIMIT, MONTH_LIMIT)
