"""Predict task durations.

Log duration is modelled as a sum of effects, fitted from general to specific. Each effect is the
mean residual after the preceding effects, shrunk towards zero for groups with few runs. An unseen
task therefore falls back to the typical duration for its node type and schedule.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log, when

from tallyhouse.functions.times import instant, seconds_between
from tallyhouse.learning.tasks import with_node_kind
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import materialize

# Fallback prediction when there is no training data.
DEFAULT_DURATION_SECONDS = 30.0

# Each effect's grouping columns and shrinkage (the number of runs at which it gets half its full weight).
_EFFECTS = (
    (("kind",), 1),
    (("task",), 0.25),
    (("dag_id",), 5),
    (("task", "dag_id"), 2),
)

# Decimal sums do not depend on row order, which keeps the fit deterministic.
_DECIMAL_TYPE = "decimal(18,6)"


def predict_durations(
    task_runs: DataFrame, nodes: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Fit on successful runs that started before ``training_cutoff`` and predict the remaining successful runs."""
    duration = seconds_between(col("start_date"), col("end_date"))
    successful_runs = task_runs.filter(
        (col("state") == "success") & (col("end_date") > col("start_date"))
    )
    is_training = col("start_date") < instant(training_cutoff)
    task_stats = successful_runs.groupBy("task_id", "dag_id").agg(
        count_if(is_training).alias("runs"),
        F.sum(
            when(is_training, log(duration / DEFAULT_DURATION_SECONDS))
            .otherwise(0)
            .cast(_DECIMAL_TYPE)
        ).alias("log_sum"),
    )
    fitted = _fit_effects(with_node_kind(task_stats, nodes))
    return lookup_join(
        successful_runs.filter(~is_training), fitted, ["task_id", "dag_id"]
    ).select(
        "task_id",
        "dag_id",
        "run_id",
        duration.alias("actual_seconds"),
        (exp("log_mean") * DEFAULT_DURATION_SECONDS).alias("predicted_seconds"),
    )


def _fit_effects(task_stats: DataFrame) -> DataFrame:
    fitted = materialize(task_stats).withColumn("log_mean", lit(0.0))
    residual_sum = F.sum(
        (col("log_sum") - col("runs") * col("log_mean")).cast(_DECIMAL_TYPE)
    ).cast("double")
    for group_columns, shrinkage in _EFFECTS:
        effects = fitted.groupBy(*group_columns).agg(
            (residual_sum / (F.sum("runs") + shrinkage)).alias("_effect")
        )
        fitted = lookup_join(fitted, effects, group_columns)
        fitted = fitted.withColumn("log_mean", col("log_mean") + col("_effect")).drop(
            "_effect"
        )
    return fitted
