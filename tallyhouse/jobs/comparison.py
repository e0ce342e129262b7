"""Validate a rebuilt table against the original before cutover."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row

from tallyhouse.operators.comparison import compare_tables
from tallyhouse.sources.workspace import materialize


def run_comparison(
    original_df: DataFrame,
    rebuilt_df: DataFrame,
    title: str,
    report: Callable[[str], None] = print,
) -> DataFrame:
    """Compare two tables, pass a summary line for each of the three metrics to ``report``, and return the metrics."""
    metrics_df = materialize(compare_tables(original_df, rebuilt_df))
    report(f"Comparing {title}")
    for metric in metrics_df.collect():
        report(_format_metric(metric))
    return metrics_df


def _format_metric(metric: Row) -> str:
    if metric.ok:
        status = "ok"
    elif metric.missing_columns:
        status = "missing " + ", ".join(metric.missing_columns)
    else:
        status = (
            f"origin has {abs(metric.diff):,} {'more' if metric.diff > 0 else 'fewer'}"
        )
    return f"  {metric.metric:<8} origin {metric.origin_value:,}, rebuilt {metric.rebuilt_value:,}: {status}"
