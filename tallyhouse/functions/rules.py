"""Failure predicates for counter drift rules.

A predicate that evaluates to null is not a failure. A missing cohort has a null current value, so it
fails the change limit and not-zero rules, but never the range or not-decreased rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Rule names used in failure reports, in reporting order.
LIMIT_RANGE = "limit_range"
DIFF_LIMIT = "diff_limit"
NOT_DECREASED = "not decreased"
NOT_ZERO = "not zero"


def relative_change_or_null(previous: Column, current: Column) -> Column:
    """Return ``|current / previous - 1|``, or null if either value is null or ``previous`` is 0."""
    return F.abs(try_divide(current.cast("double"), previous.cast("double")) - 1)


def relative_change(previous: Column, current: Column) -> Column:
    """Return the relative change, defaulting to 1.0 when it is undefined (including 0 to 0)."""
    return coalesce(relative_change_or_null(previous, current), lit(1.0))


def is_outside_range(
    current: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    """Return true if ``current`` is outside the inclusive range. A null bound means unbounded."""
    return (current < lower_bound) | (current > upper_bound)


def reaches_change_limit(
    previous: Column, current: Column, limit: Column | float
) -> Column:
    """Return true if the relative change is at least ``limit``."""
    return relative_change(previous, current) >= limit


def is_zero_or_null(current: Column) -> Column:
    """Return true if ``current`` is 0 or null."""
    return current.isNull() | (current == 0)


def limit_for_label(label: Column, total_limit: float, level_limit: float) -> Column:
    """Return ``total_limit`` for the grand total and ``level_limit`` for the noisier, finer-grained levels."""
    return when(label == "total", total_limit).otherwise(level_limit)
