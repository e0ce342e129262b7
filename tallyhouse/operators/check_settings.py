"""Table-driven drift checks for warehouses with thousands of snapshots.

The settings table has one row per ``snapshot_name`` and ``check_no``. Number 0 holds the snapshot's
defaults, and every other number is a check. Settings are always joined, never collected to the driver.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_union,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    isnan,
    least,
    lit,
    map_entries,
    struct,
    transform,
    when,
    year,
)

from tallyhouse.functions import rules
from tallyhouse.operators.history import pair_key_columns
from tallyhouse.operators.skew import lookup_join

DEFAULT_CHECK_NO = 0


def resolve_rules(settings: DataFrame) -> DataFrame:
    """Return the effective rules, one row per check, ``counter`` and ``rule``.

    A check's ranges override the defaults per counter, and its ``all_*`` settings take precedence if set.
    The two counter lists are unioned, and both month filters apply.
    """
    is_default = col("check_no") == DEFAULT_CHECK_NO
    defaults_df = settings.filter(is_default).select(
        "snapshot_name", struct("*").alias("_default")
    )
    checks_df = lookup_join(settings.filter(~is_default), defaults_df, "snapshot_name")

    def resolve_setting(setting: str) -> Column:
        return coalesce(setting, f"_default.{setting}")

    check_ranges = _range_entries("limit_range")
    default_ranges = F.filter(
        _range_entries("_default.limit_range"),
        lambda entry: ~array_contains(check_ranges.key, entry.key),
    )
    range_rules = transform(
        F.filter(
            concat(check_ranges, default_ranges),
            lambda entry: ~_is_unbounded(entry.value),
        ),
        lambda entry: _rule_struct(
            entry.key, rules.LIMIT_RANGE, low=entry.value.low, high=entry.value.high
        ),
    )
    listed_counters = array_union(
        _non_null_names("ctl_values_list"), _non_null_names("_default.ctl_values_list")
    )

    def build_counter_rules(enabled: Column, kind: str, **limits: Column) -> Column:
        counters = when(enabled, listed_counters).otherwise(array())
        return transform(
            counters, lambda counter: _rule_struct(counter, kind, **limits)
        )

    limit = resolve_setting("all_diff_limit")
    active_rules = concat(
        range_rules,
        build_counter_rules(
            (limit != 0) & ~isnan(limit), rules.DIFF_LIMIT, diff_limit=limit
        ),
        build_counter_rules(resolve_setting("all_not_decreased"), rules.NOT_DECREASED),
        build_counter_rules(resolve_setting("all_not_zero"), rules.NOT_ZERO),
    )
    return checks_df.select("*", inline(active_rules)).select(
        "snapshot_name",
        "check_no",
        "counter",
        "rule",
        "label",
        "low",
        "high",
        "diff_limit",
        least("from_months_ago", "_default.from_months_ago").alias("from_months_ago"),
        greatest("until_months_ago", "_default.until_months_ago").alias(
            "until_months_ago"
        ),
    )


def evaluate_rules(
    pairs_df: DataFrame, rules_df: DataFrame, counters: Sequence[str], today: date
) -> DataFrame:
    """Evaluate the rules from ``resolve_rules``, returning one row per state pair and failed rule.

    Rules for counters not in ``counters`` are ignored. Month filters are relative to the month of
    ``today``, and setting one excludes cohorts without a month.
    """
    month = col("previous_state.event_month")
    months_ago = (today.year - year(month)) * 12 + today.month - F.month(month)
    max_age = col("from_months_ago")
    min_age = col("until_months_ago")
    in_month_range = (max_age.isNull() | (months_ago <= max_age)) & (
        min_age.isNull() | (months_ago > min_age)
    )

    def get_counter_value(state: str) -> Column:
        return coalesce(
            *(when(col("counter") == name, col(state)[name]) for name in counters)
        )

    rule = col("rule")
    previous = col("previous_value")
    current = col("current_value")
    failed = (
        when(
            rule == rules.LIMIT_RANGE,
            rules.is_outside_range(current, col("low"), col("high")),
        )
        .when(
            rule == rules.DIFF_LIMIT,
            rules.reaches_change_limit(previous, current, col("diff_limit")),
        )
        .when(rule == rules.NOT_DECREASED, previous > current)
        .when(rule == rules.NOT_ZERO, rules.is_zero_or_null(current))
    )
    return (
        pairs_df.withColumn("label", col("previous_state.label"))
        .join(
            rules_df.filter(col("counter").isin(*counters)), ["snapshot_name", "label"]
        )
        .withColumn("previous_value", get_counter_value("previous_state"))
        .withColumn("current_value", get_counter_value("current_state"))
        .filter(in_month_range & failed)
        .select(
            *pair_key_columns(pairs_df),
            "check_no",
            "counter",
            "rule",
            previous,
            current,
        )
    )


def validate_settings(
    settings: DataFrame, history_df: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Report invalid settings (before defaults are applied) and snapshots that have no checks.

    ``problem`` is ``unknown_counter``, ``empty_range``, ``swapped_range``, ``unknown_label`` or
    ``no_checks``; ``subject`` is the affected counter or label.
    """

    def build_problem(name: str, subject: Column) -> list[Column]:
        return [lit(name).alias("problem"), subject.alias("subject")]

    def build_problem_array(name: str, subjects: Column) -> Column:
        return transform(
            subjects, lambda subject: struct(*build_problem(name, subject))
        )

    ranges = _range_entries("limit_range")
    referenced_counters = array_union(_non_null_names("ctl_values_list"), ranges.key)
    row_problems = concat(
        build_problem_array(
            "unknown_counter", array_except(referenced_counters, lit(list(counters)))
        ),
        build_problem_array(
            "empty_range",
            F.filter(ranges, lambda entry: _is_unbounded(entry.value)).key,
        ),
        build_problem_array(
            "swapped_range",
            F.filter(ranges, lambda entry: entry.value.low > entry.value.high).key,
        ),
    )
    checks_df = settings.filter(col("check_no") != DEFAULT_CHECK_NO)
    levels_df = history_df.select("snapshot_name", "label").distinct()
    unknown_labels_df = lookup_join(
        checks_df, levels_df, ["snapshot_name", "label"], "left_anti"
    )
    unchecked_df = (
        levels_df.select("snapshot_name")
        .distinct()
        .join(checks_df, "snapshot_name", "left_anti")
    )
    return (
        settings.select("snapshot_name", "check_no", inline(row_problems))
        .union(
            unknown_labels_df.select(
                "snapshot_name",
                "check_no",
                *build_problem("unknown_label", col("label")),
            )
        )
        .union(
            unchecked_df.select(
                "snapshot_name", lit(None), *build_problem("no_checks", lit(None))
            )
        )
    )


def _rule_struct(counter: Column, kind: str, **limits: Column) -> Column:
    types = {"low": "long", "high": "long", "diff_limit": "double"}
    values = [
        limits.get(name, lit(None)).cast(data_type).alias(name)
        for name, data_type in types.items()
    ]
    return struct(counter.alias("counter"), lit(kind).alias("rule"), *values)


def _range_entries(setting: str) -> Column:
    return coalesce(map_entries(setting), array())


def _non_null_names(setting: str) -> Column:
    return coalesce(array_compact(setting), array())


def _is_unbounded(limits: Column) -> Column:
    return limits.low.isNull() & limits.high.isNull()
