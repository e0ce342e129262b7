"""Drift checks defined in code or in a settings file.

Checks run on the output of ``history.build_state_pairs``. All checks are evaluated in a single
projection, so the state pairs are scanned only once.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions import rules
from tallyhouse.operators.history import pair_key_columns, build_state_pairs

_SWITCHES = ("all_diff_limit", "all_not_decreased", "all_not_zero")


@dataclass(frozen=True)
class Rule:
    """A condition on a single counter. ``text`` is ``kind`` followed by the rule's limits, if any."""

    counter: str
    kind: str
    text: str
    failed: Column


@dataclass(frozen=True)
class Check:
    """The rules for one level of a snapshot. ``None`` means that a setting is unset.

    Attributes:
        label: The level to check. Defaults to all levels.
        limit_range: The minimum and maximum allowed current value per counter; ``None`` is unbounded.
        ctl_values_list: The counters that the next three rules apply to.
        all_diff_limit: The relative change at which a counter fails; 0 disables the rule.
        all_not_decreased: Whether a counter fails when it decreases.
        all_not_zero: Whether a counter fails when it is 0 or null.
        filters: SQL predicates that must all hold for a pair to be checked. They can reference
            ``previous_state.*``, ``current_state.*`` and the check date, ``today``.
        name: The display name used in reports. Defaults to the label.
    """

    label: str | None = None
    limit_range: Mapping[str, Sequence[float | None]] = field(default_factory=dict)
    ctl_values_list: Sequence[str] = ()
    all_diff_limit: float | None = None
    all_not_decreased: bool | None = None
    all_not_zero: bool | None = None
    filters: Sequence[str] = ()
    name: str | None = None

    @property
    def title(self) -> str:
        """The display name used in reports."""
        return self.name or self.label or "all levels"

    @property
    def counters(self) -> set[str]:
        """All counters referenced by this check."""
        return {*self.limit_range, *self.ctl_values_list}

    def with_default(self, default: "Check") -> "Check":
        """Merge with ``default``. Lists are concatenated; otherwise this check's values take precedence."""
        inherited = {
            name: getattr(default, name)
            for name in _SWITCHES
            if getattr(self, name) is None
        }
        return replace(
            self,
            limit_range={**default.limit_range, **self.limit_range},
            ctl_values_list=(*self.ctl_values_list, *default.ctl_values_list),
            filters=(*self.filters, *default.filters),
            **inherited,
        )

    def covers(self) -> Column:
        """Return a predicate matching the state pairs that this check applies to."""
        matches_level = (
            lit(True)
            if self.label is None
            else col("previous_state.label") == self.label
        )
        return reduce(operator.and_, map(expr, self.filters), matches_level)

    def rules(self) -> list[Rule]:
        """Return the active rules, sorted by counter name and then in reporting order."""
        return [
            rule
            for counter in sorted(self.counters)
            for rule in self._rules_for(counter)
        ]

    def _rules_for(self, counter: str) -> list[Rule]:
        previous, current = _values(counter)
        counter_rules = []

        def add_rule(kind: str, failed: Column, limits: object = None) -> None:
            counter_rules.append(
                Rule(
                    counter,
                    kind,
                    kind if limits is None else f"{kind}: {limits}",
                    failed,
                )
            )

        low, high = self.limit_range.get(counter, (None, None))
        if low is not None or high is not None:
            add_rule(
                rules.LIMIT_RANGE,
                rules.is_outside_range(current, lit(low), lit(high)),
                [low, high],
            )
        if counter in self.ctl_values_list:
            if (limit := self.all_diff_limit) and not math.isnan(limit):
                add_rule(
                    rules.DIFF_LIMIT,
                    rules.reaches_change_limit(previous, current, limit),
                    limit,
                )
            if self.all_not_decreased:
                add_rule(rules.NOT_DECREASED, previous > current)
            if self.all_not_zero:
                add_rule(rules.NOT_ZERO, rules.is_zero_or_null(current))
        return counter_rules


def find_failed_rules(
    pairs_df: DataFrame,
    checks: Sequence[Check],
    today: Column,
    described_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per state pair, ``check_name``, ``counter`` and failed ``rule``.

    Each row includes the ``pair_key_columns``, the previous state's ``described_by`` columns, and the
    counter's ``previous_value`` and ``current_value``.
    """
    _require_counters(pairs_df, checks)

    def build_finding(
        title: str, counter: str, kind: str, previous: Column, current: Column
    ) -> Column:
        literals = {"check_name": title, "counter": counter, "rule": kind}
        return struct(
            *(lit(text).alias(name) for name, text in literals.items()),
            previous.alias("previous_value"),
            current.alias("current_value"),
        )

    findings = []
    for check in checks:
        in_scope = check.covers()
        findings += [
            when(
                in_scope & rule.failed,
                build_finding(
                    check.title, rule.counter, rule.kind, *_values(rule.counter)
                ),
            )
            for rule in check.rules()
        ]
    null_value = lit(None).cast("long")
    columns = [
        *pair_key_columns(pairs_df),
        *(col("previous_state")[name].alias(name) for name in described_by),
    ]
    return _build_report(
        pairs_df,
        today,
        columns,
        findings,
        build_finding("", "", "", null_value, null_value),
    )


def find_violations(
    pairs_df: DataFrame, checks: Sequence[Check], today: Column
) -> DataFrame:
    """Return a human-readable report with one row per check and failing state pair.

    Each counter ``c`` referenced by any check gets the columns ``previous_c``, ``current_c`` and
    ``failed_checks_c``, an array with entries like ``limit_range: [9, None]`` or ``diff_limit: 0.1``.
    """
    counters = _require_counters(pairs_df, checks)

    def build_finding(title: str, active_rules: list[Rule]) -> Column:
        failure_columns = []
        for counter in counters:
            messages = [
                when(rule.failed, rule.text)
                for rule in active_rules
                if rule.counter == counter
            ]
            failures = array_compact(array(*messages).cast("array<string>"))
            failure_columns.append(failures.alias(f"failed_checks_{counter}"))
        return struct(lit(title).alias("check_name"), *failure_columns)

    findings = []
    for check in checks:
        active_rules = check.rules()
        findings.append(
            when(
                check.covers() & _any_failed(active_rules),
                build_finding(check.title, active_rules),
            )
        )
    cohort = [
        *pair_key_columns(pairs_df),
        "previous_state.label",
        "previous_state.row_cohort",
    ]
    values = []
    column_order = [*pairs_df.select(cohort).columns, "check_name"]
    for counter in counters:
        names = [
            f"previous_{counter}",
            f"current_{counter}",
            f"failed_checks_{counter}",
        ]
        values += [value.alias(name) for value, name in zip(_values(counter), names)]
        column_order += names
    return _build_report(
        pairs_df, today, [*cohort, *values], findings, build_finding("", [])
    ).select(column_order)


def summarize_checks(
    history_df: DataFrame, checks: Sequence[Check], today: Column
) -> DataFrame:
    """Return ``pass`` or ``fail`` per snapshot and check, with pair counts in ``checked`` and ``failures``.

    A snapshot that has run only once has no pairs to check, so it passes with zero counts.
    """
    pairs_df = build_state_pairs(history_df)
    _require_counters(pairs_df, checks)

    def build_result(index: int, failed: Column) -> Column:
        return struct(lit(index).alias("_check"), failed.alias("_failed"))

    results = [
        when(
            check.covers(),
            build_result(index, _any_failed(check.rules()).eqNullSafe(True)),
        )
        for index, check in enumerate(checks)
    ]
    results_df = _build_report(
        pairs_df, today, ["snapshot_name"], results, build_result(0, lit(False))
    )
    titles = lit([check.title for check in checks]).cast("array<string>")
    exploded_checks = posexplode(titles).alias("_check", "_title")
    return (
        history_df.select("snapshot_name")
        .distinct()
        .select("snapshot_name", exploded_checks)
        .unionByName(results_df, allowMissingColumns=True)
        .groupBy("snapshot_name", "_check")
        .agg(count("_failed").alias("checked"), count_if("_failed").alias("failures"))
        .select(
            "snapshot_name",
            get(titles, "_check").alias("check_name"),
            "checked",
            "failures",
            when(col("failures") > 0, "fail").otherwise("pass").alias("verdict"),
        )
    )


def _values(counter: str) -> tuple[Column, Column]:
    return col("previous_state")[counter], col("current_state")[counter]


def _any_failed(active_rules: Sequence[Rule]) -> Column:
    return reduce(operator.or_, (rule.failed for rule in active_rules), lit(False))


def _require_counters(pairs_df: DataFrame, checks: Sequence[Check]) -> list[str]:
    """Return the sorted counters referenced by the checks, raising if any is missing from the history."""
    referenced_counters = sorted(
        {counter for check in checks for counter in check.counters}
    )
    state_fields = pairs_df.schema["previous_state"].dataType.fieldNames()
    if unknown := [
        counter for counter in referenced_counters if counter not in state_fields
    ]:
        raise ValueError(f"The checks name counters that the history lacks: {unknown}.")
    return referenced_counters


def _build_report(
    pairs_df: DataFrame,
    today: Column,
    columns: Sequence[Column | str],
    findings: Sequence[Column],
    template: Column,
) -> DataFrame:
    """Return one row per pair and non-null finding. ``template`` supplies the schema if ``findings`` is empty."""
    # Drop the state structs before the explode; otherwise Spark would read all their fields.
    candidates = array(*(findings or [when(lit(False), template)]))
    evaluated_df = pairs_df.withColumn("today", today).select(
        *columns, candidates.alias("_finding")
    )
    findings_df = evaluated_df.withColumn("_finding", explode_outer("_finding")).filter(
        col("_finding").isNotNull()
    )
    return findings_df.select("*", "_finding.*").drop("_finding")
