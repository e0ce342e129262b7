"""Control snapshots: exact counters for a table at multiple grouping levels, computed in a single scan."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    max_by,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType

from tallyhouse.functions.text import cohort_json
from tallyhouse.functions.times import instant
from tallyhouse.operators.levels import (
    ROW_COUNT,
    SnapshotSpec,
    group_by_levels,
    filter_and_key_rows,
    sum_counters,
    with_zero_total,
)


def count_levels(df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return one row per cohort with its label, grouping columns (null if rolled up) and counters.

    If the spec includes a grand total, it is returned even when no rows pass the filters.
    """
    keyed = filter_and_key_rows(df, spec)
    if spec.distinct and not spec.aggregates:
        return sum_counters(
            with_zero_total(compute_partial_counters(keyed, spec), spec), spec
        )
    return _count_with_aggregates(keyed, spec)


def build_control_snapshot(
    df: DataFrame, spec: SnapshotSpec, run_at: datetime
) -> DataFrame:
    """Build one run's snapshot from ``count_levels``, ready to be merged into a history table.

    Adds ``updated_at``, the cohort as JSON (``row_cohort``) and its 64-bit hash (``row_id``),
    which is stable across runs and when other levels are added. Expressions in ``spec`` can
    reference the run time as ``snapshot_time``, which makes runs reproducible.
    """
    counts = count_levels(df.withColumn("snapshot_time", instant(run_at)), spec)
    json_exprs = [
        when(col("label") == label, cohort_json(set(columns)))
        for label, columns in spec.levels.items()
    ]
    return counts.withColumn("row_cohort", coalesce(*json_exprs)).select(
        instant(run_at).alias("updated_at"),
        *spec.grouping_columns,
        "label",
        *spec.counters,
        xxhash64("row_cohort").alias("row_id"),
        "row_cohort",
    )


def count_levels_long(df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Unpivot the result of ``count_levels`` to one row per cohort and ``counter``."""
    return count_levels(df, spec).unpivot(
        spec.cohort_columns, spec.counters, "counter", "counter_value"
    )


def count_tables(tables: Mapping[str, tuple[DataFrame, SnapshotSpec]]) -> DataFrame:
    """Count each table using its own spec and union the long-format results, tagged with ``table_name``."""
    table_counts = [
        count_levels_long(df, spec).select(lit(name).alias("table_name"), "*")
        for name, (df, spec) in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        table_counts,
    )


def compute_partial_counters(keyed: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Compute partial aggregates, several rows per cohort, to be combined by ``sum_counters``.

    Exact distinct counts use a bitmap of 64-bit words, with one row per word. Each task
    pre-aggregates its values into words before the shuffle, compressing consecutive ids by up to
    64x. The shuffle key is cohort and word, so even the grand total is distributed across all tasks.

    A task holds all its words in memory, once per level. If they might not fit, the values are
    first repartitioned by word to bound the task size.
    """
    if _should_repartition_by_word(keyed, spec):
        return _repartitioned_partial_counters(keyed, spec)
    words, bits, counters = {}, {}, {}
    for name in spec.distinct:
        value = spec.value(name)
        word_col = f"_word_{name}"
        bit_col = f"_bit_{name}"
        words[word_col], bits[bit_col] = _bitmap_position(
            value, keyed.select(value).schema[0].dataType
        )
        counters[name] = when(
            grouping(word_col) == 0, bit_count(bit_or(bit_col))
        ).otherwise(0)

    # The row count can share the first counter's grouping sets. Custom aggregates need the whole cohort.
    splits = list(words) if words and not spec.aggregates else ["_whole", *words]
    for name, aggregate in {ROW_COUNT: "count(*)", **spec.aggregates}.items():
        counters[name] = when(grouping(splits[0]) == 0, F.expr(aggregate))
    return group_by_levels(
        keyed.withColumns({**words, **bits, "_whole": lit(True)}),
        spec,
        counters,
        splits,
    )


def _should_repartition_by_word(keyed: DataFrame, spec: SnapshotSpec) -> bool:
    """Decide from the query plan, without reading data, whether an extra shuffle is worthwhile.

    The shuffle is skipped if all sources together fit in one file split. It is also skipped for a plain
    table scan counted at one or two levels, where file splits already bound the task size about as well.
    """
    plan = keyed._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.children().isEmpty() and len(spec.levels) <= 2:
        return False
    sources = plan.collectLeaves()
    size_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return size_bytes > keyed.sparkSession._jconf.filesMaxPartitionBytes()


def _repartitioned_partial_counters(keyed: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Compute partial counters, shuffling by word before the per-level expansion to limit words per task.

    Adaptive query execution (AQE) keeps partitions to its advisory size, regardless of the shuffle partition
    count. It also splits skewed words, whose partial results are merged in the shuffle by cohort and word.
    """
    start_index = 1 if spec.distinct and not spec.aggregates else 0
    exploded, word_cols = _explode_counters(keyed, spec, start_index)
    counters = {}
    for index, name in enumerate(spec.distinct, 1):
        counters[name] = when(
            col("_counter") == index, bit_count(bit_or("_bit"))
        ).otherwise(0)
    for name, aggregate in {ROW_COUNT: "count(*)", **spec.aggregates}.items():
        counters[name] = when(col("_counter") == start_index, F.expr(aggregate))
    word_keys = ["_counter", *word_cols]
    return group_by_levels(
        exploded.hint("rebalance", *word_keys), spec, counters, per=word_keys
    ).drop(*word_keys)


def _explode_counters(
    keyed: DataFrame, spec: SnapshotSpec, start_index: int
) -> tuple[DataFrame, list[str]]:
    """Explode each row per ``_counter`` from ``start_index``, adding that counter's bitmap word and ``_bit``.

    Distinct counters are indexed from 1; index 0 has no value. Words of the same data type share a
    column. Returns the exploded DataFrame and the names of the word columns.
    """
    words_by_type, bits = defaultdict(list), []
    for index, name in enumerate(spec.distinct, 1):
        value = spec.value(name)
        matches_counter = col("_counter") == index
        word, bit = _bitmap_position(value, keyed.select(value).schema[0].dataType)
        words_by_type[keyed.select(word).schema[0].dataType].append(
            when(matches_counter, word)
        )
        bits.append(when(matches_counter, bit))
    words = {
        f"_word_{index}": coalesce(*word_exprs)
        for index, word_exprs in enumerate(words_by_type.values())
    }
    exploded = keyed.withColumn(
        "_counter", explode(lit(list(range(start_index, len(spec.distinct) + 1))))
    )
    return exploded.withColumns({**words, "_bit": coalesce(*bits, lit(0))}), list(words)


def _bitmap_position(value: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return a value's bitmap word and bit mask: 64 consecutive integers share a word, other values get their own."""
    if not isinstance(data_type, IntegralType):
        return value, value.isNotNull().cast("long")
    long_value = value.cast("long")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), long_value.bitwiseAND(63).cast("int")
    )
    return shiftright(long_value, 6), coalesce(bit_mask, lit(0))


def _count_with_aggregates(keyed: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Compute counters with custom aggregates, whose empty-input values must be evaluated, not assumed zero."""
    agg_exprs = {
        ROW_COUNT: count("*"),
        **{name: F.expr(aggregate) for name, aggregate in spec.aggregates.items()},
    }
    if spec.distinct:
        counts = sum_counters(compute_partial_counters(keyed, spec), spec)
    else:
        counts = group_by_levels(keyed, spec, agg_exprs)
    if spec.total_label is None:
        return counts
    total_exprs = {
        "label": lit(spec.total_label),
        **dict.fromkeys(spec.distinct, lit(0)),
        **agg_exprs,
    }
    empty_total = keyed.filter("false").agg(
        *(expr.alias(name) for name, expr in total_exprs.items())
    )
    return (
        counts.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(*spec.cohort_columns)
        .agg(*(max_by(name, ROW_COUNT).alias(name) for name in spec.counters))
    )
