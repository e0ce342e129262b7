"""Control snapshot configuration and the grouping set helpers shared by all snapshot variants."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, expr, grouping, lit, when

from tallyhouse.functions.text import quote_identifier

ROW_COUNT = "all_count"
_RESERVED_COLUMNS = ("label", "updated_at", "row_id", "row_cohort")


@dataclass(frozen=True)
class SnapshotSpec:
    """Configuration for a control snapshot. All expressions are Spark SQL over the source columns.

    Attributes:
        levels: Grouping columns by label. A level with no columns is the grand total.
        distinct: Columns whose distinct non-null values are counted. Each counter is named after its column.
        computed: Expressions used in place of the grouping or counted columns of the same name.
        aggregates: Custom aggregate expressions by counter name.
        filters: Predicates that every row must satisfy, each applied separately.
    """

    levels: Mapping[str, Sequence[str]]
    distinct: Sequence[str] = ()
    computed: Mapping[str, str] = field(default_factory=dict)
    aggregates: Mapping[str, str] = field(default_factory=dict)
    filters: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.levels:
            raise ValueError("A snapshot needs at least one level.")
        label_by_columns: dict[frozenset[str], str] = {}
        for label, columns in self.levels.items():
            first_label = label_by_columns.setdefault(frozenset(columns), label)
            if first_label != label:
                raise ValueError(
                    f"Labels {first_label!r} and {label!r} have the same grouping columns."
                )
        name_counts = Counter(
            [*_RESERVED_COLUMNS, *self.grouping_columns, *self.counters]
        )
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ValueError(
                f"The snapshot would have several columns named {duplicates}."
            )

    @property
    def grouping_columns(self) -> list[str]:
        """The distinct grouping columns across all levels, sorted by name."""
        return sorted(
            {column for columns in self.levels.values() for column in columns}
        )

    @property
    def cohort_columns(self) -> list[str]:
        """The columns that uniquely identify a snapshot row."""
        return ["label", *self.grouping_columns]

    @property
    def counters(self) -> list[str]:
        """The names of all counters, starting with the row count."""
        return [ROW_COUNT, *self.distinct, *self.aggregates]

    @property
    def total_label(self) -> str | None:
        """The label of the grand total, if there is one."""
        return next(
            (label for label, columns in self.levels.items() if not columns), None
        )

    def value(self, name: str) -> Column:
        """Return the ``computed`` expression for ``name``, falling back to the source column."""
        return expr(self.computed.get(name, quote_identifier(name)))


def key_name(column: str) -> str:
    """Return the internal name of a grouping key, so that aggregates can still read the source column."""
    return f"_key_{column}"


def filter_and_key_rows(df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Apply the spec's filters and add the grouping key columns, named by ``key_name``."""
    for condition in spec.filters:
        df = df.filter(condition)
    return df.withColumns(
        {key_name(column): spec.value(column) for column in spec.grouping_columns}
    )


def group_by_levels(
    keyed: DataFrame,
    spec: SnapshotSpec,
    aggregates: Mapping[str, Column],
    splits: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of ``filter_and_key_rows`` at every level in a single scan.

    Returns the cohort columns and ``aggregates``. With ``splits``, each level gets one grouping set per
    split column, extended by that column; an aggregate can identify its set with ``F.grouping(column) == 0``.
    The columns in ``per`` are included in every grouping set and in the result.
    """
    level_keys = [
        [*per, *sorted(map(key_name, set(columns)))] for columns in spec.levels.values()
    ]
    grouping_sets = [
        [*keys, split] for keys in level_keys for split in splits
    ] or level_keys
    all_keys = [*per, *map(key_name, spec.grouping_columns), *splits]
    grouped = (
        keyed.groupingSets(grouping_sets, *all_keys) if all_keys else keyed.groupBy()
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouping_cols = [
        col(key_name(column)).alias(column) for column in spec.grouping_columns
    ]
    return grouped.agg(_level_label(spec).alias("label"), *agg_exprs).select(
        *per, "label", *grouping_cols, *aggregates
    )


def with_zero_total(
    partials: DataFrame, spec: SnapshotSpec, **extra_cols: Column
) -> DataFrame:
    """Add a row of zeros for the grand total, so that summing ``partials`` always yields a total."""
    if spec.total_label is None:
        return partials
    zeros = {counter: lit(0) for counter in spec.counters}
    label_row = partials.sparkSession.range(1, numPartitions=1).select(
        lit(spec.total_label).alias("label")
    )
    total_row = label_row.withColumns({**zeros, **extra_cols})
    return partials.unionByName(total_row, allowMissingColumns=True)


def sum_counters(partials: DataFrame, spec: SnapshotSpec, *per: str) -> DataFrame:
    """Sum partial counts, grouped by cohort and any additional ``per`` columns.

    Custom aggregates are not additive and must be non-null in at most one row per cohort.
    """
    totals = [
        any_value(name, True) if name in spec.aggregates else F.sum(name)
        for name in spec.counters
    ]
    return (
        partials.groupBy(*per, *spec.cohort_columns)
        .agg(*totals)
        .toDF(*per, *spec.cohort_columns, *spec.counters)
    )


def _level_label(spec: SnapshotSpec) -> Column:
    """Derive the level label from the grouping bits, which distinguish null values from rolled-up columns."""
    labels = []
    for label, columns in spec.levels.items():
        matches_level = lit(True)
        for column in spec.grouping_columns:
            matches_level &= grouping(key_name(column)) == int(column not in columns)
        labels.append(when(matches_level, label))
    return coalesce(*labels)
