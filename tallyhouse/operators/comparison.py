"""Reconcile an origin table with its rebuilt version, from summary metrics to key-level differences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.rules import limit_for_label, reaches_change_limit
from tallyhouse.functions.sizes import row_size_bytes
from tallyhouse.operators.control import count_levels_long
from tallyhouse.operators.levels import SnapshotSpec
from tallyhouse.operators.skew import (
    broadcast_if_small,
    repartition_unless_skewed,
    lookup_join,
)
from tallyhouse.sources.workspace import materialize


def compare_tables(origin_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return one row each for ``rows``, ``bytes`` and ``columns``, with both values, ``diff`` and ``ok``.

    The column check passes as long as the rebuilt table contains every origin column.
    """

    def get_sizes(df: DataFrame, side: str) -> DataFrame:
        return df.select(row_size_bytes(df.schema).alias(side))

    def build_metric(
        name: str, origin: Column, rebuilt: Column, missing: list[str] | None = None
    ) -> Column:
        return struct(
            lit(name).alias("metric"),
            origin.cast("long").alias("origin_value"),
            rebuilt.cast("long").alias("rebuilt_value"),
            (origin - rebuilt).cast("long").alias("diff"),
            (origin == rebuilt if missing is None else lit(not missing)).alias("ok"),
            lit(missing or []).cast("array<string>").alias("missing_columns"),
        )

    missing_columns = sorted(set(origin_df.columns) - set(rebuilt_df.columns))
    metrics = array(
        build_metric("rows", count("origin"), count("rebuilt")),
        build_metric("bytes", _sum_or_zero("origin"), _sum_or_zero("rebuilt")),
        build_metric(
            "columns",
            lit(len(origin_df.columns)),
            lit(len(rebuilt_df.columns)),
            missing_columns,
        ),
    )
    sizes_df = get_sizes(origin_df, "origin").unionByName(
        get_sizes(rebuilt_df, "rebuilt"), allowMissingColumns=True
    )
    return sizes_df.agg(metrics.alias("metrics")).select(inline("metrics"))


def compare_catalogs(entries_df: DataFrame, origin_catalog: str) -> DataFrame:
    """Compare the metadata of each table in ``origin_catalog`` with same-named tables in other catalogs."""
    columns = coalesce(array_compact("column_names"), array()).alias("columns")
    metadata = struct("catalog_name", "num_rows", "num_bytes", columns)
    join_keys = ["schema_name", "relation_name"]
    tables_df = entries_df.filter(col("listed_in") == "TABLES")
    is_origin = col("catalog_name") == origin_catalog
    origin_df = tables_df.filter(is_origin).select(*join_keys, metadata.alias("origin"))
    rebuilt_df = tables_df.filter(~is_origin).select(
        *join_keys, metadata.alias("rebuilt")
    )
    diff_df = origin_df.join(rebuilt_df, join_keys, "left").select(
        *join_keys,
        col("rebuilt.catalog_name").alias("rebuilt_catalog"),
        (col("origin.num_rows") - col("rebuilt.num_rows")).alias("rows_diff"),
        (col("origin.num_bytes") - col("rebuilt.num_bytes")).alias("bytes_diff"),
        sort_array(array_except("origin.columns", "rebuilt.columns")).alias(
            "missing_columns"
        ),
        sort_array(array_except("rebuilt.columns", "origin.columns")).alias(
            "extra_columns"
        ),
    )
    is_match = (
        (col("rows_diff") == 0)
        & (col("bytes_diff") == 0)
        & (size("missing_columns") == 0)
    )
    return diff_df.withColumn("ok", is_match.eqNullSafe(True))


def compare_counters(
    origin_df: DataFrame,
    rebuilt_df: DataFrame,
    spec: SnapshotSpec,
    total_limit: float,
    level_limit: float,
) -> DataFrame:
    """Compute the same control snapshot for both tables and flag ``drifted`` values per cohort and counter."""
    origin = col("origin_value")
    rebuilt = col("rebuilt_value")
    limit = limit_for_label(col("label"), total_limit, level_limit)
    origin_counters_df = count_levels_long(origin_df, spec).withColumnRenamed(
        "counter_value", "origin_value"
    )
    rebuilt_counters_df = count_levels_long(rebuilt_df, spec).withColumnRenamed(
        "counter_value", "rebuilt_value"
    )
    return (
        origin_counters_df.unionByName(rebuilt_counters_df, allowMissingColumns=True)
        .groupBy(*spec.cohort_columns, "counter")
        .agg(
            _sum_or_zero("origin_value").alias("origin_value"),
            _sum_or_zero("rebuilt_value").alias("rebuilt_value"),
        )
        .withColumns(
            {
                "diff": origin - rebuilt,
                "drifted": (origin == 0) | reaches_change_limit(origin, rebuilt, limit),
            }
        )
    )


def find_mismatched_keys(
    origin: DataFrame, rebuilt: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ in the ``values`` columns, including in their duplicate counts.

    ``status`` is ``only_origin``, ``only_rebuilt``, ``values_differ`` or ``repeats_differ``. When
    values differ, ``changed_columns`` lists the columns with a value that appears on only one side.
    A key may have any number of rows, since rows are counted rather than collected or joined pairwise.
    """
    origin_count = col("origin_rows")
    rebuilt_count = col("rebuilt_rows")
    tagged_df = origin.select(
        *key, *values, lit(1).alias("origin_rows"), lit(0).alias("rebuilt_rows")
    )
    tagged_df = tagged_df.union(rebuilt.select(*key, *values, lit(0), lit(1)))
    counts_df = (
        repartition_unless_skewed(tagged_df, key)
        .groupBy(*key, *values)
        .agg(*_row_counts_per_side())
    )

    status = (
        when(F.sum(rebuilt_count) == 0, "only_origin")
        .when(F.sum(origin_count) == 0, "only_rebuilt")
        .when(bool_or(_is_one_sided()), "values_differ")
        .when(bool_or(origin_count != rebuilt_count), "repeats_differ")
    )
    status_df = counts_df.groupBy(*key).agg(
        status.alias("status"), *_row_counts_per_side()
    )
    diff_df = materialize(status_df.filter(col("status").isNotNull()))

    changed_keys_df = broadcast_if_small(
        diff_df.filter(col("status") == "values_differ").select(*key)
    )
    change_df = _changed_columns(
        lookup_join(tagged_df, changed_keys_df, key, "left_semi"), key, values
    )
    return lookup_join(diff_df, change_df, key).withColumn(
        "changed_columns", coalesce("changed_columns", array())
    )


def _changed_columns(
    df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For each key, list the columns with a value that appears on only one side."""
    column_index = coalesce(
        *(when(grouping(name) == 0, index) for index, name in enumerate(values))
    )
    changed_names = [
        when(bool_or(col("_column") == index), name)
        for index, name in enumerate(values)
    ]
    return (
        df.groupingSets([[*key, name] for name in values], *key, *values)
        .agg(column_index.alias("_column"), *_row_counts_per_side())
        .filter(_is_one_sided())
        .groupBy(*key)
        .agg(array_compact(array(*changed_names)).alias("changed_columns"))
    )


def _row_counts_per_side() -> list[Column]:
    return [F.sum(side).alias(side) for side in ("origin_rows", "rebuilt_rows")]


def _is_one_sided() -> Column:
    return (col("origin_rows") == 0) | (col("rebuilt_rows") == 0)


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
