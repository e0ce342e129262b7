"""Helpers for reading and adding columns on DataFrames with arbitrary schemas, using only built-in functions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate ``struct_column`` once and add the given fields as top-level columns."""
    temp_column = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_column, struct_column)
        .withColumns({name: col(temp_column)[name] for name in field_names})
        .drop(temp_column)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
