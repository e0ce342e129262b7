"""Strict parsing of manually maintained CSV seeds: each line is loaded as is or rejected with a reason.

Spark's CSV reader tolerates malformed quotes and accepts many number and date formats, which would
let typos into the warehouse. This parser treats each line as one record and does not trim whitespace.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    row_number,
    size,
    unbase64,
    when,
)

from tallyhouse.sources.workspace import materialize

_LINE_COLUMNS = ("file_name", "line_no", "line_text")
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Supported seed column types and the regex their values must match. Binary values are base64-encoded.
VALUE_PATTERNS = {
    "string": "(?s).*",
    "binary": "(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?",
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "boolean": "(?i)true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


@dataclass(frozen=True)
class SeedParseResult:
    """The result of parsing seed lines. Every row includes its source ``file_name`` and ``line_no``.

    Attributes:
        loaded: Valid lines, parsed into typed columns.
        rejected: Invalid lines, with their ``line_text``. ``rejected_for`` is ``bad_quotes``,
            ``wrong_field_count`` or ``bad_value: <column>``.
    """

    loaded: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into ``file_name``, ``line_no`` (1-based) and ``line_text`` columns.

    Large files are split into blocks across tasks. Lines are numbered within each block, then
    offset by the line count of the preceding blocks.
    """
    block_keys = ["file_name", "_block"]
    lines_df = spark.read.text(list(paths)).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_read_order"),
        col("value").alias("line_text"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("_block")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .count()
        .withColumn("_shift", cumulative_count - col("count"))
    )
    block_line_no = row_number().over(
        Window.partitionBy(*block_keys).orderBy("_read_order")
    )
    numbered_df = lines_df.withColumn("_in_block", block_line_no).join(
        offsets_df, block_keys
    )
    return numbered_df.select(
        "file_name", (col("_shift") + col("_in_block")).alias("line_no"), "line_text"
    )


def parse_lines(
    lines_df: DataFrame, column_types: Mapping[str, str], delimiter: str = ","
) -> SeedParseResult:
    """Parse lines into typed rows and rejected lines, skipping headers and empty lines.

    ``column_types`` lists all fields in order. Fields may be double-quoted, with embedded quotes
    escaped by doubling. Empty fields become null.
    """
    _validate_parse_options(column_types, delimiter)
    delimiter_pattern = f"\\x{{{ord(delimiter):x}}}"
    field_pattern = f'"(?:[^"]++|"")*+"|[^"{delimiter_pattern}]*+'
    terminated_line = concat("line_text", lit(delimiter))
    fields = regexp_extract_all(
        terminated_line, lit(f"\\G({field_pattern}){delimiter_pattern}"), 1
    )
    records_df = lines_df.filter(
        (col("line_no") != 1) & (col("line_text") != "")
    ).withColumn("_fields", fields)

    reason = when(
        ~terminated_line.rlike(f"\\A(?:(?:{field_pattern}){delimiter_pattern})*+\\z"),
        "bad_quotes",
    )
    reason = reason.when(size("_fields") != len(column_types), "wrong_field_count")
    typed_columns = []
    for position, (name, type_name) in enumerate(column_types.items()):
        text = _unquote_field(get("_fields", position))
        value = _cast_field(text, type_name)
        reason = reason.when(text.isNotNull() & value.isNull(), f"bad_value: {name}")
        typed_columns.append(value.alias(name))
    # Materialize before splitting, or Spark would inline the parsing expressions at every use in both filters.
    parsed_df = materialize(
        records_df.select(*_LINE_COLUMNS, *typed_columns, reason.alias("rejected_for"))
    )
    is_valid = col("rejected_for").isNull()
    return SeedParseResult(
        parsed_df.filter(is_valid).drop("line_text", "rejected_for"),
        parsed_df.filter(~is_valid).drop(*column_types),
    )


def _validate_parse_options(column_types: Mapping[str, str], delimiter: str) -> None:
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError("The delimiter must be one character, and not a double quote.")
    if unsupported_types := sorted(set(column_types.values()) - set(VALUE_PATTERNS)):
        raise ValueError(
            f"Seed columns cannot have the types {unsupported_types}; use one of {list(VALUE_PATTERNS)}."
        )
    if reserved_names := sorted(
        {*_LINE_COLUMNS, "rejected_for"}.intersection(column_types)
    ):
        raise ValueError(
            f"Seed columns cannot be named {reserved_names}; the load adds columns of those names."
        )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, type_name: str) -> Column:
    value = unbase64(text) if type_name == "binary" else text.try_cast(type_name)
    return when(text.rlike(f"\\A(?:{VALUE_PATTERNS[type_name]})\\z"), value)
