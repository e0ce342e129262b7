"""Filter rows by data owner when the owner list is too long to pass to a table function."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    unbase64,
    when,
)

from tallyhouse.functions.text import lower_hex
from tallyhouse.operators.skew import lookup_join

# Each record in an owner file starts with a base64-encoded 16-byte owner id.
_OWNER_ID_PATTERN = r"\A([A-Za-z0-9+/]{22}==),"


def filter_by_owners(df: DataFrame, owners: DataFrame) -> DataFrame:
    """Keep the rows whose ``data_owner_id`` is in ``owners``. Duplicate owners do not duplicate rows."""
    owner_ids = owners.select("data_owner_id").dropna().distinct()
    return lookup_join(df, owner_ids, "data_owner_id", "left_semi")


def extract_owner_ids(lines: DataFrame) -> DataFrame:
    """Extract ``data_owner_id`` from each data line that starts with one, even if other fields are malformed."""
    encoded = regexp_extract("line_text", _OWNER_ID_PATTERN, 1)
    return lines.filter((col("line_no") > 1) & (encoded != "")).select(
        unbase64(encoded).alias("data_owner_id")
    )


def owner_coverage(df: DataFrame, owners: DataFrame) -> DataFrame:
    """Classify each owner as ``covered``, ``unlisted`` (only in ``df``) or ``unused`` (only in ``owners``)."""
    listing_count = col("listings")
    row_count = col("row_count")
    combined = df.select(
        "data_owner_id", "client_id", lit(True).alias("_is_row")
    ).unionByName(
        owners.select("data_owner_id", lit(False).alias("_is_row")),
        allowMissingColumns=True,
    )
    status = (
        when(listing_count == 0, "unlisted")
        .when(row_count == 0, "unused")
        .otherwise("covered")
    )
    return (
        combined.groupBy("data_owner_id")
        .agg(
            count_if(~col("_is_row")).alias("listings"),
            count_if("_is_row").alias("row_count"),
            count_distinct("client_id").alias("clients"),
        )
        .select(
            lower_hex(col("data_owner_id")).alias("owner_hex"),
            status.alias("status"),
            listing_count,
            row_count,
            "clients",
        )
    )
