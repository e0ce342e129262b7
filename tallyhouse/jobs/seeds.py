"""Load CSV seed files into a typed catalog table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import quote_identifier
from tallyhouse.sources.catalog import create_schema, publish_table
from tallyhouse.sources.seeds import SeedParseResult, parse_lines, read_lines
from tallyhouse.sources.stored import StoredTable

SEED_SCHEMA = "seeds"


def load_seed(
    lines: DataFrame,
    name: str,
    column_types: Mapping[str, str],
    folder: str,
    delimiter: str = ",",
    schema: str = SEED_SCHEMA,
) -> SeedParseResult:
    """Overwrite the table ``schema.name`` with the valid lines and quarantine invalid lines with a reason."""
    spark = lines.sparkSession
    parsed = parse_lines(lines, column_types, delimiter)
    rejected_df = StoredTable(spark, f"{folder}/{name}/rejected").overwrite(
        parsed.rejected
    )
    loaded_table = StoredTable(spark, f"{folder}/{name}/loaded")
    loaded_table.overwrite(parsed.loaded)
    create_schema(spark, schema, folder)
    publish_table(spark, schema, name, loaded_table)
    return SeedParseResult(spark.table(quote_identifier(schema, name)), rejected_df)


def load_seed_files(
    spark: SparkSession,
    paths: Sequence[str],
    name: str,
    column_types: Mapping[str, str],
    folder: str,
    delimiter: str = ",",
) -> SeedParseResult:
    """Read the CSV files at ``paths`` and load them with ``load_seed``."""
    return load_seed(read_lines(spark, paths), name, column_types, folder, delimiter)
