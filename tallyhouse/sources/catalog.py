"""Create, list and drop views, tables and table functions in the session catalog.

Views and functions created with a ``schema`` are persistent. Without one, they are temporary and
session-scoped.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from tallyhouse.functions.nodes import OWNER_FILTER_PREFIX
from tallyhouse.functions.text import quote_identifier, string_literal
from tallyhouse.functions.times import instant
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import create_dataframe

# The table property that identifies published tables. Its value is a hash of the table schema.
_SIGNATURE_PROPERTY = "tallyhouse.columns"

# Maps Spark table types to the type names used in catalog listings.
_LISTED_TYPES = {"MANAGED": "BASE TABLE", "EXTERNAL": "EXTERNAL", "VIEW": "VIEW"}

# Maps each relation type to its keyword in Spark's DROP statement.
_DROP_KEYWORDS = {
    "TABLE": "TABLE",
    "EXTERNAL TABLE": "TABLE",
    "VIEW": "VIEW",
    "TABLE FUNCTION": "FUNCTION",
}

# Patterns for parsing SHOW TABLE EXTENDED output, and the marker in a table function's description.
_TABLE_TYPE_PATTERN = r"(?m)^Type: (\w+)"
_PUBLISHED_TABLE_PATTERN = (
    rf"(?m)^Table Properties: .*{re.escape(_SIGNATURE_PROPERTY)}="
)
_TABLE_FUNCTION_MARKER = '"sqlFunction.isTableFunc":"true"'

_RELATIONS_SCHEMA = "catalog_name string, schema_name string, relation_name string, listed_in string, relation_type string"


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create ``schema`` if it does not exist, at ``location`` or in Spark's warehouse directory by default."""
    location_clause = "" if location is None else f"LOCATION {string_literal(location)}"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} {location_clause}"
    )


@contextmanager
def using_schema(spark: SparkSession, schema: str) -> Iterator[None]:
    """Temporarily switch to ``schema``. Spark can call a persistent table function only by its unqualified name."""
    previous_schema = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote_identifier(schema))
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_schema)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.sql(f"SELECT * FROM {_source_identifier(source)}")


def create_view(
    spark: SparkSession, name: str, query: str, schema: str | None = None
) -> None:
    """Create a view, replacing any view or published table of that name. The query is evaluated on each read."""
    if (
        schema is not None
        and _get_published_signature(spark, quote_identifier(schema, name)) is not None
    ):
        # Validate the query before dropping the table.
        spark.sql(f"DESCRIBE QUERY {query}")
        spark.sql(f"DROP TABLE {quote_identifier(schema, name)}")
    spark.sql(f"CREATE OR REPLACE {_definition('VIEW', name, schema)} AS {query}")


def create_staging_view(
    spark: SparkSession, source: str, name: str, schema: str | None = None
) -> None:
    """Create a view of ``source`` with lowercase column names. Columns added later are not included."""
    columns = read_source(spark, source).columns
    select_list = ", ".join(
        f"{quote_identifier(column)} AS {quote_identifier(column.lower())}"
        for column in columns
    )
    create_view(
        spark, name, f"SELECT {select_list} FROM {_source_identifier(source)}", schema
    )


def query_at(spark: SparkSession, query: str, run_at: datetime) -> DataFrame:
    """Run ``query``, binding the optional ``:run_at`` parameter to a timestamp without a time zone."""
    return spark.sql(query, {"run_at": instant(run_at)})


def publish_table(
    spark: SparkSession, schema: str, name: str, source: StoredTable
) -> None:
    """Point the catalog table ``schema.name`` at the current location of the stored table ``source``.

    The catalog table is external, so no data files are modified, and a table property marks it as
    published by this library. Readers switch to the new data atomically, unless a schema change requires
    recreating the table. An existing view is replaced; a table not published here raises ``ValueError``.
    """
    table = quote_identifier(schema, name)
    location = string_literal(source.location())
    table_schema = source.schema
    if (
        published_signature := _get_published_signature(spark, table)
    ) == _schema_signature(table_schema):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        return
    if published_signature is not None:
        spark.sql(f"DROP TABLE {table}")
    elif spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "VIEW":
            raise ValueError(
                f"{schema}.{name} exists, and is not a table that was built here and could be replaced."
            )
        spark.sql(f"DROP VIEW {table}")
    properties_clause = (
        f"TBLPROPERTIES ('{_SIGNATURE_PROPERTY}' = '{_schema_signature(table_schema)}')"
    )
    spark.sql(
        f"CREATE TABLE {table} ({table_schema.toDDL()}) USING parquet LOCATION {location} {properties_clause}"
    )


def create_table_function(
    spark: SparkSession,
    name: str,
    arguments: str,
    query: str,
    schema: str | None = None,
) -> None:
    """Create or replace a SQL table function with typed ``arguments``, like ``day date, n int``.

    Nothing is materialized. Spark inlines ``query`` into each call, so filters on arguments are pushed down.
    """
    spark.sql(
        f"CREATE OR REPLACE {_definition('FUNCTION', name, schema)}({arguments}) RETURNS TABLE RETURN {query}"
    )


def create_owner_filter(
    spark: SparkSession, table: str, schema: str | None = None
) -> None:
    """Create the table function ``tf_<table>(owner_ids)``, which filters ``table`` to the given owners.

    Owner ids must be lowercase hex; nulls and other formats match nothing. A hash join keeps the
    per-row cost independent of the list length. The min/max predicates do not change the result, but
    unlike the list they can be pushed down, letting the scan skip other owners' row groups.
    """
    relation = (
        quote_identifier(table) if schema is None else quote_identifier(schema, table)
    )
    valid_ids = "regexp_extract_all(array_join(owner_ids, ' '), '(?<![^ ])(?:[0-9a-f]{2})*+(?![^ ])', 0)"
    query = f"""
        SELECT * FROM {relation}
        LEFT SEMI JOIN (SELECT explode(owner_ids) AS listed_hex) AS listed
          ON data_owner_id = unhex(listed.listed_hex) AND lower(hex(unhex(listed.listed_hex))) = listed.listed_hex
        WHERE data_owner_id >= unhex(array_min({valid_ids})) AND data_owner_id <= unhex(array_max({valid_ids}))"""
    create_table_function(
        spark, OWNER_FILTER_PREFIX + table, "owner_ids ARRAY<STRING>", query, schema
    )


def list_relations(spark: SparkSession, schemas: Sequence[str]) -> DataFrame:
    """List the tables, views and functions currently in ``schemas``, in the ``catalog_entries`` format.

    Tables from ``publish_table`` are listed as ``BASE TABLE``; other external tables are ``EXTERNAL``.
    Each schema takes two listing calls, whose results remain DataFrames. To clean up a whole warehouse,
    prefer a metastore export, which ``run_cleanup`` reads like any other table.
    """
    catalog = spark.catalog.currentCatalog()
    listings = [
        list_fn(spark, schema).select(lit(catalog), lit(schema), "*")
        for schema in schemas
        if spark.catalog.databaseExists(quote_identifier(schema))
        for list_fn in (_list_tables, _list_functions)
    ]
    return reduce(
        DataFrame.union, listings, create_dataframe(spark, _RELATIONS_SCHEMA, [])
    )


def drop_relation(
    spark: SparkSession, kind: str, catalog: str, schema: str, name: str
) -> None:
    """Drop a relation from the catalog if it exists."""
    spark.sql(
        f"DROP {_DROP_KEYWORDS[kind]} IF EXISTS {quote_identifier(catalog, schema, name)}"
    )


def _source_identifier(source: str) -> str:
    return quote_identifier("parquet", source) if "/" in source else source


def _schema_signature(table_schema: StructType) -> str:
    return hashlib.sha256(table_schema.simpleString().encode()).hexdigest()


def _get_published_signature(spark: SparkSession, table: str) -> str | None:
    """Return the table's schema signature, or ``None`` if it is missing or not from ``publish_table``."""
    if not spark.catalog.tableExists(table):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
        _SIGNATURE_PROPERTY
    )


def _definition(kind: str, name: str, schema: str | None) -> str:
    return (
        f"TEMPORARY {kind} {quote_identifier(name)}"
        if schema is None
        else f"{kind} {quote_identifier(schema, name)}"
    )


def _list_tables(spark: SparkSession, schema: str) -> DataFrame:
    tables = spark.sql(
        f"SHOW TABLE EXTENDED IN {quote_identifier(schema)} LIKE '*'"
    ).filter("NOT isTemporary")
    spark_type = regexp_extract("information", _TABLE_TYPE_PATTERN, 1)
    relation_type = when(
        col("information").rlike(_PUBLISHED_TABLE_PATTERN), _LISTED_TYPES["MANAGED"]
    )
    for type_name, listed_type in _LISTED_TYPES.items():
        relation_type = relation_type.when(spark_type == type_name, listed_type)
    return tables.select("tableName", lit("TABLES"), relation_type)


def _list_functions(spark: SparkSession, schema: str) -> DataFrame:
    """List persistent functions through the JVM catalog, since PySpark's ``listFunctions`` fetches them one by one.

    Built-in functions are reported as temporary, so they are excluded.
    """
    functions = DataFrame(
        spark._jsparkSession.catalog().listFunctions(quote_identifier(schema)).toDF(),
        spark,
    )
    routine_type = when(
        col("description").contains(_TABLE_FUNCTION_MARKER), "TABLE FUNCTION"
    ).otherwise("FUNCTION")
    return functions.filter("NOT isTemporary").select(
        "name", lit("ROUTINES"), routine_type
    )
