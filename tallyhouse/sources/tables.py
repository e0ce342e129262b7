"""Schemas and readers for the input tables, each a Parquet file or directory under one data directory."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder

DEFAULT_FILES_PER_BATCH = 1000

_COUNTER_ROW_SCHEMA = """
    snapshot_name string, row_id bigint, label string, row_cohort string, event_month date,
    all_count bigint, event_id bigint, client_id bigint, event_type bigint, member_id bigint,
    updated_at timestamp_ntz"""

# The counter columns of counter_history and counter_batches.
COUNTER_COLUMNS = ("all_count", "event_id", "client_id", "event_type", "member_id")

SCHEMAS = {
    "member_events": """
        event_id bigint, client_id bigint, member_id bigint, data_owner_id binary, event_type string,
        event_date timestamp_ntz, event_month timestamp_ntz, amount_cents bigint, detail string,
        loaded_at timestamp_ntz, deleted_at timestamp_ntz""",
    "legacy_events": """
        event_id bigint, client_id bigint, member_id bigint, event_type string,
        event_date timestamp_ntz, event_month timestamp_ntz, amount_cents bigint,
        source_system string, imported_on date""",
    "counter_batches": _COUNTER_ROW_SCHEMA,
    "counter_history": f"{_COUNTER_ROW_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "check_rules": """
        snapshot_name string, check_no int, label string,
        limit_range map<string, struct<low: bigint, high: bigint>>, ctl_values_list array<string>,
        all_diff_limit double, all_not_decreased boolean, all_not_zero boolean,
        from_months_ago int, until_months_ago int""",
    "manifest_nodes": """
        unique_id string, node_name string, resource_type string, catalog_name string,
        schema_name string, alias_name string, materialized string, tags array<string>,
        depends_on array<string>, min_period_hours double, cluster_by string,
        post_hooks array<string>, function_arguments string""",
    "dag_runs": """
        dag_id string, run_id string, execution_date timestamp_ntz, state string,
        queued_at timestamp_ntz, start_date timestamp_ntz, end_date timestamp_ntz""",
    "task_runs": """
        task_id string, dag_id string, run_id string, try_number int, state string,
        start_date timestamp_ntz, end_date timestamp_ntz""",
    "refresh_messages": """
        message_id bigint, publish_time timestamp_ntz, attributes map<string, string>, payload binary""",
    "catalog_entries": """
        relation_name string, catalog_name string, schema_name string, listed_in string,
        relation_type string, num_rows bigint, num_bytes bigint, column_names array<string>""",
    "owner_csv_lines": "file_name string, line_no bigint, line_text string",
    "query_log": """
        job_id string, created_at timestamp_ntz, job_labels map<string, string>, bytes_billed bigint,
        routine_name string, owner_ids array<string>, start_date date, end_date date""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist."""
    if f"{name}.parquet" in Folder(spark, data_dir).names_in("."):
        return read_table(spark, data_dir, name)
    return create_dataframe(spark, SCHEMAS[name], [])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each table in ``names`` with its declared schema."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table with its declared schema, oldest files first, in micro-batches of bounded size."""
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def create_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as settings or results. Missing columns are null."""
    schema = StructType.fromDDL(schema_ddl).toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
