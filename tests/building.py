"""Helpers for building small test tables as DataFrames and Parquet files."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS


def april(day, hour=0, minute=0, microsecond=0):
    """Return a datetime in April 2025."""
    return datetime(2025, 4, day, hour, minute, 0, microsecond)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, treating missing dict keys as null.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. See ``make_arrow_table`` for the accepted schema and row formats."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def add_file(data_dir, table_name, rows, schema=None):
    """Atomically add a Parquet file to a table. Streaming queries read the files in the order they were added."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / f"_{file_index:03d}.parquet"
    pq.write_table(make_arrow_table(schema or table_name, rows), temp_path)
    os.utime(temp_path, (april(1).timestamp() + file_index,) * 2)
    temp_path.rename(table_dir / f"{file_index:03d}.parquet")


def make_node(name, *parents, resource_type="model", materialized="table", **columns):
    """Build a ``manifest_nodes`` row that uses ``name`` as its unique ID."""
    identifiers = {
        "unique_id": name,
        "node_name": name,
        "catalog_name": "analytics",
        "schema_name": "mart",
    }
    return {
        **identifiers,
        "resource_type": resource_type,
        "materialized": materialized,
        "depends_on": parents,
        **columns,
    }


def make_request(message_id, table_name, publish_time, payload=b"{}"):
    """Build a ``refresh_messages`` row that requests a table refresh."""
    attributes = {"event-type": "transform", "table-name": table_name}
    return {
        "message_id": message_id,
        "publish_time": publish_time,
        "attributes": attributes,
        "payload": payload,
    }


def make_task_run(task_id, start_date, state="success", **columns):
    """Build a zero-duration ``task_runs`` row whose run ID is derived from ``start_date``."""
    run_fields = {
        "task_id": task_id,
        "dag_id": "pubsub_dag",
        "run_id": str(start_date),
        "try_number": 1,
    }
    return {
        **run_fields,
        "state": state,
        "start_date": start_date,
        "end_date": start_date,
        **columns,
    }


def make_counter_row(row_id, updated_at, all_count, **columns):
    """Build a ``counter_batches`` row for the snapshot ``s``."""
    cohort_fields = {
        "snapshot_name": "s",
        "row_id": row_id,
        "label": "month",
        "row_cohort": f"cohort {row_id}",
    }
    return {
        **cohort_fields,
        "all_count": all_count,
        "updated_at": updated_at,
        **columns,
    }


def make_history_row(row_id, valid_from, valid_to, all_count, **columns):
    """Build a ``counter_history`` row for the snapshot ``s``."""
    return make_counter_row(
        row_id,
        valid_from,
        all_count,
        valid_from=valid_from,
        valid_to=valid_to,
        **columns,
    )
