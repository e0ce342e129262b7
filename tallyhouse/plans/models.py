"""Plans for sources, seeds, models and table functions, plus usage reports from the query log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.functions.text import lower_hex
from tallyhouse.jobs.node_kinds import Snapshot, Source, Table, TableFunction, View
from tallyhouse.jobs.project import Node, Project
from tallyhouse.jobs.seeds import load_seed
from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.operators import owners, query_log
from tallyhouse.plans.settings import MONTH_AND_TOTAL, NOW, live_events
from tallyhouse.sources.catalog import create_owner_filter, create_staging_view
from tallyhouse.sources.seeds import SeedParseResult
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.workspace import new_scratch_path

OWNER_COLUMNS = {
    "data_owner_id": "binary",
    "owner_name": "string",
    "tier": "string",
    "member_quota": "bigint",
    "active_since": "date",
}

LIVE_EVENTS = "SELECT * FROM staged_events WHERE deleted_at IS NULL"

CLIENT_MONTHS = """
    SELECT client_id, trunc(date(event_month), 'month') AS event_month, count(*) AS row_count
    FROM live_events GROUP BY ALL"""

ACTIVE_CLIENTS = (
    "SELECT DISTINCT client_id FROM client_months WHERE client_id IS NOT NULL"
)

DAILY_METRICS = """
    SELECT date(event_date) AS event_day, event_type, count(*) AS row_count,
           count(DISTINCT member_id) AS members, sum(amount_cents) AS amount_cents
    FROM staged_events
    WHERE deleted_at IS NULL AND date(event_date) >= start_date AND date(event_date) <= end_date
    GROUP BY date(event_date), event_type"""

EVENT_NODES = (
    Table("live_events", LIVE_EVENTS, inputs=["staged_events"]),
    Table("client_months", CLIENT_MONTHS, inputs=["live_events"]),
    View("active_clients", ACTIVE_CLIENTS, inputs=["client_months"]),
    Snapshot("live_events_ctl_snapshot", MONTH_AND_TOTAL, inputs=["live_events"]),
)

CLIENT_EVENTS = Table(
    "client_events",
    LIVE_EVENTS,
    cluster_by=["client_id"],
    owner_filter=True,
    inputs=["staged_events"],
)

EVENTS_BETWEEN = TableFunction(
    "member_events_between",
    DAILY_METRICS,
    arguments="start_date DATE, end_date DATE",
    inputs=["staged_events"],
)


def staged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``legacy_events`` through its staging view."""
    create_staging_view(
        spark, table_path(data_dir, "legacy_events"), "stg_legacy_events"
    )
    return spark.table("stg_legacy_events")


def owner_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``seeds.owners`` table from the manually maintained owner CSV files."""
    return _load_owners(spark, data_dir).loaded


def rejected_owner_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner CSV lines rejected during the load, with their rejection reasons."""
    return _load_owners(spark, data_dir).rejected


def built_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five nodes from source to snapshot, and report each node's row count and notification status."""
    return _build_warehouse(spark, _staged_events(data_dir), *EVENT_NODES).inventory()


def clustered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the live events as a table clustered by client, and summarize it per client."""
    events = _build_warehouse(spark, _staged_events(data_dir), CLIENT_EVENTS).read(
        CLIENT_EVENTS.name
    )
    return events.groupBy("client_id").agg(
        count("*").alias("row_count"),
        count_distinct("data_owner_id").alias("owners"),
        F.sum("amount_cents").alias("amount_cents"),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"),
    )


def date_function_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date-range table function for daily metrics and call it for 2024."""
    warehouse = _build_warehouse(spark, _staged_events(data_dir), EVENTS_BETWEEN)
    return warehouse.sql(
        "SELECT * FROM member_events_between(?, ?)",
        date(2024, 1, 1),
        date(2024, 12, 31),
    )


def owner_filter_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``member_events`` through its owner filter, with a list including duplicate, uppercase and null IDs."""
    owner_ids = [
        "a1c07e55d2094bf38e6a0b17c4f9d201",
        "a1c07e55d2094bf38e6a0b17c4f9d201",
        "00B2F6E1947C4D0AA35D8C2E71B0F402",
        "fe3d19a8c05b47e6b7124f90d6ac8303",
        None,
    ]
    create_staging_view(spark, table_path(data_dir, "member_events"), "member_events")
    create_owner_filter(spark, "member_events")
    output_columns = [
        "client_id",
        "member_id",
        "event_type",
        "event_date",
        "amount_cents",
        "deleted_at",
    ]
    return spark.sql(
        "SELECT * FROM tf_member_events(array(?, ?, ?, ?, ?))", owner_ids
    ).select(
        "event_id", lower_hex(col("data_owner_id")).alias("owner_hex"), *output_columns
    )


def owner_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each logged call to the owner filter exposed."""
    calls = _read_function_calls(spark, data_dir, "tf_member_events")
    return query_log.evaluate_owner_calls(
        calls, read_table(spark, data_dir, "member_events")
    )


def date_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each logged call to the date-range function covered."""
    calls = _read_function_calls(spark, data_dir, EVENTS_BETWEEN.name)
    return query_log.evaluate_date_range_calls(calls, live_events(spark, data_dir))


def owner_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify owners as covered, unlisted or unused by comparing live events with the owner CSV files."""
    listed_owners = owners.extract_owner_ids(
        read_table(spark, data_dir, "owner_csv_lines")
    )
    return owners.owner_coverage(live_events(spark, data_dir), listed_owners)


def listed_owner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live events for all owners listed in the owner CSV files."""
    listed_owners = owners.extract_owner_ids(
        read_table(spark, data_dir, "owner_csv_lines")
    )
    return owners.filter_by_owners(live_events(spark, data_dir), listed_owners).select(
        "event_id",
        lower_hex(col("data_owner_id")).alias("owner_hex"),
        "client_id",
        "event_date",
        "amount_cents",
    )


def cost_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily billed bytes by the relation named in the job labels."""
    return query_log.cost_by_label(read_table(spark, data_dir, "query_log"))


def _staged_events(data_dir: str) -> Source:
    return Source("staged_events", table_path(data_dir, "member_events"))


def _build_warehouse(spark: SparkSession, *nodes: Node) -> Warehouse:
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), Project("models", nodes)
    )
    warehouse.build(NOW)
    return warehouse


def _load_owners(spark: SparkSession, data_dir: str) -> SeedParseResult:
    lines = read_table(spark, data_dir, "owner_csv_lines")
    return load_seed(lines, "owners", OWNER_COLUMNS, new_scratch_path(spark, "seeds"))


def _read_function_calls(
    spark: SparkSession, data_dir: str, function: str
) -> DataFrame:
    return read_table(spark, data_dir, "query_log").filter(
        col("routine_name") == function
    )
