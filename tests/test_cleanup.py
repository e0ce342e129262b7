"""Tests for dropping orphaned relations from the session catalog."""

import logging

import pytest

from tallyhouse.jobs.cleanup import clean_schemas, run_cleanup
from tallyhouse.sources.catalog import (
    create_schema,
    create_table_function,
    create_view,
    list_relations,
)
from tallyhouse.sources.stored import StoredTable
from tests.building import april, make_df
from tests.comparing import assert_rows


@pytest.fixture
def managed(spark, schema_name, tmp_path):
    """Populate a schema and a sibling schema, and return a DataFrame listing only ``Kept`` as managed in each."""
    schemas = [schema_name, f"{schema_name}_beside"]
    for schema in schemas:
        create_schema(spark, schema)
        create_view(spark, "old_view", "SELECT 1 AS n", schema)
    for table in ("Kept", "old_table", "tf_kept"):
        spark.sql(f"CREATE TABLE {schema_name}.{table} (n INT) USING parquet")
    spark.sql(
        f"CREATE TABLE {schema_name}.outside (n INT) USING parquet LOCATION '{tmp_path}/outside'"
    )
    for function in ("tf_kept", "tf_old_table"):
        create_table_function(spark, function, "", "SELECT 1 AS n", schema_name)
    spark.sql(f"CREATE FUNCTION {schema_name}.twice(n INT) RETURNS INT RETURN 2 * n")
    managed_relations = [("spark_catalog", schema, "Kept") for schema in schemas]
    return make_df(
        spark,
        "catalog_name string, schema_name string, relation_name string",
        managed_relations,
    )


@pytest.fixture
def log(spark, tmp_path):
    return StoredTable(spark, tmp_path / "log")


def test_dry_run_logs_commands_without_dropping(schema_name, managed, log):
    result_df = clean_schemas([schema_name], managed, log, april(1), drop_external=True)
    assert result_df.filter("dropped").isEmpty()
    orphans = [
        ("VIEW", "old_view"),
        ("TABLE", "old_table"),
        ("TABLE", "tf_kept"),
        ("EXTERNAL TABLE", "outside"),
        ("TABLE FUNCTION", "tf_old_table"),
    ]
    commands = [
        (f"DROP {relation_type} `spark_catalog.{schema_name}.{name}`;", True)
        for relation_type, name in orphans
    ]
    assert_rows(log.read().select("command", "dry_run"), commands)


def test_drops_only_orphans_in_target_schema(spark, schema_name, managed, log, caplog):
    create_view(spark, "old_view", "SELECT 2 AS n")
    assert (
        clean_schemas([schema_name], managed, log, april(1), dry_run=False)
        .filter("dropped")
        .count()
        == 4
    )
    assert_rows(
        list_relations(spark, [schema_name]).select("relation_name", "relation_type"),
        [
            ("kept", "BASE TABLE"),
            ("outside", "EXTERNAL"),
            ("tf_kept", "TABLE FUNCTION"),
            ("twice", "FUNCTION"),
        ],
    )
    assert spark.catalog.tableExists(f"{schema_name}_beside.old_view")
    assert spark.catalog.dropTempView("old_view")

    with caplog.at_level(logging.INFO, "tallyhouse"):
        assert (
            clean_schemas([schema_name], managed, log, april(8), dry_run=False)
            .filter("dropped")
            .isEmpty()
        )
    assert "nothing to clean up" in caplog.text


def test_rejects_case_sensitive_matching_on_case_insensitive_catalog(
    spark, schema_name, managed, log
):
    with pytest.raises(ValueError, match="ignores case"):
        run_cleanup(
            list_relations(spark, [schema_name]),
            managed,
            log,
            april(1),
            dry_run=False,
            match_case=True,
        )
    assert spark.catalog.tableExists(f"{schema_name}.kept")
