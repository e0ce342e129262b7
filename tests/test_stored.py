"""Tests for stored tables and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from tallyhouse.functions.times import format_run_key
from tallyhouse.sources.stored import MAX_FOLDERS_PER_PARTITION, StoredTable
from tallyhouse.sources.workspace import (
    materialize,
    new_scratch_path,
    get_checkpoint_root,
)
from tests.building import april, make_df
from tests.comparing import assert_rows


def test_partitions_with_arbitrary_names_are_read_and_replaced_independently(
    spark, tmp_path
):
    rows = [("a/b: 100% + c", 1), ("a/b: 100% + c", 2), ("plain", 3)]
    table_dir = tmp_path / "a blank"
    StoredTable(spark, table_dir).write(
        make_df(spark, "name string, n int", rows), col("name")
    )

    table = StoredTable(spark, table_dir)
    assert table.parts == ["a/b: 100% + c", "plain"]
    assert_rows(table.read(["plain", "absent"]), rows[2:])
    table.write(table.read().filter("n = 1"), col("name"), replacing=["a/b: 100% + c"])
    assert_rows(table.read().select("n"), [(1,), (3,)])


def test_reader_keeps_its_snapshot_after_overwrite(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    original_df = table.overwrite(spark.range(2))
    old_folders = table.folders()
    assert_rows(table.overwrite(original_df.select(original_df.id + 5)), [(5,), (6,)])
    assert_rows(original_df, [(0,), (1,)])
    assert table.unused_folders() == old_folders


def test_repeated_appends_trigger_partition_compaction(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    num_appends = MAX_FOLDERS_PER_PARTITION + 2
    for i in range(num_appends):
        table.write(spark.range(i, i + 1, numPartitions=1), "day")
    assert len(table.folders()) == 2
    assert_rows(table.read(), zip(range(num_appends)))


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    StoredTable(spark, tmp_path).overwrite(spark.range(1), notes={"run": "1"})
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(SparkRuntimeException):
        StoredTable(spark, tmp_path).overwrite(failing_df, notes={"run": "2"})
    assert_rows(StoredTable(spark, tmp_path).read(), [(0,)])
    assert StoredTable(spark, tmp_path).notes == {"run": "1"}


def test_column_type_change_requires_full_overwrite(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    string_df = spark.sql("SELECT 'a' AS id")
    table.write(spark.range(1), "first")
    with pytest.raises(ValueError, match="stored as bigint"):
        table.write(string_df, "second")
    assert_rows(table.overwrite(string_df), [("a",)])


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.append_once(spark.range(1), "first")
    with pytest.raises(FileExistsError):
        second_writer.append_once(spark.range(5), "second")
    assert StoredTable(spark, tmp_path).parts == ["first"]


def test_expire_drops_only_date_partitions_before_cutoff(spark, tmp_path):
    expired_partitions = [
        "2025-04-01",
        format_run_key(april(1, 23)),
        f"{format_run_key(april(1))} sales",
    ]
    retained_partitions = [
        "2025-04-02",
        format_run_key(april(2)),
        "closed-2020-01-01",
        "open",
    ]
    table = StoredTable(spark, tmp_path)
    table.write(
        make_df(spark, "name string", zip(expired_partitions + retained_partitions)),
        col("name"),
        notes={"run": "1"},
    )
    table.expire(before=date(2025, 4, 2))
    assert_rows(StoredTable(spark, tmp_path).read(), zip(retained_partitions))
    assert table.notes == {"run": "1"}


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_intermediate_data_uses_shared_checkpoint_dir(spark):
    root = get_checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir", root).rstrip("/")
    assert new_scratch_path(spark, "job").startswith(root) and new_scratch_path(
        spark, "job"
    ) != new_scratch_path(spark, "job")

    materialized_df = materialize(spark.range(3))
    assert any(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
            "rdd-*/part-*"
        )
    )
    assert materialized_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
