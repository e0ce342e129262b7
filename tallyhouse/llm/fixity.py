"""Audit the integrity of WARC archive replicas using Merkle trees.

The leaves of an archive's tree are its records. Each internal node covers a fixed byte range and hashes
its children in order, up to one root per archive. Fixed ranges keep the trees of two replicas aligned
even when records are lost. Trees are persisted and much smaller than the archives, so a replica can be
compared with a remote replica, or an earlier snapshot of itself, without reading the archive contents.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice, pairwise
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    substr,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import ship_package_to_executors
from tallyhouse.llm.warc import hash_records
from tallyhouse.operators.skew import broadcast_if_small, lookup_join
from tallyhouse.sources.files import Folder
from tallyhouse.sources.workspace import materialize

# Byte range covered by a node at each level above the leaves. The last is large enough for any archive.
RANGE_BYTES = (2**16, 2**21, 2**26, 2**62)

RECORDS_SCHEMA = """replica string, archive string, offset bigint, length bigint, digest binary,
    record_id string, target_uri string"""
NODES_SCHEMA = f"{RECORDS_SCHEMA}, n_records bigint, parent bigint, level int"

_RECORDS_PER_BATCH = 10_000


def hash_archives(archives_df: DataFrame) -> DataFrame:
    """Hash the WARC records in rows of ``replica``, ``archive`` name and ``content``.

    Returns ``RECORDS_SCHEMA`` rows. Null content is treated as a missing archive, and empty content
    yields a single unreadable zero-length record. Null is a valid name. Other columns are ignored.
    """
    sources_df = archives_df.select(
        col("replica").cast("string"), col("archive").cast("string"), "content"
    )
    return _hash_sources(sources_df.where(col("content").isNotNull()), io.BytesIO)


def hash_files(
    spark: SparkSession, replica: str, folder: str, pattern: str = "*.warc*"
) -> DataFrame:
    """Hash the WARC records in the files under ``folder``, naming each archive by its relative path.

    Returns ``RECORDS_SCHEMA`` rows. Spark lists the files and distributes them to tasks, which stream
    them through Arrow filesystems (local, HDFS, S3, GCS), so there is no file size limit. Spark does not
    list empty files, so they are treated as missing.
    """
    root = Folder(spark, folder).path
    files_df = spark.read.load(
        root, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    relative_path = substr("path", lit(len(root) + 2))
    return _hash_sources(
        files_df.select(lit(replica), relative_path, col("_metadata.file_path")),
        _open_file,
    )


def write_merkle_trees(
    records_df: DataFrame, path: str, range_bytes: Sequence[int] = RANGE_BYTES
) -> None:
    """Write a Merkle tree for each replica and archive to a new ``path``, partitioned by level.

    Duplicate records count once. Each node aggregates only the children within its byte range.
    """
    if (
        any(
            parent_width % child_width
            for child_width, parent_width in pairwise(range_bytes)
        )
        or range_bytes[-1] != RANGE_BYTES[-1]
    ):
        raise ValueError(
            f"Each range must be a multiple of the one before, and the last {RANGE_BYTES[-1]}."
        )
    nodes_df = materialize(
        records_df.select(
            *StructType.fromDDL(RECORDS_SCHEMA).names,
            lit(1).cast("bigint").alias("n_records"),
        )
    )
    level_dfs = []
    for level, width in enumerate(range_bytes):
        nodes_df = nodes_df.withColumns(
            {"parent": col("offset") - col("offset") % width, "level": lit(level)}
        )
        level_dfs.append(nodes_df)
        nodes_df = _build_parent_nodes(nodes_df)
    level_dfs.append(nodes_df.withColumn("level", lit(len(range_bytes))))
    trees_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs
    )
    trees_df.sortWithinPartitions("level", "archive", "offset").write.partitionBy(
        "level"
    ).parquet(path)


def read_merkle_trees(spark: SparkSession, *paths: str) -> DataFrame:
    """Read stored trees as ``NODES_SCHEMA`` rows. All trees must have been written with the same byte ranges."""
    return reduce(
        DataFrame.unionByName,
        (spark.read.schema(NODES_SCHEMA).parquet(path) for path in paths),
    )


def audit_replica(trees_df: DataFrame, trusted: str, audited: str) -> DataFrame:
    """Compare the Merkle roots of two replicas, traversing only mismatched branches down to their records.

    Returns ``archive``, ``status``, ``offset``, ``length``, ``n_records``, ``record_id`` and
    ``target_uri``. An archive gets a single row if it is ``intact``, only in the trusted replica
    (``archive_missing``) or only in the audited replica (``archive_unexpected``). Otherwise it gets one
    row per mismatched offset:

    - ``corrupt``: the audited replica has different bytes at a trusted record's offset;
    - ``missing``: no audited record starts at that offset;
    - ``moved``: the record is intact at another offset, e.g. after bytes were lost or inserted before it;
    - ``unexpected``: content absent from the trusted archive starts at an offset with no trusted record.

    Record metadata comes from the trusted replica when available. The result is empty if there are no trees.
    """
    nodes_df = trees_df.where(col("replica").isin(trusted, audited))
    height = nodes_df.agg(F.max("level")).first()[0] or 0
    roots_df = materialize(
        _pair_replica_nodes(nodes_df.where(col("level") == height), trusted, audited)
    )
    in_both = col("trusted").isNotNull() & col("audited").isNotNull()
    mismatches_df = roots_df.where(in_both & ~col("same"))
    for level in reversed(range(height)):
        parent_keys_df = broadcast_if_small(
            mismatches_df.select("archive", col("offset").alias("parent"))
        )
        children_df = lookup_join(
            nodes_df.where(col("level") == level),
            parent_keys_df,
            ["archive", "parent"],
            "left_semi",
        )
        mismatches_df = materialize(
            _pair_replica_nodes(children_df, trusted, audited).where("NOT same")
        )

    archive_status = (
        when(col("same"), "intact")
        .when(isnull("audited"), "archive_missing")
        .otherwise("archive_unexpected")
    )
    return _build_audit_report(
        roots_df.where(col("same") | ~in_both), archive_status
    ).unionByName(_classify_record_mismatches(mismatches_df))


def _hash_sources(sources_df: DataFrame, opener: Callable[..., BinaryIO]) -> DataFrame:
    """Hash the records of each (replica, archive, source) row, using ``opener`` to open the source as a stream."""
    ship_package_to_executors(sources_df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, source in zip(*batch.columns):
                with opener(source.as_py()) as stream:
                    rows = (
                        (replica.as_py(), archive.as_py(), *record)
                        for record in hash_records(stream)
                    )
                    while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                        yield pa.record_batch(list(zip(*chunk)), schema)

    return sources_df.toDF("replica", "archive", "source").mapInArrow(
        hash_batches, RECORDS_SCHEMA
    )


def _open_file(uri: str) -> BinaryIO:
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)


def _build_parent_nodes(nodes_df: DataFrame) -> DataFrame:
    """Build the next tree level by hashing the level, offset and digest of each parent's children in order."""
    children = array_sort(
        collect_set(struct("offset", "digest", "length", "n_records", "level"))
    )
    parents_df = nodes_df.groupBy("replica", "archive", "parent").agg(
        children.alias("children")
    )
    entries = transform(
        "children",
        lambda child: concat_ws(":", child.level, child.offset, F.hex(child.digest)),
    )

    def sum_children(field: str) -> Column:
        return aggregate(
            "children", lit(0).cast("bigint"), lambda acc, child: acc + child[field]
        ).alias(field)

    digest = unhex(sha2(array_join(entries, ","), 256)).alias("digest")
    return parents_df.select(
        "replica",
        "archive",
        col("parent").alias("offset"),
        sum_children("length"),
        digest,
        sum_children("n_records"),
    )


def _pair_replica_nodes(nodes_df: DataFrame, trusted: str, audited: str) -> DataFrame:
    """Pair the replicas' nodes by archive and offset, setting ``same`` if both exist and their digests match."""
    node = struct("digest", "length", "n_records", "record_id", "target_uri")
    paired_df = nodes_df.groupBy("archive", "offset").agg(
        F.min(when(col("replica") == trusted, node)).alias("trusted"),
        F.max(when(col("replica") == audited, node)).alias("audited"),
        (F.min("digest") == F.max("digest")).alias("same"),
    )
    return paired_df.withColumn(
        "same", col("same") & isnotnull("trusted") & isnotnull("audited")
    )


def _classify_record_mismatches(mismatches_df: DataFrame) -> DataFrame:
    for side, other_side in (("trusted", "audited"), ("audited", "trusted")):
        other_digests_df = (
            mismatches_df.where(isnotnull(other_side))
            .select("archive", f"{other_side}.digest")
            .distinct()
        )
        other_digests_df = other_digests_df.withColumn(f"{side}_elsewhere", lit(True))
        mismatches_df = lookup_join(
            mismatches_df.withColumn("digest", col(side).digest),
            other_digests_df,
            ["archive", "digest"],
        )
    status = (
        when(isnull("trusted"), when(isnull("audited_elsewhere"), "unexpected"))
        .when(col("trusted_elsewhere"), "moved")
        .when(isnull("audited") | col("audited_elsewhere"), "missing")
        .otherwise("corrupt")
    )
    return _build_audit_report(mismatches_df, status).where(isnotnull("status"))


def _build_audit_report(paired_df: DataFrame, status: Column) -> DataFrame:
    node = coalesce("trusted", "audited")
    detail_cols = (
        node[field].alias(field)
        for field in ("length", "n_records", "record_id", "target_uri")
    )
    return paired_df.select("archive", status.alias("status"), "offset", *detail_cols)
