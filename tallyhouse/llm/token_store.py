"""Store token ids as Parquet list columns that training jobs can read selectively.

A store has two tables. ``tokens`` has one file per shard and one row per document, sorted by ascending
``doc_id`` across files. ``shards`` has one row per shard with its offset in the token stream. Token ids
are dictionary or delta encoded, and ascending columns are delta encoded. Row groups and pages are small and
indexed, so filters on ``doc_id`` or ``offset`` skip irrelevant data, and metadata can be read without tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.batches import (
    iter_bounded_slices,
    build_list_array,
    ship_package_to_executors,
)
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.word_encoder import SharedEncoder
from tallyhouse.operators.skew import broadcast_if_small

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"


@dataclass(frozen=True)
class StorageLayout:
    """The physical layout of a token store.

    If ``n_shards`` is unset, the session's shuffle settings determine the shard count. ``encoding`` applies to
    token ids: ``dictionary`` suits text, where ids repeat, and ``delta`` suits ids that are numerically close.
    """

    n_shards: int | None = None
    encoding: str = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 128 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        """Return Spark's Parquet writer options. Parquet v2 delta encodes integers when dictionary encoding is off."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Token ids are encoded by dictionary or delta, not {self.encoding}."
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write it by ``doc_id`` to a new store at ``path``.

    A null text is treated as empty and yields only the EOS token. All rows are written, including duplicates:
    null ids sort first, and ties are ordered deterministically. Other columns are ignored. Texts are
    shuffled once, before tokenization; token ids are never shuffled. ``shards`` is written last, so an
    incomplete store cannot be read.
    """
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    encoder = SharedEncoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in iter_bounded_slices(batches, column="text"):
            ids, bounds = encoder.encode(batch["text"])
            token_counts = np.diff(bounds).astype(np.int64) + 1
            ids_with_eos = build_list_array(
                np.insert(ids, bounds[1:], eos_id), lengths_to_offsets(token_counts)
            )
            columns = {
                "offset": tokens_written + lengths_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
                "token_ids": ids_with_eos,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"], **columns}
            )
            tokens_written += int(token_counts.sum())

    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        xxhash64("text").alias("tie"),
    )
    partition_args = [layout.n_shards] if layout.n_shards else []
    sorted_texts = texts.repartitionByRange(
        *partition_args, "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    tokens = sorted_texts.select(
        "doc_id", spark_partition_id().alias("shard"), "text"
    ).mapInArrow(encode_shard, TOKENS_SCHEMA)
    tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    shards = _read_store_table(spark, path, "tokens", TOKENS_SCHEMA).groupBy("shard")
    shards = shards.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's ``shards`` table, which has the schema ``SHARDS_SCHEMA``."""
    return _read_store_table(spark, path, "shards", SHARDS_SCHEMA)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to row groups and pages, and unused columns are pruned.
    """
    return _with_global_offset(
        _read_store_table(spark, path, "tokens", TOKENS_SCHEMA),
        read_shards(spark, path),
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like ``read_tokens``, but read only token offsets ``[start, stop)``, trimming documents at the boundaries.

    The metadata columns identify the overlapping documents, so only their token id pages are read.
    """
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shards = read_shards(spark, path).filter(overlaps)
    first_shard, last_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    tokens = _read_store_table(spark, path, "tokens", TOKENS_SCHEMA).filter(
        col("shard").between(first_shard, last_shard)
    )
    overlapping_docs = _with_global_offset(tokens, shards).filter(overlaps)
    min_id, max_id, has_null_id = overlapping_docs.agg(
        F.min("doc_id"), F.max("doc_id"), bool_or(isnull("doc_id"))
    ).first()
    tokens = tokens.filter(
        col("doc_id").between(min_id, max_id)
        | (isnull("doc_id") & lit(bool(has_null_id)))
    )

    slice_start = greatest("start", lit(start))
    slice_length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    sliced_ids = F.slice(
        "token_ids",
        (slice_start - col("start") + 1).cast("int"),
        slice_length.cast("int"),
    )
    selected_docs = _with_global_offset(tokens, shards).filter(overlaps)
    return selected_docs.withColumns(
        {"start": slice_start, "n_tokens": slice_length, "token_ids": sliced_ids}
    )


def _with_global_offset(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = tokens.join(broadcast_if_small(shards.select("shard", "start")), "shard")
    return joined.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "token_ids"
    )


def _read_store_table(
    spark: SparkSession, path: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{table}")
