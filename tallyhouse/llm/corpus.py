"""Inputs for corpus jobs: tables in a data directory and vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import read_with_inferred_schema

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full text table, repartitioning it if needed for expensive per-row processing."""
    return repartition_small_input(
        read_with_inferred_schema(spark, data_dir, table_name)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input read from a single small file, which would otherwise use only one core. Other inputs are unchanged."""
    files = df.inputFiles()
    if len(files) != 1 or Folder(df.sparkSession, files[0]).size() > _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the holdout set."""
    return read_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out())


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The driver reads and broadcasts the file, so executors do not need a local copy.
    """
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name))
