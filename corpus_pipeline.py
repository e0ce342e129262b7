"""Convert raw documents to token IDs: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input columns.

Null and empty texts are scored normally and treated as duplicates of each other. They have no spans
removed, match no benchmark and produce no tokens. Duplicate rows are reduced to one. Extra columns pass
through regardless of their names, and empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, size

from tallyhouse.llm.byte_bpe import Vocabulary
from tallyhouse.llm.chunked_encoding import encode_documents
from tallyhouse.llm.corpus import (
    BYTE_RANKS_FILE,
    repartition_small_input,
    get_tokenizer_path,
    read_training_labels,
)
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.quality_classifier import fit_quality_model, filter_by_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substring_dedup import remove_duplicate_spans
from tallyhouse.session import get_session
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_with_inferred_schema
from tallyhouse.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and use it to filter ``docs``."""
    model = fit_quality_model(
        read_with_inferred_schema(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return filter_by_quality(repartition_small_input(docs), model, threshold=0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in earlier documents, drop documents that become empty, and update ``n_chars``."""
    deduped_df = remove_duplicate_spans(docs, window=13)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return decontaminate(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark"), window=10
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's hash."""
    encoded_df = encode_documents(
        repartition_small_input(docs),
        Vocabulary.from_file(get_tokenizer_path(BYTE_RANKS_FILE)),
        round_trip=True,
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output to Parquet for the next, and return the final result.

    Each stage writes a table named after it in ``output_dir`` (default: a new directory under the shared
    checkpoint directory). Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_dir}/{name}")
        docs = (
            table.read()
            if table.exists
            else table.overwrite(stage(spark, docs, sf_dir))
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where each stage stores its table")
    args = parser.parse_args()
    encoded_df = run(get_session(), args.data_dir, args.output_dir)
    encoded_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
