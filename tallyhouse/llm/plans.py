"""Predefined corpus pipelines over a data directory, each with the signature ``(spark, data_dir) -> DataFrame``.

The directory holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as Parquet. Large outputs are
reported as digests, so that two runs can be compared without transferring texts or tokens.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.byte_bpe import Vocabulary
from tallyhouse.llm.chunked_encoding import encode_documents
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.corpus import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    is_held_out,
    read_texts,
    get_tokenizer_path,
    read_training_labels,
)
from tallyhouse.llm.decontamination import mark_contamination
from tallyhouse.llm.divergence import fit_references, evaluate_divergence
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.quality_classifier import fit_quality_model, score_quality
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.substring_dedup import mark_duplicate_spans
from tallyhouse.llm.token_store import read_tokens, write_tokens
from tallyhouse.sources.tables import read_with_inferred_schema
from tallyhouse.sources.workspace import new_scratch_path

END_OF_DOCUMENT = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_texts(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's base counts and divergence verdict, using language references fitted on the corpus."""
    docs = read_texts(spark, data_dir)
    return evaluate_divergence(
        docs.select("doc_id", "text"), fit_references(docs)
    ).drop("text")


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licences(read_texts(spark, data_dir)).select(
        "doc_id", "licence", "dice", "licences"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_texts(spark, data_dir), shingle=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back to report each document's location and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_with_inferred_schema(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT,
    )
    return with_computed_columns(
        read_tokens(spark, path),
        col("token_ids"),
        "ids_crc32 bigint",
        _compute_checksums,
    ).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    docs = read_texts(spark, data_dir)
    scored = score_quality(
        docs,
        fit_quality_model(docs, read_training_labels(spark, data_dir)),
        threshold=0.7,
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and hash the ids of the matching benchmark items."""
    marked = mark_contamination(
        read_texts(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
        window=10,
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _hash_array(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining text."""
    marked = mark_duplicate_spans(
        read_with_inferred_schema(spark, data_dir, "documents").select(
            "doc_id", "text"
        ),
        window=13,
    )
    remaining_text = trim(
        regexp_replace(sanitize_text(), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return marked.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(BYTE_RANKS_FILE))
    return encode_documents(
        read_texts(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _hash_array(col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _hash_array(values: Column, separator: str) -> Column:
    return sha2(array_join(values, separator), 256)


def _compute_checksums(token_ids: pa.ListArray) -> dict:
    flat_ids = token_ids.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
    return {
        "ids_crc32": [
            zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)
        ]
    }
