"""Document quality classifier: boosted trees that use only document-level text statistics as features."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, xxhash64

from tallyhouse.llm import text_stats
from tallyhouse.llm.arrays import group_sums
from tallyhouse.llm.batches import build_list_array, with_computed_columns
from tallyhouse.llm.boosting import BoostingConfig, TreeEnsemble, fit_boosted_trees
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.words import Words
from tallyhouse.operators.skew import materialize_for_join
from tallyhouse.sources.workspace import materialize_and_observe

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 50_000

FEATURES = (
    *(f"{name}_share" for name in text_stats.CHARACTER_CLASSES),
    "n_words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "word_concentration",
    "echo_share",
    "repeated_phrase_share",
    "words_per_line",
    "repeated_line_share",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train a model to predict the ``quality`` label (0 or 1) from document ``text``, joining on ``doc_id``.

    At most ``max_rows`` labelled rows are sampled by a hash of the id, so the same inputs always produce
    the same model. Features are computed on the executors, so no text is collected to the driver. Labels
    with a null id, an invalid value or no matching document are skipped, and duplicate labels count once.
    With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    valid_labels, n_labels = materialize_and_observe(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), count("*")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sort_keys = [sample_key, "doc_id", "quality"]
    # Downsample first, or every partition would send its own top rows to the single task that applies the limit.
    sample = materialize_for_join(
        valid_labels.filter(sample_key * n_labels <= 2 * max_rows)
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(sample, "doc_id")
    features_df = with_computed_columns(
        labelled_docs, sanitize_text(), "features array<double>", _extract_feature_lists
    ).drop("text")
    examples = features_df.orderBy(*sort_keys, "features").limit(max_rows).toArrow()
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_boosted_trees(feature_matrix, examples["quality"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, forest: TreeEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Preserves and scores all rows, treating null text as empty. Requires no shuffle.
    """
    scored = with_computed_columns(
        docs, sanitize_text(), "score double", partial(_score_texts, forest=forest)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, forest: TreeEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(
        docs.select(struct("*").alias("row"), "text"), forest, threshold
    )
    return scored.filter("predicted = 1").select("row.*")


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    words = Words(texts)
    char_counts = text_stats.character_histogram(texts)
    n_lines, n_repeated_lines = text_stats.line_counts(texts)
    word_lengths = np.diff(words.starts) - 1
    doc_word_ids = text_stats.dense_pair_ids(words.owners, words.ids)
    n_words = np.maximum(words.counts, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return group_sums(values, words.bounds) / n_words

    char_shares = char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    features = {
        **{
            f"{name}_share": share
            for name, share in zip(text_stats.CHARACTER_CLASSES, char_shares.T)
        },
        "n_words": words.counts,
        "word_length": text_stats.word_characters(words) / n_words,
        "short_word_share": mean_over_words(word_lengths <= 3),
        "long_word_share": mean_over_words(word_lengths >= 15),
        "distinct_word_share": mean_over_words(
            text_stats.first_occurrence_mask(doc_word_ids)
        ),
        "word_concentration": mean_over_words(
            np.bincount(doc_word_ids)[doc_word_ids] - 1
        )
        / n_words,
        "echo_share": mean_over_words(np.diff(doc_word_ids, prepend=-1) == 0),
        "repeated_phrase_share": mean_over_words(
            text_stats.repeated_ngram_mask(words, 3)
        ),
        "words_per_line": words.counts / np.maximum(n_lines, 1),
        "repeated_line_share": n_repeated_lines / np.maximum(n_lines, 1),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _extract_feature_lists(texts: pa.Array) -> dict:
    return {
        "features": build_list_array(
            extract_document_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )
    }


def _score_texts(texts: pa.Array, forest: TreeEnsemble) -> dict:
    return {"score": forest.probabilities(extract_document_features(texts))}
