"""Quality filters that compare a document's histograms with per-language reference distributions.

Prose has a similar distribution of character classes and common words regardless of its source; tables,
all-caps text, symbol noise and word lists do not. References are fitted on a corpus, and a document
passes if its combined character and word Jensen-Shannon distances to any one reference are small enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from tallyhouse.llm import text_stats
from tallyhouse.llm.arrays import group_sums
from tallyhouse.llm.batches import (
    iter_bounded_slices,
    ship_package_to_executors,
    with_computed_columns,
)
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.text_stats import CHARACTER_CLASSES
from tallyhouse.llm.words import ALPHANUMERIC, Words

MAX_LANGUAGES = 2000

_COUNTS_SCHEMA = "lang string, is_word boolean, name string, count bigint"
_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, nearest_lang string, char_distance double, word_distance double"""
_MAX_PENDING_COUNTS = 1_000_000


class LanguageReference(NamedTuple):
    """Reference counts for one language: per character class, per common word, and for all other words combined."""

    lang: str | None
    characters: tuple[int, ...]
    common_words: dict[str, int]
    other_words: int


@dataclass(frozen=True)
class DivergenceThresholds:
    """Thresholds a document must meet to pass the filter.

    Distances use base-2 logarithms and range from 0 to 1. After each is normalized by its threshold,
    their squares must sum to at most 1. To allow for sampling noise in short texts, each squared
    threshold is increased by ``chance_margin`` times the expected divergence for a sample of that size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    repeat_window: int = 3
    max_char_distance: float = 0.28
    max_word_distance: float = 0.3
    chance_margin: float = 1.5


def fit_references(
    docs: DataFrame, common_words: int = 24, min_words: int = 1000
) -> list[LanguageReference]:
    """Fit a reference distribution for each ``lang`` from the full ``text`` of every document.

    Prefer curated text, though a raw corpus works if it is mostly prose. Words are lowercased
    alphanumeric runs, and ties among the top ``common_words`` are broken lexicographically.
    Counts are pre-aggregated before the shuffle, and only the references are collected to the driver.

    Languages with fewer than ``min_words`` words are skipped so that a few junk documents cannot become
    their own reference. For the same reason, documents with a null language produce a reference only if
    no language has one. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct values,
    which indicates that the column does not hold language labels.
    """
    ship_package_to_executors(docs.sparkSession)
    lang = col("lang") if "lang" in docs.columns else lit(None)
    texts_df = docs.select(
        lang.cast("string").alias("lang"), sanitize_text().alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(_count_partition, _COUNTS_SCHEMA)
    totals_df = partial_counts_df.groupBy("lang", "is_word", "name").agg(
        F.sum("count").alias("n")
    )
    # The total word count is stored under the empty name, so it always ranks first.
    rank = row_number().over(
        Window.partitionBy("lang", "is_word").orderBy(desc("n"), "name")
    )
    top_counts_df = totals_df.withColumn("rank", rank).filter(
        col("rank") <= max(common_words + 1, len(CHARACTER_CLASSES))
    )
    top_counts_df = top_counts_df.filter(
        ~col("is_word") | (col("rank") <= common_words + 1)
    )
    max_rows = MAX_LANGUAGES * (len(CHARACTER_CLASSES) + common_words + 1)
    rows = top_counts_df.orderBy("lang", "is_word", "rank").take(max_rows + 1)
    if len({row.lang for row in rows}) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    references = []
    for lang, lang_rows in groupby(rows, key=lambda row: row.lang):
        counts = {False: {}, True: {}}
        for row in lang_rows:
            counts[row.is_word][row.name] = row.n
        if (total_words := counts[True].pop("")) >= max(min_words, 1):
            char_counts = tuple(counts[False][name] for name in CHARACTER_CLASSES)
            references.append(
                LanguageReference(
                    lang,
                    char_counts,
                    counts[True],
                    total_words - sum(counts[True].values()),
                )
            )
    return [
        reference for reference in references if reference.lang is not None
    ] or references


def evaluate_divergence(
    docs: DataFrame,
    references: list[LanguageReference],
    limits: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Add statistics and filter results for each ``text``, replacing same-named columns. No rows are dropped.

    - ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated n-gram);
    - ``base_failed``: the text is too short for meaningful histograms, or is too repetitive;
    - ``nearest_lang``, and the ``char_distance`` and ``word_distance`` to it. The document's own language
      label is not trusted. All three are null if the text has no words or there are no references;
    - ``kept``: the base rules pass and, if there are references, the distances are within ``limits``.

    Null text is treated as empty, so its counts are 0 and it fails the filter.
    """
    return with_computed_columns(
        docs,
        sanitize_text(),
        _RESULT_SCHEMA,
        partial(_evaluate_texts, references=references, limits=limits),
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance from each row of ``counts`` to the ``reference`` counts, or 1 for an all-zero row."""
    totals = counts.sum(axis=1, keepdims=True)
    observed = counts / np.maximum(totals, 1)
    expected = reference / reference.sum()
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending_counts = []
    for batch in batches:
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        for lang_idx, lang in enumerate(langs.dictionary):
            for texts in iter_bounded_slices(
                [batch["text"].filter(pc.equal(langs.indices, lang_idx))]
            ):
                pending_counts.append(_count_slice(texts, lang))
                if sum(map(len, pending_counts)) > _MAX_PENDING_COUNTS:
                    yield from _sum_counts(pending_counts)
                    pending_counts = []
    if pending_counts:
        yield from _sum_counts(pending_counts)


def _count_slice(texts: pa.Array, lang: pa.Scalar) -> pa.RecordBatch:
    words = Words(texts, ALPHANUMERIC)
    vocabulary = pc.utf8_rtrim(words.vocabulary.cast(pa.string()), " ")
    names = pa.concat_arrays([pa.array([*CHARACTER_CLASSES, ""]), vocabulary])
    counts = np.concatenate(
        [
            text_stats.character_histogram(texts).sum(axis=0),
            [len(words)],
            np.bincount(words.ids),
        ]
    )
    is_word = np.arange(len(names)) >= len(CHARACTER_CLASSES)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(names)),
            "is_word": is_word,
            "name": names,
            "count": counts,
        }
    )


def _sum_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(counts).group_by(
        ["lang", "is_word", "name"], use_threads=False
    )
    return (
        grouped.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )


def _evaluate_texts(
    texts: pa.Array, references: list[LanguageReference], limits: DivergenceThresholds
) -> dict:
    words = Words(texts)
    char_histogram = text_stats.character_histogram(texts)
    n_repeat_words = group_sums(
        text_stats.repeated_ngram_mask(words, limits.repeat_window), words.bounds
    )
    base_failed = (words.counts < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * words.counts
    )

    word_counts = _WordCounts(texts, references)
    min_scores = np.full(len(texts), np.inf if references else 0.0)
    nearest_lang = np.full(len(texts), None, object)
    distances = np.zeros((2, len(texts)))
    for reference in references:
        word_histogram = word_counts.histogram(reference)
        char_distance = jensen_shannon_distance(
            char_histogram, np.array(reference.characters)
        )
        word_distance = jensen_shannon_distance(
            word_histogram,
            np.array([*reference.common_words.values(), reference.other_words]),
        )
        scores = char_distance**2 / _max_squared_distance(
            char_histogram, limits.max_char_distance, limits.chance_margin
        )
        scores += word_distance**2 / _max_squared_distance(
            word_histogram, limits.max_word_distance, limits.chance_margin
        )
        is_closer = scores < min_scores
        min_scores[is_closer], nearest_lang[is_closer] = (
            scores[is_closer],
            reference.lang,
        )
        distances[:, is_closer] = char_distance[is_closer], word_distance[is_closer]
    null_mask = (words.counts == 0) | (not references)
    return {
        "n_words": words.counts,
        "word_chars": text_stats.word_characters(words),
        "n_symbols": sum(
            char_histogram[:, CHARACTER_CLASSES.index(name)]
            for name in ("symbol", "markup")
        ),
        "n_dup_lines": text_stats.line_counts(texts)[1],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (min_scores <= 1),
        "nearest_lang": np.where(null_mask, None, nearest_lang),
        "char_distance": np.ma.array(distances[0], mask=null_mask),
        "word_distance": np.ma.array(distances[1], mask=null_mask),
    }


class _WordCounts:
    """Sparse per-document counts of every reference's common words, computed once for all languages."""

    def __init__(self, texts: pa.Array, references: list[LanguageReference]):
        terms = Words(texts, ALPHANUMERIC)
        common_words = dict.fromkeys(
            word for reference in references for word in reference.common_words
        )
        self._numbers = {word: word_id for word_id, word in enumerate(common_words)}
        self._totals = terms.counts
        padded_words = pa.array(
            [f"{word} " for word in common_words], pa.large_binary()
        )
        word_ids = (
            pc.index_in(terms.vocabulary, padded_words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[terms.ids]
        )
        self._cells, self._counts = np.unique(
            (word_ids * len(texts) + terms.owners)[word_ids >= 0], return_counts=True
        )

    def histogram(self, reference: LanguageReference) -> np.ndarray:
        """Return per-document counts of the reference's common words, with a final column for all other words."""
        n_texts = len(self._totals)
        counts = np.zeros((n_texts, len(reference.common_words)), np.int64)
        for col_idx, word in enumerate(reference.common_words):
            word_slice = slice(
                *np.searchsorted(
                    self._cells, (self._numbers[word] + np.arange(2)) * n_texts
                )
            )
            counts[self._cells[word_slice] % n_texts, col_idx] = self._counts[
                word_slice
            ]
        return np.column_stack([counts, self._totals - counts.sum(axis=1)])


def _max_squared_distance(
    counts: np.ndarray, threshold: float, margin: float
) -> np.ndarray:
    """Return the maximum allowed squared distance for each row, adjusted for its sample size."""
    expected_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return threshold**2 + margin * expected_divergence
