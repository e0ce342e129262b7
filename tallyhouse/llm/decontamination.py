"""Detect benchmark contamination in training documents using suffix arrays built on the training data.

Each task splits its documents into size-bounded shards, builds a word-level suffix array per shard, and
binary-searches it for the longest match of every suffix of every benchmark item. If a match is long
enough, all occurrences of its first window count as hits. The corpus is not shuffled. The benchmark is
broadcast in size-bounded blocks, with one pass over the corpus per block, and the hits are then joined.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import interval_mask, concat_ranges, run_offsets
from tallyhouse.llm.batches import (
    iter_bounded_slices,
    ship_package_to_executors,
    with_computed_columns,
)
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.suffix_array import PatternSearch, SuffixArray
from tallyhouse.llm.words import ALPHANUMERIC, SPANS_TYPE, Words
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import materialize

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20

_CONTAMINATION_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
_HITS_SCHEMA = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
_LONGEST_MATCH_SCHEMA = (
    "item_id string, length bigint, doc_id bigint, doc_start bigint, item_start bigint"
)
_ITEM_OVERHEAD_BYTES = 32


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the spans where its ``text`` matches a benchmark item's ``text``.

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an entire
    shorter item. Preserves all rows, including duplicates, and adds or replaces these columns:

    - ``n_words``, ``n_hit`` and ``contaminated`` (true if any word is a hit);
    - ``hit_spans``: runs of matched words, as half-open intervals of word offsets;
    - ``item_ids``: the distinct non-null IDs of the matched items, as sorted strings.

    Items with no words and empty benchmarks produce no matches.
    """
    return _find_contamination(
        docs.drop(*_CONTAMINATION_COLUMNS), benchmark, window, block_bytes
    ).select("row.*", *_CONTAMINATION_COLUMNS)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that ``mark_contamination`` would flag and return the rest unchanged."""
    return (
        _find_contamination(docs, benchmark, window, block_bytes)
        .filter("NOT contaminated")
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Locate each benchmark item's longest exact match in the corpus, with no minimum length.

    Returns ``item_id`` as a string, ``length``, ``doc_id``, and the word offsets ``doc_start`` and
    ``item_start``. Ties are broken by the lowest ``doc_id``, ``doc_start`` and ``item_start``, in that
    order. Items that share no words with the corpus are omitted. Items with the same ID are treated as
    one item, and documents with a null ID are ignored.
    """
    ship_package_to_executors(docs.sparkSession)
    texts_df = docs.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).dropna()
    block_matches = [
        materialize(
            _select_best_match_per_item(
                texts_df.mapInArrow(
                    partial(_find_longest_in_shards, block=block), _LONGEST_MATCH_SCHEMA
                )
            )
        )
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    ]
    return _select_best_match_per_item(reduce(DataFrame.unionByName, block_matches))


def _select_best_match_per_item(matches_df: DataFrame) -> DataFrame:
    sort_key = struct(-col("length"), "doc_id", "doc_start", "item_start", "length")
    best_df = matches_df.groupBy("item_id").agg(F.min(sort_key).alias("best"))
    return best_df.select(
        "item_id", "best.length", "best.doc_id", "best.doc_start", "best.item_start"
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the distinct items in one or more blocks. Only a single-item block may exceed ``block_bytes``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    pending_buckets = [(0, 1)]
    while pending_buckets:
        remainder, modulus = pending_buckets.pop()
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(modulus)) == remainder
        )
        n_items, total_bytes = block_df.agg(count("*"), F.sum(item_bytes)).first()
        if n_items > 1 and total_bytes > block_bytes:
            pending_buckets += [
                (remainder, 2 * modulus),
                (remainder + modulus, 2 * modulus),
            ]
        elif n_items or modulus == 1:
            yield benchmark.sparkSession.sparkContext.broadcast(block_df.toArrow())


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Compute the contamination columns, preserving each original document in the ``row`` struct."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts_df = docs.select(struct("*").alias("row"), sanitize_text().alias("text"))

    def search_block(block: Broadcast) -> DataFrame:
        block_hits_df = with_computed_columns(
            texts_df,
            col("text"),
            _HITS_SCHEMA,
            partial(_find_hits, block=block, window=window),
            SHARD_BYTES,
        )
        return block_hits_df.withColumn("digest", sha2("text", 256))

    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    hits_df = search_block(next(blocks))
    extra_hits = [
        materialize(
            search_block(block).filter("size(hit_spans) > 0").drop("row", "text")
        )
        for block in blocks
    ]
    if extra_hits:
        hits_df = _merge_hits(hits_df, reduce(DataFrame.unionByName, extra_hits))
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return hits_df.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0}
    )


def _merge_hits(hits_df: DataFrame, extra_hits_df: DataFrame) -> DataFrame:
    """Merge hits from later passes into the first pass. Each text has at most one distinct result per pass."""
    collected_hits = struct(
        flatten(collect_set("hit_spans")).alias("hit_spans"),
        flatten(collect_set("item_ids")).alias("item_ids"),
    )

    def union_sorted(col_name: str) -> Column:
        return array_sort(
            coalesce(array_union(col_name, col("more")[col_name]), col_name)
        )

    def merge_span(spans: Column, span: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        extended_span = last_span.withField("end", greatest(last_span.end, span.end))
        updated_spans = array_append(
            F.slice(spans, 1, F.size(spans) - 1), extended_span
        )
        return when(span.start <= last_span.end, updated_spans).otherwise(
            array_append(spans, span)
        )

    joined_df = lookup_join(
        hits_df,
        extra_hits_df.groupBy("digest").agg(collected_hits.alias("more")),
        "digest",
    )
    merged_spans = aggregate(
        union_sorted("hit_spans"), array().cast(SPANS_TYPE), merge_span
    )
    return joined_df.withColumns(
        {"hit_spans": merged_spans, "item_ids": union_sorted("item_ids")}
    )


class _Shard:
    """A suffix array over a shard of documents, with a benchmark block encoded in the shard's vocabulary."""

    def __init__(self, texts: pa.Array, items: pa.Table):
        self.words = Words(texts, ALPHANUMERIC)
        self.index = SuffixArray(self.words.ids, self.words.bounds)
        self.item_ids = items["item_id"].combine_chunks()
        self.item_words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        symbols = (
            pc.index_in(self.item_words.array, self.words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        self.search = PatternSearch(self.index, symbols, self.item_words.bounds)

    def occurrences(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate matched phrases by suffix array range and locate their occurrences.

        Returns the phrase ID of each match, and the phrase ID and starting word offset of each occurrence.
        """
        unique_lows, first_indices, phrase_ids = np.unique(
            low, return_index=True, return_inverse=True
        )
        counts = high[first_indices] - unique_lows
        return (
            phrase_ids,
            np.repeat(np.arange(len(unique_lows)), counts),
            self.index.locate(concat_ranges(unique_lows, counts)),
        )


def _find_hits(texts: pa.Array, block: Broadcast, window: int) -> dict:
    shard = _Shard(texts, block.value)
    words = shard.words
    item_indices = shard.item_words.owners
    window_sizes = np.minimum(shard.item_words.counts, window)[item_indices]
    matches = shard.search.longest(
        limits=np.where(shard.search.longest().lengths >= window_sizes, window_sizes, 0)
    )
    hit_mask = np.zeros(len(words), bool)
    item_ids_by_doc = [set() for _ in range(len(texts))]
    for size in np.unique(matches.lengths[matches.lengths > 0]):
        starts = np.flatnonzero(matches.lengths == size)
        item_phrase_ids, occurrence_phrase_ids, positions = shard.occurrences(
            matches.low[starts], matches.high[starts]
        )
        hit_mask |= interval_mask(len(words), positions, positions + size)
        item_ids_by_phrase = [set() for _ in range(item_phrase_ids.max() + 1)]
        for phrase_id, item_id in zip(
            item_phrase_ids.tolist(),
            shard.item_ids.take(item_indices[starts]).to_pylist(),
        ):
            item_ids_by_phrase[phrase_id].add(item_id)
        for phrase_id, doc_idx in set(
            zip(occurrence_phrase_ids.tolist(), words.owners[positions].tolist())
        ):
            item_ids_by_doc[doc_idx] |= item_ids_by_phrase[phrase_id]
    item_ids = [sorted(matched_ids - {None}) for matched_ids in item_ids_by_doc]
    return {
        "n_words": words.counts,
        "hit_spans": words.spans(hit_mask),
        "item_ids": item_ids,
    }


def _find_longest_in_shards(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    for docs in iter_bounded_slices(batches, SHARD_BYTES, "text"):
        yield _find_longest_in_shard(docs, block.value)


def _find_longest_in_shard(docs: pa.RecordBatch, items: pa.Table) -> pa.RecordBatch:
    """Return the first occurrence of each item's longest match in this shard, including ties."""
    shard = _Shard(docs["text"], items)
    words, item_words = shard.words, shard.item_words
    lengths, low, high = shard.search.longest()
    max_lengths = np.zeros(len(items), np.int64)
    np.maximum.at(max_lengths, item_words.owners, lengths)
    best_starts = np.flatnonzero(
        (lengths > 0) & (lengths == max_lengths[item_words.owners])
    )
    item_phrase_ids, occurrence_phrase_ids, positions = shard.occurrences(
        low[best_starts], high[best_starts]
    )
    doc_ids = docs["doc_id"].to_numpy()[words.owners[positions]]
    doc_starts = positions - words.bounds[words.owners[positions]]
    first_occurrences = np.lexsort([doc_starts, doc_ids, occurrence_phrase_ids])[
        run_offsets(occurrence_phrase_ids)[:-1]
    ][item_phrase_ids]
    return pa.record_batch(
        {
            "item_id": shard.item_ids.take(item_words.owners[best_starts]),
            "length": lengths[best_starts],
            "doc_id": doc_ids[first_occurrences],
            "doc_start": doc_starts[first_occurrences],
            "item_start": best_starts
            - item_words.bounds[item_words.owners[best_starts]],
        }
    )
