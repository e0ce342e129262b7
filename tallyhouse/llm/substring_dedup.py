"""Exact substring deduplication: remove spans that occur in an earlier document, using sharded FM-indexes.

Querying every shard with every document would be quadratic in the corpus size, so shards are partitioned by
content instead. A window's *anchor* is the minimum hash of its shorter n-grams (a minimizer), so equal windows
have equal anchors. Consecutive windows with the same anchor form a *segment*, which is indexed and queried
only in that anchor's shard. Hashes are used only for routing: the index compares the actual words.

1. Documents are hash-partitioned into blocks of bounded size. This is the only shuffle of full texts.
2. Each block emits its anchors, which are aggregated to find those shared by multiple documents.
3. Segments with shared anchors are routed to shards, which return the intervals found in an earlier document.
4. Each block removes these intervals from its documents.

A block emits each anchor once and each segment at most twice, regardless of how often they occur. Segments with
a hot anchor are split into single windows, each routed by its own hash, so no shard grows with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sha2, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.sizes import row_size_bytes
from tallyhouse.llm.arrays import (
    interval_mask,
    offsets_to_group_ids,
    group_sums,
    split_by_weight,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.batches import build_list_array, ship_package_to_executors
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.words import SPANS_TYPE, Words, word_hashes
from tallyhouse.operators.skew import detect_hot_keys, lookup_join

_ANCHORS_SCHEMA = "block int, anchor bigint, n_pieces int, n_docs int"
_SEGMENTS_SCHEMA = "route bigint, phrase binary, owner bigint, asker bigint, block int, places array<int>"
_INTERVALS_SCHEMA = "block int, start int, end int"
_DEDUP_STATS_SCHEMA = f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
_DEDUP_STATS_COLUMNS = ("n_words", "n_removed", "removed_spans")

_ROW_OVERHEAD_BYTES = 32
_WINDOWS_PER_SEGMENT = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. None of them affects the result.

    Longer anchor n-grams are less likely to be shared by chance, but produce more, shorter segments. An anchor
    with more than ``crowd`` segments is treated as a hot key.
    """

    anchor_words: int = 5
    block_bytes: int = 4 * 2**20
    shard_bytes: int = 4 * 2**20
    crowd: int = 1500


def mark_duplicate_spans(
    docs: DataFrame, window: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input.
    Words are removed with their trailing whitespace; the rest of the text is unchanged. Adds or replaces
    ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word intervals). All rows and other columns
    are preserved, and column types must be supported by Arrow.

    A null text has no words and stays null. Duplicates within a document, or among rows with the same
    ``doc_id``, are kept. Rows with a null ``doc_id`` are excluded from matching.
    """
    return _deduplicate_documents(
        docs.drop(*_DEDUP_STATS_COLUMNS), window, sharding
    ).select("row.*", *_DEDUP_STATS_COLUMNS)


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Like ``mark_duplicate_spans``, but return only the input columns and drop documents that lose all their words."""
    deduplicated = _deduplicate_documents(docs, window, sharding)
    return deduplicated.where("n_removed = 0 OR n_removed < n_words").select("row.*")


def _deduplicate_documents(
    docs: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each deduplicated document as the struct ``row``, along with its deduplication stats."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    if detect_hot_keys(docs, ["doc_id"]) is None:
        return _deduplicate_in_blocks(docs, window, sharding)
    # Rows with the same id and text hash to the same block, so avoid skew by processing them once and joining back.
    keyed = docs.select(
        struct("*").alias("given"), "doc_id", "text", sha2("text", 256).alias("digest")
    )
    deduplicated = _deduplicate_in_blocks(
        keyed.drop("given").distinct(), window, sharding
    ).select("row.*", *_DEDUP_STATS_COLUMNS)
    joined = lookup_join(keyed.drop("text"), deduplicated, ["doc_id", "digest"])
    return joined.select(
        col("given").withField("text", col("text")).alias("row"), *_DEDUP_STATS_COLUMNS
    )


def _deduplicate_in_blocks(
    docs: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    ship_package_to_executors(docs.sparkSession)
    single_block = _assign_blocks(docs, 1)
    (total_bytes,) = single_block.agg(
        F.sum(row_size_bytes(single_block.schema) + _ROW_OVERHEAD_BYTES)
    ).first()
    n_blocks = max(
        math.ceil((total_bytes or 0) / sharding.block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    # Build a separate DataFrame per use to avoid ambiguous column references. Spark still shuffles the texts once.
    count_input, route_input, removal_input = (
        _assign_blocks(docs, n_blocks).groupBy("block") for _ in range(3)
    )

    anchors = count_input.applyInArrow(
        lambda block: _count_anchors(block, window, sharding), _ANCHORS_SCHEMA
    )
    segments = route_input.cogroup(
        _find_shared_anchors(anchors, sharding.crowd).groupBy("block")
    ).applyInArrow(
        lambda block, shared_anchors: _route_segments(
            block, shared_anchors, window, sharding
        ),
        _SEGMENTS_SCHEMA,
    )
    partitioned = segments.repartition("route").sortWithinPartitions("route", "owner")
    intervals = partitioned.mapInArrow(
        partial(_match_shards, window=window, size=sharding.shard_bytes),
        _INTERVALS_SCHEMA,
    )

    schema = StructType(
        [
            *single_block.select("row", "text").schema,
            *StructType.fromDDL(_DEDUP_STATS_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    results = removal_input.cogroup(intervals.groupBy("block")).applyInArrow(
        lambda block, duplicate_spans: _remove_block_spans(block, duplicate_spans).cast(
            arrow_schema
        ),
        schema,
    )
    restored_row = (
        col("row")
        .cast(docs.schema.toNullable())
        .withField("text", col("text").cast("string"))
    )
    return results.withColumn("row", restored_row).drop("text")


def _assign_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Hash each document to a ``block``. Fields of ``row`` get positional names, as Arrow rejects duplicate names."""
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(docs.schema)]
    )
    return docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("binary").alias("text"),
        struct("*")
        .withField("text", lit(None))
        .cast(positional_schema.toNullable())
        .alias("row"),
    )


def _find_shared_anchors(anchors: DataFrame, hot_threshold: int) -> DataFrame:
    """Return anchors that occur in multiple documents, with one row per block and anchor regardless of frequency."""
    anchor_window = Window.partitionBy("anchor")
    totals = anchors.withColumns(
        {name: F.sum(name).over(anchor_window) for name in ("n_pieces", "n_docs")}
    )
    return totals.where("n_docs > 1").select(
        "block", "anchor", (col("n_pieces") > hot_threshold).alias("crowded")
    )


class _DocumentBlock:
    """A block's documents, sorted deterministically so that word positions are stable across stages and retries."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = table["block"][0].as_py()
        self.words = Words(self.table["text"].combine_chunks())
        self._doc_ids = self.table["doc_id"].drop_null().to_numpy()

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return self._doc_ids[self.words.owners[positions]]

    def word_hashes(self) -> np.ndarray:
        return word_hashes(self.words.vocabulary)[self.words.ids]

    def pieces(
        self, hashes: np.ndarray, window: int, anchor_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's starting word position, window count and anchor, in document order."""
        starts = self.words.window_starts(window)
        starts = starts[starts < self.words.bounds[len(self._doc_ids)]]
        anchor_words = min(anchor_words, window)
        ngram_hashes = _ngram_hashes(hashes, anchor_words)
        anchors = ngram_hashes[starts]
        for offset in range(1, window - anchor_words + 1):
            np.minimum(anchors, ngram_hashes[offset:][starts], out=anchors)
        window_indices = np.arange(len(starts))
        run_bounds = run_offsets(anchors, self.words.owners[starts])
        run_ids = offsets_to_group_ids(run_bounds)
        bounds = run_offsets(
            run_ids, (window_indices - run_bounds[run_ids]) // _WINDOWS_PER_SEGMENT
        )
        return starts[bounds[:-1]], np.diff(bounds), anchors[bounds[:-1]]


def _ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the ``length``-word n-gram starting at each position."""
    ngram_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes.view(np.int64)


def _count_anchors(table: pa.Table, window: int, sharding: ShardingConfig) -> pa.Table:
    block = _DocumentBlock(table)
    starts, _, anchors = block.pieces(
        block.word_hashes(), window, sharding.anchor_words
    )
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order]
    doc_ids = block.doc_ids(starts[order])
    bounds = run_offsets(anchors)
    return pa.table(
        {
            "block": np.full(len(bounds) - 1, block.number, np.int32),
            "anchor": anchors[bounds[:-1]],
            "n_pieces": np.diff(bounds).astype(np.int32),
            "n_docs": np.diff(
                np.searchsorted(run_offsets(anchors, doc_ids), bounds)
            ).astype(np.int32),
        }
    )


def _route_segments(
    table: pa.Table, shared_anchors: pa.Table, window: int, sharding: ShardingConfig
) -> pa.Table:
    """Assign routing keys to segments with a shared anchor, combining duplicates within the block.

    Occurrences in the segment's earliest document (``owner``) are routed by content. Occurrences in later
    documents share one result, which the owner alone determines, so their keys are salted across all shards.
    ``asker`` is the id of the query document.
    """
    block = _DocumentBlock(table)
    hashes = block.word_hashes()
    starts, counts, anchors = block.pieces(hashes, window, sharding.anchor_words)
    is_hot = shared_anchors["crowded"].take(
        pc.index_in(anchors, shared_anchors["anchor"])
    )
    unsplit_mask, split_mask = (
        flags.fill_null(False).to_numpy() for flags in (pc.invert(is_hot), is_hot)
    )
    window_starts = concat_ranges(starts[split_mask], counts[split_mask])
    routes = np.append(
        anchors[unsplit_mask], _ngram_hashes(hashes, window)[window_starts]
    )
    ends = np.append((starts + counts - 1)[unsplit_mask], window_starts) + window
    starts = np.append(starts[unsplit_mask], window_starts)

    phrases = pa.array(
        block.words.phrases(starts, ends), pa.binary()
    ).dictionary_encode()
    order = np.lexsort([starts, phrases.indices.to_numpy()])
    phrase_ids = phrases.indices.to_numpy()[order]
    starts = starts[order]
    routes = routes[order]
    doc_ids = block.doc_ids(starts)
    owner_ids = doc_ids[run_offsets(phrase_ids)[:-1]][phrase_ids]
    is_duplicate = doc_ids > owner_ids
    bounds = run_offsets(phrase_ids, is_duplicate)
    group_starts = bounds[:-1]
    return pa.table(
        {
            "route": (routes ^ is_duplicate * (block.number + 1))[group_starts],
            "phrase": phrases.dictionary.take(phrase_ids[group_starts]),
            "owner": owner_ids[group_starts],
            "asker": doc_ids[group_starts],
            "block": np.full(len(group_starts), block.number, np.int32),
            "places": build_list_array(starts.astype(np.int32), bounds),
        }
    )


def _match_shards(
    batches: Iterator[pa.RecordBatch], window: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Build an FM-index over each shard's distinct segments and query it for duplicate intervals.

    Segments arrive sorted by route and owner. When a route crosses a shard boundary, its distinct segments
    are carried over, so each segment is matched against all earlier segments with the same route.
    """
    carryover = []
    for shard in _iter_shards(batches, size):
        segments = pa.concat_tables([*carryover, shard]).combine_chunks()
        distinct = segments.group_by("phrase", use_threads=False).aggregate(
            [("owner", "min")]
        )
        words = Words(distinct["phrase"].combine_chunks())
        index = FMIndex(words.ids, words.bounds, distinct["owner_min"].to_numpy())
        phrase_ids = pc.index_in(shard["phrase"], distinct["phrase"]).to_numpy()
        matched_rows, starts, ends = index.long_matches(
            words.ids,
            words.bounds[phrase_ids],
            words.bounds[phrase_ids + 1],
            shard["asker"].to_numpy(),
            window,
        )
        occurrences = shard["places"].take(matched_rows).combine_chunks()
        positions = occurrences.flatten().to_numpy()
        match_indices = pc.list_parent_indices(occurrences).to_numpy()
        yield pa.record_batch(
            {
                "block": shard["block"].to_numpy()[matched_rows[match_indices]],
                "start": (positions + starts[match_indices]).astype(np.int32),
                "end": (positions + ends[match_indices]).astype(np.int32),
            }
        )
        last_route = segments.filter(pc.equal(segments["route"], shard["route"][-1]))
        carryover = [
            last_route.take(
                pc.index_in(last_route["phrase"].unique(), last_route["phrase"])
            )
        ]


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a stream of segments into tables with up to ``shard_bytes`` of text."""
    pending = []
    for batch in batches:
        segments = pa.Table.from_batches([*pending, batch])
        *full_ranges, (remainder_start, _) = split_by_weight(
            pc.binary_length(segments["phrase"]).to_numpy(), shard_bytes
        )
        yield from (segments[start:stop] for start, stop in full_ranges)
        pending = segments[remainder_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _remove_block_spans(table: pa.Table, intervals: pa.Table) -> pa.Table:
    block = _DocumentBlock(table)
    words, texts = block.words, block.table["text"]
    removal_mask = interval_mask(
        len(words), intervals["start"].to_numpy(), intervals["end"].to_numpy()
    )
    return pa.table(
        {
            "row": block.table["row"],
            "text": pc.if_else(
                texts.is_null(),
                texts,
                words.texts_without(removal_mask).cast(texts.type),
            ),
            "n_words": words.counts,
            "n_removed": group_sums(removal_mask, words.bounds),
            "removed_spans": words.spans(removal_mask),
        }
    )
