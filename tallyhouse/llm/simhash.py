"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance must be close in at least one segment. Each segment has a
hash table that buckets fingerprints by segment value. A fingerprint probes every bucket in a small Hamming
ball around its own value, and candidates are verified by full Hamming distance. There are no false negatives.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)
from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.words import LOWER_CASED, Words
from tallyhouse.operators.skew import lookup_join, materialize_for_join
from tallyhouse.sources.workspace import materialize, materialize_and_observe

FINGERPRINT_BITS = 64
SEED = 42
TILE_SIZE = 128

_BUCKET_KEYS = ["mask", "value"]
_SLICE_BYTES = 2**20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and the Hamming radius used to probe it."""

    bits: range
    radius: int

    @property
    def mask(self) -> int:
        """The segment's bitmask as a signed bigint."""
        return _to_signed_int64(sum(1 << bit for bit in self.bits))

    def ball(self) -> list[int]:
        """Return every XOR mask that flips up to ``radius`` bits of the segment."""
        flips = (
            positions
            for count in range(self.radius + 1)
            for positions in combinations(self.bits, count)
        )
        return [
            _to_signed_int64(sum(1 << bit for bit in positions)) for positions in flips
        ]

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the search cost per fingerprint, counting 64 candidate verifications as one lookup."""
        lookups = sum(
            math.comb(len(self.bits), count) for count in range(self.radius + 1)
        )
        return lookups * (1 + n_fingerprints / 2 ** len(self.bits) / 64)


def split_bits(n_segments: int, max_distance: int) -> list[Segment]:
    """Split the fingerprint bits into segments such that the sum of ``radius + 1`` exceeds ``max_distance``.

    Two fingerprints that exceed the radius in every segment therefore differ in more than ``max_distance`` bits.
    """
    radii = [
        (max_distance + n_segments - i) // n_segments - 1 for i in range(n_segments)
    ]
    return [
        Segment(
            range(
                FINGERPRINT_BITS * i // n_segments,
                FINGERPRINT_BITS * (i + 1) // n_segments,
            ),
            radius,
        )
        for i, radius in enumerate(radii)
    ]


def plan_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the lowest-cost segmentation. Larger corpora get longer segments, which does not affect the matches.

    The segment count is capped at what a radius of 1 requires, since short segments produce oversized buckets.
    """
    splits = (
        split_bits(n_segments, max_distance)
        for n_segments in range(1, max_distance // 2 + 2)
    )
    return min(
        splits,
        key=lambda segments: sum(segment.cost(n_fingerprints) for segment in segments),
    )


def with_fingerprint(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add or replace the bigint column ``fingerprint`` with the 64-bit SimHash of ``text``.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half
    of the XXH64 hashes of all ``shingle``-word shingles, including duplicates. A shorter text is treated
    as a single shingle. Null texts and texts without words get fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word.")
    return with_computed_columns(
        docs,
        sanitize_text(),
        "fingerprint bigint",
        partial(_simhash, shingle=shingle),
        _SLICE_BYTES,
    )


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing search for fingerprints within Hamming distance ``max_distance`` of each other.

    Each bucket is split into tiles of about ``tile_size`` fingerprints, which are probed in separate tasks.
    """

    segments: Sequence[Segment]
    max_distance: int
    tile_size: int = TILE_SIZE

    def roots(self, fingerprints: DataFrame) -> DataFrame:
        """Return the ``find_connected_components`` result for the distinct ``fingerprint`` values.

        Near-duplicates concentrate in a few hot buckets, where all-pairs comparison would be quadratic.
        The first pass therefore probes only one tile per bucket, which already connects most of a hot bucket
        into one cluster. The second pass probes all tiles of the hot buckets, skipping those in the
        fingerprint's own cluster.
        """
        unclustered = fingerprints.select(
            "fingerprint", lit(None).cast("bigint").alias("cluster")
        )
        is_hot = col("n_tiles") > 1
        tiling, n_hot_buckets = materialize_and_observe(
            self._tiling(self._entries(unclustered)), count_if(is_hot)
        )
        sampled_tile = array(pmod(xxhash64("fingerprint", "value"), "n_tiles"))
        roots = find_connected_components(
            self._links(
                self._entries(unclustered),
                self._probes(unclustered),
                tiling,
                sampled_tile,
            )
        )
        if not n_hot_buckets:
            return roots

        large_components = (
            roots.groupBy("root").count().filter(col("count") >= self.tile_size)
        )
        clusters = lookup_join(roots, large_components, "root", "left_semi").toDF(
            "fingerprint", "cluster"
        )
        clustered = materialize(
            lookup_join(fingerprints.select("fingerprint"), clusters, "fingerprint")
        )
        hot_buckets = materialize_for_join(tiling.filter(is_hot).select(_BUCKET_KEYS))
        entries, probes = (
            lookup_join(build(clustered), hot_buckets, _BUCKET_KEYS, "left_semi")
            for build in (self._entries, self._probes)
        )
        remaining_edges = self._links(
            entries,
            probes,
            materialize(self._tiling(entries)),
            expr("sequence(0L, n_tiles - 1)"),
        )
        return find_connected_components(
            remaining_edges.union(roots.select("node", array("root")))
        )

    def _entries(self, fingerprints: DataFrame) -> DataFrame:
        return _generate_probe_keys(
            fingerprints, [segment._replace(radius=0) for segment in self.segments]
        )

    def _probes(self, fingerprints: DataFrame) -> DataFrame:
        """Generate probe keys. For two different segment values, only the higher probes the lower."""
        probes = _generate_probe_keys(fingerprints, self.segments).withColumnRenamed(
            "cluster", "own_cluster"
        )
        return probes.filter("value <= (fingerprint & mask)")

    def _tiling(self, entries: DataFrame) -> DataFrame:
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS, "cluster").agg(
            F.count("*").alias("size")
        )
        return bucket_sizes.withColumn("n_tiles", ceil(col("size") / self.tile_size))

    def _links(
        self, entries: DataFrame, probes: DataFrame, tiling: DataFrame, tiles: Column
    ) -> DataFrame:
        """Return adjacency lists: each probe's ``node`` and its ``neighbours`` in the given ``tiles`` of its bucket."""
        fingerprint = col("fingerprint")
        tile_keys = [*_BUCKET_KEYS, "cluster", "tile"]
        tiled = lookup_join(entries, tiling, [*_BUCKET_KEYS, "cluster"], "inner")
        tiled = tiled.withColumn("tile", pmod(xxhash64(fingerprint), "n_tiles"))
        tile_members = tiled.groupBy(tile_keys).agg(
            collect_list(fingerprint).alias("members")
        )

        is_own_bucket = expr("value = (fingerprint & mask)")
        is_only_member = is_own_bucket & (col("size") == 1)
        is_redundant = col("cluster").eqNullSafe(col("own_cluster")) & (
            isnotnull("cluster") | is_only_member
        )
        tile_probes = (
            lookup_join(probes, tiling, _BUCKET_KEYS, "inner")
            .filter(~is_redundant)
            .withColumn("tile", explode(tiles))
        )

        def is_neighbour(member: Column) -> Column:
            distance = bit_count(member.bitwiseXOR(fingerprint))
            return (distance <= self.max_distance) & (
                ~is_own_bucket | (member < fingerprint)
            )

        candidates = lookup_join(
            tile_probes.select(fingerprint, *tile_keys),
            tile_members,
            tile_keys,
            "inner",
        )
        return candidates.select(
            fingerprint.alias("node"),
            F.filter("members", is_neighbour).alias("neighbours"),
        )


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum ``doc_id``).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. They are deduplicated before
    the search, so a large group of exact duplicates costs no more than one document. Texts without words are
    matched like any other. Duplicate rows are preserved in the result, and other columns are ignored. Rows with
    a null ``doc_id`` are matched too, but ``component_id`` is null only if the component has no non-null id.
    """
    fingerprints = materialize(
        with_fingerprint(docs, shingle).select("doc_id", "fingerprint")
    )
    return _with_component(fingerprints, "doc_id", max_distance, tile_size)


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each ``find_near_duplicate_groups`` group, unchanged.

    Ties are broken by the smallest fingerprint, and rows with the same id and text are deduplicated.
    Null ids sort last. Only the keys of rows to drop are joined back to the documents.
    """
    keyed = docs.select(
        struct("*").alias("row"), "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    precedence = struct(
        isnull("doc_id").alias("nameless"), "doc_id", "fingerprint", "text_hash"
    )
    fingerprints = materialize(
        with_fingerprint(keyed, shingle).select(
            precedence.alias("precedence"), "fingerprint"
        )
    )
    groups = _with_component(fingerprints, "precedence", max_distance, tile_size)
    dedup_keys = ["doc_id", "text_hash"]
    dedup_flags = groups.groupBy("precedence.doc_id", "precedence.text_hash").agg(
        bool_or(col("precedence") != col("component_id")).alias("goes"),
        (F.count("*") > 1).alias("repeats"),
    )
    dedup_flags, n_repeated_keys = materialize_and_observe(
        dedup_flags.filter("goes OR repeats"), count_if(~col("goes"))
    )
    flagged = lookup_join(keyed.drop("text"), dedup_flags, dedup_keys)
    unique_docs = flagged.filter(isnull("goes"))
    return (
        unique_docs.union(flagged.filter("NOT goes").dropDuplicates(dedup_keys))
        if n_repeated_keys
        else unique_docs
    ).select("row.*")


def _with_component(
    fingerprints: DataFrame, id_col: str, max_distance: int, tile_size: int
) -> DataFrame:
    """Add ``component_id``, the minimum value of ``id_col`` in each row's connected component."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    distinct, n_distinct = materialize_and_observe(min_ids, F.count("*"))
    index = MultiIndex(plan_segments(n_distinct, max_distance), max_distance, tile_size)
    roots = index.roots(distinct).withColumnRenamed("node", "fingerprint")
    with_roots = materialize(
        lookup_join(distinct, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    return lookup_join(
        fingerprints,
        lookup_join(with_roots, component_ids, "root").select(
            "fingerprint", "component_id"
        ),
        "fingerprint",
    )


def _generate_probe_keys(
    fingerprints: DataFrame, segments: Sequence[Segment]
) -> DataFrame:
    """Explode each fingerprint into one row per segment ``mask`` and ``value`` in that segment's Hamming ball."""
    mask_flip_sql = ", ".join(
        f"struct({segment.mask}L, {flip}L)"
        for segment in segments
        for flip in segment.ball()
    )
    exploded = fingerprints.selectExpr(
        "*", f"inline(array({mask_flip_sql})) AS (mask, flip)"
    )
    return exploded.selectExpr(
        "fingerprint", "cluster", "mask", "(fingerprint & mask) ^ flip AS value"
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (1 << FINGERPRINT_BITS) if bits >> (FINGERPRINT_BITS - 1) else bits


def _simhash(texts: pa.Array, shingle: int) -> dict:
    words = Words(texts, LOWER_CASED)
    shingle_sizes = np.minimum(words.counts, shingle)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    text_indices = offsets_to_group_ids(lengths_to_offsets(shingle_counts))
    shingles = words.phrases(starts, starts + shingle_sizes[text_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )
    # Deriving bit counts from per-text byte histograms is much cheaper than unpacking every hash.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
