"""Byte-level BPE encoding and decoding, using overlapping chunks to encode long texts.

Pre-tokenization is a sequential scan and the slowest part of encoding, so long texts are split into
overlapping chunks that are scanned by separate tasks. A chunk may start in the middle of a pre-token,
but the split pattern has no lookbehind: once two scans agree on a boundary, they agree on all later
ones. The chunks are merged at these boundaries, and the pre-tokens are then encoded.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    octet_length,
    sha2,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.batches import (
    build_binary_array,
    iter_bounded_slices,
    build_list_array,
    ship_package_to_executors,
    get_string_buffers,
    with_computed_columns,
)
from tallyhouse.llm.byte_bpe import Vocabulary
from tallyhouse.llm.columns import sanitize_text

# The split pattern of the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A boundary this close to the end of a chunk may be an artifact of truncation.
_LOOKAHEAD = 3
_NON_LATIN1_PATTERN = regex.compile(r"[^\x00-\xff]")

_CHUNKS_SCHEMA = "doc_id bigint, digest string, number int, text string"
_IDS_PER_SLICE = 2**19


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every ``size`` characters and overlap by ``overlap``. Neither setting affects the token ids."""

    size: int = 16_384
    overlap: int = 256

    def __post_init__(self):
        if self.size < 1 or self.overlap < 0:
            raise ValueError(
                "A chunk needs at least one character, and its overlap cannot be negative."
            )

    def chunks(self, text: str) -> list[str]:
        """Split a text into overlapping chunks. Always returns at least one chunk."""
        starts = range(0, max(len(text) - self.overlap, 1), self.size)
        return [text[start : start + self.size + self.overlap] for start in starts]


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full ``text``, without special tokens.

    ``round_trip`` also adds ``decoded``, like ``decode_documents`` but without sending the ids to Python
    a second time. Null text is treated as empty and produces no ids. Rows with a duplicate or null
    ``doc_id`` are encoded normally, and other columns are ignored. Texts that fit in one chunk are
    encoded in their input partition; only the chunks of longer texts are shuffled.
    """
    ship_package_to_executors(docs.sparkSession)
    encoder = _Encoder(
        docs.sparkSession.sparkContext.broadcast(vocabulary), chunking, round_trip
    )
    output_schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    fits_one_chunk = octet_length("text") <= chunking.size + chunking.overlap
    short_docs = with_computed_columns(
        texts.filter(fits_one_chunk), col("text"), output_schema, encoder.unchunked
    ).drop("text")
    long_docs = _pre_tokenize_in_chunks(
        texts.filter(~fits_one_chunk), chunking
    ).mapInArrow(encoder.stitched, f"doc_id bigint, {output_schema}")
    return short_docs.unionByName(long_docs)


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to raw bytes, adding or replacing the ``decoded`` column.

    The output is binary because a partial document may end mid-character. An empty list decodes to empty bytes.
    A null list, or one with a null or unknown id, decodes to null. All rows are preserved.
    """
    broadcast_vocabulary = encoded_docs.sparkSession.sparkContext.broadcast(vocabulary)
    decode = partial(_decode, vocabulary=broadcast_vocabulary)
    return with_computed_columns(
        encoded_docs, col("token_ids"), "decoded binary", decode, _IDS_PER_SLICE
    )


def pre_token_lengths(text: str) -> np.ndarray:
    """Return the length in characters of each split pattern match. The matches cover the entire text."""
    pre_tokens = SPLIT_PATTERN.findall(_mask_newer_unicode_chars(text))
    return np.fromiter(map(len, pre_tokens), np.int32, len(pre_tokens))


def merge_chunk_lengths(
    text: str, chunk_lengths: Sequence[np.ndarray], chunking: ChunkingConfig
) -> np.ndarray:
    """Merge per-chunk ``pre_token_lengths`` into those of the full text.

    A chunk's boundaries are used from the last confirmed boundary on, if the chunk shares that boundary.
    Otherwise, e.g. when one pre-token spans the whole overlap, the text is rescanned until they align.
    """
    text = _mask_newer_unicode_chars(text)
    confirmed_boundaries = [np.zeros(1, np.int64)]
    position = 0
    for chunk_index, lengths in enumerate(chunk_lengths):
        boundaries = chunk_index * chunking.size + lengths_to_offsets(lengths)
        if boundaries[-1] < len(text):
            boundaries = boundaries[boundaries <= boundaries[-1] - _LOOKAHEAD]
        while (index := np.searchsorted(boundaries, position)) < len(
            boundaries
        ) and boundaries[-1] > position:
            if boundaries[index] == position:
                confirmed_boundaries.append(boundaries[index + 1 :])
            else:
                confirmed_boundaries.append(
                    np.array([SPLIT_PATTERN.match(text, position).end()])
                )
            position = int(confirmed_boundaries[-1][-1])
    return np.diff(np.concatenate(confirmed_boundaries))


def encode_pre_tokens(
    texts: pa.Array, lengths: Sequence[np.ndarray], vocabulary: Vocabulary
) -> pa.ListArray:
    """Encode each text as token ids, given the lengths of its pre-tokens."""
    data, _ = get_string_buffers(texts)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    continuation_positions = np.flatnonzero((data & 0xC0) == 0x80)
    boundaries += np.searchsorted(
        continuation_positions - np.arange(len(continuation_positions)),
        boundaries,
        "right",
    )
    ids_per_pre_token = vocabulary.encode(build_binary_array(data, boundaries))
    return build_list_array(
        ids_per_pre_token.values,
        ids_per_pre_token.offsets.to_numpy()[
            lengths_to_offsets([len(doc_lengths) for doc_lengths in lengths])
        ],
    )


def _mask_newer_unicode_chars(text: str) -> str:
    """Replace letters and numbers that tiktoken treats as symbols with a placeholder symbol, preserving the length."""
    return (
        text.translate(_find_newer_unicode_chars())
        if _NON_LATIN1_PATTERN.search(text)
        else text
    )


@cache
def _find_newer_unicode_chars() -> dict[int, str]:
    """Find letters and numbers newer than tiktoken's Unicode version by checking which ones it fails to match."""
    alphanumeric_pattern = r"[\p{L}\p{N}]"
    alphanumeric_chars = "".join(
        regex.findall(
            alphanumeric_pattern, "".join(map(chr, range(sys.maxunicode + 1)))
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "classes",
        pat_str=alphanumeric_pattern,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return dict.fromkeys(
        map(
            ord,
            set(alphanumeric_chars)
            - set(encoding.decode(encoding.encode_ordinary(alphanumeric_chars))),
        ),
        "#",
    )


def _pre_tokenize_in_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each distinct ``doc_id`` and ``text`` with its row count (``copies``) and per-chunk pre-token ``lengths``."""
    chunks = texts.withColumn("digest", sha2("text", 256)).mapInArrow(
        partial(_split_into_chunks, chunking=chunking), _CHUNKS_SCHEMA
    )
    # The shuffle distributes a text's chunks across tasks and deduplicates the chunks of identical rows.
    chunks = chunks.groupBy("doc_id", "digest", "number", "text").agg(
        count("*").alias("copies")
    )
    pre_tokenized = with_computed_columns(
        chunks, col("text"), "lengths array<int>", _pre_tokenize_chunks
    )
    sorted_chunks = array_sort(collect_list(struct("number", "text", "lengths")))
    chunks_by_doc = pre_tokenized.groupBy("doc_id", "digest", "copies").agg(
        sorted_chunks.alias("chunks")
    )
    non_overlapping_parts = transform(
        "chunks",
        lambda chunk: substr(
            chunk.text, when(chunk.number > 0, chunking.overlap + 1).otherwise(1)
        ),
    )
    return chunks_by_doc.select(
        "doc_id",
        "copies",
        array_join(non_overlapping_parts, "").alias("text"),
        "chunks.lengths",
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    for docs in iter_bounded_slices(batches, column="text"):
        chunks = list(map(chunking.chunks, docs["text"].to_pylist()))
        keys = docs.select(["doc_id", "digest"]).take(
            np.repeat(np.arange(len(docs)), list(map(len, chunks)))
        )
        chunk_indices = pa.array(
            [index for doc_chunks in chunks for index in range(len(doc_chunks))],
            pa.int32(),
        )
        texts = pa.array(
            [text for doc_chunks in chunks for text in doc_chunks], pa.string()
        )
        yield keys.append_column("number", chunk_indices).append_column("text", texts)


def _pre_tokenize_chunks(chunks: pa.Array) -> dict:
    return {"lengths": list(map(pre_token_lengths, chunks.to_pylist()))}


@dataclass(frozen=True)
class _Encoder:
    """Executor-side encoder for single-chunk texts and for texts that were pre-tokenized in chunks."""

    vocabulary: Broadcast
    chunking: ChunkingConfig
    round_trip: bool

    def unchunked(self, texts: pa.Array) -> dict:
        return self._columns(texts, list(map(pre_token_lengths, texts.to_pylist())))

    def stitched(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in iter_bounded_slices(batches, column="text"):
            texts_with_lengths = zip(
                docs["text"].to_pylist(), docs["lengths"].to_numpy(zero_copy_only=False)
            )
            lengths = [
                merge_chunk_lengths(text, chunk_lengths, self.chunking)
                for text, chunk_lengths in texts_with_lengths
            ]
            encoded = pa.record_batch(
                {"doc_id": docs["doc_id"], **self._columns(docs["text"], lengths)}
            )
            copy_counts = docs["copies"].to_numpy()
            yield from (
                encoded.filter(copy_counts > copy_index)
                for copy_index in range(copy_counts.max())
            )

    def _columns(self, texts: pa.Array, lengths: Sequence[np.ndarray]) -> dict:
        ids = encode_pre_tokens(texts, lengths, self.vocabulary.value)
        return {"token_ids": ids} | (
            _decode(ids, self.vocabulary) if self.round_trip else {}
        )


def _decode(ids: pa.Array, vocabulary: Broadcast) -> dict:
    return {"decoded": vocabulary.value.decode(ids).cast(pa.binary())}
