"""Tokenize text with a Hugging Face ``tokenizers`` tokenizer."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.batches import (
    build_binary_array,
    build_list_array,
    get_string_buffers,
)
from tallyhouse.llm.words import WHITE_SPACE, Words, word_hashes

MAX_CACHE_BYTES = 24 * 2**20

_WORDS_PER_CALL = 200
_WORD_DELIMITER = "^ "
_LOCAL_NORMALIZERS = {
    "BertNormalizer",
    "Lowercase",
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "StripAccents",
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_worker_encoder_cache = {}


class SharedEncoder:
    """A broadcast tokenizer definition. Tasks in the same worker process share one ``WordEncoder``."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """See ``WordEncoder.encode``."""
        if self._definition not in _worker_encoder_cache:
            _worker_encoder_cache.clear()
            _worker_encoder_cache[self._definition] = WordEncoder(
                self._definition.value
            )
        return _worker_encoder_cache[self._definition].encode(texts)


class _RaggedArray:
    """Variable-length rows appended to preallocated buffers."""

    def __init__(self, dtype: type, capacity: int):
        self._values = np.empty(capacity, dtype)
        self._bounds = np.zeros(capacity + 1, np.int32)
        self.count = 0

    def has_room(self, offsets: np.ndarray) -> bool:
        return max(
            self._bounds[self.count] + offsets[-1], self.count + len(offsets)
        ) <= len(self._values)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        start = self._bounds[self.count]
        self._values[start : start + len(values)] = values
        self._bounds[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(offsets) - 1

    def take(self, indices: np.ndarray) -> pa.ListArray:
        return build_list_array(self._values, self._bounds[: self.count + 1]).take(
            indices
        )


class WordCache:
    """A token ID cache for up to ``max_bytes`` of words. Hash lookups compare bytes to rule out collisions."""

    def __init__(self, max_bytes: int):
        self._words = _RaggedArray(np.uint8, max_bytes)
        self._ids = _RaggedArray(np.int32, max_bytes // 2)
        self._hashes = np.zeros(0, np.uint32)
        self._rows = np.zeros(0, np.int32)

    def recall(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return a boolean mask of cache hits and the token IDs of those words."""
        positions = np.searchsorted(self._hashes, hashes)
        is_hit = positions < len(self._hashes)
        rows = self._rows[positions[is_hit]]
        candidates = self._words.take(rows)
        candidate_words = build_binary_array(
            candidates.values.to_numpy(), candidates.offsets.to_numpy()
        )
        is_match = pc.equal(candidate_words, words.filter(is_hit)).to_numpy(
            zero_copy_only=False
        )
        is_hit[is_hit] = is_match
        return is_hit, self._ids.take(rows[is_match])

    def learn(self, words: pa.Array, hashes: np.ndarray, ids: pa.ListArray) -> None:
        """Cache words, which must be sorted by hash. If they do not fit, clear the cache instead."""
        data, offsets = get_string_buffers(words)
        if not (
            self._words.has_room(offsets) and self._ids.has_room(ids.offsets.to_numpy())
        ):
            self._words.count = self._ids.count = 0
            self._hashes, self._rows = self._hashes[:0], self._rows[:0]
            return
        positions = np.searchsorted(self._hashes, hashes)
        self._words.extend(data, offsets)
        self._ids.extend(ids.values.to_numpy(), ids.offsets.to_numpy())
        self._rows = np.insert(
            self._rows,
            positions,
            np.arange(self._ids.count - len(ids), self._ids.count),
        )
        self._hashes = np.insert(self._hashes, positions, hashes)


class WordEncoder:
    """A tokenizer wrapper that encodes each distinct word only once, when that yields the same token IDs.

    Most words in a corpus are repeats, and a cache lookup is far cheaper than encoding.
    Falls back to encoding whole texts for tokenizers that encode whitespace.
    """

    def __init__(self, tokenizer_json: str, max_bytes: int = MAX_CACHE_BYTES):
        # Each task has one core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache(max_bytes)
        self.by_word = (
            _is_word_local(self._normalizer_settings()) and self._drops_white_space()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text."""
        if not self.by_word:
            lists = list(map(self._plain_ids, texts.to_pylist()))
            return np.fromiter(
                chain.from_iterable(lists), np.int32
            ), lengths_to_offsets([len(ids) for ids in lists])
        words = Words(texts)
        ids_per_word = self._ids_of(words.vocabulary).take(words.ids)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds],
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        hashes = word_hashes(vocabulary).astype(np.uint32)
        order = np.argsort(hashes)
        words = vocabulary.take(order)
        hashes = hashes[order]
        is_hit, cached_ids = self._memory.recall(words, hashes)
        new_words = words.filter(~is_hit)
        new_ids = pa.concat_arrays([cached_ids[:0], *self._encode_words(new_words)])
        self._memory.learn(new_words, hashes[~is_hit], new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(order[is_hit], order[~is_hit]))
        )

    def _encode_words(self, spaced_words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode each batch of words as one delimited string, since the library is fastest on plain text."""
        words = spaced_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        delimiter_ids = self._plain_ids(_WORD_DELIMITER)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = np.array(
                self._plain_ids(_WORD_DELIMITER.join(batch) + _WORD_DELIMITER), np.int32
            )
            ends = (
                np.flatnonzero(ids == delimiter_ids[0])
                if len(delimiter_ids) == 1
                else []
            )
            if len(ends) == len(batch):
                yield build_list_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
            else:
                yield pa.array(map(self._plain_ids, batch), pa.list_(pa.int32()))

    def _plain_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _normalizer_settings(self) -> dict | None:
        empty_tokenizer = Tokenizer(models.BPE())
        empty_tokenizer.normalizer = self._tokenizer.normalizer
        return json.loads(empty_tokenizer.to_str())["normalizer"]

    def _drops_white_space(self) -> bool:
        """Return whether the pre-tokenizer splits on and discards every ASCII whitespace character."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if pre_tokenizer is None or set(added_chars) & set(WHITE_SPACE):
            return False
        expected = ["a", "b", "1", "2", "!", "?", "a"]
        probes = (
            separator.join(["", *expected, ""])
            for separator in [*WHITE_SPACE, WHITE_SPACE]
        )
        return all(
            [token for token, _ in pre_tokenizer.pre_tokenize_str(probe)] == expected
            for probe in probes
        )


def _is_word_local(normalizer: dict | None) -> bool:
    """Return whether a normalizer never uses context across whitespace boundaries."""
    if (
        normalizer is None
        or normalizer == _WHITESPACE_NORMALIZER
        or normalizer["type"] in _LOCAL_NORMALIZERS
    ):
        return True
    return normalizer["type"] == "Sequence" and all(
        map(_is_word_local, normalizer["normalizers"])
    )
