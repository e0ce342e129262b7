"""Vectorized word splitting for batches of texts, backed by flat arrays."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.batches import (
    build_binary_array,
    build_list_array,
    get_string_buffers,
)

WHITE_SPACE = " \t\n\v\f\r"
NOT_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_SPACE = ord(" ")


def make_translation_table(separators: str, lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


CASE_SENSITIVE = make_translation_table(WHITE_SPACE)
LOWER_CASED = make_translation_table(WHITE_SPACE, lower_case=True)
ALPHANUMERIC = make_translation_table(NOT_ALPHANUMERIC, lower_case=True)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


class Words:
    """The words of ``texts``, indexed consecutively across the batch. Null texts have no words.

    ``spaced`` holds every word followed by one space, ``starts`` holds each word's byte offset in that
    buffer, and ``bounds`` holds the word offsets of each text.
    """

    def __init__(self, texts: pa.Array, rule: bytes = CASE_SENSITIVE):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        self._source, self._source_bounds = get_string_buffers(terminated)
        translated = np.frombuffer(self._source.tobytes().translate(rule), np.uint8)
        in_word = translated != _SPACE
        previous_in_word = np.roll(in_word, 1)
        self._source_starts = np.flatnonzero(in_word & ~previous_in_word)
        self.spaced = translated[in_word | previous_in_word]
        self.starts = np.append(0, np.flatnonzero(self.spaced == _SPACE) + 1)
        self.bounds = np.searchsorted(self._source_starts, self._source_bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_group_ids(self.bounds)

    @property
    def array(self) -> pa.Array:
        """Each word with its trailing space."""
        return build_binary_array(self.spaced, self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.array.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct values of ``array``."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in ``vocabulary``. IDs are equal if and only if the words are equal."""
        return self._encoded.indices.to_numpy()

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each non-empty interval ``[start, end)``, joined by single spaces."""
        buffer = self.spaced.tobytes()
        return [
            buffer[a:b]
            for a, b in zip(
                self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
            )
        ]

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask``, as ``[start, end)`` relative to its first word."""
        indices = np.flatnonzero(mask)
        runs = run_offsets(indices - np.arange(len(indices)), self.owners[indices])
        text_ids = self.owners[indices[runs[:-1]]]
        starts = indices[runs[:-1]] - self.bounds[text_ids]
        intervals = pa.StructArray.from_arrays(
            [starts, starts + np.diff(runs)], ["start", "end"]
        )
        return build_list_array(
            intervals,
            lengths_to_offsets(np.bincount(text_ids, minlength=len(self.counts))),
        )

    def texts_without(self, mask: np.ndarray) -> pa.Array:
        """Return the original texts with the words selected by ``mask`` and their trailing separators removed."""
        text_ends = self._source_bounds[1:] - 1
        indices = np.flatnonzero(mask)
        next_starts = np.append(self._source_starts, len(self._source))[indices + 1]
        starts = self._source_starts[indices]
        ends = np.minimum(next_starts, text_ends[self.owners[indices]])
        deltas = np.zeros(len(self._source), np.int8)
        deltas[starts] += 1
        deltas[ends] -= 1
        keep = np.cumsum(deltas, dtype=np.int8) == 0
        keep[text_ends] = False
        num_removed = np.bincount(
            self.owners[indices], ends - starts, len(text_ends)
        ).astype(np.int64)
        return build_binary_array(
            self._source[keep],
            lengths_to_offsets(np.diff(self._source_bounds) - 1 - num_removed),
        )
