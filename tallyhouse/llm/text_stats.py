"""Document-level text statistics shared by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import lengths_to_offsets, interval_mask, group_sums
from tallyhouse.llm.batches import get_string_buffers
from tallyhouse.llm.words import WHITE_SPACE, Words

_CLASS_MEMBERS = {
    "line_break": "\n\r",
    "stop": ".,;:",
    "exclamation": "!?",
    "symbol": "#*$%&",
    "markup": "|<>",
}

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", *_CLASS_MEMBERS, "other")

_CONTINUATION = len(CHARACTER_CLASSES)


def character_class(character: str) -> int:
    """Return the index of a character's class in ``CHARACTER_CLASSES``. Caseless letters are classed as ``letter``."""
    predicates = {
        "capital": str.isupper,
        "letter": str.isalpha,
        "digit": str.isdigit,
        "space": str.isspace,
    }
    explicit_matches = (
        name for name, members in _CLASS_MEMBERS.items() if character in members
    )
    predicate_matches = (
        name for name, predicate in predicates.items() if predicate(character)
    )
    return CHARACTER_CLASSES.index(
        next(explicit_matches, None) or next(predicate_matches, "other")
    )


_BYTE_CLASSES = bytes(
    character_class(chr(byte)) if byte < 128 else _CONTINUATION for byte in range(256)
)


def character_histogram(texts: pa.Array) -> np.ndarray:
    """Count each text's code points per class in ``CHARACTER_CLASSES``."""
    data, bounds = get_string_buffers(texts)
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    non_ascii = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    encoded = pa.array(non_ascii).dictionary_encode()
    non_ascii_classes = np.array(
        [
            character_class(chr(code_point))
            for code_point in encoded.dictionary.to_pylist()
        ],
        np.uint8,
    )
    classes[data >= 0xC0] = non_ascii_classes[encoded.indices.to_numpy()]
    counts = [
        np.bincount(classes[start:end], minlength=_CONTINUATION + 1)
        for start, end in zip(bounds[:-1], bounds[1:])
    ]
    return np.reshape(counts, (len(texts), _CONTINUATION + 1))[:, :_CONTINUATION]


def word_characters(words: Words) -> np.ndarray:
    """Count the code points in each text's words."""
    continuations = np.flatnonzero((words.spaced & 0xC0) == 0x80)
    byte_bounds = words.starts[words.bounds]
    return (
        np.diff(byte_bounds)
        - np.diff(np.searchsorted(continuations, byte_bounds))
        - words.counts
    )


def dense_pair_ids(group_ids: np.ndarray, value_ids: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct (group id, value id) pair, in order of first occurrence."""
    return (
        pa.array(group_ids.astype(np.int64) << 32 | value_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )


def repeated_ngram_mask(words: Words, size: int) -> np.ndarray:
    """Return a mask of words covered by a ``size``-word n-gram that occurs at least twice in the same text."""
    starts = words.window_starts(size)
    prefix_ids = words.owners[starts]
    for offset in range(size):
        prefix_ids = dense_pair_ids(prefix_ids, words.ids[starts + offset])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    return interval_mask(len(words), starts, starts + size)


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of those duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_trim(lines.flatten(), WHITE_SPACE)).to_numpy() > 0
    )
    text_indices = pc.list_parent_indices(lines).to_numpy()[is_non_blank]
    line_ids = dense_pair_ids(
        text_indices,
        lines.flatten().dictionary_encode().indices.to_numpy()[is_non_blank],
    )
    counts = np.bincount(text_indices, minlength=len(texts))
    return counts, counts - group_sums(
        first_occurrence_mask(line_ids), lengths_to_offsets(counts)
    )


def first_occurrence_mask(dense_ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each id produced by ``dense_pair_ids``."""
    return np.diff(np.maximum.accumulate(dense_ids), prepend=-1) > 0
