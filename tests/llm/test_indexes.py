"""The structures inside a task, against their definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.fm_index import FMIndex, WaveletTree
from tallyhouse.llm.suffix_array import PatternSearch, SuffixArray
from tallyhouse.llm.words import Words
from tests.llm.corpora import words_of

SEQUENCES_STRATEGY = st.lists(
    st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=6
)


def flatten_sequences(sequences):
    return np.array(
        [symbol for each in sequences for symbol in each], np.int64
    ), lengths_to_offsets(list(map(len, sequences)))


def occurrences(part, sequences):
    return sum(
        each[start : start + len(part)] == part
        for each in sequences
        for start in range(len(each))
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab é\n\t ", max_size=12), max_size=6), st.randoms()
)
def test_words_are_split_and_cut_as_a_regular_expression_would(texts, chance):
    words = Words(pa.array(texts, pa.string()))
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode()[:-1] for word in words.array.to_pylist()] == sum(expected, [])
    marked = [chance.random() < 0.5 for _ in range(len(words))]
    marks = iter(marked)
    left = [
        words_of(text.decode())
        for text in words.texts_without(np.array(marked, bool)).to_pylist()
    ]
    assert left == [[word for word in each if not next(marks)] for each in expected]


@settings(deadline=None)
@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY, st.integers(0, 50))
def test_every_pattern_suffix_gets_its_longest_match_and_all_its_occurrences(
    sequences, patterns, limit
):
    expected = []
    for pattern in patterns:
        for part in (pattern[start : start + limit] for start in range(len(pattern))):
            found = [
                (size, occurrences(part[:size], sequences))
                for size in range(1, len(part) + 1)
            ]
            expected.append(max((match for match in found if match[1]), default=(0, 0)))
    matches = PatternSearch(
        SuffixArray(*flatten_sequences(sequences)), *flatten_sequences(patterns)
    ).longest(np.full(len(expected), limit))
    assert list(zip(matches.lengths, matches.high - matches.low)) == expected


def test_a_very_long_and_repetitive_match_is_found_quickly():
    matches = PatternSearch(
        SuffixArray(*flatten_sequences([[1] * 100_000])),
        *flatten_sequences([[1] * 60_000]),
    ).longest()
    assert (matches.lengths[0], matches.high[0] - matches.low[0]) == (60_000, 40_001)


@settings(deadline=None)
@given(st.lists(st.integers(0, 40) | st.just(7), min_size=1, max_size=200))
def test_the_wavelet_tree_counts_a_symbol_before_any_position(sequence):
    symbols = np.unique(sequence)
    positions = np.repeat(np.arange(len(sequence) + 1)[:, None], len(symbols), axis=1)
    expected = [
        [sequence[:end].count(symbol) for symbol in symbols]
        for end in range(len(sequence) + 1)
    ]
    assert WaveletTree(np.array(sequence)).rank(symbols, positions).tolist() == expected


def test_the_wavelet_tree_takes_less_than_a_bit_per_symbol_over_the_entropy():
    sequence = np.random.default_rng(1).zipf(1.5, 200_000) % 50_000
    shares = np.unique(sequence, return_counts=True)[1] / len(sequence)
    bits = sum(64 * len(level.bits.words) for level in WaveletTree(sequence).levels)
    assert bits / len(sequence) < -(shares * np.log2(shares)).sum() + 1


@settings(deadline=None)
@given(SEQUENCES_STRATEGY, st.lists(st.integers(0, 5), max_size=30), st.integers(-1, 6))
def test_matching_statistics_see_only_owners_below_the_limit(sequences, query, limit):
    index = FMIndex(*flatten_sequences(sequences), owners=np.arange(len(sequences)))
    ends = np.arange(len(query) + 1)
    found = index.matching_statistics(
        np.array(query, np.int64), 0 * ends, ends, np.full(len(ends), limit)
    )
    visible = sequences[: max(limit, 0)]
    expected = [
        max(
            [
                0,
                *(
                    n
                    for n in range(1, end + 1)
                    if occurrences(query[end - n : end], visible)
                ),
            ]
        )
        for end in ends
    ]
    assert found.tolist() == expected
