"""Compressed FM-index for a single shard, with vectorized search over many query sequences."""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.suffix_array import SuffixArray


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word, so a rank query takes two lookups."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits.astype(bool), np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_bits_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_bits_mask
        )


class _Level(NamedTuple):
    """The concatenated wavelet tree nodes at one depth, after the ``skipped`` positions that already reached a leaf."""

    bits: BitVector
    skipped: int
    first_child: int
    child_offsets: np.ndarray

    def descend(self, children: np.ndarray, positions: np.ndarray) -> np.ndarray:
        local_positions = positions - self.skipped
        ones = self.bits.rank(local_positions)
        return (
            np.where(children & 1, ones, local_positions - ones)
            + self.child_offsets[children - self.first_child]
        )


class WaveletTree:
    """A wavelet tree that answers symbol rank queries without storing the original sequence.

    The tree is shaped by a Shannon code, so its size per symbol is within one bit of the sequence's
    entropy, and frequent symbols have short paths.
    """

    def __init__(self, sequence: np.ndarray):
        self.counts = np.bincount(sequence)
        symbols_by_frequency = np.argsort(-self.counts, kind="stable")[
            : np.count_nonzero(self.counts)
        ]
        code_lengths = np.ceil(
            np.log2(len(sequence) / self.counts[symbols_by_frequency])
        ).astype(np.int64)
        self._height = int(code_lengths.max(initial=0))
        leaf_starts = lengths_to_offsets(self.counts[symbols_by_frequency])
        self._lengths = np.zeros(len(self.counts), np.int8)
        self._codes, self._leaf_starts = np.zeros((2, len(self.counts)), np.int32)
        self._lengths[symbols_by_frequency] = code_lengths
        self._codes[symbols_by_frequency] = lengths_to_offsets(
            1 << (self._height - code_lengths)
        )[:-1]
        self._leaf_starts[symbols_by_frequency] = leaf_starts[:-1]

        self.levels = []
        codes = self._codes[sequence]
        for depth in range(self._height):
            skipped = int(leaf_starts[np.searchsorted(code_lengths, depth, "right")])
            children = codes[skipped:] >> (self._height - depth - 1)
            first_child = int(children[0]) & ~1
            sizes = np.bincount(
                children - first_child,
                minlength=(int(children[-1]) | 1) - first_child + 1,
            )
            offsets = (
                np.column_stack(
                    [lengths_to_offsets(sizes[1::2])[:-1], np.cumsum(sizes[::2])]
                ).ravel()
                + skipped
            )
            level = _Level(
                BitVector(children & 1), skipped, first_child, offsets.astype(np.int32)
            )
            self.levels.append(level)
            codes[level.descend(children, np.arange(skipped, len(codes)))] = codes[
                skipped:
            ].copy()

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of ``symbols[i]`` before each of ``positions[:, i]``. Symbols must be in the sequence."""
        depth_order = np.argsort(-self._lengths[symbols], kind="stable")
        symbols = symbols[depth_order]
        positions = positions.take(depth_order, axis=1)
        codes = self._codes[symbols]
        active_counts = (
            len(symbols) - np.cumsum(np.bincount(self._lengths[symbols]))[:-1]
        )
        for depth, n_active in enumerate(active_counts):
            children = codes[:n_active] >> (self._height - depth - 1)
            positions[:, :n_active] = self.levels[depth].descend(
                children, positions[:, :n_active]
            )
        ranks = np.empty_like(positions)
        ranks[:, depth_order] = positions - self._leaf_starts[symbols]
        return ranks


class RangeMinimum:
    """A sparse table of minima over power-of-two ranges, for range minimum queries on non-empty ranges."""

    def __init__(self, values: np.ndarray, max_width: int):
        self._minima = np.tile(values, (max(max_width, 1).bit_length(), 1))
        for level in range(1, len(self._minima)):
            half_width = 1 << (level - 1)
            prev_minima = self._minima[level - 1]
            np.minimum(
                prev_minima[:-half_width],
                prev_minima[half_width:],
                out=self._minima[level, :-half_width],
            )

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        levels = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[levels, low], self._minima[levels, high - (1 << levels)]
        )


class FMIndex:
    """An index over sequences of non-negative symbols, stored as a wavelet tree of their Burrows-Wheeler transform.

    Each sequence has an owner ID. A query matches only sequences whose owner ID is below the query's limit.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, owners: np.ndarray):
        suffix_array = SuffixArray(symbols, bounds)
        # Shift symbols up by one to reserve 0 as the end-of-sequence sentinel.
        self.tree = WaveletTree(
            np.maximum(suffix_array.text[suffix_array.suffixes - 1] + 1, 0)
        )
        self._first_rows = lengths_to_offsets(self.tree.counts)
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        row_owners = owner_ranks.astype(np.min_scalar_type(len(self._owners)))[
            suffix_array.sequences[suffix_array.suffixes]
        ]
        self._least_owner = RangeMinimum(
            row_owners, int(self.tree.counts.max(initial=0))
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest indexed suffix of each ``symbols[start:end]``, using backward search."""
        lengths = np.zeros(len(ends), np.int64)
        in_alphabet = np.append(self.tree.counts > 0, False)
        active_queries = np.flatnonzero(ends > starts)
        row_ranges = np.repeat(
            [[0], [self._first_rows[-1]]], len(active_queries), axis=1
        )
        match_length = 0
        while len(active_queries):
            match_length += 1
            next_symbols = symbols[ends[active_queries] - match_length] + 1
            is_known = in_alphabet.take(next_symbols, mode="clip")
            active_queries = active_queries[is_known]
            next_symbols = next_symbols[is_known]
            row_ranges = self._first_rows[next_symbols] + self.tree.rank(
                next_symbols, row_ranges.compress(is_known, axis=1)
            )
            has_match = row_ranges[0] < row_ranges[1]
            has_match[has_match] = (
                self._owners[
                    self._least_owner(
                        row_ranges[0][has_match], row_ranges[1][has_match]
                    )
                ]
                < limits[active_queries[has_match]]
            )
            lengths[active_queries[has_match]] = match_length
            can_extend = has_match & (
                ends[active_queries] - match_length > starts[active_queries]
            )
            active_queries = active_queries[can_extend]
            row_ranges = row_ranges.compress(can_extend, axis=1)
        return lengths

    def long_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        limits: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the intervals of each ``symbols[start:end]`` whose matching statistic is at least ``min_length``.

        Returns each match's query index and its start and end offsets within that query. The statistic at
        the end of a query is computed first, since a full match makes checking other positions unnecessary.
        """
        suffix_lengths = self.matching_statistics(symbols, starts, ends, limits)
        prefix_counts = np.where(
            suffix_lengths < ends - starts, np.maximum(ends - starts - min_length, 0), 0
        )
        query_indices = np.repeat(np.arange(len(ends)), prefix_counts)
        prefix_ends = concat_ranges(starts + min_length, prefix_counts)
        lengths = np.append(
            suffix_lengths,
            self.matching_statistics(
                symbols, starts[query_indices], prefix_ends, limits[query_indices]
            ),
        )
        is_long_match = lengths >= min_length
        query_indices = np.append(np.arange(len(ends)), query_indices)[is_long_match]
        match_ends = np.append(ends, prefix_ends)[is_long_match] - starts[query_indices]
        return query_indices, match_ends - lengths[is_long_match], match_ends
