"""Suffix array for a single shard, with vectorized binary search over many patterns."""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import offsets_to_group_ids, run_start_mask


class SuffixMatches(NamedTuple):
    """Per-query matches: each query shares its first ``lengths`` symbols with suffix array rows ``[low, high)``."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A generalized suffix array over sequences of non-negative symbols.

    ``text`` holds the concatenated sequences, each terminated by a unique negative sentinel so that
    matches cannot cross sequence boundaries. ``suffixes`` holds the positions in ``text`` in sorted suffix
    order, and ``rows`` is the inverse suffix array, mapping each position to its rank.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        n_sequences = len(bounds) - 1
        self.text = np.insert(
            symbols.astype(np.int32), bounds[1:], np.arange(-n_sequences, 0)
        )
        self.sequences = offsets_to_group_ids(bounds + np.arange(n_sequences + 1))
        self.suffixes, self.rows = sort_suffixes(
            self.text.astype(np.int64) + n_sequences
        )

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to start positions in the original symbols, excluding sentinels."""
        positions = self.suffixes[rows]
        return positions - self.sequences[positions]

    def followed_by(self, first: SuffixMatches, second: SuffixMatches) -> SuffixMatches:
        """Return the matches for each ``first`` phrase concatenated with its ``second`` phrase.

        Suffixes with a common prefix are sorted by what follows it, so two binary searches are enough
        regardless of phrase length.
        """
        low = self._first_row_from(second.low, first.lengths, first.low, first.high)
        high = self._first_row_from(second.high, first.lengths, low, first.high)
        return SuffixMatches(first.lengths + second.lengths, low, high)

    def _first_row_from(
        self,
        target_ranks: np.ndarray,
        depths: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose rank after skipping ``depths`` symbols is >= ``target_ranks``."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_below = (
                self.rows[self.suffixes[middle] + depths[pending]]
                < target_ranks[pending]
            )
            low[pending[is_below]] = middle[is_below] + 1
            high[pending[~is_below]] = middle[~is_below]
            pending = pending[low[pending] < high[pending]]
        return low


class PatternSearch:
    """Match every suffix of a batch of patterns against a suffix array. Negative symbols never match.

    Matches for phrases of 1, 2, 4, ... symbols are precomputed and then combined (binary lifting). The
    cost is therefore logarithmic in the match length, even for highly repetitive text.
    """

    def __init__(self, index: SuffixArray, symbols: np.ndarray, bounds: np.ndarray):
        self._index = index
        self._room = bounds[1:][offsets_to_group_ids(bounds)] - np.arange(len(symbols))
        self._levels: list[np.ndarray] = []
        first_symbols = index.text[index.suffixes]
        rows = np.array(
            [
                np.searchsorted(first_symbols, symbols, side) * (symbols >= 0)
                for side in ("left", "right")
            ]
        )
        while (has_match := rows[0] < rows[1]).any():
            level = len(self._levels)
            self._levels.append(rows)
            starts = np.flatnonzero(has_match & (self._room >= 2 << level))
            starts = starts[has_match[starts + (1 << level)]]
            rows = np.zeros(rows.shape, np.int32)
            rows[:, starts] = index.followed_by(
                self._at(level, starts), self._at(level, starts + (1 << level))
            )[1:]

    def longest(self, limits: np.ndarray | None = None) -> SuffixMatches:
        """Return each suffix's longest match, optionally capped at ``limits``. Zero-length matches have no rows."""
        limits = self._room if limits is None else np.minimum(limits, self._room)
        best = np.zeros((3, len(limits)), np.int64)
        for level, (low, high) in reversed(list(enumerate(self._levels))):
            starts = np.flatnonzero(best[0] + (1 << level) <= limits)
            starts = starts[(low < high)[starts + best[0, starts]]]
            unmatched = starts[best[0, starts] == 0]
            matched = starts[best[0, starts] > 0]
            extended = self._index.followed_by(
                SuffixMatches(*best[:, matched]),
                self._at(level, matched + best[0, matched]),
            )
            best[:, matched] = np.where(
                extended.low < extended.high, extended, best[:, matched]
            )
            best[:, unmatched] = self._at(level, unmatched)
        return SuffixMatches(*best)

    def _at(self, level: int, starts: np.ndarray) -> SuffixMatches:
        return SuffixMatches(
            np.full(len(starts), 1 << level), *self._levels[level][:, starts]
        )


def sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling.

    ``text`` must contain non-negative integers and end with a unique symbol. The first round sorts by as
    many symbols as fit in one integer. Later rounds only re-sort ties.
    """
    size = len(text)
    bits_per_symbol = int(text.max(initial=1)).bit_length()
    depth = 63 // bits_per_symbol
    keys = np.zeros(size, np.int64)
    for offset in range(min(depth, size)):
        keys <<= bits_per_symbol
        keys[: size - offset] |= text[offset:]
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        is_run_start = run_start_mask(keys)
        ranks[suffixes[rows]] = np.maximum.accumulate(np.where(is_run_start, rows, 0))
        rows = rows[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = suffixes[rows]
        keys = ranks[tied] * size + ranks[tied + depth]
        order = np.argsort(keys)
        suffixes[rows], keys = tied[order], keys[order]
        depth *= 2
    return suffixes, ranks
