"""A byte-level BPE vocabulary with merges vectorized across pre-tokens."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_group_ids,
    run_offsets,
    run_start_mask,
)
from tallyhouse.llm.batches import (
    build_binary_array,
    build_list_array,
    get_string_buffers,
)

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens indexed by rank. A token's rank is both its id and its merge order."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] * len(self.tokens) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (len(self.tokens) ** 2, _NO_MERGE)]
        ).T.copy()

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode non-empty pre-tokens as token ids. Duplicates are encoded once, and exact vocabulary matches skip merging."""
        dict_encoded = pre_tokens.dictionary_encode()
        data, offsets = get_string_buffers(dict_encoded.dictionary)
        exact_match_ids = (
            pc.index_in(dict_encoded.dictionary, self.tokens).fill_null(-1).to_numpy()
        )
        group_ids = offsets_to_group_ids(offsets).astype(np.int32)
        match_id_per_byte = exact_match_ids[group_ids]
        keep_mask = (match_id_per_byte < 0) | run_start_mask(group_ids)
        ids, group_ids = self._merge(
            np.where(match_id_per_byte < 0, self._byte_ids[data], match_id_per_byte)[
                keep_mask
            ],
            group_ids[keep_mask],
        )
        return build_list_array(
            ids,
            lengths_to_offsets(np.bincount(group_ids, minlength=len(exact_match_ids))),
        ).take(dict_encoded.indices)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. A null list, or one with a null or unknown id, decodes to null."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        data, byte_offsets = get_string_buffers(tokens)
        list_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        has_unknown_id = (
            np.diff(np.searchsorted(np.flatnonzero(tokens.is_null()), list_offsets)) > 0
        )
        return pc.if_else(
            pc.or_(ids.is_null(), has_unknown_id),
            None,
            build_binary_array(data, byte_offsets[list_offsets]),
        )

    def _merge(
        self, ids: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly apply each pre-token's lowest-ranked merge at every occurrence, from left to right."""
        finished = [(ids[:0], group_ids[:0])]
        merge_ranks = self._offers(ids, group_ids, np.arange(len(ids)))
        while len(ids):
            offsets = run_offsets(group_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(merge_ranks, offsets[:-1]), np.diff(offsets)
            )
            done = min_ranks == _NO_MERGE
            finished.append((ids[done], group_ids[done]))
            left_indices = np.flatnonzero((merge_ranks == min_ranks) & ~done)
            # When occurrences of a pair overlap, as in "aaa", merge every other one.
            overlap_offsets = run_offsets(left_indices - np.arange(len(left_indices)))
            left_indices = left_indices[
                (
                    np.arange(len(left_indices))
                    - np.repeat(overlap_offsets[:-1], np.diff(overlap_offsets))
                )
                % 2
                == 0
            ]
            ids[left_indices] = merge_ranks[left_indices]
            stale = np.zeros(len(ids), bool)
            stale[left_indices] = stale[left_indices - 1] = True
            done[left_indices + 1] = True
            remaining = np.flatnonzero(~done)
            ids = ids[remaining]
            group_ids = group_ids[remaining]
            merge_ranks = merge_ranks[remaining]
            stale = np.flatnonzero(stale[remaining])
            merge_ranks[stale] = self._offers(ids, group_ids, stale)
        ids, group_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(group_ids, kind="stable")
        return ids[order], group_ids[order]

    def _offers(
        self, ids: np.ndarray, group_ids: np.ndarray, left_indices: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of merging each token at ``left_indices`` with the next in its pre-token, or ``_NO_MERGE``."""
        right_indices = np.minimum(left_indices + 1, len(ids) - 1)
        pairs = pa.array(
            ids[left_indices].astype(np.int64) * len(self.tokens) + ids[right_indices]
        ).dictionary_encode()
        unique_pairs = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self._pairs, unique_pairs)
        merge_ranks = np.where(
            self._pairs[positions] == unique_pairs, self._merged[positions], _NO_MERGE
        ).astype(np.int32)
        in_same_group = (right_indices > left_indices) & (
            group_ids[left_indices] == group_ids[right_indices]
        )
        return np.where(in_same_group, merge_ranks[pairs.indices.to_numpy()], _NO_MERGE)
