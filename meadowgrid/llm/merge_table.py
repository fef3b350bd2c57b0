"""Apply BPE merges to batches of words using speculative tokenization and verification.

A token sequence is the BPE encoding of its word if and only if every token encodes to itself and every
adjacent pair encodes to that pair (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Greedy longest match therefore proposes the tokens, all adjacent pairs are validated, and only
words with an invalid pair fall back to step-by-step merging.

Within this module, encodings are aligned with their symbols: each token is stored at the position of
its first symbol, and all other positions hold -1.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from meadowgrid.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Vectorized merging takes one pass per merge, so longer words are merged with a heap.
_MAX_VECTORIZED_LENGTH = 128
_NO_MERGE_RANK = 2**30


class MergeTable:
    """BPE ``merges`` for a vocabulary of ``size`` ids, as (left, right, result) tuples, highest priority first."""

    def __init__(self, size: int, merges: Sequence[tuple[int, int, int]]):
        self._size = size
        self._left, self._right, self._result = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left * size + self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(size, -1)
        self._made_at[self._result] = ranks
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._result] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, listed after the merges of its parts"
            )
        self._edges, self._token_after_edge = self._build_trie(merges)

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Encode words, given as sequences of base symbol ids, into tokens. Words must be non-empty."""
        aligned = self._propose(words)
        proposal = words.with_values(aligned).keep(aligned >= 0)
        word_indices = proposal.owners
        pairs = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_invalid = np.zeros(len(words), bool)
        is_invalid[
            word_indices[
                pairs[
                    ~self.compatible(proposal.values[pairs], proposal.values[pairs + 1])
                ]
            ]
        ] = True

        is_long = words.lengths > _MAX_VECTORIZED_LENGTH
        short = np.flatnonzero(is_invalid & ~is_long)
        aligned[concat_ranges(words.bounds[short], words.lengths[short])] = (
            self._merge_side_by_side(words.take(short))
        )
        for word in np.flatnonzero(is_invalid & is_long):
            aligned[words.bounds[word] : words.bounds[word + 1]] = (
                self._merge_with_heap(words[word].tolist())
            )
        return words.with_values(aligned).keep(aligned >= 0)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair encodes to itself.

        Merges at the token boundary are undone in reverse order. A pair is incompatible if the tokens on
        either side of the boundary would have merged before the merge just undone. Ties go to the leftmost.
        """
        is_compatible = np.ones(len(left), bool)
        pairs, rank_limit = np.arange(len(left)), np.full(len(left), _NO_MERGE_RANK)
        while len(pairs):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pairs[crosses_boundary]] = False
            left_rank, right_rank = self._made_at[left], self._made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            pairs, left, right, left_rank, right_rank = (
                a[active] for a in (pairs, left, right, left_rank, right_rank)
            )
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]]
    ) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode to themselves. Edge ``e`` leads to node ``size + e``."""
        token_symbols: dict[int, list[int]] = {}
        for left, right, result in merges:
            token_symbols[result] = token_symbols.get(left, [left]) + token_symbols.get(
                right, [right]
            )
        words = RaggedArray.from_arrow(
            pa.array(list(token_symbols.values()), pa.list_(pa.int64()))
        )
        is_reachable = (
            self._merge_side_by_side(words)[words.bounds[:-1]] == self._result
        )
        edges: dict[int, int] = {}
        tokens = np.full(len(words.values), -1)
        for token in self._result[is_reachable].tolist():
            node, *rest = token_symbols[token]
            for symbol in rest:
                node = self._size + edges.setdefault(
                    node * self._size + symbol, len(edges)
                )
            tokens[node - self._size] = token
        return pd.Index(list(edges), dtype=np.int64), tokens[: len(edges)]

    def _propose(self, words: RaggedArray) -> np.ndarray:
        """Find the longest token at every position, then greedily tokenize each word from left to right."""
        symbols = words.values
        ends = np.repeat(words.bounds[1:], words.lengths)
        starts = np.arange(len(symbols))
        nodes = symbols
        length = 1
        longest_match = symbols.copy()
        next_pos = starts + 1
        while len(starts):
            has_more = starts + length < ends[starts]
            starts, nodes = starts[has_more], nodes[has_more]
            edges = self._edges.get_indexer(
                nodes * self._size + symbols[starts + length]
            )
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            length = length + 1
            tokens = self._token_after_edge[edges]
            nodes = self._size + edges
            matched = starts[tokens >= 0]
            longest_match[matched], next_pos[matched] = (
                tokens[tokens >= 0],
                matched + length,
            )

        aligned = np.full(len(symbols), -1)
        positions = words.bounds[:-1]
        while len(positions):
            aligned[positions] = longest_match[positions]
            positions = next_pos[positions][next_pos[positions] < ends[positions]]
        return aligned

    def _merge_side_by_side(self, words: RaggedArray) -> np.ndarray:
        """Merge all words in vectorized passes, applying each word's highest-priority remaining merge per pass."""
        aligned = words.values.copy()
        positions = np.arange(len(aligned))
        lengths = words.lengths
        while len(positions):
            tokens = aligned[positions]
            offsets = lengths_to_offsets(lengths)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            ) & (2**32 - 1)
            has_merge = ranks[best] < _NO_MERGE_RANK
            best = best[has_merge]
            aligned[positions[best]], aligned[positions[best + 1]] = (
                self._result[ranks[best]],
                -1,
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[best + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1
        return aligned

    def _merge_with_heap(self, aligned: list[int]) -> list[int]:
        end = len(aligned)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(pos: int) -> int:
            if pos < 0 or aligned[pos] < 0 or next_pos[pos] == end:
                return _NO_MERGE_RANK
            return self._rank_of_pair.get(
                aligned[pos] * self._size + aligned[next_pos[pos]], _NO_MERGE_RANK
            )

        heap = sorted((rank_at(pos), pos) for pos in range(end))
        while heap[0][0] < _NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                aligned[pos], aligned[next_pos[pos]] = int(self._result[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return aligned

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
