"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest-match tokenization is fast but does not always agree with BPE. The two agree if and
only if, for every pair of adjacent tokens, running BPE on just their symbols reproduces that pair.
This is checked for all pairs at once from the tokens' merge trees, and only the words that fail
fall back to exact BPE.

Words are stored as ragged arrays of symbols, which are the ids of single-character tokens.
"""

import heapq

import numpy as np
import pandas as pd

from ledgerspark.llm.arrays import (
    factorize,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)

# The vectorized path iterates once per symbol of its longest word, so words longer than this are
# encoded individually.
LONG_WORD_THRESHOLD = 96

_NO_TOKEN = -1


class MergeTable:
    """A vocabulary's BPE merge rules, given as (left, right, merged) id rows in rank order."""

    def __init__(self, merges: np.ndarray, vocabulary_size: int):
        self._size = vocabulary_size
        self._no_merge = len(merges)
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * self._size + right)
        # Each token's left child, right child and merge rank. All are -1 for a base symbol.
        self._left, self._right, self._built = np.full((3, self._size), -1)
        self._left[self._merged], self._right[self._merged] = left, right
        self._built[self._merged] = ranks = np.arange(len(merges))
        max_child_ranks = np.maximum(self._built[left], self._built[right])
        if (self._built[self._merged] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, after those of its parts"
            )
        self._edges, self._token_at = self._build_trie()

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words and return a flat token array with each word's offset into it."""
        lengths = np.diff(offsets)
        aligned_tokens = self.speculate(
            symbols, offsets, (lengths > 0) & (lengths <= LONG_WORD_THRESHOLD)
        )
        failed_words = self.failing_words(aligned_tokens, offsets)
        positions = concat_ranges(offsets[failed_words], lengths[failed_words])
        aligned_tokens[positions] = self.merge_exactly(
            symbols[positions], lengths[failed_words]
        )
        for word_idx in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            aligned_tokens[word_slice] = self._merge_long_word(
                symbols[word_slice].tolist()
            )
        starts = np.flatnonzero(aligned_tokens != _NO_TOKEN)
        return aligned_tokens[starts], np.searchsorted(starts, offsets)

    def speculate(
        self, symbols: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> np.ndarray:
        """Tokenize the selected words by longest match, storing each token at its start index."""
        aligned_tokens = np.full(len(symbols), _NO_TOKEN)
        starts = offsets[:-1][word_mask]
        ends = offsets[1:][word_mask]
        while len(starts):
            longest, match_ends = symbols[starts], starts + 1
            active = np.arange(len(starts))
            nodes = longest.copy()
            cursors = match_ends.copy()
            while len(active):
                edges = self._edges.get_indexer(
                    nodes * self._size + symbols.take(cursors, mode="clip")
                )
                matched = np.flatnonzero((edges >= 0) & (cursors < ends[active]))
                active = active[matched]
                edges = edges[matched]
                cursors = cursors[matched] + 1
                nodes = edges + self._size
                tokens = self._token_at[edges]
                terminal = np.flatnonzero(tokens != _NO_TOKEN)
                longest[active[terminal]], match_ends[active[terminal]] = (
                    tokens[terminal],
                    cursors[terminal],
                )
            aligned_tokens[starts] = longest
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return aligned_tokens

    def failing_words(
        self, aligned_tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        starts = np.flatnonzero(aligned_tokens != _NO_TOKEN)
        tokens = aligned_tokens[starts]
        word_indices = lengths_to_row_indices(np.diff(offsets))[starts]
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        left = tokens[pair_starts]
        right = tokens[pair_starts + 1]
        pair_codes, unique_idx = factorize(left * self._size + right)
        failed_words = word_indices[
            pair_starts[
                ~self.compatible(left[unique_idx], right[unique_idx])[pair_codes]
            ]
        ]
        return failed_words[run_offsets(failed_words)[:-1]]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether running BPE on each token pair's symbols reproduces that pair.

        Merges adjacent to the token boundary are undone in reverse order. A pair is incompatible if
        the subtokens exposed at the boundary have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), self._no_merge)
        while len(pending):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._built[left]
            right_rank = self._built[right]
            undo_left = left_rank > right_rank
            # Equal-rank merges apply left to right, so a cross-boundary merge takes precedence over
            # the right token's merge.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            is_active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[is_active]
            rank_limit = rank_limit[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible

    def merge_exactly(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply each word's lowest-rank merge until none remain.

        As in ``speculate``, each token is stored at the index of its first symbol.
        """
        aligned_tokens = np.full(len(symbols), _NO_TOKEN)
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        ranks = self._rank(tokens, np.roll(tokens, -1))
        ranks[np.cumsum(lengths) - 1] = self._no_merge
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < self._no_merge
            is_active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~is_active)
            aligned_tokens[positions[finished]] = tokens[finished]

            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            tokens[merge_idx], ranks[merge_idx], is_active[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                self._no_merge,
                False,
            )
            with_prev = merge_idx[merge_idx > offsets[:-1][has_merge]]
            with_next = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
            ranks[with_prev - 1] = self._rank(tokens[with_prev - 1], tokens[with_prev])
            ranks[with_next] = self._rank(tokens[with_next], tokens[with_next + 2])
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            positions = positions[active]
            ranks = ranks[active]
            lengths = lengths[has_merge] - 1
        return aligned_tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        ranks[ranks < 0] = self._no_merge
        return ranks

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Encode one word like ``merge_exactly``, in O(n log n) using a priority queue."""
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = []

        def enqueue_merge(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < end:
                left, right = tokens[pos], tokens[next_pos[pos]]
                if (pair_key := left * self._size + right) in self._pairs:
                    heapq.heappush(
                        heap, (self._pairs.get_loc(pair_key), pos, left, right)
                    )

        for pos in range(end):
            enqueue_merge(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if tokens[pos] == left and right_pos < end and tokens[right_pos] == right:
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), _NO_TOKEN
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                enqueue_merge(prev_pos[pos])
                enqueue_merge(pos)
        return tokens

    def _build_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build the token prefix trie and return its edges and the token each edge completes.

        A base symbol's node id is its token id, and edge ``i`` leads to node
        ``vocabulary_size + i``. Tokens that BPE cannot produce from their own symbols are
        unreachable and are omitted.
        """
        token_symbols = {}
        for token in self._merged.tolist():
            left = int(self._left[token])
            right = int(self._right[token])
            token_symbols[token] = token_symbols.get(left, [left]) + token_symbols.get(
                right, [right]
            )
        lengths = np.array(
            [len(symbols) for symbols in token_symbols.values()], np.int64
        )
        flat_symbols = np.array(
            [symbol for symbols in token_symbols.values() for symbol in symbols],
            np.int64,
        )
        first_tokens = self.merge_exactly(flat_symbols, lengths)[
            lengths_to_offsets(lengths)[:-1]
        ]

        edges = {}
        edge_tokens = np.full(len(flat_symbols), _NO_TOKEN)
        for token in self._merged[first_tokens == self._merged].tolist():
            node, *suffix = token_symbols[token]
            for symbol in suffix:
                node = self._size + edges.setdefault(
                    node * self._size + symbol, len(edges)
                )
            edge_tokens[node - self._size] = token
        return pd.Index(np.fromiter(edges, np.int64)), edge_tokens[: len(edges)]
