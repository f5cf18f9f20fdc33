"""A DFA that accepts exactly the token sequences that byte-pair encoding can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts with one state that accepts any sequence of base symbols. Each merge ``u v``, in priority order,
then adds a gadget: arcs labelled ``uv`` wherever ``u`` could be followed by ``v``, and a copy of the
state after ``u`` without the arc ``v``. Every word then corresponds to exactly one path.

All arcs with the same label lead to the same state, so the transition table stores one target state per
token and one bit per (state, token) pair. Identical bit blocks are deduplicated across states.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

# The alphabet consists of bytes, word-final bytes (offset by 256), and this word separator.
GAP = 512
_ALPHABET_SIZE = GAP + 1
_BLOCK_BITS = 1024

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Automaton:
    """A compiled BPE DFA. Token-indexed arrays end with a "no token" sentinel whose target is the start state."""

    target: np.ndarray
    column: np.ndarray
    rows: np.ndarray
    missing: np.ndarray
    length: np.ndarray
    shorter: np.ndarray
    trie_edges: np.ndarray
    trie_tokens: np.ndarray

    @classmethod
    def compile(
        cls,
        base_vocab: Mapping[int, tuple[int, ...]],
        merges: Sequence[Merge],
        size: int,
    ) -> "Automaton":
        """Build the DFA from the base tokens' symbols and ``(u, v, uv)`` merges. Token ids must be below ``size``."""
        table = _TransitionTable(base_vocab, merges, size)
        vocab = dict(base_vocab)
        for left, right, merged in merges:
            if table.add_gadget(left, right, merged):
                vocab[merged] = vocab[left] + vocab[right]
        return cls(*table.arrays(), *_build_label_trie(vocab, size))

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        block, bit = np.divmod(self.column[tokens], _BLOCK_BITS)
        return self.missing[self.rows[states, block], bit >> 3] >> (bit & 7) & 1 == 0

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``GAP``-terminated words and return the token ids and per-word offsets.

        The search is vectorized across words. Each follows the arc with the longest matching label and
        backtracks at a dead end. Only one path leads to any position, so the running time is linear.
        """
        no_token = len(self.target) - 1
        longest_match = self._longest_labels(symbols)
        word_ends = np.flatnonzero(symbols == GAP)
        incoming_label = np.full(len(symbols), no_token, np.int32)
        pos = np.concatenate([[0], word_ends + 1])[:-1]
        label = longest_match[pos]
        while (active := symbols[pos] != GAP).any():
            pos, label = pos[active], label[active]
            prev_label = incoming_label[pos]
            backtrack = label == no_token
            advance = ~backtrack & self.has_arc(self.target[prev_label], label)
            incoming_label[pos[backtrack]] = no_token
            pos = (
                pos + advance * self.length[label] - backtrack * self.length[prev_label]
            )
            incoming_label[pos[advance]] = label[advance]
            label = np.where(
                advance,
                longest_match[pos],
                self.shorter[np.where(backtrack, prev_label, label)],
            )
        token_ends = np.flatnonzero(incoming_label != no_token)
        return incoming_label[token_ends], np.concatenate(
            [[0], np.searchsorted(token_ends, word_ends, "right")]
        )

    @cached_property
    def _trie(self) -> pd.Index:
        return pd.Index(self.trie_edges)

    def _longest_labels(self, symbols: np.ndarray) -> np.ndarray:
        longest_match = np.full(len(symbols), len(self.target) - 1, np.int32)
        pos = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(pos):
            node = (
                self._trie.get_indexer(node * _ALPHABET_SIZE + symbols[pos + depth]) + 1
            )
            matched = np.flatnonzero(node)
            pos = pos[matched]
            node = node[matched]
            depth = depth + 1
            longest_match[pos] = self.trie_tokens[node]
        return longest_match


class _TransitionTable:
    """Mutable transition table used while building the DFA.

    A merged token has an arc wherever its left token does. Each token therefore reserves a column range
    for itself and all tokens later derived from it, and removing an arc removes the whole range.
    """

    def __init__(
        self, base_vocab: Mapping[int, object], merges: Sequence[Merge], size: int
    ):
        self.width = [1] * (size + 1)
        for left, _, merged in reversed(merges):
            self.width[left] += self.width[merged]
        self.column, n_columns = {}, 0
        for token in base_vocab:
            self.column[token], n_columns = n_columns, n_columns + self.width[token]
        self.target = dict.fromkeys(base_vocab, 0)
        self.rows = np.zeros((len(merges) + 1, n_columns // _BLOCK_BITS + 1), np.int32)
        self.n_states = 1
        self.blocks, self.block_numbers = [0], {0: 0}

    def add_gadget(self, left: int, right: int, merged: int) -> bool:
        """Apply one merge. Return False if it has no effect because earlier merges never leave its tokens adjacent."""
        if merged in self.column or left not in self.column or right not in self.column:
            raise ValueError(
                "each token must come from one merge, listed after those of its parts"
            )
        start_col = self.column[right]
        end_col = self.column[right] + self.width[right]
        self.width[left] -= self.width[merged]
        self.column[merged] = self.column[left] + self.width[left]
        if (
            left not in self.target
            or right not in self.target
            or self._lacks(self.target[left], start_col)
        ):
            return False
        self.target[merged] = self.target[right]
        self.target[left] = self._copy_without(self.target[left], start_col, end_col)
        return True

    def arrays(self) -> tuple[np.ndarray, ...]:
        tokens = range(len(self.width))
        target, column = (
            np.array([mapping.get(t, 0) for t in tokens], np.int32)
            for mapping in (self.target, self.column)
        )
        bits = b"".join(
            block.to_bytes(_BLOCK_BITS // 8, "little") for block in self.blocks
        )
        return (
            target,
            column,
            self.rows[: self.n_states],
            np.frombuffer(bits, np.uint8).reshape(len(self.blocks), -1),
        )

    def _lacks(self, state: int, column: int) -> bool:
        block, bit = divmod(column, _BLOCK_BITS)
        return bool(self.blocks[self.rows[state, block]] >> bit & 1)

    def _copy_without(self, state: int, start_col: int, end_col: int) -> int:
        row = self.rows[self.n_states]
        row[:] = self.rows[state]
        for block in range(start_col // _BLOCK_BITS, (end_col - 1) // _BLOCK_BITS + 1):
            start_bit = max(start_col - block * _BLOCK_BITS, 0)
            end_bit = min(end_col - block * _BLOCK_BITS, _BLOCK_BITS)
            bits = self.blocks[row[block]] | ((1 << end_bit) - (1 << start_bit))
            if bits not in self.block_numbers:
                self.block_numbers[bits] = len(self.blocks)
                self.blocks.append(bits)
            row[block] = self.block_numbers[bits]
        self.n_states += 1
        return self.n_states - 1


def _build_label_trie(
    vocab: Mapping[int, tuple[int, ...]], size: int
) -> tuple[np.ndarray, ...]:
    """Return each token's length and longest proper prefix token, and a trie whose edge i leads to node i + 1."""
    lengths = np.zeros(size + 1, np.int32)
    prefix_tokens = np.full(size + 1, size, np.int32)
    edges, longest_match = {}, [size]
    for token, symbols in sorted(vocab.items(), key=lambda item: len(item[1])):
        node = 0
        for symbol in symbols:
            child = edges.setdefault(node * _ALPHABET_SIZE + symbol, len(longest_match))
            if child == len(longest_match):
                longest_match.append(longest_match[node])
            node = child
        lengths[token], prefix_tokens[token], longest_match[node] = (
            len(symbols),
            longest_match[node],
            token,
        )
    return (
        lengths,
        prefix_tokens,
        np.fromiter(edges, np.int64),
        np.array(longest_match, np.int32),
    )
