"""Sparse word-level suffix trees, truncated to the window length.

Suffixes are sampled using minimizers. Each window selects the suffix that starts at its n-gram of
``seed_length`` words with the smallest hash, so identical windows select the same offset and
adjacent windows usually share a suffix. Only selected suffixes are added to a tree. Each is paired
with its *passage*: the words of the windows that selected it, which is all its subtree needs.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from crosstick.llm.arrays import run_offsets
from crosstick.llm.words import Words


class Suffixes(NamedTuple):
    """The start position, seed hash, passage start and passage length of each minimizer suffix."""

    start: np.ndarray
    seed: np.ndarray
    first: np.ndarray
    length: np.ndarray


def select_minimizer_suffixes(words: Words, window: int, seed_length: int) -> Suffixes:
    """Return the minimizer suffixes in position order. Hash ties within a window go to the leftmost seed."""
    hashes = words.window_hashes(seed_length)
    minima = hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
    width = 1
    while step := min(width, window - seed_length + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = words.window_starts(window)
    minimizers = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
    runs = run_offsets(minimizers)
    start = minimizers[runs[:-1]]
    return Suffixes(
        start,
        hashes[start].view(np.int64),
        window_starts[runs[:-1]],
        np.diff(runs) + window - 1,
    )


class SuffixTree:
    """A compact trie over rows of word ids, stored as sorted leaves and a longest common prefix (LCP) array.

    A negative id terminates a row. An internal node is a run of leaves whose LCP is at least its depth.
    """

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(rows.view(f"S{rows.itemsize * rows.shape[1]}")[:, 0])
        leaves = rows[self.order]
        matches = (leaves[1:] == leaves[:-1]) & (leaves[1:] >= 0)
        self.parting = np.concatenate(
            [[-1], np.logical_and.accumulate(matches, axis=1).sum(axis=1)]
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return each row's shallowest ancestor at ``depth`` or deeper, or its own leaf if there is none."""
        nodes = np.empty(len(self.order), np.int64)
        nodes[self.order] = np.cumsum(self.parting < depth)
        return nodes


def find_maximal_repeats(
    passages: Words, offsets: np.ndarray, window: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's repeated word range ``[low, high)``, given the word ``offsets`` of the suffixes.

    Leaves under an internal node of depth d share a prefix of d words. If they also share a node in
    the tree of reversed left contexts, the match extends to the left. A match counts as a repeat
    once it spans a full window. Passages without a repeat have ``low >= high``.
    """
    start = passages.bounds[:-1] + offsets
    forward_tree = SuffixTree(
        _word_ids_at(passages, start[:, None] + np.arange(window))
    )
    reverse_tree = SuffixTree(
        _word_ids_at(passages, start[:, None] - 1 - np.arange(window - seed_length + 1))
    )
    low, high = offsets.copy(), offsets.copy()
    for depth in range(seed_length, window + 1):
        window_ids = pd.factorize(
            forward_tree.nodes_at(depth) << 32 | reverse_tree.nodes_at(window - depth)
        )[0]
        is_duplicate = np.bincount(window_ids)[window_ids] > 1
        low = np.where(is_duplicate, np.minimum(low, offsets + depth - window), low)
        high = np.where(is_duplicate, offsets + depth, high)
    return low, high


def _word_ids_at(passages: Words, positions: np.ndarray) -> np.ndarray:
    in_bounds = (positions >= passages.bounds[:-1, None]) & (
        positions < passages.bounds[1:, None]
    )
    return np.where(in_bounds, passages.ids.take(positions, mode="clip"), -1)
