"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision, conditioned on the byte's earlier bits, has
a context tree over the preceding bytes. A node averages its Krichevsky-Trofimov (KT) estimate with the
product of its children's probabilities, so the root is a mixture over all depths.

With fixed counts, a byte's code length depends only on its n-gram: the byte and the ``depth`` bytes before
it, packed into an integer with the most recent context byte most significant. Subtrees below each two-byte
context (a stem) are weighted on the executors. Each has at most ``256 ** (depth - 1)`` n-grams, and the
two levels above them have at most 65,536 nodes, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from crosstick.llm.arrays import to_byte_buffers, owners, concat_ranges, run_offsets
from crosstick.llm.batches import map_groups
from crosstick.llm.words import Words, sliding_uint64

# Terminates each text and pads its initial context. Never occurs inside a word.
END_MARKER = "\n"

_STEM_BYTES = 2
_NGRAMS_PER_BATCH = 200_000


def grams_of(words: Words, depth: int) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return one n-gram per byte and per-text offsets, after joining words with spaces and appending ``END_MARKER``."""
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(END_MARKER * depth, words.joined(), END_MARKER, "")
    )
    ngrams = sliding_uint64(data)[:-depth].view(np.int64) & (256**depth - 1)
    ngrams <<= 8
    ngrams |= data[depth:]
    padding = concat_ranges(offsets[1:-1] - depth, np.full(len(offsets) - 2, depth))
    return pa.array(
        np.delete(ngrams, padding)
    ).dictionary_encode(), offsets - depth * np.arange(len(offsets))


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``key, uses, bits`` for each n-gram in ``key, uses, trained``, fitting the tree to the ``trained`` counts."""
    if not _STEM_BYTES <= depth <= 6:
        raise ValueError("depth must be from 2 to 6 bytes")
    ngrams = counts.withColumn("stem", shiftright("key", 8 * (depth + 1 - _STEM_BYTES)))

    def sum_stems(batch: pa.RecordBatch):
        return np.hstack(
            [stems.parents()[0] for stems, *_ in _iter_subtrees(batch, depth)]
        )

    sums = map_groups(
        ngrams,
        "stem",
        sum_stems,
        "key double, zeros double, ones double, log_p double",
        _NGRAMS_PER_BATCH,
    )
    sums = sums.groupBy("key").sum("zeros", "ones", "log_p").toArrow().sort_by("key")
    keys, *totals = (column.to_numpy() for column in sums.columns)
    broadcast_totals = counts.sparkSession.sparkContext.broadcast(
        (keys.astype(np.int64), *totals)
    )

    def score_batch(batch: pa.RecordBatch):
        root_children, weight = _Level(*broadcast_totals.value).weighed()
        roots, root_idx = root_children.parents()
        roots, root_weight = roots.weighed()
        code_lengths = np.zeros(len(batch))
        for stems, node, bit, prob in _iter_subtrees(batch, depth):
            node = np.searchsorted(root_children.key, stems.key >> 8)[node]
            prob += weight[node] * (root_children.estimate(node, bit) - prob)
            prob += root_weight[root_idx[node]] * (
                roots.estimate(root_idx[node], bit) - prob
            )
            code_lengths -= np.log2(prob)
        return batch["key"], batch["uses"], code_lengths

    return map_groups(
        ngrams,
        "stem",
        score_batch,
        "key long, uses long, bits double",
        _NGRAMS_PER_BATCH,
    )


class _Level(NamedTuple):
    """The nodes at one tree depth, sorted by ``key``, which packs the decision followed by the context bytes."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_p: np.ndarray

    def parents(self) -> tuple["_Level", np.ndarray]:
        """Return the parent level, with child log probabilities summed in ``log_p``, and each node's parent index."""
        offsets = run_offsets(self.key >> 8)
        totals = (np.add.reduceat(values, offsets[:-1]) for values in self[1:])
        return _Level(self.key[offsets[:-1]] >> 8, *totals), owners(offsets)

    def weighed(self) -> tuple["_Level", np.ndarray]:
        """Return the level with weighted log probabilities in ``log_p``, and the mixture weight of each node's KT estimate."""
        log_kt = _log_kt(self.zeros, self.ones)
        log_total = np.logaddexp(log_kt, self.log_p)
        return self._replace(log_p=log_total - math.log(2)), np.exp(log_kt - log_total)

    def estimate(self, node: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Return the KT probability of observing ``bit`` next at each given node."""
        zeros, ones = self.zeros[node], self.ones[node]
        return (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)


def _iter_subtrees(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit position, yield the subtree roots and each n-gram's root index, bit value and bit probability."""
    ngrams = batch["key"].to_numpy()
    train_counts = batch["trained"].to_numpy()
    context, byte = ngrams >> 8, ngrams & 255
    for bit_pos in range(8):
        decision = (byte | 256) >> (8 - bit_pos)
        bit = byte >> (7 - bit_pos) & 1
        keys, node = np.unique(decision << 8 * depth | context, return_inverse=True)
        zeros = np.bincount(node, train_counts * (1 - bit))
        ones = np.bincount(node, train_counts * bit)
        level = _Level(keys, zeros, ones, _log_kt(zeros, ones))
        prob = level.estimate(node, bit)
        for _ in range(depth - _STEM_BYTES):
            level, parent = level.parents()
            (level, weight), node = level.weighed(), parent[node]
            prob += weight[node] * (level.estimate(node, bit) - prob)
        yield level, node, bit, prob


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a sequence with the given counts of zeros and ones."""
    encoded = pa.array(
        np.concatenate([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    ).dictionary_encode()
    log_gamma = np.array(list(map(math.lgamma, encoded.dictionary.to_numpy())))[
        encoded.indices.to_numpy()
    ].reshape(3, -1)
    return log_gamma[0] + log_gamma[1] - log_gamma[2] - math.log(math.pi)
