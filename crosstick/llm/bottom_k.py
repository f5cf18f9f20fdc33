"""Bottom-k sketches of word shingles and pairwise comparison within a bounded block of texts.

A sketch is the ``k`` smallest values of one hash function over a text's shingles. The ``k`` smallest
values across two sketches are a random sample of the union of both sets, so the fraction present in
both sketches estimates the Jaccard similarity (Broder, 1997).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np

from crosstick.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    sorted_unique,
    segment_sums,
)
from crosstick.llm.words import Words

_PADDING = np.iinfo(np.int64).max
_POSTING_LISTS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``width``-word shingle sets have Jaccard similarity of at least ``threshold``.

    ``miss_rate`` bounds the false negative rate of size-``k`` sketches for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    width: int = 5
    k: int = 96
    miss_rate: float = 1e-8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.min_shared < 1:
            raise ValueError(
                "the threshold must be at most 1, and high enough for sketches of this size"
            )

    @cached_property
    def min_shared(self) -> int:
        """Minimum number of the ``k`` sampled values a pair must share to qualify for exact verification."""
        t, k = self.threshold, self.k
        binomial_cdf = accumulate(
            math.comb(k, n) * t**n * (1 - t) ** (k - n) for n in range(k)
        )
        return min(
            sum(prob <= self.miss_rate for prob in binomial_cdf), math.floor(t * k)
        )

    @cached_property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for comparisons in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def sketch_overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap a sketch needs with a sketch of at least ``other_size`` values."""
        return f"(greatest({size}, {other_size}) * {self.min_shared} + {self.k - 1}) DIV {self.k}"

    def set_overlap(self, size: str, other_size: str) -> str:
        """Like ``sketch_overlap``, but for full shingle sets, which must meet the exact threshold."""
        p, q = self.fraction.as_integer_ratio()
        return f"greatest(({size} * {p}L + {q - 1}) DIV {q}, (({size} + {other_size}) * {p}L + {p + q - 1}) DIV {p + q})"

    def sets(self, words: Words, shingles: np.ndarray) -> list[np.ndarray]:
        """Return each text's sorted distinct shingles, given one per word. Texts under ``width`` words keep only the first."""
        lengths = np.maximum(words.counts - self.width + 1, words.counts > 0)
        return [
            sorted_unique(shingles[start : start + n])
            for start, n in zip(words.bounds[:-1], lengths, strict=True)
        ]

    def hashed_sets(self, words: Words) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes. The first ``k`` form its sketch."""
        return self.sets(words, (words.window_hashes(self.width) >> 1).view(np.int64))

    def merge(
        self, sketches: list, sets: list, labels: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Merge clusters that contain similar texts and return the updated cluster labels.

        Only pairs set in the ``candidate_mask`` matrix are compared. Pairs already in the same cluster are skipped.
        """
        t = self.fraction
        sizes = np.array(list(map(len, sets)))
        sketch_sizes = np.minimum(sizes, self.k)
        candidate_mask = candidate_mask & (
            self.k * _count_overlaps(sketches)
            >= self.min_shared * np.maximum.outer(sketch_sizes, sketch_sizes)
        )
        candidate_mask &= t.denominator * np.minimum.outer(
            sizes, sizes
        ) >= t.numerator * np.maximum.outer(sizes, sizes)

        padded = np.full((len(sets), self.k), _PADDING)
        padded[np.arange(self.k) < sketch_sizes[:, None]] = np.concatenate(sketches)
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets(sizes)
        labels = labels.copy()
        in_current_set = np.zeros(shingles.max() + 1, bool)
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(candidate_mask[i] & (labels != labels[i]))
            if not len(candidates):
                continue
            candidates = candidates[
                self._estimate_passes(padded[i], padded[candidates])
            ]
            in_current_set[sets[i]] = True
            overlaps = segment_sums(
                in_current_set[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ],
                lengths_to_offsets(sizes[candidates]),
            )
            in_current_set[sets[i]] = False
            matches = candidates[
                t.denominator * overlaps
                >= t.numerator * (sizes[i] + sizes[candidates] - overlaps)
            ]
            labels[(labels == labels[matches, None]).any(axis=0)] = labels[i]
        return labels

    def _estimate_passes(
        self, sketch: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, candidates.shape), candidates])
        )
        is_valid = merged != _PADDING
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_sample = is_valid & (
            (~is_duplicate).cumsum(axis=1, dtype=np.int32) <= self.k
        )
        return self.k * (in_sample & is_duplicate).sum(axis=1) >= self.min_shared * (
            in_sample & ~is_duplicate
        ).sum(axis=1)


def _count_overlaps(sketches: list[np.ndarray]) -> np.ndarray:
    """For each pair of sketches, count the posting lists that contain both."""
    sketch_idx = owners(lengths_to_offsets(list(map(len, sketches))))
    _, value_idx, counts = np.unique(
        np.concatenate(sketches), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    sketch_idx = sketch_idx[is_shared[value_idx]]
    posting_idx = (np.cumsum(is_shared) - 1)[value_idx[is_shared[value_idx]]]
    overlaps = np.zeros((len(sketches),) * 2, np.float32)
    for start in range(0, is_shared.sum(), _POSTING_LISTS_PER_BATCH):
        in_batch = (posting_idx >= start) & (
            posting_idx < start + _POSTING_LISTS_PER_BATCH
        )
        incidence = np.zeros(
            (len(sketches), min(_POSTING_LISTS_PER_BATCH, is_shared.sum() - start)),
            np.float32,
        )
        incidence[sketch_idx[in_batch], posting_idx[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
