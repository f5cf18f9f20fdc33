"""A linear classifier over character n-grams with naive Bayes features (Wang and Manning, 2012).

Each feature is the frequency of a hashed n-gram per thousand characters, scaled by its log-count
ratio between toxic and non-toxic texts. Logistic regression then learns the feature weights. The
scaling lets discriminative n-grams have large effects at a small regularization cost, and subword
n-grams generalize to spellings not seen in training. Normalizing by length keeps incidental
matches in a long text from accumulating into a false positive.

Every input row is scored independently on its full text, even with a null or duplicate id. Null or
empty text has no features and is scored from the intercept alone. A score equal to the threshold
is classified as toxic. Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64
from pyspark.sql.types import StructType

from crosstick.frames import cached, derive, aggregate_by
from crosstick.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    run_offsets,
    sorted_unique,
    segment_sums,
)
from crosstick.llm.batches import (
    Batches,
    rebatch_by_bytes,
    select_id_and_text,
    map_batches,
    make_text_udf,
    sanitize_text,
)
from crosstick.llm.scratch import Stage, scratch

_BUCKET_BITS = 23
# Counts are shuffled in slices of this many consecutive buckets.
_SLICE_SIZE = 1 << 14
# Characters hashed per chunk. Bounds the size of the working arrays regardless of text length.
_STRETCH = 1 << 17
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Densities are counts per this many characters. Shorter texts are treated as having this length.
_UNIT_CHARS = 1000
# Target bytes of training text per task. Even a small task sends a full gradient in every iteration.
_TASK_BYTES = 32 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: n-gram ``sizes``, the hash ``buckets`` selected as features, and their log-odds ``weights``."""

    sizes: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sizes: tuple[int, ...] = (4, 6, 8),
        max_labels: int = 500_000,
        max_features: int = 30_000,
        penalty: float = 1.0,
    ) -> "ToxicityModel":
        """Train on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        Labels are deterministically sampled down to at most ``max_labels`` rows so they can be
        broadcast, which avoids shuffling the corpus. Labels with a null or invalid value are ignored,
        and examples are deduplicated by text and label. If either class is missing or no n-gram is
        significant, the model predicts the smoothed toxic class prior for every text.
        """
        valid_labels = labels.selectExpr(
            "CAST(doc_id AS long) AS doc_id", "CAST(toxic AS double) AS label"
        )
        valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(
            max_labels
        )
        with scratch(docs.sparkSession, "toxicity") as stage:
            labelled_df = (
                select_id_and_text(docs)
                .join(broadcast(sample), "doc_id")
                .drop("doc_id")
            )
            deduped_df = _deduplicate_examples(labelled_df, stage, max_labels)
            n_toxic, n_non_toxic, n_bytes = deduped_df.selectExpr(
                "count_if(label = 1)",
                "count_if(label = 0)",
                "coalesce(sum(n_bytes), 0)",
            ).first()
            # The examples are still spread over small files, one per input split of the corpus, so coalesce them.
            n_partitions = max(
                docs.sparkSession.sparkContext.defaultParallelism,
                n_bytes // _TASK_BYTES + 1,
            )
            examples = deduped_df.drop("n_bytes").coalesce(n_partitions)
            buckets, ratios = _log_count_ratios(
                examples, sizes, n_toxic, n_non_toxic, max_features
            )
            if not len(buckets):
                return cls(
                    sizes, buckets, ratios, math.log((n_toxic + 1) / (n_non_toxic + 1))
                )
            reg_param = penalty / (n_toxic + n_non_toxic)
            with cached(
                _build_scaled_features(
                    examples, _FeatureExtractor(sizes, buckets), ratios
                )
            ) as vectors:
                model = LogisticRegression(
                    regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
                ).fit(vectors)
        return cls(
            sizes, buckets, model.coefficients.toArray() * ratios, model.intercept
        )

    def probability(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that ``text`` is toxic."""
        extractor = _FeatureExtractor(self.sizes, self.buckets)
        weights = self.weights
        intercept = self.intercept

        def score_batch(texts: pa.Array):
            row, feature, density = extractor.densities(texts)
            return [
                0.5
                + 0.5
                * np.tanh(
                    0.5
                    * (
                        intercept
                        + np.bincount(row, density * weights[feature], len(texts))
                    )
                )
            ]

        return make_text_udf(score_batch, "score double")(text)["score"]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if toxic, otherwise 0) for each document."""
    scores = select_id_and_text(docs).select(
        "doc_id", model.probability(col("text")).alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic."""
    return docs.filter(model.probability(sanitize_text()) < threshold)


def _deduplicate_examples(
    labelled_df: DataFrame, stage: Stage, max_broadcast_rows: int
) -> DataFrame:
    """Return the distinct ``(text, label)`` pairs, with each text's size as ``n_bytes``.

    Only texts with a duplicate hash are shuffled, and those are compared in full. Duplicate hashes can only
    outnumber the labels if ids map to multiple texts; above ``max_broadcast_rows`` they are not broadcast.
    """
    dedup_exprs = {
        "hash": "xxhash64(text, label)",
        "number": "monotonically_increasing_id()",
    }
    hashed_df = stage(derive(labelled_df, **dedup_exprs, n_bytes="octet_length(text)"))
    duplicate_hashes = stage(
        aggregate_by(hashed_df, ["hash"], copies="count(*)")
        .filter("copies > 1")
        .select("hash")
    )
    maybe_broadcast = (
        broadcast if duplicate_hashes.count() <= max_broadcast_rows else lambda df: df
    )
    candidates = hashed_df.join(maybe_broadcast(duplicate_hashes), "hash", "semi")
    first_ids = stage(
        aggregate_by(candidates, ["hash", "text", "label"], first="min(number)").select(
            "hash", "first"
        )
    )
    deduped_df = hashed_df.join(maybe_broadcast(first_ids), "hash", "left").filter(
        "first IS NULL OR first = number"
    )
    return deduped_df.select("text", "label", "n_bytes")


@dataclass
class _FeatureExtractor:
    sizes: tuple[int, ...]
    buckets: np.ndarray

    def densities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, feature indices and densities in sparse COO format, sorted by row and feature."""
        chunk_counts = []
        for buckets, offsets in _hash_ngrams(texts, self.sizes):
            feature_ids, rows = self._slots.take(buckets), owners(offsets) << 32
            matches = [
                rows.take(idx) | ids.take(idx)
                for ids in feature_ids
                for idx in [np.flatnonzero(ids >= 0)]
            ]
            chunk_counts.append(np.unique(np.concatenate(matches), return_counts=True))
        pairs, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
        order = np.argsort(pairs, kind="stable")
        runs = run_offsets(pairs[order])
        row, feature = np.divmod(pairs[order[runs[:-1]]], 1 << 32)
        return (
            row,
            feature,
            segment_sums(counts[order], runs) / _length_units(texts)[row],
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        """Lookup table from hash bucket to feature index, with -1 for unselected buckets."""
        feature_ids = np.full(
            1 + (1 << _BUCKET_BITS), -1, np.min_scalar_type(-len(self.buckets) - 1)
        )
        feature_ids[self.buckets] = np.arange(len(self.buckets))
        return feature_ids


def _length_units(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.utf8_length(texts).fill_null(0).to_numpy() / _UNIT_CHARS, 1)


def _hash_ngrams(
    texts: pa.Array, sizes: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's hash buckets, indexed by n-gram size and character position, and its offsets per text.

    N-grams that cross a text boundary get bucket -1.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("")), " ", ""
    ).to_pylist()
    offsets = lengths_to_offsets(list(map(len, padded)))
    joined = "".join([*padded, " " * max(sizes)])
    for start in range(0, offsets[-1], _STRETCH):
        length = min(_STRETCH, offsets[-1] - start)
        chars = np.frombuffer(
            joined[start : start + length + max(sizes)].encode("utf-32-le"), "<u4"
        )
        chars = np.maximum(chars, ord(" "))
        hashes = np.uint32(0)
        buckets = np.empty((len(sizes), length), np.int64)
        local_offsets = offsets - start
        ends = local_offsets[(local_offsets > 0) & (local_offsets < len(chars))]
        for size in range(1, max(sizes) + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ chars[size - 1 :][:length]
            ) * _HASH_FACTOR
            if size in sizes:
                ngram_buckets = buckets[sizes.index(size)]
                invalid_starts = ends[:, None] - np.arange(1, size)
                ngram_buckets[:] = hashes >> (32 - _BUCKET_BITS)
                ngram_buckets[
                    invalid_starts[(invalid_starts >= 0) & (invalid_starts < length)]
                ] = -1
        yield buckets, np.clip(local_offsets, 0, length)


def _distinct_ngram_buckets(
    texts: pa.Array, sizes: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row index and distinct n-gram buckets of each text."""

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for buckets, offsets in _hash_ngrams(texts, sizes):
            for row in np.flatnonzero(np.diff(offsets)):
                yield row, buckets[:, offsets[row] : offsets[row + 1]].astype(
                    np.int32
                ).ravel()

    for row, chunks in groupby(iter_chunks(), itemgetter(0)):
        distinct_buckets = sorted_unique(
            np.concatenate([buckets for _, buckets in chunks])
        )
        yield row, distinct_buckets[distinct_buckets >= 0]


def _log_count_ratios(
    examples: DataFrame,
    sizes: tuple[int, ...],
    n_toxic: int,
    n_non_toxic: int,
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``limit`` top buckets by G-test and return them in bucket order with their log-count ratios.

    The number of buckets is fixed, so each task pre-aggregates counts in one array and emits it in slices.
    Most cells share a few small values, so each distinct count is sent once with its list of cell indices.
    """
    if not (n_toxic and n_non_toxic):
        return np.zeros(0, np.int64), np.zeros(0)

    def count_buckets(batches: Batches) -> Batches:
        counts = np.zeros(2 << _BUCKET_BITS, np.int32)
        for batch in rebatch_by_bytes()(batches):
            labels = batch["label"].to_numpy().astype(int)
            for row, buckets in _distinct_ngram_buckets(batch["text"], sizes):
                np.add.at(counts, 2 * buckets + labels[row], np.int32(1))
        for slice_id, slice_counts in enumerate(counts.reshape(-1, 2 * _SLICE_SIZE)):
            if len(cells := np.flatnonzero(slice_counts > 0)):
                cells = cells[np.argsort(slice_counts[cells], kind="stable")]
                runs = run_offsets(slice_counts[cells])
                columns = (
                    np.full(len(runs) - 1, slice_id),
                    slice_counts[cells[runs[:-1]]],
                    to_list_array(cells.astype(np.int16), runs),
                )
                yield pa.record_batch(list(columns), ["slice", "count", "cells"])

    def score_buckets(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["slice"].to_numpy())):
                slice_ids, counts, cells = batch[start:end].columns
                total = totals.setdefault(
                    slice_ids[0].as_py(), np.zeros(2 * _SLICE_SIZE, np.int32)
                )
                np.add.at(
                    total,
                    cells.flatten().to_numpy(),
                    np.repeat(counts.to_numpy(), cells.value_lengths()),
                )
        for slice_id, total in totals.items():
            nonzero = np.flatnonzero(total[::2] + total[1::2])
            ratio, g = _association_stats(
                total.reshape(-1, 2)[nonzero], np.array([n_non_toxic, n_toxic])
            )
            # 10.83 is the critical value of G at p = 0.001.
            yield pa.record_batch(
                {"bucket": slice_id * _SLICE_SIZE + nonzero, "ratio": ratio, "g": g}
            ).filter(g > 10.83)

    partial_counts = examples.mapInArrow(
        count_buckets, "slice long, count int, cells array<smallint>"
    )
    scores = partial_counts.repartition("slice").mapInArrow(
        score_buckets, "bucket long, ratio double, g double"
    )
    top_buckets = (
        scores.orderBy(desc("g"), "bucket").limit(limit).toArrow().sort_by("bucket")
    )
    return top_buckets["bucket"].to_numpy(), top_buckets["ratio"].to_numpy()


def _association_stats(
    doc_freqs: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each n-gram's log-count ratio and G statistic from its document frequencies for labels 0 and 1."""
    # Smooth with one pseudocount split in proportion to class size, so rare n-grams are not biased to either class.
    rates = doc_freqs / class_counts + 1 / class_counts.sum()
    g = 0
    for observed in (doc_freqs, class_counts - doc_freqs):
        expected = (
            observed.sum(axis=1, keepdims=True) * class_counts / class_counts.sum()
        )
        g += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.where(observed, expected, 1))
        ).sum(axis=1)
    return np.log(rates[:, 1] / rates[:, 0]), g


def _build_scaled_features(
    examples: DataFrame, extractor: _FeatureExtractor, ratios: np.ndarray
) -> DataFrame:
    def vectorize_batch(batch: pa.RecordBatch):
        row, feature, density = extractor.densities(batch["text"])
        offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        sparse_type = np.zeros(len(batch), np.int8)
        size = np.full(len(batch), len(ratios))
        fields = (
            sparse_type,
            size,
            to_list_array(feature, offsets),
            to_list_array(density * ratios[feature], offsets),
        )
        return batch["label"], pa.StructArray.from_arrays(
            fields, VectorUDT.sqlType().names
        )

    return map_batches(
        examples,
        vectorize_batch,
        StructType().add("label", "double").add("features", VectorUDT()),
        rebatch_by_bytes(),
    )
