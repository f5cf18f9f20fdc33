"""Quality filtering by weak supervision: rules vote, and their accuracies are learned from the corpus.

A document need not pass every rule. It is kept if its posterior probability of being good meets the
threshold, unless it fails the base check: it has fewer than 50 words, or more than half of its words
are in repeated trigrams.

Every input row is scored and contributes to the fit, even if its id is null or duplicated. A null
text is treated as empty and fails the base check. Texts are never truncated. The probability
threshold is inclusive. Empty input returns no rows, and the model falls back to its prior.
"""

import string
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from crosstick.llm.arrays import (
    to_byte_buffers,
    list_offsets,
    owners,
    sorted_unique,
    segment_sums,
)
from crosstick.llm.batches import select_id_and_text, make_text_udf, sanitize_text
from crosstick.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from crosstick.llm.scratch import materialize
from crosstick.llm.words import Words

_SYMBOLS = "#*$%&|<>"
# Common English, German, French and Spanish stop words.
_STOP_WORDS = """
    the be to of and that have with a in is it for der die das und zu den mit von nicht ist
    le la les de des et un une dans pour el los las y en que con por para una
""".split()
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """A labeling function on the ratio of two counts: votes GOOD within ``good`` and BAD outside ``tolerable``."""

    name: str
    count: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Return one vote per text, abstaining if the ratio is tolerable but not good, or the denominator is zero."""
        ratio = counts[self.count] / np.where(
            counts[self.per] > 0, counts[self.per], np.nan
        )
        is_good = (ratio >= self.good[0]) & (ratio <= self.good[1])
        is_bad = (ratio < self.tolerable[0]) | (ratio > self.tolerable[1])
        return np.select([is_good, is_bad], [GOOD, BAD], ABSTAIN).astype(np.int8)


RULES = (
    QualityRule(
        "word length", "word_chars", "n_words", good=(3, 10), tolerable=(2, 15)
    ),
    QualityRule("symbols", "n_symbols", "n_words", good=(0, 0.05), tolerable=(0, 0.15)),
    QualityRule(
        "punctuation",
        "n_punctuation",
        "word_chars",
        good=(0, 0.06),
        tolerable=(0, 0.12),
    ),
    QualityRule(
        "capitals", "n_capitals", "word_chars", good=(0, 0.1), tolerable=(0, 0.3)
    ),
    QualityRule(
        "plain words", "n_plain_words", "n_words", good=(0.85, 1), tolerable=(0.65, 1)
    ),
    QualityRule(
        "stop words",
        "n_stop_words",
        "n_words",
        good=(0.06, 0.7),
        tolerable=(0.02, 0.85),
    ),
    QualityRule(
        "repeated lines", "n_dup_lines", "n_lines", good=(0, 0.15), tolerable=(0, 0.3)
    ),
    QualityRule(
        "repeated phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.2),
        tolerable=(0, 0.4),
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words",
        "root_of_words",
        good=(4, inf),
        tolerable=(2, inf),
    ),
)


def score_quality(
    docs: DataFrame,
    min_probability: float = 0.5,
    rules: tuple[QualityRule, ...] = RULES,
) -> DataFrame:
    """Return each document's counts, ``base_failed`` and ``kept`` flags, ``quality`` probability and rule ``votes``."""
    metrics = select_id_and_text(docs).select(
        "doc_id", _compute_text_metrics(col("text"), rules).alias("measured")
    )
    metrics = materialize(metrics.select("doc_id", "measured.*"), "quality")
    quality = LabelModel.fit(metrics, len(rules)).probability_good(col("votes"))
    passes_filter = ~col("base_failed") & (quality >= min_probability)
    return metrics.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_filter.alias("kept"),
        quality.alias("quality"),
        "votes",
    )


def filter_by_quality(
    docs: DataFrame,
    min_probability: float = 0.5,
    rules: tuple[QualityRule, ...] = RULES,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``. Texts are scanned twice to avoid shuffling them."""
    metrics = _compute_text_metrics(sanitize_text(), rules)
    model = LabelModel.fit(docs.select(metrics["votes"].alias("votes")), len(rules))
    return docs.filter(
        ~metrics["base_failed"]
        & (model.probability_good(metrics["votes"]) >= min_probability)
    )


def _compute_text_metrics(text: Column, rules: tuple[QualityRule, ...]) -> Column:
    def compute_batch_metrics(texts: pa.Array):
        counts = _word_counts(Words(texts)) | _line_counts(texts)
        base_failed = (counts["n_words"] < 50) | (
            2 * counts["n_repeat_words"] > counts["n_words"]
        )
        votes = np.column_stack([rule.vote(counts) for rule in rules])
        return *(counts[name] for name in _COUNT_COLUMNS), base_failed, list(votes)

    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            "base_failed boolean",
            "votes array<byte>",
        ]
    )
    return make_text_udf(compute_batch_metrics, schema)(text)


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    """Return word-level counts per text. Features are computed once per distinct word, then summed."""
    vocabulary = words.coded.dictionary
    data, offsets = to_byte_buffers(vocabulary)

    def count_chars(chars: str) -> np.ndarray:
        return segment_sums(
            np.isin(np.arange(256), list(chars.encode()))[data], offsets
        )

    length = pc.utf8_length(vocabulary).to_numpy()
    n_punctuation = count_chars(string.punctuation)
    n_non_alpha = n_punctuation + count_chars(string.digits)
    word_features = {
        "word_chars": length,
        "n_symbols": count_chars(_SYMBOLS),
        "n_punctuation": n_punctuation,
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_plain_words": (n_non_alpha <= 1) & (n_non_alpha < length),
        "n_stop_words": pc.is_in(
            pc.ascii_lower(vocabulary), pa.array(_STOP_WORDS)
        ).to_numpy(zero_copy_only=False),
    }
    return {
        name: segment_sums(values[words.ids], words.bounds)
        for name, values in word_features.items()
    } | {
        "n_words": words.counts,
        "root_of_words": np.sqrt(words.counts),
        "n_distinct_words": _count_distinct(words.owners, words.ids, len(words.counts)),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    starts = words.window_starts(ngram_size)
    keys = words.owners[starts] << 32 | words.window_ids(ngram_size)[starts]
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    duplicate_starts = starts[
        pc.is_in(keys, pa.array(duplicate_keys)).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[duplicate_starts[:, None] + np.arange(ngram_size)] = True
    return segment_sums(is_repeated, words.bounds)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_idx = owners(list_offsets(lines_by_text))[is_non_blank]
    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_distinct = _count_distinct(
        text_idx, lines.dictionary_encode().indices.to_numpy()[is_non_blank], len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_distinct(text_idx: np.ndarray, ids: np.ndarray, n_texts: int) -> np.ndarray:
    return np.bincount(sorted_unique(text_idx << 32 | ids) >> 32, minlength=n_texts)
