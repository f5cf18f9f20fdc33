"""Test language model scores against a reference implementation of context-tree weighting."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import expr, lit

from crosstick.llm import queries
from crosstick.llm.lm_scoring import score_documents
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    split_words,
)


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (context, bit) pairs. A context is the current byte's bit prefix, then the previous bytes, latest first."""
    data = b"\n" * depth + " ".join(split_words(text, lower=True)).encode() + b"\n"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            ((bits[:i], *data[pos - depth : pos][::-1]), int(bits[i])) for i in range(8)
        )


def build_context_tree_scorer(train_texts: list, depth: int):
    """Build a log10 scorer that gives each bit the weighted probability ratio P(training bits + bit) / P(training bits)."""
    counts, children = Counter(), defaultdict(set)
    for (path, bit), n in Counter(
        pair for text in train_texts for pair in iter_bit_contexts(text, depth)
    ).items():
        for end in range(1, depth + 2):
            counts[path[:end], bit] += n
            children[path[: end - 1]].add(path[:end])

    @cache
    def weighted_log_prob(
        node: tuple, path: tuple = (), bit: int | None = None
    ) -> float:
        zeros, ones = (counts[node, value] + (value == bit) for value in (0, 1))
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) > depth:
            return log_kt
        log_children = sum(
            weighted_log_prob(child)
            for child in children[node]
            if child != path[: len(child)]
        )
        log_children += (
            weighted_log_prob(path[: len(node) + 1], path, bit) if path else 0
        )
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )

    def score(text: str | None) -> float:
        bit_counts = Counter(iter_bit_contexts(text, depth)).items()
        return sum(
            n * (weighted_log_prob(path[:1], path, bit) - weighted_log_prob(path[:1]))
            for (path, bit), n in bit_counts
        ) / math.log(10)

    return score


@pytest.mark.parametrize(("depth", "head_size"), [(4, 1 << 19), (2, 40)])
def test_scores_match_reference_implementation(spark, depth, head_size):
    rows = [
        *EDGE_CASE_DOCS,
        *((i, generate_text(i, 30)) for i in range(6)),
        (7, "Long " * 4_000 + "x" * 99),
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 3 == 0
    }

    scores_df = score_documents(
        make_documents_df(spark, rows), expr("doc_id % 3 = 0"), depth, head_size
    )

    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    train_counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(text, lower=True), None]
    )
    score = build_context_tree_scorer(train_texts, depth)
    expected = []
    for doc_id, text in rows:
        tokens = [*split_words(text, lower=True), None]
        unigram_score = sum(
            math.log10(
                (train_counts[token] + 0.5)
                / (train_counts.total() + 0.5 * (len(train_counts) + 1))
            )
            for token in tokens
        )
        token_stats = (
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
        )
        bits_per_byte = (
            -score(text) * math.log2(10) / (len(" ".join(tokens[:-1]).encode()) + 1)
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                *token_stats,
                unigram_score,
                score(text),
                bits_per_byte,
            )
        )
    assert_rows_equal(scores_df, expected)


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        make_documents_df(spark, [(1, "two words")]), lit(True)
    ).collect()

    assert (row.n_tokens, row.n_known, row.train_tokens, row.bits_per_byte) == (
        3,
        0,
        0,
        pytest.approx(8),
    )
    assert score_documents(make_documents_df(spark, []), lit(False)).collect() == []


def test_held_out_sample_documents_have_low_bits_per_byte(spark, sample_dir):
    scores_pdf = queries.context_tree_scores(spark, sample_dir).toPandas()

    assert 0.15 < scores_pdf.held_out.mean() < 0.25
    assert scores_pdf[scores_pdf.held_out].bits_per_byte.median() < 2.6
