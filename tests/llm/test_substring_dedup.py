"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from crosstick.llm import definitions, queries
from crosstick.llm.substring_dedup import remove_repeats, report_repeats
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    run_reference_sql,
    make_documents_df,
    generate_text,
    split_words,
)


def assert_matches_brute_force(report_df, rows, window: int) -> None:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = {
            i + offset
            for i, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    assert_rows_equal(
        [(*row[:3], split_words(row.text)) for row in report_df.collect()], expected
    )


def test_handles_edge_cases_and_passages_at_window_size(spark):
    exact_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    repeated_passage = generate_text(3, 40)
    texts = [
        exact_passage,
        f"x {exact_passage} y",
        exact_passage.upper(),
        f"a {short_passage} b",
        f"c {short_passage} d",
        f"{repeated_passage} between {repeated_passage}",
    ]
    texts += [
        "la " * 35,
        "lo " * 36,
        "tick tock " * 3_000,
        f"{generate_text(4, 60_000)} {exact_passage.replace(' ', '\t\n')}",
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(texts),
        (50, generate_text(5, 40)),
        (50, generate_text(5, 40)),
        (None, exact_passage),
    ]

    assert_matches_brute_force(report_repeats(make_documents_df(spark, rows)), rows, 35)


@pytest.mark.parametrize(("window", "group_size"), [(14, 2_000), (14, 6), (5, 1)])
def test_results_are_independent_of_group_size(spark, window, group_size):
    rng = random.Random(window)
    shared_passage = generate_text(6, 20)
    alphabet = "ab" if window > 9 else "abcdef"
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(80)]
    texts += [f"{texts[i]} {shared_passage} {texts[i + 30]}" for i in range(30)] + [
        generate_text(7, 30)
    ] * 50
    rows = list(enumerate(texts[60:]))

    assert_matches_brute_force(
        report_repeats(make_documents_df(spark, rows), window, group_size), rows, window
    )


def test_preserves_other_columns_and_remaining_whitespace(spark):
    rows = [
        (1, " Head\n\none two  three\ntail \n"),
        (2, "one two three"),
        (3, None),
        (4, "  left\talone "),
    ]

    deduplicated_df = remove_repeats(make_documents_df(spark, rows), window=3)

    assert_rows_equal(
        deduplicated_df,
        make_documents_df(spark, [(1, " Head\n\ntail \n"), (2, ""), *rows[2:]]),
    )


def test_handles_empty_input(spark):
    assert report_repeats(make_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.repeated_passages(spark, sample_dir),
        run_reference_sql(definitions.REPEATED_PASSAGES, sample_dir),
    )
