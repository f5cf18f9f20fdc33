"""Test incremental token counts against fully re-encoding the edited text."""

import random

import pytest
import tokenizers

from crosstick.llm import queries, token_counts
from crosstick.llm.tokenizer import resolve_tokenizer_path
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

STORED_SCHEMA = "doc_id long, text string, n_tokens long, char_tree array<int>, token_tree array<int>"
EDITS_SCHEMA = "edits array<struct<start: long, length: long, replacement: string>>"


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def n_tokens(path):
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def apply_edits_and_collect(
    spark, path, counted_rows: list, edits: list, leaf_size: int = 16
) -> list:
    edits_df = make_df(
        spark,
        f"{STORED_SCHEMA}, {EDITS_SCHEMA}",
        [
            (*row[:5], row_edits)
            for row, row_edits in zip(counted_rows, edits, strict=True)
        ],
    )
    return token_counts.apply_edits(
        with_conflicting_columns(edits_df), path, leaf_size
    ).collect()


def test_counts_tokens_for_edge_cases(spark, path, n_tokens):
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, EDGE_CASE_DOCS), path
    )

    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, n_tokens(text)) for doc_id, text in EDGE_CASE_DOCS],
    )
    assert (
        token_counts.count_tokens(make_documents_df(spark, []), path).collect()
        == apply_edits_and_collect(spark, path, [], [])
        == []
    )


def test_counts_stay_exact_after_multiple_rounds_of_edits(spark, path, n_tokens):
    rng = random.Random(2)
    fragments = [*"    \n\n\xa0 'sé😀1.", "the", "ing", "'ll", "<|endof", "text|>"]

    def make_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    rows = [
        *EDGE_CASE_DOCS,
        *((doc_id, make_random_text(150)) for doc_id in range(300)),
    ]
    counted_rows = token_counts.count_tokens(
        make_documents_df(spark, rows), path, leaf_size=2
    ).collect()
    for _ in range(4):
        edits, expected = [], []
        for row in counted_rows:
            starts = sorted(
                rng.sample(
                    range(len(row.text) + 1), min(len(row.text) + 1, rng.randint(0, 4))
                )
            )
            bounds = zip(starts, [*starts[1:], len(row.text)], strict=False)
            spans = [
                (start, min(end - start, rng.choice([0, 1, 3, 99])))
                for start, end in bounds
            ]
            row_edits = [
                (*span, make_random_text(rng.choice([1, 3, 60]))) for span in spans
            ]
            text = row.text
            for start, length, replacement in reversed(row_edits):
                text = text[:start] + replacement + text[start + length :]
            edits.append(row_edits[::-1])
            expected.append((text, n_tokens(text), row.n_tokens, len(text)))

        counted_rows = apply_edits_and_collect(
            spark, path, counted_rows, edits, leaf_size=2
        )

        assert [
            (row.text, row.n_tokens, row.n_tokens_before, row.char_tree[1])
            for row in counted_rows
        ] == expected


def test_edit_in_long_text_reencodes_only_surrounding_region(spark, path, n_tokens):
    counted_rows = token_counts.count_tokens(
        make_documents_df(spark, [(1, generate_text(1, 40_000))]), path
    ).collect()

    [row] = apply_edits_and_collect(
        spark, path, counted_rows, [[(123_456, 5, "something new")]]
    )

    assert row.n_tokens == n_tokens(row.text) and 0 < row.n_chars_encoded < 300


def test_handles_null_overlapping_and_out_of_bounds_edits(spark, path):
    edits_by_expected_text = {
        "abc def": None,
        "abc def!": [(99, 5, "!"), None, (None, 1, "ignored")],
        ">c def": [(-5, 2, ">"), (4, None, None)],
        "aXYef": [(2, 3, "Y"), (1, 3, "X")],
        "abc 12def": [(4, 0, "2"), (4, -1, "1")],
        "": [(0, 99, "")],
    }
    counted_rows = token_counts.count_tokens(
        make_documents_df(spark, [(1, "abc def")] * len(edits_by_expected_text)), path
    ).collect()

    assert [
        row.text
        for row in apply_edits_and_collect(
            spark, path, counted_rows, list(edits_by_expected_text.values())
        )
    ] == list(edits_by_expected_text)
