"""Test the word array and batching helpers shared by all operators."""

from itertools import chain, groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstick.llm.batches import rebatch_by_bytes, rebatch_by_groups
from crosstick.llm.words import Words
from tests.llm.corpora import split_words

TEXT_FRAGMENTS = st.sampled_from([*"aAb \n\t\x0b\x00\xa0é", "x" * 7, "x" * 30])
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join),
    min_size=1,
    max_size=5,
)
hypothesis_settings = settings(database=None, derandomize=True, deadline=None)


@hypothesis_settings
@given(TEXTS, st.booleans(), st.integers(1, 6))
def test_splits_words_and_identifies_distinct_windows(texts, lower, width):
    words = Words(pa.array(["skipped", *texts])[1:], lower)

    expected = [split_words(text, lower) for text in texts]
    assert words.joined().to_pylist() == [" ".join(doc_words) for doc_words in expected]
    windows = [
        tuple(doc_words[i : i + width])
        for doc_words in expected
        for i in range(len(doc_words))
    ]
    for window_keys in (words.window_ids(width), words.window_hashes(width)):
        assert (
            len(set(windows))
            == len(set(window_keys))
            == len(set(zip(windows, window_keys, strict=True)))
        )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 9), min_size=1, max_size=60).map(sorted),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebatching_never_splits_a_group(keys, batch_size, limit):
    batches = pa.table({"key": keys}).to_batches(batch_size)

    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_groups("key", limit)(batches)
    ]

    assert list(chain.from_iterable(rebatched)) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    max_group_size = max(len(list(group)) for _, group in groupby(keys))
    assert max(map(len, rebatched)) <= 2 * (limit + max_group_size)


def test_rebatches_by_bytes_without_splitting_long_texts():
    batch = pa.record_batch({"text": ["x" * 49, None, "x" * 48, "x" * 500, "x"]})

    assert [
        len(output_batch) for output_batch in rebatch_by_bytes(limit=100)([batch])
    ] == [3, 1, 1]
