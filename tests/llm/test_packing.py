"""Test minimum bin slack packing against exhaustive search, and packed sequences against source token IDs."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstick.llm import packing, queries
from crosstick.llm.tokenizer import resolve_tokenizer_path
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def split_into_chunks(rows, capacity: int) -> list[tuple]:
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Return the sequence count, asserting that each sequence is contiguous from offset 0 and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_contains_longest_remaining_chunk_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for pattern, n_bins in packing.plan_bins(Counter(lengths), 20):
        for _ in range(n_bins):
            *others, longest = sorted(remaining.elements())
            totals = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert sum(pattern.elements()) == max(
                total for total in totals if total <= 20
            )
            assert longest in pattern and pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_chunks_packs_and_assembles_edge_cases(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, " a" * 31),
        (2, " a" * 32),
        (3, " a" * 63),
        (4, generate_text(4, 20_000)),
    ]
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)

    packed_df = packing.pack(
        packing.chunk_documents(make_documents_df(spark, rows), path, capacity=32),
        capacity=32,
    )

    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), split_into_chunks(rows, 32)
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 32)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )
    assert (
        packing.pack(
            packing.chunk_documents(make_documents_df(spark, []), path)
        ).collect()
        == []
    )


def test_packing_frequent_lengths_beats_best_fit_and_is_partition_independent(spark):
    rows = [
        (doc_id, 0, length) for doc_id, length in enumerate([5, 4, 3, 3, 3, 2] * 300)
    ]
    chunks_df = with_conflicting_columns(
        make_df(spark, "doc_id long, piece int, length long", rows)
    )

    packed_df = packing.pack(chunks_df, capacity=10)

    assert validate_and_count_sequences(packed_df, 10) == 600
    assert_rows_equal(packing.pack(chunks_df.repartition(5), capacity=10), packed_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
            capacity=10,
        )


def test_sample_sequence_count_is_near_optimal(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    chunks = split_into_chunks(zip(sample["doc_id"], sample["text"], strict=True), 2048)

    packed_df = queries.packed_sequences(spark, sample_dir)

    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= math.ceil(sum(chunk[3] for chunk in chunks) / 2048) + 1
    )
