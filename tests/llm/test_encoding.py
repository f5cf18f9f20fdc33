"""Test the tokenization automaton against naive byte-pair encoding and the tokenizers library."""

import json
import random
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from crosstick.llm import encoding, queries
from crosstick.llm.bpe_automaton import GAP, Automaton
from crosstick.llm.tokenizer import load_tokenizer, resolve_tokenizer_path
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]


def apply_bpe_merges(
    word: tuple[int, ...], merges: list[tuple[int, int, int]]
) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[tuple[int, bytes, str]]:
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    all_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False))
        for ids in all_ids
    ]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(range(len(vocab)), k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = Automaton.compile({0: (0,), 1: (1,)}, merges, len(vocab))
    words = [word for length in range(9) for word in product((0, 1), repeat=length)]

    labels, offsets = automaton.paths(
        np.array([symbol for word in words for symbol in (*word, GAP)])
    )

    assert [labels[start:end].tolist() for start, end in pairwise(offsets)] == [
        apply_bpe_merges(word, merges) for word in words
    ]
    reachable_tokens = [
        token
        for token, word in enumerate(vocab)
        if apply_bpe_merges(word, merges) == [token]
    ]
    for left, right in product(reachable_tokens, repeat=2):
        is_canonical_pair = apply_bpe_merges(vocab[left] + vocab[right], merges) == [
            left,
            right,
        ]
        assert automaton.has_arc(automaton.target[left], right) == is_canonical_pair


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="listed after"):
        Automaton.compile({0: (0,)}, [(1, 0, 2), (0, 0, 1)], 3)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_random_text_matches_reference_when_cache_is_full(spark, monkeypatch, name):
    monkeypatch.setattr("crosstick.llm.tokenizer._MEMO_BYTES", 5_000)
    rng = random.Random(1)
    tokenizer = load_tokenizer(spark, resolve_tokenizer_path(name))
    edge_cases = ["<|endoftext|>", "<|startoftext|>", *"\x85\xa0   　́Σ漢😀"]
    alphabet = [
        *map(chr, range(0x260)),
        *" " * 120,
        *"\n" * 20,
        *"'stredvml" * 10,
        *edge_cases * 5,
    ]

    for _ in range(4):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(500)
        ]
        ids, offsets = tokenizer.encode(pa.array(texts))

        actual = zip(
            pairwise(offsets), tokenizer.decode(ids, offsets).to_pylist(), strict=True
        )
        assert [
            (end - start, ids[start:end].tobytes(), text)
            for (start, end), text in actual
        ] == encode_with_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_documents_round_trip(spark, name):
    rows = [
        *EDGE_CASE_DOCS,
        (1, generate_text(1, 30_000)),
        (2, "ab" * 5_000 + " " * 999),
    ]
    path = resolve_tokenizer_path(name)

    encoded = encoding.encode(make_documents_df(spark, rows), path, decoded=True)

    results = encode_with_reference_tokenizer(name, [text for _, text in rows])
    expected = [
        (doc_id, *result) for (doc_id, _), result in zip(rows, results, strict=True)
    ]
    assert_rows_equal(encoded, expected)
    assert_rows_equal(
        encoding.decode(encoded, path), [(row[0], row[-1]) for row in expected]
    )
    assert encoding.encode(make_documents_df(spark, []), path).collect() == []


def test_handles_invalid_utf8_and_unknown_token_ids(spark):
    """The invalid values are synthetic."""
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    ids_df = make_df(
        spark,
        "doc_id long, ids binary",
        [(1, None), (2, np.array([64, 99_999, 127], "<u4").tobytes())],
    )
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")

    assert_rows_equal(encoding.decode(ids_df, path), [(1, ""), (2, "a�")])
    assert encoding.encode(invalid_utf8_df, path, decoded=True).first().decoded == "a�"


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"], spec["model"]["merges"] = True, []
    (tmp_path / "other.json").write_text(json.dumps(spec))

    with pytest.raises(ValueError, match="not supported"):
        load_tokenizer(spark, str(tmp_path / "other.json"))


def test_sample_encoding_matches_reference_tokenizer(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    results = zip(
        sample["doc_id"],
        encode_with_reference_tokenizer(queries.WORD_TOKENIZER, sample["text"]),
        strict=True,
    )

    expected = [
        (doc_id, n_tokens, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, (n_tokens, ids, text) in results
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)
