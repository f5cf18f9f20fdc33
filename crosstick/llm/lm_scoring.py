"""Score documents by how well a context-tree model of the corpus compresses them."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from crosstick.llm.batches import select_id_and_text
from crosstick.llm.context_tree import END_MARKER, compute_code_lengths, grams_of
from crosstick.llm.lexicon import Lexicon, count_keys, sum_values
from crosstick.llm.scratch import materialize, scratch
from crosstick.llm.words import Words


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 4, max_hot_keys: int = 1 << 19
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Each text is tokenized into ASCII-lower-cased words followed by an end marker. ``score`` is its log10
    probability under context-tree weighting with ``depth`` bytes of context, and ``bits_per_byte`` is
    the corresponding code length per byte. ``base_score`` is the log10 probability under a unigram
    baseline with add-0.5 smoothing. Of the text's ``n_tokens`` tokens, including the end marker,
    ``n_known`` occur in the training set, which has ``train_tokens`` tokens. Up to ``max_hot_keys`` keys
    per lexicon are broadcast; this does not affect results.

    Rows with null or duplicate ids are treated as separate documents in training and scoring. A null
    ``held_out`` is treated as false. A null or empty text is just the end marker, and long texts are
    not truncated. With no training data, each byte costs 8 bits. Empty input returns no rows.
    """
    texts = select_id_and_text(docs, (~coalesce(held_out, lit(False))).alias("trains"))
    extract_ngrams = partial(grams_of, depth=depth)
    with scratch(docs.sparkSession, "language-model") as stage:
        code_lengths = stage(
            compute_code_lengths(
                stage(count_keys(texts, extract_ngrams, "long")), depth
            )
        )
        token_counts = stage(count_keys(texts, _extract_tokens, "string"))
        n_train_tokens, vocab_size = token_counts.selectExpr(
            "coalesce(sum(trained), 0)", "count_if(trained > 0)"
        ).first()
        token_counts = token_counts.selectExpr(
            "*",
            "1D AS tokens",
            "sign(trained) AS known",
            "log10(trained + 0.5D) AS log_count",
        )
        lexicons = [
            Lexicon(_extract_tokens, token_counts, ("tokens", "known", "log_count")),
            Lexicon(
                extract_ngrams,
                code_lengths.selectExpr("*", "1D AS bytes"),
                ("bytes", "bits"),
            ),
        ]
        scores = sum_values(texts, lexicons, max_hot_keys, stage).select(
            "doc_id",
            (~col("trains")).alias("held_out"),
            col("tokens").cast("long").alias("n_tokens"),
            col("known").cast("long").alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                col("log_count")
                - col("tokens") * math.log10(n_train_tokens + 0.5 * (vocab_size + 1))
            ).alias("base_score"),
            (col("bits") * -math.log10(2)).alias("score"),
            (col("bits") / col("bytes")).alias("bits_per_byte"),
        )
        return materialize(scores, "scores")


def _extract_tokens(words: Words) -> tuple[pa.DictionaryArray, np.ndarray]:
    vocabulary = pa.concat_arrays([words.coded.dictionary, pa.array([END_MARKER])])
    token_ids = np.insert(words.ids, words.bounds[1:], len(vocabulary) - 1)
    return pa.DictionaryArray.from_arrays(
        token_ids, vocabulary
    ), words.bounds + np.arange(len(words.bounds))
