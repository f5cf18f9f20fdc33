"""Byte-pair encoding and decoding of documents with a tokenization automaton.

Results match the ``tokenizers`` library when it neither adds nor skips special tokens.
``ids`` holds little-endian unsigned 32-bit integers, the format that training code
memory-maps. No shuffle is required.

Each input row produces one output row, even if its id is null or duplicated. Empty input gives empty output.
Null ``text`` and null ``ids`` are treated as empty. Texts are never truncated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crosstick.llm.arrays import to_binary_array, to_byte_buffers
from crosstick.llm.batches import rebatch_by_bytes, select_id_and_text, map_batches
from crosstick.llm.tokenizer import load_tokenizer

# Each call scans the tokenizer's entire cache, so use larger batches to amortize the cost.
LARGE_CHUNK_REBATCHER = rebatch_by_bytes(limit=4 << 20)


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Tokenize documents into ``doc_id, n_tokens, ids``. If ``decoded`` is set, add the round-tripped text as ``decoded``."""
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch):
        ids, offsets = tokenizer.encode(batch["text"])
        yield from (batch["doc_id"], np.diff(offsets), to_binary_array(ids, offsets))
        if decoded:
            yield tokenizer.decode(ids, offsets)

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if decoded else ""
    )
    return map_batches(
        select_id_and_text(docs), encode_batch, schema, LARGE_CHUNK_REBATCHER
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` into ``doc_id, text``. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    tokenizer = load_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch):
        data, offsets = to_byte_buffers(batch["ids"])
        if (offsets % 4).any():
            raise ValueError("ids must be whole 32-bit integers")
        return batch["doc_id"], tokenizer.decode(data.view("<u4"), offsets // 4)

    df = encoded.selectExpr("CAST(doc_id AS long) AS doc_id", "ids")
    return map_batches(
        df, decode_batch, "doc_id long, text string", rebatch_by_bytes("ids")
    )
