"""Pack documents into training sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so bins are planned from the length histogram, which
has at most ``capacity`` rows regardless of corpus size. Spark then ranks the chunks of each
length and assigns them to the planned positions. The whole corpus is a single packing problem.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    row_number,
    struct,
    when,
)

from crosstick.llm.arrays import to_binary_array, lengths_to_offsets, owners
from crosstick.llm.batches import select_id_and_text, map_batches
from crosstick.llm.encoding import LARGE_CHUNK_REBATCHER
from crosstick.llm.scratch import materialize
from crosstick.llm.tokenizer import load_tokenizer

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_MIN_LANES, _LANE_ROWS = 64, 1_000_000


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return its chunks as ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest
    are full. A null or empty text yields just ``eos_id``. Rows with null or duplicate ids are treated
    as separate documents. ``ids`` has the same format as in ``encoding``.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch):
        ids, offsets = tokenizer.encode(batch["text"])
        n_full, remainder = np.divmod(np.diff(offsets), capacity)
        chunk_offsets = lengths_to_offsets(n_full + 1)
        doc_idx = owners(chunk_offsets)
        chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
        end = remainder[doc_idx] + 1 + chunk_idx * capacity
        length = np.minimum(end, capacity)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        return (
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            end - length,
            length,
            to_binary_array(ids_with_eos, lengths_to_offsets(length)),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_id_and_text(docs), chunk_batch, schema, LARGE_CHUNK_REBATCHER
    )


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are placed
    in an order that depends only on ``doc_id`` and ``piece``; duplicate rows are placed separately.
    Empty input returns no rows. Raises ValueError if a length is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    placements = np.array(list(_plan_placements(counts, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = spark.createDataFrame(
        pa.table(list(placements.T), names=_PLACEMENT_COLUMNS)
    )
    n_salt_buckets = max(_MIN_LANES, max(counts.values(), default=0) // _LANE_ROWS)
    placed = (
        _rank_within_length(chunks, n_salt_buckets)
        .join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return placed.selectExpr(
        "given.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its concatenated ``ids`` and its chunk ``lengths`` in order."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "parts.length AS lengths",
        )
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (chunk counts by length) with the number of bins that use it.

    A bin takes the longest remaining chunk plus the combination of others that leaves the least slack.
    That pattern stays optimal while enough chunks remain, so it is computed once for all those bins. Each
    iteration exhausts or more than halves the count of some length, so the capacity bounds the plan size.
    """
    remaining = Counter(counts)
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= n_bins * per_bin
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _solve_subset_sum(
    lengths: list[int], remaining: Counter, max_total: int
) -> Counter:
    """Solve subset sum with a bitset of reachable totals, trying long chunks first to save short ones for later gaps."""
    reachable = 1
    mask = (2 << max_total) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, max_total)]):
        for _ in range(min(remaining[length], max_total // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & mask
        if reachable >> max_total:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _plan_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENT_COLUMNS`` rows, each mapping a rank range of equal-length chunks to sequence positions."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_bins in plan_bins(counts, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * per_bin, per_bin, sequence_id, offset
            next_rank[length] += n_bins * per_bin
            offset += length * per_bin
        sequence_id += n_bins


def _rank_within_length(chunks: DataFrame, n_salt_buckets: int) -> DataFrame:
    """Rank the chunks of each length from 0, salting by ``lane`` to spread frequent lengths across tasks."""
    salted = chunks.selectExpr(
        "struct(*) AS given",
        "length",
        f"pmod(xxhash64(doc_id, piece), {n_salt_buckets}) AS lane",
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", n_preceding.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("given.doc_id", "given.piece")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )
