"""Exact substring deduplication using prefix-partitioned suffix trees (Mansour et al., 2011).

1. Select minimizer suffixes (see ``suffix_trees``) and count their prefixes. A suffix with a unique
   seed is a shallow leaf, so its text is never shuffled.
2. Group the remaining suffixes by their shortest prefix whose frequency fits the group size.
3. Build each group's subtree from the actual words. Deep internal nodes identify the duplicates.
4. Salt skewed seeds, which are too frequent for any prefix, across multiple groups. Each salted
   group emits its distinct windows once, and windows emitted more than once are also duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, col, explode, expr, when, xxhash64

from crosstick.frames import aggregate_by
from crosstick.functions.values import quote_identifier
from crosstick.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    list_offsets,
    mix64,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from crosstick.llm.batches import (
    rebatch_by_bytes,
    map_batches,
    map_groups,
    make_text_udf,
    sanitize_text,
)
from crosstick.llm.scratch import Stage, materialize, scratch
from crosstick.llm.suffix_trees import select_minimizer_suffixes, find_maximal_repeats
from crosstick.llm.words import Words

# Join keys derived from a row's id and text. Rows that match on both have the same duplicate spans.
_TEXT_KEYS = ["doc_key", "version"]
_SUFFIXES_PER_BATCH = 8192
# Tables joined to the texts grow with the corpus, so they are not broadcast. A hash join avoids sorting the texts.
_TEXT_JOIN_HINT = "shuffle_hash"


def report_repeats(
    docs: DataFrame, window: int = 35, group_size: int = 2000
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed`` and the ``text`` with all words in duplicate windows removed.

    A window of ``window`` words is a duplicate if the same sequence starts at any other position in
    any document, including its own. All occurrences are removed, each word with its trailing
    whitespace, so no tie-breaking is needed. Every row is a document, even with a null or duplicate
    id, and identical rows are duplicates of each other. Null text is treated as empty, long texts
    are not truncated, and empty input produces empty output.
    ``group_size`` is the number of suffixes per subtree; it does not affect results.
    """
    joined_df, spans = _with_repeated_spans(docs, window, group_size)
    deduped = _make_span_removal_udf()(sanitize_text(docs["text"]), spans).alias("cut")
    return joined_df.select(
        docs["doc_id"].cast("long").alias("doc_id"), deduped
    ).select("doc_id", "cut.*")


def remove_repeats(
    docs: DataFrame, window: int = 35, group_size: int = 2000
) -> DataFrame:
    """Deduplicate ``text`` as in ``report_repeats``, preserving all rows and columns.

    Texts without duplicate spans are returned unchanged.
    """
    joined_df, spans = _with_repeated_spans(docs, window, group_size)
    deduped = _make_span_removal_udf()(
        when(spans.isNotNull(), sanitize_text(docs["text"])), spans
    )
    text = when(spans.isNull(), docs["text"]).otherwise(deduped["text"]).alias("text")
    return joined_df.select(
        *(
            text if name == "text" else docs[quote_identifier(name)]
            for name in docs.columns
        )
    )


def _with_repeated_spans(
    docs: DataFrame, window: int, group_size: int
) -> tuple[DataFrame, Column]:
    """Left-join documents to their duplicate word spans. Return the result and the spans column (null if none)."""
    join_keys = xxhash64(docs["doc_id"].cast("long")), xxhash64(docs["text"])
    texts = docs.select(*join_keys, sanitize_text()).toDF(*_TEXT_KEYS, "text")
    with scratch(docs.sparkSession, "substrings") as stage:
        spans = materialize(
            _RepeatFinder(window, group_size).spans(texts, stage), "repeats"
        )
    join_condition = [
        key == spans[name] for key, name in zip(join_keys, _TEXT_KEYS, strict=True)
    ]
    return (
        docs.join(spans.hint(_TEXT_JOIN_HINT), join_condition, "left"),
        spans["spans"],
    )


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    group_size: int

    @property
    def seed(self) -> int:
        """Seed length, a third of a window: long enough to be rare, short enough for many windows to share one."""
        return -(-self.window // 3)

    @property
    def prefixes(self) -> dict[str, int]:
        """Mapping of column name to length in words, for prefixes shorter than a seed."""
        return {
            f"prefix_{length}": length for length in (1, 2, 4) if length < self.seed
        }

    def spans(self, texts: DataFrame, stage: Stage) -> DataFrame:
        prefix_fields = "".join(f"{name} int, " for name in self.prefixes)
        schema = f"doc_key long, version long, {prefix_fields}seed long, n long"
        suffixes = stage(map_batches(texts, self._list, schema, rebatch_by_bytes()))
        grouped = suffixes.select(*_TEXT_KEYS, "seed").join(
            self._groups(suffixes, stage), "seed"
        )
        group_sql = "xxhash64(prefix, pmod(doc_key ^ version, salts)) AS group, salts > 1 AS salted"
        candidates = stage(
            aggregate_by(
                grouped, _TEXT_KEYS, wanted=f"collect_set(struct(seed, {group_sql}))"
            )
        )

        schema = "doc_key long, version long, group long, salted boolean, passage string, lead long, firsts array<long>"
        passages = map_batches(
            texts.join(candidates.hint(_TEXT_JOIN_HINT), _TEXT_KEYS),
            self._passages,
            schema,
            rebatch_by_bytes(),
        )
        schema = "doc_key long, version long, start long, end long, digest binary"
        results = stage(
            map_groups(passages, "group", self._search, schema, _SUFFIXES_PER_BATCH)
        )

        salted_windows = results.where("digest IS NOT NULL")
        duplicate_digests = stage(
            salted_windows.groupBy("digest").count().where("count > 1")
        )
        spans = results.where("digest IS NULL").unionByName(
            salted_windows.join(duplicate_digests, "digest", "left_semi")
        )
        return aggregate_by(spans, _TEXT_KEYS, spans="collect_set(struct(start, end))")

    def _groups(self, suffixes: DataFrame, stage: Stage) -> DataFrame:
        """Return the grouping key (``prefix``) and number of salt buckets (``salts``) for each repeated seed."""
        hash_cols = [*self.prefixes, "seed"]
        seeds = stage(aggregate_by(suffixes, hash_cols, n="sum(n)").where("n > 1"))
        counts = aggregate_by(
            seeds.select(explode(array(*hash_cols)).alias("prefix"), "n"),
            ["prefix"],
            n="sum(n)",
        )
        hot_prefixes = stage(
            counts.where(col("n") > self.group_size).selectExpr("prefix AS crowded")
        )
        seeds = seeds.withColumn("prefix", col("seed"))
        for name in reversed(self.prefixes):
            seeds = seeds.join(hot_prefixes, col(name) == col("crowded"), "left")
            seeds = seeds.withColumn(
                "prefix", expr(f"if(crowded IS NULL, {name}, prefix)")
            ).drop("crowded")
        return seeds.select(
            "seed", "prefix", ceil(col("n") / self.group_size).alias("salts")
        )

    def _list(self, batch: pa.RecordBatch):
        """Yield prefix hashes of minimizer suffixes, collapsing consecutive equal seeds in a text into one row."""
        words = Words(batch["text"])
        suffixes = select_minimizer_suffixes(words, self.window, self.seed)
        runs = run_offsets(words.owners[suffixes.start], suffixes.seed)
        start = suffixes.start[runs[:-1]]
        yield from (batch[name].take(words.owners[start]) for name in _TEXT_KEYS)
        yield from (
            words.window_hashes(length)[start].astype(np.int32)
            for length in self.prefixes.values()
        )
        yield from (suffixes.seed[runs[:-1]], np.diff(runs))

    def _passages(self, batch: pa.RecordBatch):
        """Extract passages for candidate suffixes. Duplicates in a text share one row listing their start offsets."""
        words = Words(batch["text"])
        suffixes = select_minimizer_suffixes(words, self.window, self.seed)
        seeds, groups, salted = batch["wanted"].flatten().flatten()
        candidate_index = pd.Index(
            seeds.to_numpy()
            ^ mix64(owners(list_offsets(batch["wanted"]))).view(np.int64)
        )
        seed_idx = candidate_index.get_indexer(
            suffixes.seed ^ mix64(words.owners[suffixes.start]).view(np.int64)
        )
        start, _, first, length = (values[seed_idx >= 0] for values in suffixes)
        doc_idx, seed_idx = words.owners[start], seed_idx[seed_idx >= 0]
        columns = {
            "text": doc_idx,
            "slot": seed_idx,
            "passage": words.passages(first, length),
            "lead": start - first,
        }
        table = pa.table(columns | {"first": first - words.bounds[doc_idx]})
        table = table.group_by(list(columns), use_threads=False).aggregate(
            [("first", "list")]
        )
        doc_idx, seed_idx, *rest = (column.combine_chunks() for column in table.columns)
        return (
            *(batch[name].take(doc_idx) for name in _TEXT_KEYS),
            groups.take(seed_idx),
            salted.take(seed_idx),
            *rest,
        )

    def _search(self, batch: pa.RecordBatch):
        """Return duplicate spans in a batch of groups, plus distinct windows and their digests for salted groups."""
        passages = Words(batch["passage"])
        low, high = find_maximal_repeats(
            passages, batch["lead"].to_numpy(), self.window, self.seed
        )
        positions = batch["firsts"].flatten().to_numpy()
        offsets = list_offsets(batch["firsts"])
        is_duplicate = np.diff(offsets) > 1
        low[is_duplicate], high[is_duplicate] = 0, passages.counts[is_duplicate]

        row = owners(offsets)
        row, start, end = (
            values[(low < high)[row]]
            for values in (row, positions + low[row], positions + high[row])
        )
        # Merge overlapping occurrences of a passage within a text into a single span.
        runs = run_offsets(row, np.cumsum(start > np.roll(end, 1)))
        spans = np.array([row[runs[:-1]], start[runs[:-1]], end[runs[1:] - 1]])

        windows = self._distinct_windows(passages, batch)
        row, window_offset = np.array(list(windows.values()), np.int64).reshape(-1, 2).T
        start = positions[offsets[row]] + window_offset
        row, start, end = np.hstack([spans, [row, start, start + self.window]])
        return (
            *(batch[name].take(row) for name in _TEXT_KEYS),
            start,
            end,
            [None] * spans.shape[1] + list(windows),
        )

    def _distinct_windows(
        self, passages: Words, batch: pa.RecordBatch
    ) -> dict[bytes, tuple[int, int]]:
        """Map the digest of each distinct window in the salted rows to the row and offset of one occurrence."""
        salted_rows = np.flatnonzero(batch["salted"].to_numpy(zero_copy_only=False))
        passage_ids = (
            batch["passage"].take(salted_rows).dictionary_encode().indices.to_numpy()
        )
        windows = {}
        for row in salted_rows[np.unique(passage_ids, return_index=True)[1]]:
            word_slice = slice(*passages.bounds[row : row + 2])
            byte_ranges = zip(
                passages.starts[word_slice],
                passages.ends[word_slice][self.window - 1 :],
                strict=False,
            )
            for offset, (start, end) in enumerate(byte_ranges):
                windows.setdefault(
                    xxhash.xxh3_128_digest(passages.data[start:end]), (row, offset)
                )
        return windows


def _make_span_removal_udf():
    return make_text_udf(_remove_spans, "n_words long, n_removed long, text string")


def _remove_spans(texts: pa.Array, spans: pa.Array):
    words = Words(texts)
    word_offsets = words.bounds[owners(list_offsets(spans))]
    starts, ends = (
        word_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    open_spans = np.cumsum(
        np.bincount(starts, minlength=len(words) + 1)
        - np.bincount(ends, minlength=len(words) + 1)
    )
    is_removed = open_spans[:-1] > 0
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[1:],
        words.text_bounds[words.owners + 1],
    )
    removed_sizes = (byte_ends - words.starts) * is_removed
    output_data = np.delete(
        words.data, concat_ranges(words.starts[is_removed], removed_sizes[is_removed])
    )
    output_offsets = words.text_bounds - lengths_to_offsets(
        segment_sums(removed_sizes, words.bounds)
    )
    return (
        words.counts,
        segment_sums(is_removed, words.bounds),
        to_string_array(output_data, output_offsets),
    )
