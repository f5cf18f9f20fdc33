"""Count the keys in a corpus, such as words, and sum per-key values over each document.

The key table grows with the corpus, so it is never broadcast in full. A bounded number of the most
frequent (hot) keys are broadcast and looked up map-side, and the rest are joined. As a result,
neither hot keys nor texts are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from crosstick.llm.arrays import to_list_array, segment_sums
from crosstick.llm.batches import rebatch_by_bytes, map_batches
from crosstick.llm.scratch import Stage
from crosstick.llm.words import Words

# Returns the keys of a batch of texts in order of occurrence, and their per-text offsets.
KeyExtractor = Callable[[Words], tuple[pa.DictionaryArray, np.ndarray]]

_MAX_HOT_KEY_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """A lookup of every key in the corpus. ``table`` has ``key``, its frequency ``uses`` and the ``values`` columns."""

    keys_of: KeyExtractor
    table: DataFrame
    values: tuple[str, ...]


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in the lower-cased ``text``, overall (``uses``) and where ``trains`` is true (``trained``)."""

    def count_batch(batch: pa.RecordBatch):
        keys, offsets = extract_keys(Words(batch["text"], lower=True))
        is_train = np.repeat(
            batch["trains"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts = np.bincount(
            2 * keys.indices.to_numpy() + is_train, minlength=2 * len(keys.dictionary)
        )
        return keys.dictionary, counts[::2] + counts[1::2], counts[1::2]

    partial_counts = map_batches(
        texts.select("text", "trains"),
        count_batch,
        f"key {key_type}, uses long, trained long",
        rebatch_by_bytes(),
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
    )


def sum_values(
    texts: DataFrame, lexicons: Sequence[Lexicon], max_hot_keys: int, stage: Stage
) -> DataFrame:
    """Replace ``text`` with one double column per lexicon value, summed over the row's keys."""
    passthrough_dtypes = texts.drop("text").dtypes
    lookups = [
        _HotKeyLookup(lexicon.keys_of, _broadcast_hot_keys(lexicon, max_hot_keys))
        for lexicon in lexicons
    ]

    def look_up_hot_keys(batch: pa.RecordBatch):
        words = Words(batch["text"], lower=True)
        yield from (batch[name] for name, _ in passthrough_dtypes)
        for lookup in lookups:
            yield from lookup.sums_and_rest(words)

    fields = [f"{name} {dtype}" for name, dtype in passthrough_dtypes]
    for i, lexicon in enumerate(lexicons):
        fields += [f"{value} double" for value in lexicon.values]
        fields += [f"rest_{i} array<{dict(lexicon.table.dtypes)['key']}>"]
    hot_sums = map_batches(
        texts, look_up_hot_keys, ", ".join(fields), rebatch_by_bytes()
    )
    totals = staged = stage(hot_sums.withColumn("row", monotonically_increasing_id()))

    for i, lexicon in enumerate(lexicons):
        cold_values = staged.select("row", explode(f"rest_{i}").alias("key")).join(
            lexicon.table, "key"
        )
        cold_values = cold_values.groupBy("row").agg(
            struct(*(F.sum(name).alias(name) for name in lexicon.values)).alias("more")
        )
        total_exprs = {
            name: col(name) + coalesce(f"more.{name}", lit(0.0))
            for name in lexicon.values
        }
        totals = (
            totals.join(cold_values, "row", "left")
            .withColumns(total_exprs)
            .drop("more", f"rest_{i}")
        )
    return totals.drop("row")


@dataclass
class _HotKeyLookup:
    keys_of: KeyExtractor
    shared: Broadcast

    def sums_and_rest(self, words: Words) -> list:
        """Return, per text, the sum of each value over the hot keys, followed by a list of the unmatched keys."""
        keys, offsets = self.keys_of(words)
        key_ids = keys.indices.to_numpy()
        positions = self._index.get_indexer(
            keys.dictionary.to_numpy(zero_copy_only=False)
        )
        misses = np.flatnonzero((positions < 0)[key_ids])
        cold_keys = to_list_array(
            keys.dictionary.take(key_ids[misses]), np.searchsorted(misses, offsets)
        )
        return [
            *(
                segment_sums(column[positions][key_ids], offsets)
                for column in self._values
            ),
            cold_keys,
        ]

    @cached_property
    def _index(self) -> pd.Index:
        keys = self.shared.value["key"].to_numpy()
        return pd.Index(keys, dtype=keys.dtype)

    @cached_property
    def _values(self) -> list[np.ndarray]:
        """The value columns, each with a trailing zero so that a lookup miss (index -1) adds nothing."""
        return [
            np.append(column.to_numpy(), 0.0)
            for column in self.shared.value.columns[1:]
        ]


def _broadcast_hot_keys(lexicon: Lexicon, max_hot_keys: int) -> Broadcast:
    """Broadcast up to ``max_hot_keys`` of the most frequent short keys, selected with a log-frequency histogram."""
    table = lexicon.table.withColumn("band", floor(8 * log2("uses")))
    if dict(table.dtypes)["key"] == "string":
        table = table.where(octet_length("key") <= _MAX_HOT_KEY_LENGTH)
    histogram = np.array(
        sorted(table.groupBy("band").count().collect(), reverse=True), np.int64
    ).reshape(-1, 2)
    min_band = histogram[histogram[:, 1].cumsum() <= max_hot_keys, 0].min(
        initial=np.iinfo(np.int64).max
    )
    hot_keys = table.where(col("band") >= int(min_band)).select("key", *lexicon.values)
    return table.sparkSession.sparkContext.broadcast(
        hot_keys.toArrow().combine_chunks()
    )
