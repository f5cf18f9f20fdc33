"""Helpers for running NumPy code on Arrow batches bounded by byte size as well as row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstick.llm.arrays import lengths_to_offsets, run_offsets

# Bytes of text per call. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]
Rebatcher = Callable[[Batches], Batches]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode the text."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, the standard operator inputs, plus any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def rebatch_by_bytes(column: str = "text", limit: int = CHUNK_BYTES) -> Rebatcher:
    """Return a rebatcher that splits batches at about ``limit`` bytes of ``column``. Values are never split."""

    def rebatch(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[row_slice]
                for row_slice in _slice_by_weight(_byte_sizes(batch[column]), limit)
            )

    return rebatch


def rebatch_by_groups(key: str, limit: int, weigh: str | None = None) -> Rebatcher:
    """Return a rebatcher that keeps each group in a single batch. Input must be sorted by ``key``.

    Each batch holds about ``limit`` rows, or about ``limit`` bytes of the ``weigh`` column if given.
    """

    def rebatch(batches: Batches) -> Batches:
        buffer, buffered_size = [], 0
        for batch in filter(len, batches):
            group_starts = run_offsets(batch[key].to_numpy())[:-1]
            if buffer and buffer[-1][key][-1] == batch[key][0]:
                group_starts = group_starts[1:]
            offsets = lengths_to_offsets(
                _byte_sizes(batch[weigh]) if weigh else np.ones(len(batch), int)
            )
            start = 0
            while (
                group := np.searchsorted(
                    offsets[group_starts], offsets[start] + limit - buffered_size
                )
            ) < len(group_starts):
                yield pa.concat_batches([*buffer, batch[start : group_starts[group]]])
                buffer = []
                buffered_size = 0
                start = group_starts[group]
            buffer.append(batch[start:])
            buffered_size += offsets[-1] - offsets[start]
        if buffer:
            yield pa.concat_batches(buffer)

    return rebatch


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    rebatcher: Rebatcher = iter,
) -> DataFrame:
    """Apply ``func`` to each non-empty batch. It must return the output columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def run(batches: Batches) -> Batches:
        for batch in filter(len, rebatcher(batches)):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    _ensure_batch_size_limit(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable,
    schema: StructType | str,
    limit: int,
    weigh: str | None = None,
) -> DataFrame:
    """Like ``map_batches``, but on complete groups, which must be bounded in size. Small groups are batched together."""
    return map_batches(
        df.repartition(key).sortWithinPartitions(key),
        func,
        schema,
        rebatch_by_groups(key, limit, weigh),
    )


def make_text_udf(func: Callable[..., Sequence], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column as its first argument and returns a ``schema`` struct."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(
                list(func(*(column[row_slice] for column in columns))),
                schema=arrow_schema,
            ).to_struct_array()
            for row_slice in _slice_by_weight(_byte_sizes(columns[0]), CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    _ensure_batch_size_limit(SparkSession.active())
    return arrow_udf(run, StructType.fromDDL(schema))


def _ensure_batch_size_limit(spark: SparkSession) -> None:
    """Set a low Arrow batch size limit if none is set, since the JVM and Python each hold a few batches off-heap."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8000000")


def _byte_sizes(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy() + 1


def _slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])
