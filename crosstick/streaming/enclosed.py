"""Bypass the state store for the interior rows of a long micro-batch.

Spark's streaming joins and deduplication store every row of a micro-batch and evict it in a later one, at
many times the cost of parsing it. However, only rows near a batch's time boundaries can match rows in another
batch. Interior (``enclosed``) rows have all their duplicates and join matches in the same batch and need no state.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Maximum rows buffered in memory per task. A task that exceeds this sends all its rows to the state store.
HELD_ROWS = 2_000_000
# Rows per Arrow batch returned to Spark.
MAX_BUFFERED_ROWS = 10_000


def split_interior_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_bounds: tuple[str, str],
    delay_ms: int,
    process_fn: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    output_schema: StructType,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``process_fn`` to each partition's interior rows and return its output and the remaining rows.

    Rows are partitioned by ``keys``, and ``time_bounds`` gives the minimum and maximum possible ``ts_ms``
    of a key group. No row may lag a row from an earlier batch by ``delay_ms``, so a group is complete if
    its batch has rows that far before and after its bounds. The remaining rows always include the earliest
    and latest row, so they advance the watermark exactly as the full input would.
    """
    columns, max_rows = df.columns, HELD_ROWS
    partitioned = df.repartition(*keys).selectExpr(
        "*", f"{time_bounds[0]} AS span_start", f"{time_bounds[1]} AS span_end"
    )

    def process_interior_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, is_complete = _buffer_batches(batches, max_rows)
        if is_complete and (
            table := _filter_by_time_bounds(buffered, delay_ms, enclosed=True)
        ):
            buffered.clear()
            yield from process_fn(table.select(columns))

    def select_remaining_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, is_complete = _buffer_batches(batches, max_rows)
        for batch in (
            _filter_by_time_bounds(buffered, delay_ms, enclosed=False).to_batches()
            if is_complete
            else chain(buffered, batches)
        ):
            yield batch.select(columns)

    return partitioned.mapInArrow(
        process_interior_rows, output_schema.toNullable()
    ), partitioned.mapInArrow(select_remaining_rows, df.schema.toNullable())


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> tuple[list[pa.RecordBatch], bool]:
    """Buffer batches until ``max_rows`` is exceeded. Also return whether the input is non-empty and within the limit."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + len(batch)) > max_rows:
            break
    return buffered, 0 < row_count <= max_rows


def _filter_by_time_bounds(
    batches: Sequence[pa.RecordBatch], delay_ms: int, enclosed: bool
) -> pa.Table:
    table = pa.Table.from_batches(batches)
    timestamps, starts, ends = (
        table[column].to_numpy() for column in ("ts_ms", "span_start", "span_end")
    )
    return table.filter(
        ((starts > timestamps.min() + delay_ms) & (ends < timestamps.max() - delay_ms))
        == enclosed
    )
