"""Pre-aggregate and deduplicate a stream before a stateful operator.

Spark only applies a map-side combine to aggregations. Without these helpers, every row of a hot
key would be shuffled to the single task that holds its join, deduplication or custom state.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from crosstick.frames import derive

# At Spark's default of 10,000 rows per Arrow batch, a task buffers at most 200,000 narrow rows.
_MAX_BUFFERED_BATCHES = 20


def deduplicate_stream(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, one of which must have a watermark.

    The first pass is salted with the source partition ID, so duplicates of a message are processed
    on all cores and at most one per source partition reaches the second pass.
    """
    partial_df = (
        derive(events, origin="spark_partition_id()")
        .dropDuplicates([*keys, "origin"])
        .drop("origin")
    )
    return partial_df.dropDuplicates(list(keys))


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Apply ``partial_aggregate`` before and after a shuffle, leaving about one row per key per micro-batch."""
    return partial_aggregate(
        partial_aggregate(df, keys, aggregates).repartition(*keys), keys, aggregates
    )


def collect_message_ids(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch on ``keys``, collecting each group's distinct IDs into ``msg_ids``."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            indexed = table.append_column(
                "row", pa.array(range(len(table)), pa.int64())
            )
            groups = _aggregate_arrow_table(
                indexed.select([*keys, "row", "msg_id"]),
                keys,
                {"row": "min", "msg_id": "distinct"},
            )
            first_rows = table.drop_columns("msg_id").take(groups["row"])
            yield from first_rows.append_column(
                "msg_ids", groups["msg_id"]
            ).to_batches()

    return df.mapInArrow(
        combine, derive(df, msg_ids="array(msg_id)").drop("msg_id").schema.toNullable()
    )


def partial_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    bundle_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``min``, ``max`` or ``sum`` per key over a few Arrow batches at a time, without a shuffle or state.

    If ``bundle_by`` (a subset of ``keys``) is given, the result is grouped again by those columns
    and all other columns are collected into arrays.
    """
    projected_df = df.selectExpr(*keys, *aggregates)
    columns = projected_df.columns
    list_aggregates = {
        name: "list" for name in columns if bundle_by and name not in bundle_by
    }

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered_batches in batched(batches, _MAX_BUFFERED_BATCHES):
            table = _aggregate_arrow_table(
                pa.Table.from_batches(buffered_batches), keys, aggregates
            )
            yield from (
                _aggregate_arrow_table(table, bundle_by, list_aggregates)
                if list_aggregates
                else table
            ).select(columns).to_batches()

    return projected_df.mapInArrow(
        combine,
        derive(
            projected_df, **{name: f"array({name})" for name in list_aggregates}
        ).schema.toNullable(),
    )


def _aggregate_arrow_table(
    table: pa.Table, keys: Sequence[str], aggregates: Mapping[str, str]
) -> pa.Table:
    grouped = table.group_by(list(keys), use_threads=False).aggregate(
        list(aggregates.items())
    )
    return grouped.rename_columns(
        {f"{column}_{agg_func}": column for column, agg_func in aggregates.items()}
    )
