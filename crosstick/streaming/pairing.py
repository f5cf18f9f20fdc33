"""Stream-stream joins between the two venues' messages."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crosstick.frames import derive, struct_of
from crosstick.functions import clock, routes
from crosstick.operators import books, quotes
from crosstick.operators.timeline import range_join_keys
from crosstick.settings import Settings
from crosstick.sources.schemas import QUOTE_FIELDS
from crosstick.streaming.enclosed import MAX_BUFFERED_ROWS, split_interior_rows
from crosstick.streaming.job import LiveJob
from crosstick.streaming.thinning import (
    collect_message_ids,
    deduplicate_stream,
    aggregate_by_key,
)

# Aggregates over the IDs of duplicate messages: output column -> (Arrow function, Spark result type).
_MSG_ID_AGGREGATES = {
    "msg_id": ("min", "bigint"),
    "copies": ("count_distinct", "bigint"),
    "msg_ids": ("distinct", "array<bigint>"),
}


def interval_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_cols: tuple[str, str],
    bounds_ms: tuple[int, int],
) -> DataFrame:
    """Join two streams where the right timestamp minus the left one lies within ``bounds_ms``.

    Both timestamps must have a watermark so that Spark can evict rows that can no longer match.
    State is also keyed by time bucket, so each row probes only a few seconds of the other side
    and a hot key's backlog is spread across all tasks. The left timestamp is kept.
    """
    left_bucket, right_buckets = range_join_keys(
        *(f"unix_millis({time_col})" for time_col in time_cols), *bounds_ms
    )
    right_aliases = {key: f"right_{key}" for key in (*join_keys, "band")}
    left = left.selectExpr("*", f"{left_bucket} AS band")
    right = right.selectExpr("*", f"{right_buckets} AS band").withColumnsRenamed(
        right_aliases
    )
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in right_aliases.items()
    )
    lower_bound, upper_bound = (
        f"{time_cols[0]} + INTERVAL {ms} MILLISECONDS" for ms in bounds_ms
    )
    joined = left.join(
        right,
        expr(
            f"{key_condition} AND {time_cols[1]} >= {lower_bound} AND {time_cols[1]} <= {upper_bound}"
        ),
    )
    return joined.drop("band", time_cols[1], *right_aliases.values())


def join_quote_streams(
    job: LiveJob, messages: DataFrame, counted: bool = False
) -> DataFrame:
    """Join the two venues' quotes on ``symbol`` within ``window_ms``, as structs ``a`` and ``b``.

    Identical quotes in a micro-batch are collapsed into one row with their minimum ``msg_id`` and a ``copies``
    count, so resent messages do not fan out the join. Set ``counted`` to count each message exactly once.
    """
    payload_cols = ["ts_ms", *QUOTE_FIELDS]

    def deduplicate(grouped_df: DataFrame, time_col: str) -> DataFrame:
        exploded_df = grouped_df.selectExpr(
            "symbol", time_col, *payload_cols, "explode_outer(msg_ids) AS msg_id"
        )
        if counted:
            exploded_df = deduplicate_stream(exploded_df, ["msg_id", time_col])
        return aggregate_by_key(
            derive(exploded_df, copies="1L"),
            ["symbol", time_col, *payload_cols],
            {"msg_id": "min", "copies": "sum"},
        )

    return _pair_events(
        job,
        _read_on_time_events(job, messages, quotes.read_quotes),
        payload_cols,
        payload_cols,
        ["msg_id", "copies"],
        deduplicate,
    )


def book_pairs(job: LiveJob, messages: DataFrame) -> DataFrame:
    """Join order books like ``join_quote_streams``, keeping the watermarked ``a_time``.

    Identical books are joined once, with their IDs collected in ``msg_ids``.
    """

    def deduplicate(grouped_df: DataFrame, time_col: str) -> DataFrame:
        return grouped_df.dropDuplicates(["msg_ids", time_col])

    events = derive(
        _read_on_time_events(job, messages, books.read_books),
        digest="xxhash64(size(bids), bids, asks)",
    )
    return _pair_events(
        job,
        events,
        ["ts_ms", *books.SIDES],
        ["ts_ms", "digest"],
        ["msg_ids"],
        deduplicate,
    )


def explode_message_pairs(pairs_df: DataFrame) -> DataFrame:
    """Explode the cross product of ``a_msg_ids`` and ``b_msg_ids``, repartitioning to parallelize large products."""
    exploded_df = pairs_df.selectExpr(
        "* EXCEPT (a_msg_ids)", "explode(a_msg_ids) AS a_msg_id"
    ).repartition("a_msg_id")
    return exploded_df.selectExpr(
        "* EXCEPT (b_msg_ids)", "explode(b_msg_ids) AS b_msg_id"
    )


def _read_on_time_events(
    job: LiveJob,
    messages: DataFrame,
    read_events: Callable[[DataFrame, Settings], DataFrame],
) -> DataFrame:
    events = job.admit(
        read_events(messages, job.settings).filter(
            routes.is_compared_venue(job.settings)
        )
    )
    return derive(events, on_first=routes.is_first_venue(job.settings))


def _pair_events(
    job: LiveJob,
    events: DataFrame,
    payload_cols: Sequence[str],
    dedup_cols: Sequence[str],
    id_agg_cols: Sequence[str],
    deduplicate: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Pair events across venues, keeping ``payload_cols``. Each market's events are deduplicated on ``dedup_cols``.

    A pair is assigned to the time block of its first-venue event. Blocks fully contained in a micro-batch are
    joined without state. The rest pass through ``deduplicate`` per venue and are joined across micro-batches.
    """
    window_ms = job.settings.window_ms
    keys = ["symbol", "on_first", *dedup_cols]
    block_ms = max(clock.MINUTE_MS, 8 * window_ms)
    fields = [*payload_cols, *id_agg_cols]
    grouped_df = collect_message_ids(
        events.select(*dict.fromkeys([*keys, *payload_cols]), "msg_id"), keys
    )
    margin_expr = f"if(on_first, 0, {window_ms})"
    blocks_df = derive(
        grouped_df,
        block=f"explode(sequence((ts_ms - {margin_expr}) div {block_ms}, (ts_ms + {margin_expr}) div {block_ms}))",
    )

    def join_interior_blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        merged = _merge_bundles(
            table,
            ["block", *keys],
            {name: _MSG_ID_AGGREGATES[name][0] for name in id_agg_cols},
        )
        return _generate_pairs_by_block(merged, fields, block_ms, window_ms)

    event_struct = struct_of(
        [
            *payload_cols,
            *(
                f"CAST(NULL AS {_MSG_ID_AGGREGATES[name][1]}) AS {name}"
                for name in id_agg_cols
            ),
        ]
    )
    schema = grouped_df.selectExpr(
        "symbol", f"{event_struct} AS a", f"{event_struct} AS b"
    ).schema
    time_bounds = (
        f"block * {block_ms} - {window_ms}",
        f"(block + 1) * {block_ms} + {window_ms}",
    )
    interior_df, boundary_df = split_interior_rows(
        blocks_df,
        ["symbol", "block"],
        time_bounds,
        job.watermark_delay_ms,
        join_interior_blocks,
        schema,
    )

    def build_join_side(alias: str, venue_filter: str) -> DataFrame:
        time_col = f"{alias}_time"
        deduplicated_df = deduplicate(
            job.watermarked(boundary_df.filter(venue_filter), name=time_col), time_col
        )
        return deduplicated_df.selectExpr(
            "symbol", time_col, f"{struct_of(fields)} AS {alias}"
        )

    sides = build_join_side("a", "on_first"), build_join_side("b", "NOT on_first")
    joined = interval_join(
        *sides, ["symbol"], ("a_time", "b_time"), (-window_ms, window_ms)
    )
    return joined.unionByName(derive(interior_df, a_time="timestamp_millis(a.ts_ms)"))


def _merge_bundles(
    table: pa.Table, keys: Sequence[str], id_aggregates: Mapping[str, str]
) -> pa.Table:
    """Deduplicate rows on ``keys`` and aggregate each group's combined ``msg_ids``."""
    ids = table["msg_ids"].combine_chunks()
    rows_without_ids = np.flatnonzero(ids.value_lengths().to_numpy() == 0)
    row_indices = pa.array(
        np.concatenate([ids.value_parent_indices().to_numpy(), rows_without_ids])
    )
    exploded = table.select(keys).take(row_indices).append_column("row", row_indices)
    exploded = exploded.append_column(
        "id",
        pa.concat_arrays([ids.flatten(), pa.nulls(len(rows_without_ids), pa.int64())]),
    )
    groups = exploded.group_by(keys, use_threads=False).aggregate(
        [("row", "min"), *(("id", agg_func) for agg_func in id_aggregates.values())]
    )
    merged = table.drop_columns("msg_ids").take(groups["row_min"])
    for name, agg_func in id_aggregates.items():
        values = groups[f"id_{agg_func}"]
        merged = merged.append_column(
            name, pc.max_element_wise(values, 1) if name == "copies" else values
        )
    return merged


def _generate_pairs_by_block(
    events: pa.Table, fields: Sequence[str], block_ms: int, window_ms: int
) -> Iterator[pa.RecordBatch]:
    """Range-join the two venues' events within each symbol and block.

    Each group maps to a disjoint range of one sort key, so an event's matches form a contiguous slice.
    """
    symbols = events["symbol"].combine_chunks()
    blocks, timestamps, is_first_venue = (
        events[name].to_numpy() for name in ("block", "ts_ms", "on_first")
    )
    _, group_ids = np.unique(
        blocks * len(events) + symbols.dictionary_encode().indices.to_numpy(),
        return_inverse=True,
    )
    sort_keys = group_ids * (block_ms + 2 * window_ms) + timestamps - blocks * block_ms
    order = sort_keys.argsort()
    left_indices = order[is_first_venue[order]]
    right_indices = order[~is_first_venue[order]]
    match_ends = sort_keys[right_indices].searchsorted(
        sort_keys[left_indices] + window_ms, "right"
    )
    match_counts = match_ends - sort_keys[right_indices].searchsorted(
        sort_keys[left_indices] - window_ms
    )
    cumulative_counts = match_counts.cumsum()
    total_pairs = int(match_counts.sum())
    structs = events.select(fields).to_struct_array().combine_chunks()
    for start in range(0, total_pairs, MAX_BUFFERED_ROWS):
        pair_indices = np.arange(start, min(start + MAX_BUFFERED_ROWS, total_pairs))
        left_positions = cumulative_counts.searchsorted(pair_indices, "right")
        a = left_indices[left_positions]
        b = right_indices[
            match_ends[left_positions]
            - (cumulative_counts[left_positions] - pair_indices)
        ]
        yield pa.record_batch(
            {"symbol": symbols.take(a), "a": structs.take(a), "b": structs.take(b)}
        )
