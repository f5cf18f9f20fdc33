"""Builders for small test inputs. All symbols, prices and messages are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstick.functions.clock import DAY_MS

SYMBOL = "TEST/USDT"
MONDAY = "2024-03-04"
TUESDAY = "2024-03-05"
WEDNESDAY = "2024-03-06"
MONDAY_MS = 1_709_510_400_000
TUESDAY_MS = MONDAY_MS + DAY_MS
NOON_MS = MONDAY_MS + DAY_MS // 2

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_BROKER_COLUMNS = [
    ("msg_id", pa.int64()),
    ("msg_key", pa.string()),
    ("arrived_at", _TIMESTAMP_TYPE),
]
_MESSAGE_SCHEMA = pa.schema(
    [*_BROKER_COLUMNS, ("dt", pa.string()), ("line", pa.string())]
)
ARROW_SCHEMAS = {
    "raw_bbo": _MESSAGE_SCHEMA,
    "raw_depth": _MESSAGE_SCHEMA,
    "raw_trades": _MESSAGE_SCHEMA,
    "broker_bbo": pa.schema(
        [
            *_BROKER_COLUMNS,
            ("partition_id", pa.int64()),
            ("msg_offset", pa.int64()),
            ("line", pa.string()),
        ]
    ),
    "event_feed": pa.schema([*_BROKER_COLUMNS, ("payload", pa.binary())]),
    "venue_responses": pa.schema(
        [
            ("response_id", pa.int64()),
            *(
                (name, pa.string())
                for name in ("ingest_id", "venue", "endpoint", "source_symbol")
            ),
            ("ts_ingest_ms", pa.int64()),
            ("http_status", pa.int32()),
            ("body", pa.string()),
        ]
    ),
    "symbol_map": pa.schema(
        (name, pa.string()) for name in ("source_symbol", "venue", "symbol")
    ),
    "store_puts": pa.schema(
        [
            ("put_id", pa.int64()),
            ("store_name", pa.string()),
            ("rowkey", pa.string()),
            ("written_at", _TIMESTAMP_TYPE),
            (
                "cells",
                pa.list_(pa.struct([("cell", pa.string()), ("val", pa.string())])),
            ),
        ]
    ),
}


def ms_to_datetime(ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)


def _make_event(event_type: str, exchange: str, ts_ms: int, **fields) -> dict:
    common = {
        "event_type": event_type,
        "exchange": exchange,
        "symbol": SYMBOL,
        "source_symbol": "TESTUSDT",
    }
    return (
        common
        | {"ts_event_ms": ts_ms, "ts_ingest_ms": ts_ms, "ingest_id": "made-up"}
        | fields
    )


def make_quote(
    exchange: str, ts_ms: int, bid: float | None, ask: float | None, **fields
) -> dict:
    prices = {"bid_price": bid, "bid_qty": 1, "ask_price": ask, "ask_qty": 1}
    return _make_event("bbo", exchange, ts_ms, **prices | fields)


def make_book(
    exchange: str, ts_ms: int, bids: Iterable[tuple], asks: Iterable[tuple], **fields
) -> dict:
    sides = {"bids": bids, "asks": asks}
    levels = {
        side: [{"price": price, "qty": qty} for price, qty in pairs]
        for side, pairs in sides.items()
    }
    return _make_event("depth", exchange, ts_ms, depth=5, **levels | fields)


def make_single_level_book(exchange: str, ts_ms: int, bid: float, **fields) -> dict:
    """Build an order book with one high-quantity level per side and a spread of 1."""
    return make_book(exchange, ts_ms, [(bid, 100)], [(bid + 1, 100)], **fields)


def make_trade(exchange: str, ts_ms: int, side: str, **fields) -> dict:
    return _make_event(
        "trade",
        exchange,
        ts_ms,
        **{"trade_id": str(ts_ms), "price": 100, "qty": 1, "side": side} | fields,
    )


def make_message(msg_id: int, line: str | None, arrived_ms: int) -> dict:
    arrived_at = ms_to_datetime(arrived_ms)
    return {
        "msg_id": msg_id,
        "msg_key": None,
        "arrived_at": arrived_at,
        "dt": f"{arrived_at:%F}",
        "line": line,
    }


def messages(*events: dict, first_id: int = 1) -> list[dict]:
    """Wrap events in messages with sequential IDs. Arrival time is the ingest time plus an optional ``delay_ms``."""
    return [
        make_message(
            msg_id, json.dumps(event), event["ts_ingest_ms"] + event.get("delay_ms", 0)
        )
        for msg_id, event in enumerate(events, first_id)
    ]


def put(
    put_id: int,
    rowkey: str | None,
    cells: Iterable | None,
    written_ms: int = 0,
    store="bbo_signals",
) -> dict:
    cell_structs = cells and [
        entry and {"cell": entry[0], "val": entry[1]} for entry in cells
    ]
    return {
        "put_id": put_id,
        "store_name": store,
        "rowkey": rowkey,
        "written_at": ms_to_datetime(written_ms),
        "cells": cell_structs,
    }


def make_capture_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[name])


def write_captures(
    output_dir: Path, on_top_of: str | None = None, **rows: Sequence[dict]
) -> str:
    """Write all capture tables, appending ``rows`` to the data in ``on_top_of``, or to empty tables by default."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in ARROW_SCHEMAS.items():
        table = make_capture_table(name, rows.get(name, []))
        if on_top_of:
            table = pa.concat_tables(
                [pq.read_table(f"{on_top_of}/{name}.parquet").cast(schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_lines_df(spark: SparkSession, *events: dict) -> DataFrame:
    return spark.createDataFrame(make_capture_table("raw_bbo", messages(*events)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
