"""Normalize raw venue API responses into canonical events.

Each response body is parsed once into a variant, which distinguishes objects, arrays and scalars
regardless of the schema the venue sends.
"""

from pyspark.sql import DataFrame

from crosstick.frames import derive, with_columns_once, struct_of
from crosstick.functions import clock, values
from crosstick.sources.events import SENTINEL_KEY, wrap_in_envelope
from crosstick.sources.schemas import BOOKS, QUOTES, TRADES, EventDataset

_OBJECT_TYPE = "map<string, variant>"
_ARRAY_TYPE = "array<variant>"

# Kraken wraps its payload as {"error": [...], "result": {SOURCE_SYMBOL: payload}} and uses
# positional arrays. Binance sends an unwrapped payload with named fields.
_IS_KRAKEN_SQL = "(venue = 'kraken')"

# JSON paths for each field: (Binance path, Kraken path).
_QUOTE_PATHS = {
    "bid_price": ("$.bidPrice", "$.b[0]"),
    "bid_qty": ("$.bidQty", "$.b[2]"),
    "ask_price": ("$.askPrice", "$.a[0]"),
    "ask_qty": ("$.askQty", "$.a[2]"),
}
_TRADE_PATHS = {
    "id": ("$.id", "$[6]"),
    "price": ("$.price", "$[0]"),
    "qty": ("$.qty", "$[1]"),
    "time": ("$.time", "$[2]"),
}
# Taker side, keyed by the JSON text of Binance's isBuyerMaker or Kraken's side code.
_BINANCE_SIDES = {"false": "buy", "true": "sell"}
_KRAKEN_SIDES = {'"b"': "buy", '"s"': "sell"}


def _variant_get_expr(variant: str, path: str, as_type: str = "string") -> str:
    return f"try_variant_get({variant}, '{path}', '{as_type}')"


def _text_field_exprs(
    variant: str, paths: dict[str, tuple[str, str]]
) -> dict[str, str]:
    return {
        f"{name}_text": f"if({_IS_KRAKEN_SQL}, {_variant_get_expr(variant, kraken_path)}, {_variant_get_expr(variant, binance_path)})"
        for name, (binance_path, kraken_path) in paths.items()
    }


def validate_responses(responses: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Add the canonical ``symbol``, the ``payload`` and the first rejection ``reason``, if any.

    The reasons are ``http``, ``unreadable``, ``venue_error``, ``unmapped`` and ``shape``. Invalid
    values inside a correctly structured payload do not cause a rejection.

    JSON objects may contain duplicate keys, in which case the last value is used. Spark only supports
    this session-wide, so this function enables ``spark.sql.variant.allowDuplicateKeys`` and leaves it on.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mapped = responses.join(symbol_map, ["venue", "source_symbol"], "left")
    parsed = with_columns_once(
        mapped, envelope=f"try_parse_json({wrap_in_envelope('body')})"
    )
    is_single_value = _variant_get_expr(
        "envelope", f"$.{SENTINEL_KEY}[1].{SENTINEL_KEY}", "boolean"
    )
    with_body = with_columns_once(
        parsed,
        answer=f"if({is_single_value}, {_variant_get_expr('envelope', f'$.{SENTINEL_KEY}[0]', 'variant')}, NULL)",
    )
    kraken_payload = f"try_element_at({_variant_get_expr('answer', '$.result', _OBJECT_TYPE)}, source_symbol)"
    with_payload = with_columns_once(
        with_body, payload=f"if({_IS_KRAKEN_SQL}, {kraken_payload}, answer)"
    )
    reason_expr = f"""CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http'
        WHEN answer IS NULL THEN 'unreadable'
        WHEN {_IS_KRAKEN_SQL} AND {_variant_get_expr("answer", "$.error[0]", "variant")} IS NOT NULL THEN 'venue_error'
        WHEN symbol IS NULL THEN 'unmapped'
        WHEN endpoint IN ('bbo', 'depth') AND {_variant_get_expr("payload", "$", _OBJECT_TYPE)} IS NOT NULL THEN NULL
        WHEN endpoint = 'trade' AND {_variant_get_expr("payload", "$", _ARRAY_TYPE)} IS NOT NULL THEN NULL
        ELSE 'shape' END"""
    return derive(with_payload, reason=reason_expr).drop("envelope", "answer")


def rejected_responses(screened: DataFrame) -> DataFrame:
    """Return dead-letter records: each rejected response in its original form, with the rejection reason."""
    return screened.filter("reason IS NOT NULL").drop("symbol", "payload")


def _filter_accepted(screened: DataFrame, dataset: EventDataset) -> DataFrame:
    return screened.filter(f"endpoint = '{dataset.event_type}' AND reason IS NULL")


def _common_fields(event_time_expr: str = "ts_ingest_ms") -> list[str]:
    """Return the select expressions shared by all event types.

    Quotes and books have no source timestamp, so the poll completion time is the best available event time.
    """
    return [
        "endpoint AS event_type",
        "venue AS exchange",
        "symbol",
        "source_symbol",
        f"{event_time_expr} AS ts_event_ms",
        "ts_ingest_ms",
        "ingest_id",
    ]


def quote_events(screened: DataFrame) -> DataFrame:
    """Return one quote event per accepted best bid and offer response."""
    raw_fields = derive(
        _filter_accepted(screened, QUOTES), **_text_field_exprs("payload", _QUOTE_PATHS)
    )
    numeric_exprs = (
        f"{values.number(f'{name}_text')} AS {name}" for name in _QUOTE_PATHS
    )
    return raw_fields.selectExpr("response_id", *_common_fields(), *numeric_exprs)


def book_events(screened: DataFrame) -> DataFrame:
    """Return one book event per accepted order book response, including all price levels."""

    def levels_expr(side: str) -> str:
        raw_level = f"struct({_variant_get_expr('entry', '$[0]')} AS price, {_variant_get_expr('entry', '$[1]')} AS qty)"
        typed_level = f"struct({values.number('text.price')} AS price, {values.number('text.qty')} AS qty)"
        entries = _variant_get_expr("payload", f"$.{side}", _ARRAY_TYPE)
        return f"coalesce(transform(transform({entries}, entry -> {raw_level}), text -> {typed_level}), array())"

    books = derive(
        _filter_accepted(screened, BOOKS),
        bids=levels_expr("bids"),
        asks=levels_expr("asks"),
    )
    return books.selectExpr(
        "response_id",
        *_common_fields(),
        "greatest(size(bids), size(asks)) AS depth",
        "bids",
        "asks",
    )


def trade_events(screened: DataFrame) -> DataFrame:
    """Return one trade event per entry in each accepted trade response. ``side`` is always the taker side."""

    def taker_side_expr(path: str, side_by_code: dict[str, str]) -> str:
        cases = " ".join(
            f"WHEN '{code}' THEN '{side}'" for code, side in side_by_code.items()
        )
        return (
            f"CASE to_json({_variant_get_expr('entry', path, 'variant')}) {cases} END"
        )

    entries = _filter_accepted(screened, TRADES).selectExpr(
        "*",
        f"posexplode({_variant_get_expr('payload', '$', _ARRAY_TYPE)}) AS (position, entry)",
    )
    kraken_time_ms = f"try_cast(round({values.number('time_text')} * 1000) AS bigint)"
    return derive(entries, **_text_field_exprs("entry", _TRADE_PATHS)).selectExpr(
        "response_id",
        "position + 1 AS item_no",
        *_common_fields(
            f"if({_IS_KRAKEN_SQL}, {kraken_time_ms}, {values.parse_epoch_ms('time_text')})"
        ),
        r"if(id_text RLIKE r'^[0-9]+\z', id_text, NULL) AS trade_id",
        f"{values.number('price_text')} AS price",
        f"{values.number('qty_text')} AS qty",
        f"if({_IS_KRAKEN_SQL}, {taker_side_expr('$[3]', _KRAKEN_SIDES)}, {taker_side_expr('$.isBuyerMaker', _BINANCE_SIDES)}) AS side",
    )


NORMALIZERS_BY_DATASET = {
    QUOTES: quote_events,
    BOOKS: book_events,
    TRADES: trade_events,
}


def to_canonical_lines(events: DataFrame) -> DataFrame:
    """Serialize events to rows of ``dt`` and JSON ``line``. Each line includes its source response ID."""
    return events.selectExpr(
        f"string({clock.utc_date('ts_ingest_ms')}) AS dt",
        f"to_json({struct_of(events.columns)}) AS line",
    )
