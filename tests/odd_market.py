"""Generate synthetic market data dominated by edge cases. All data corruption is intentional.

Prices, quantities and timestamps use coarse increments, so ties and boundary values are common. Most
segments cross midnight, which is a boundary for days, hours and the blocks of windowed operators.
"""

import itertools
import json
import random
from collections.abc import Iterator

from crosstick.functions.clock import DAY_MS, HOUR_MS
from tests.builders import (
    MONDAY_MS,
    make_book,
    make_message,
    put,
    make_quote,
    make_trade,
)

# (symbol, start timestamp in ms, duration in seconds)
_MARKET_SEGMENTS = (
    ("EDGE/USDT", MONDAY_MS + DAY_MS - 70_000, 150),
    ("Ünï'c\\ode/USDT", MONDAY_MS + DAY_MS - 30_000, 50),
    ("BAR|RED/USDT", MONDAY_MS + DAY_MS - 5_000, 20),
    ("EDGE/USDT", MONDAY_MS + 4 * DAY_MS - 20_000, 45),
)
_VENUES = ("binance", "kraken", "ondrava", "Binance")
_DELAYS_MS = (0, 1, 250, 700, 1_500, 4_000, 9_000, 19_999, 20_000)
_EDGE_CASE_DELAYS_MS = (-1, -HOUR_MS, 20_001, 90_000, 30 * HOUR_MS)
_EDGE_CASE_NUMBERS = (
    None,
    0,
    -1,
    -100.5,
    "NaN",
    "Infinity",
    "",
    "n/a",
    "1,5",
    "1.5d",
    "0x1p3",
    "1e999",
    " 1e2 ",
    "+.5",
)
_INVALID_LINES = (
    None,
    "",
    "  ",
    "null",
    "7",
    "[]",
    '"text"',
    "{}",
    "<html>busy</html>",
)


def generate_edge_case_market(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = [
        event
        for segment in _MARKET_SEGMENTS
        for event in _generate_segment_events(rng, *segment)
    ]
    tables = {
        name: list(
            _simulate_delivery(
                rng, [event for event in events if event["event_type"] == event_type]
            )
        )
        for name, event_type in (
            ("raw_bbo", "bbo"),
            ("raw_depth", "depth"),
            ("raw_trades", "trade"),
        )
    }
    return tables | {
        "event_feed": [
            _to_binary_message(row) for row in _simulate_delivery(rng, events[::4])
        ],
        "venue_responses": list(_responses()),
        "symbol_map": [
            {"source_symbol": "ODD/USDT", "venue": venue, "symbol": "EDGE/USDT"}
            for venue in _VENUES[:2]
        ],
        "store_puts": list(_generate_puts(rng)),
    }


def _generate_segment_events(
    rng: random.Random, symbol: str, start_ms: int, duration_s: int
) -> Iterator[dict]:
    def sample_qty() -> float:
        return rng.choice((0.5, 1, 1, 2, 5))

    def generate_levels(best_price: float, price_step: float) -> list[tuple]:
        levels = [
            (best_price + price_step * rng.choice((n, n, n, 0)), sample_qty())
            for n in range(rng.randint(0, 6))
        ]
        return [
            (
                (rng.choice(_EDGE_CASE_NUMBERS), qty)
                if rng.random() < 0.05
                else (price, qty)
            )
            for price, qty in levels
        ]

    for venue_index, venue in enumerate(_VENUES):
        outage_start_ms = start_ms + 1_000 * (95 + 7 * venue_index)
        stale_start_ms = start_ms + 1_000 * (66 - 30 * venue_index)
        trade_ids = itertools.count(2**20 - 40 + start_ms % DAY_MS // 70_000)
        for ts_ms in range(start_ms, start_ms + 1_000 * duration_s, 250):
            if 0 < ts_ms - outage_start_ms < 20_000 or rng.random() < (
                0.45 if venue_index < 2 else 0.93
            ):
                continue
            bid = rng.choice((99.5, 99.75, 100, 100, 100.25, 100.5)) * (
                1.25 if rng.random() < 0.02 else 1
            )
            ask = bid + rng.choice((0.25, 0.25, 0.25, 0.5, 0, -0.25))
            if 0 <= ts_ms - stale_start_ms < 9_000:
                yield make_quote(venue, ts_ms, 100, 100.25, symbol=symbol)
            else:
                for _ in range(rng.choice((1, 1, 1, 1, 2))):
                    yield make_quote(
                        venue,
                        ts_ms,
                        bid,
                        ask,
                        bid_qty=sample_qty(),
                        ask_qty=sample_qty(),
                        symbol=symbol,
                    )
            if rng.random() < 0.6:
                yield make_book(
                    venue,
                    ts_ms,
                    generate_levels(bid, -0.25),
                    generate_levels(ask, 0.25),
                    symbol=symbol,
                )
            for _ in range(rng.choice((0, 0, 0, 0, 0, 1, 3))):
                trade_fields = {
                    "trade_id": str(next(trade_ids)),
                    "price": ask,
                    "qty": sample_qty(),
                    "symbol": symbol,
                }
                trade = make_trade(
                    venue,
                    ts_ms,
                    rng.choice(("buy", "sell", "buy", "sell", "b")),
                    **trade_fields,
                )
                yield trade
                if rng.random() < 0.2:
                    yield trade | {"ts_ingest_ms": ts_ms + 1_000}


def _simulate_delivery(rng: random.Random, events: list[dict]) -> Iterator[dict]:
    """Yield messages with out-of-order IDs, some of them corrupted, late, redelivered or duplicated."""
    msg_ids = iter(rng.sample(range(3 * len(events)), 3 * len(events)))
    for event in events:
        line = (
            _corrupt_event(rng, event)
            if rng.random() < 0.06
            else json.dumps(event, ensure_ascii=False)
        )
        for _ in range(2 if rng.random() < 0.05 else 1):
            delay_ms = rng.choice(
                _EDGE_CASE_DELAYS_MS if rng.random() < 0.1 else _DELAYS_MS
            )
            row = make_message(next(msg_ids), line, event["ts_ingest_ms"] + delay_ms)
            yield from [row] * rng.choices((1, 2, 9), (95, 4, 1))[0]


def _corrupt_event(rng: random.Random, event: dict) -> str | None:
    event_json = json.dumps(event)
    numeric_fields = [
        field
        for field in event
        if field.endswith(("price", "qty", "_ms", "bids", "asks"))
    ]
    return rng.choice(
        (
            rng.choice(_INVALID_LINES),
            event_json[: rng.randrange(len(event_json))],
            event_json + rng.choice((" and more", event_json, "]", ",{}")),
            f"[{event_json}]",
            event_json.replace("kraken", "kr\\u0061ken").replace(
                "binance", "bin\\u0061nce"
            ),
            json.dumps(
                {"relay": event | {"symbol": "DECOY"}} | dict(reversed(event.items()))
            ),
            json.dumps(event | {rng.choice(list(event)): None}),
            json.dumps(
                event | {rng.choice(numeric_fields): rng.choice(_EDGE_CASE_NUMBERS)}
            ),
            json.dumps(
                event | {rng.choice(numeric_fields): rng.choice(_EDGE_CASE_NUMBERS)}
            ),
            json.dumps(
                event
                | {
                    "bids": rng.choice(
                        ([[100, 1]], [None, {"price": 101, "qty": 9}], {"price": 1})
                    )
                }
            ),
            json.dumps(event | {"ts_ingest_ms": event["ts_ingest_ms"] // 1_000}),
        )
    )


def _to_binary_message(row: dict) -> dict:
    payload = None if row["line"] is None else row["line"].encode()
    if payload and row["msg_id"] % 9 == 0:
        payload = payload.replace(b", ", b",\r\n") + b"\n"
    if payload and row["msg_id"] % 31 == 0:
        payload += b"\xff"
    return {
        "msg_id": row["msg_id"],
        "msg_key": "key",
        "arrived_at": row["arrived_at"],
        "payload": payload,
    }


def _responses() -> Iterator[dict]:
    payloads = (
        {
            "bidPrice": "101",
            "bidQty": 2,
            "askPrice": 102,
            "askQty": "n/a",
            "b": ["99", "1", "3"],
            "a": [100, 1],
        },
        {"bids": [["100", "1", 5], [None, "0"], []], "asks": None},
        [
            {
                "id": 7,
                "price": "1e2",
                "qty": 1,
                "time": MONDAY_MS,
                "isBuyerMaker": True,
            },
            {"isBuyerMaker": "true"},
            None,
        ],
        [["100", "0.5", 1709510400.1236, "b", "m", "", 12], ["n/a", None, None, "x"]],
        {},
        [],
        None,
        "text",
    )
    wrapped_payloads = [
        {"error": [], "result": {"ODD/USDT": payload, "last": "1"}}
        for payload in payloads
    ]
    invalid_payloads = [
        {"error": ["EGeneral:Busy"]},
        {"error": [], "result": {"OTHER": {}}},
        {"error": [], "result": []},
    ]
    bodies = [
        *map(json.dumps, (*payloads, *wrapped_payloads, *invalid_payloads)),
        None,
        "",
        "{} {}",
        '{"bids": [',
        "<html></html>",
    ]
    endpoint_cases = itertools.product(
        _VENUES[:2], ("bbo", "depth", "trade", "ticker"), bodies
    )
    symbol_statuses = (
        ("ODD/USDT", 200),
        ("odd/usdt", 200),
        ("ODD/USDT", 429),
        ("ODD/USDT", None),
    )
    for response_id, ((venue, endpoint, body), (source_symbol, status)) in enumerate(
        itertools.product(endpoint_cases, symbol_statuses)
    ):
        metadata = {
            "response_id": response_id,
            "ingest_id": "made-up",
            "ts_ingest_ms": MONDAY_MS + response_id,
            "venue": venue,
        }
        yield metadata | {
            "endpoint": endpoint,
            "source_symbol": source_symbol,
            "http_status": status,
            "body": body,
        }


def _generate_puts(rng: random.Random) -> Iterator[dict]:
    row_keys = [
        None,
        "",
        "|5",
        "NOBAR",
        "A|B|5",
        "ODD|x",
        "ODD|07",
        "ODD|7",
        "ODD|10",
        "ＯDD|1",
        "𝒪DD|1",
        "ODD|" + "9" * 14,
    ]
    row_keys += [f"ODD|{MONDAY_MS + n * DAY_MS // 2}" for n in range(4)]
    column_names = [
        None,
        "time:val",
        "info:sym",
        "info:dir",
        "signal:profit_usdt",
        "profit_metrics:profit_depth_500_usdt",
    ]
    candidate_cells = [
        None,
        *itertools.product(column_names, (None, "", "1.5", "-2", "NaN")),
    ]
    for put_id in range(200):
        cells = (
            rng.choices(candidate_cells, k=rng.randrange(6))
            if rng.random() < 0.95
            else None
        )
        store = rng.choice(("bbo_signals", "trade_confirmed", "unknown"))
        yield from [
            put(put_id, rng.choice(row_keys), cells, rng.randrange(4), store)
        ] * rng.choice((1, 1, 2))
