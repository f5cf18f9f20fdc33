"""Tests for deriving arbitrage opportunities and signals from quote pairs."""

import pytest

from crosstick.frames import replicate_rows
from crosstick.operators import quotes
from crosstick.settings import DEFAULTS, Settings
from tests.builders import NOON_MS, SYMBOL, make_df, make_lines_df, make_quote
from tests.comparing import assert_rows_equal

FORWARD = "Binance->Kraken"
BACKWARD = "Kraken->Binance"


def make_quotes_df(spark, *events: dict, settings: Settings = DEFAULTS):
    return quotes.read_quotes(make_lines_df(spark, *events), settings)


def signals(spark, first: tuple, second: tuple, settings: Settings = DEFAULTS):
    """Compute signals for one pair of quotes, each given as (bid price, bid size, ask price, ask size)."""
    quote_schema = (
        "struct<bid_price: double, bid_qty: double, ask_price: double, ask_qty: double>"
    )
    signals_df = quotes.compute_pair_signals(
        make_df(spark, f"a {quote_schema}, b {quote_schema}", [(first, second)]),
        settings,
    )
    return signals_df.select("direction", "exec_volume", "profit_usdt", "roi_pct")


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        pytest.param(
            (990, 1, 1000, 1.5),
            (1100, 0.5, 1110, 2),
            [(FORWARD, 0.5, 50.0, 10.0)],
            id="buy on the first",
        ),
        pytest.param(
            (50050, 2, 50100, 1),
            (49900, 1, 50000, 0.1),
            [(BACKWARD, 0.1, 5.0, 0.1)],
            id="buy on the second",
        ),
        pytest.param((99, 10, 100, 10), (98, 10, 101, 10), [], id="no cross"),
        pytest.param((99, 1, 100, 1), (100, 1, 101, 1), [], id="touching prices"),
        pytest.param(
            (101, 1, 100, 1),
            (101, 1, 100, 1),
            [(BACKWARD, 1.0, 1.0, 1.0)],
            id="a tie goes backward",
        ),
        pytest.param(
            (99, 1, 100, None),
            (101, 3, 102, 1),
            [(FORWARD, 3.0, 3.0, 1.0)],
            id="no size sets no limit",
        ),
        pytest.param(
            (99, 1, 100, 1),
            (101, 1, None, 1),
            [],
            id="an unknown backward route hides the forward one",
        ),
        pytest.param(
            (99, 1, 100, 1),
            (1, 1, 0, 1),
            [(BACKWARD, 1.0, 99.0, None)],
            id="a free ask has no return",
        ),
    ],
)
def test_computes_signals_for_quote_pair(spark, first, second, expected):
    assert_rows_equal(signals(spark, first, second), expected)


def test_fees_reduce_profit_but_not_roi(spark):
    pair = (99, 1, 100, 2), (101, 2, 102, 1)

    assert_rows_equal(
        signals(spark, *pair, Settings(fee_rate=0.001)),
        [(FORWARD, 2.0, 2 * (100.899 - 100.1), 1.0)],
    )
    assert_rows_equal(signals(spark, *pair, Settings(fee_rate=0.005)), [])


def test_crossed_quotes_mix_directions_unless_consistent_signals_enabled(spark):
    pair = (101, 10, 100, 1), (102, 1, 100, 10)

    assert_rows_equal(signals(spark, *pair), [(FORWARD, 1.0, 10.0, 2.0)])
    assert_rows_equal(
        signals(spark, *pair, Settings(consistent_signals=True)),
        [(FORWARD, 1.0, 2.0, 2.0)],
    )


def test_deduplication_keeps_first_quote_with_bid_per_millisecond(spark):
    events = [
        make_quote("kraken", NOON_MS, bid, ask)
        for bid, ask in ((None, 9), (1, None), (2, 3))
    ]

    deduplicated_df = quotes.deduplicate_quotes(make_quotes_df(spark, *events))

    assert_rows_equal(
        deduplicated_df.select("msg_id", "bid_price", "ask_price", "copies", "sound"),
        [(2, 1.0, None, 2, False)],
    )


def test_every_profitable_pair_in_same_second_is_an_opportunity(spark):
    settings = Settings(first_venue="north", second_venue="south")
    north_quotes = [
        make_quote("north", NOON_MS + ms, 99, 100) for ms in (0, 0, 999, 1_000)
    ]
    south_quotes = [
        make_quote("south", NOON_MS + ms, bid, 110)
        for ms, bid in ((1, 101), (2, 102), (3, 100), (-1, 109))
    ]

    opportunities_df = quotes.find_opportunities_per_second(
        make_quotes_df(spark, *north_quotes, *south_quotes), settings
    )

    common_values = (f"{SYMBOL}|{NOON_MS}", "2024-03-04 12:00:00", "North->South")
    actual_df = opportunities_df.select(
        "rowkey", "readable_time", "direction", "profit_usdt"
    )
    assert_rows_equal(
        actual_df, [(*common_values, profit) for profit in (1.0, 1.0, 2.0, 2.0)]
    )


def test_negative_prices_are_not_special_cased(spark):
    events = [
        make_quote("binance", NOON_MS, -30, -10),
        make_quote("kraken", NOON_MS, -20, 5),
    ]

    opportunities_df = quotes.find_opportunities_per_second(
        make_quotes_df(spark, *events)
    )

    assert_rows_equal(
        opportunities_df.select("direction", "roi_pct", "profit_usdt"),
        [(FORWARD, 100.0, -10.0)],
    )


def test_duplicate_counts_are_multiplied_to_avoid_join_explosion(spark):
    lines_df = make_lines_df(
        spark,
        make_quote("binance", NOON_MS, 99, 100),
        make_quote("kraken", NOON_MS + 2_000, 101, 102),
    )
    duplicated_df = lines_df.selectExpr("*", "explode(sequence(1, 5000)) AS copy").drop(
        "copy"
    )

    pairs_df = quotes.join_quotes_within_window(quotes.read_quotes(duplicated_df))

    assert_rows_equal(pairs_df.selectExpr("a.copies * b.copies"), [(5_000**2,)])
    assert (
        replicate_rows(
            make_df(spark, "copies bigint", [(1,), (4,), (9,)]), "copies", chunk=4
        ).count()
        == 14
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"first_venue": "kraken"},
        {"first_venue": "o'clock"},
        {"clock": "wall"},
        {"notional": 0},
        {"window_ms": -1},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
