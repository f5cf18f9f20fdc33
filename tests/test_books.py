"""Tests for order book walks and trade confirmation of the resulting opportunities."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from crosstick.functions.books import LEVELS, register_book_walk_functions
from crosstick.operators import books, confirmation, trades
from crosstick.settings import DEFAULTS, Settings
from tests.builders import (
    NOON_MS,
    make_book,
    make_single_level_book,
    make_df,
    make_lines_df,
    make_trade,
)
from tests.comparing import assert_rows_equal

FORWARD = "Binance -> Kraken"
BACKWARD = "Kraken -> Binance"

_AMOUNT = st.one_of(
    st.integers(-1, 12).map(float), st.sampled_from([None, float("nan"), float("inf")])
)
_BOOK_LEVELS = st.none() | st.lists(
    st.none() | st.tuples(_AMOUNT, _AMOUNT), max_size=12
)


def opportunities(spark, *events: dict, chosen: Settings = DEFAULTS):
    return books.find_depth_opportunities(
        books.read_books(make_lines_df(spark, *events), chosen), chosen
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.tuples(_BOOK_LEVELS, st.integers(0, 40)), min_size=30, max_size=30))
def test_book_walks_match_unit_by_unit_fills(spark, cases):
    rows, expected = [], []
    for case_id, (book_levels, order_qty) in enumerate(cases):
        valid_levels = [
            level
            for level in book_levels or []
            if level and all(0 < (value or 0) < 100 for value in level)
        ]
        fills = [
            (price, level)
            for level, (price, qty) in enumerate(valid_levels)
            for _ in range(int(qty))
        ][:order_qty]
        notional = float(sum(price for price, _ in fills))
        levels_used = len({level for _, level in fills})
        avg_price = notional / max(len(fills), 1)
        unfilled_qty = float(order_qty - len(fills))
        rows.append((case_id, book_levels, notional + unfilled_qty, float(order_qty)))
        expected.append(
            (
                case_id,
                float(len(fills)),
                avg_price,
                notional,
                levels_used,
                notional,
                avg_price,
                levels_used,
                unfilled_qty,
            )
        )
    register_book_walk_functions(spark)

    walks_df = make_df(
        spark, f"number int, ladder {LEVELS}, budget double, qty double", rows
    ).selectExpr(
        "number", "buy_walk(ladder, budget) AS buy", "sell_walk(ladder, qty) AS sell"
    )

    assert_rows_equal(walks_df.select("number", "buy.*", "sell.*"), expected)


def test_notional_is_filled_across_valid_levels(spark):
    asks = [("100", "1"), ("101", None), ("x", "1"), ("102", "3"), ("103", "9")]

    opportunities_df = opportunities(
        spark,
        make_book("binance", NOON_MS, [], asks),
        make_single_level_book("kraken", NOON_MS + 999, 110),
    )

    qty = 4 + 94 / 103
    actual_df = opportunities_df.select(
        "direction", "cost_used_usdt", "base_qty", "levels_buy", "profit_depth_500_usdt"
    )
    assert_rows_equal(actual_df, [(FORWARD, 500.0, qty, 3, 110 * qty - 500)])


def test_unsold_quantity_in_thin_book_earns_no_revenue(spark):
    def compute_profits(bid_qty: float):
        thin_book = make_book("binance", NOON_MS, [(150, bid_qty)], [])
        opportunities_df = opportunities(
            spark, make_book("kraken", NOON_MS, [], [(100, 2)]), thin_book
        )
        return opportunities_df.select(
            "direction", "cost_used_usdt", "unsold_qty", "profit_depth_500_usdt"
        )

    assert_rows_equal(compute_profits(1.5), [(BACKWARD, 200.0, 0.5, 25.0)])
    assert_rows_equal(compute_profits(1), [])


@pytest.mark.parametrize(
    ("chosen", "profit"),
    [
        (Settings(), 100.0),
        (Settings(sort_levels=True), 250.0),
        (Settings(keep_last_book=True), 500.0),
        (Settings(notional=250), 50.0),
        (Settings(fee_rate=0.01), 600 * 0.99 - 500 * 1.01),
    ],
)
def test_book_walk_respects_settings(spark, chosen, profit):
    unsorted_book = make_book("binance", NOON_MS, [], [(125, 9), (100, 9)])

    opportunities_df = opportunities(
        spark,
        unsorted_book,
        make_single_level_book("kraken", NOON_MS + 2, 250),
        make_single_level_book("kraken", NOON_MS + 1, 150),
        chosen=chosen,
    )

    assert_rows_equal(opportunities_df.select("profit_depth_500_usdt"), [(profit,)])


def test_computes_optimal_and_breakeven_sizes(spark):
    lines_df = make_lines_df(
        spark,
        make_book("binance", NOON_MS, [], [(104, 9), (100, 2)]),
        make_book("kraken", NOON_MS, [(100, 9), (103, 3)], []),
    )
    pairs_df = books.book_pairs(books.read_books(lines_df))

    assert_rows_equal(
        books.compute_optimal_sizes(pairs_df).select(
            "base_qty", "cost_usdt", "profit_usdt"
        ),
        [(2.0, 200.0, 6.0)],
    )
    assert_rows_equal(
        books.compute_breakeven_sizes(pairs_df).select("book_qty", "breakeven_qty"),
        [(11.0, 4.25)],
    )


def test_confirmation_window_spans_same_second_through_horizon(spark):
    opportunities_df = opportunities(
        spark,
        make_single_level_book("binance", NOON_MS + 500, 99),
        make_single_level_book("kraken", NOON_MS + 600, 110),
    )
    buys = [
        make_trade("binance", NOON_MS + ms, "buy") for ms in (-1, 0, 20_999, 21_000)
    ]
    sells = [make_trade("kraken", NOON_MS + 5_000, "sell", qty=3)] * 2
    lines_df = make_lines_df(
        spark,
        *buys,
        *sells,
        make_trade("kraken", NOON_MS, "buy"),
        make_trade("binance", NOON_MS + 1, "sell"),
    )
    distinct_trades_df = trades.distinct_trades(trades.read_trades(lines_df))

    combinations_df = confirmation.join_bucket_combinations(
        opportunities_df, trades.aggregate_trades_per_second(lines_df)
    )
    activity_df = confirmation.summarize_confirmed_activity(
        opportunities_df, distinct_trades_df
    )
    unconfirmed_df = confirmation.find_unconfirmed(
        opportunities_df, distinct_trades_df, Settings(horizon_sec=4)
    )

    assert_rows_equal(
        combinations_df.selectExpr("buy_trade_sec - time_sec", "sell_trade_qty"),
        [(0, 6.0), (20, 6.0)],
    )
    assert_rows_equal(
        activity_df.select("buy_trade_count", "sell_trade_qty"), [(2, 3.0)]
    )
    assert_rows_equal(
        unconfirmed_df.select("missing_leg", "buy_wait_sec", "sell_wait_sec"),
        [("sell", 0, 5)],
    )
