"""Tests that compare queries on small synthetic inputs with hand-computed results."""

import math
from datetime import date

import pytest

from crosstick.plans.catalog import QUERIES
from tests.builders import (
    MONDAY,
    MONDAY_MS,
    NOON_MS,
    SYMBOL,
    make_book,
    messages,
    make_quote,
    make_trade,
    write_captures,
)
from tests.comparing import assert_rows_equal
from tests.overlap import submit_test_cases

T = NOON_MS
SEC = NOON_MS // 1_000
DAY = date.fromisoformat(MONDAY)
A = "binance"
B = "kraken"
FORWARD = "Binance->Kraken"


def make_quotes_per_second(a_mids, b_mids) -> dict:
    """Build one zero-spread quote per venue per second from the given mid prices."""
    mids = (
        (venue, second, mid)
        for venue, venue_mids in ((A, a_mids), (B, b_mids))
        for second, mid in enumerate(venue_mids)
    )
    return {
        "raw_bbo": [
            make_quote(venue, T + 1_000 * second, mid, mid)
            for venue, second, mid in mids
        ]
    }


# Two units can briefly be bought at 100 and sold at 100.1. The second quote arrives one second late.
QUOTES = {
    "raw_bbo": [
        make_quote(A, T, 98, 100, ask_qty=2),
        make_quote(B, T + 200, 100.1, 102.9, bid_qty=3, delay_ms=1_000),
        make_quote(B, T + 1_200, 99, 101),
        make_quote("ondrava", T + 300, 105, 106),
    ]
}
# A notional of 500 buys 4 at 100 and 0.8 at 125, which sell at 120 for 576. Two seconds later the books do not cross.
BOOKS = {
    "raw_depth": [
        make_book(A, T, [(99, 1)], [(100, 4), (125, 4)]),
        make_book(B, T + 500, [(120, 10)], [(121, 1)]),
        *(make_book(venue, T + 2_000, [(99, 1)], [(100, 9)]) for venue in (A, B)),
    ],
    "raw_trades": [
        *(make_trade(A, T + ms, "buy", qty=3) for ms in (100, 900)),
        make_trade(B, T + 5_999, "sell", qty=1.2),
    ],
}
TRADES = {
    "raw_bbo": [make_quote(A, T, 99, 101)],
    "raw_trades": [
        make_trade(A, T + 1, "buy", trade_id="7", price=102, qty=1),
        make_trade(A, T + 2_000, "sell", trade_id="10", price=99, qty=3),
        make_trade(A, T + 2_001, "buy", trade_id="11", price=101, qty=1),
    ],
}
FEED = {
    "raw_bbo": [
        *(make_quote(A, T + ms, 99, 101) for ms in (0, 3_000, 8_001)),
        make_quote(B, T + 4_000, 99, 101),
    ]
}
EXPECTED_BAR = (102.0, 102.0, 99.0, 101.0, 3, 5.0, 2.0, 100.0)

CASES = {
    "venue_spreads": (
        QUOTES,
        [
            (
                SYMBOL,
                SEC,
                99.0,
                101.5,
                2.0,
                2.8,
                25_000 / 99,
                FORWARD,
                100.0,
                100.1,
                0.1,
                2.0,
                0.1,
            )
        ],
    ),
    "bbo_asof_signals": (
        QUOTES,
        [(SYMBOL, T + 200, FORWARD, 100.0, 100.1, 2.0, 0.2, 0.1, 200)],
    ),
    "multi_venue_best_route": (
        QUOTES,
        [(SYMBOL, SEC, 3, A, "ondrava", 100.0, 105.0, 1.0, 5.0, 5.0)],
    ),
    "venue_coverage": (QUOTES, [(SYMBOL, DAY, 1, 0, 1, 0.5)]),
    "false_signal_causes": (QUOTES, [(SYMBOL, "bad_tick", 1, 0.2, 0.1)]),
    "backtest_fee_sweep": (
        QUOTES,
        [
            (SYMBOL, 0, 1, 1, 0.2, 200.0, 0.1),
            (SYMBOL, 1, 1, 1, 0.15998, 200.02, 15.998 / 200.02),
            (SYMBOL, 2, 1, 1, 0.11996, 200.04, 11.996 / 200.04),
            *((SYMBOL, fee, 1, 0, 0.0, 0.0, None) for fee in (5, 10)),
        ],
    ),
    "backtest_execution_delay": (
        QUOTES,
        [
            *((SYMBOL, delay, 1, 1, 1, 0.2, 0.2, 0.0) for delay in (100, 500)),
            (SYMBOL, 1_000, 1, 1, 0, 0.2, 0.0, 2.0),
            (SYMBOL, 5_000, 1, 0, 0, 0.0, 0.0, 0.0),
        ],
    ),
    "backtest_lateness_sweep": (
        QUOTES,
        [
            (SYMBOL, 500, 1, 0, 0.0),
            *(
                (SYMBOL, ms, 1, 1, 1.0)
                for ms in (2_000, 5_000, 20_000, 60_000, 600_000)
            ),
        ],
    ),
    "backtest_notional_sweep": (
        BOOKS,
        [
            (SYMBOL, 100, 2, 1, 0, 100.0, 20.0, 2.0),
            (SYMBOL, 500, 2, 1, 0, 500.0, 76.0, 3.0),
            *(
                (SYMBOL, notional, 2, 1, 1, 900.0, 60.0, 3.0)
                for notional in (2_500, 10_000)
            ),
        ],
    ),
    "backtest_horizon_sweep": (
        BOOKS,
        [
            *((SYMBOL, sec, 1, 0, 0.0, 0.0) for sec in (0, 1)),
            *((SYMBOL, sec, 1, 1, 1.0, 76.0) for sec in (5, 10, 20, 60)),
        ],
    ),
    "confirm_fill_time": (
        BOOKS,
        [(f"{SYMBOL}|{T}", SYMBOL, 4.8, 900, None, False, 0.25)],
    ),
    "opportunity_funnel": (BOOKS, [(SYMBOL, DAY, 2, 1, 1, 1, 1, 575.424 - 500.5)]),
    "top_opportunities": (
        BOOKS,
        [(DAY, 1, f"{SYMBOL}|{T}", SYMBOL, "Binance -> Kraken", 15.2, 76.0, 1.0)],
    ),
    "book_liquidity_bands": (
        {
            "raw_depth": [
                make_book(A, T, [(99.5, 10), (99.9, 1)], [(100.1, 2), (101, 5)])
            ]
        },
        [
            (A, SYMBOL, 5, 1, 0.0, 0.0, 0),
            *((A, SYMBOL, band, 1, 99.9, 200.2, 0) for band in (10, 25)),
            (A, SYMBOL, 100, 1, 1_094.9, 705.2, 1),
        ],
    ),
    "book_quality": (
        {
            "raw_depth": [
                make_book(A, T, [(99, 1), (101, 1)], [(100, 3)] * 2),
                make_book(A, T + 1_000, [(99, 1)], [(100, 0)]),
            ]
        },
        [(A, SYMBOL, 2, 1, 1, 1, 1, 1, 1)],
    ),
    "bbo_depth_agreement": (
        {
            "raw_depth": [
                make_book(A, T, [(99, 1)], [(101, 1)]),
                make_book(B, T, [(99, 1)], [(101, 1)]),
            ],
            "raw_bbo": [
                make_quote(A, T - 400, 98, 103),
                make_quote(A, T + 400, 99, 101),
                make_quote(B, T + 1_001, 99, 101),
            ],
        },
        [
            (A, SYMBOL, SEC, 99.0, 101.0, -400, 1.0, -2.0),
            (B, SYMBOL, SEC, 99.0, 101.0, None, None, None),
        ],
    ),
    "trade_bars": (
        TRADES,
        [
            (A, SYMBOL, *window, *EXPECTED_BAR)
            for window in ((60, T), (3_600, T), (86_400, MONDAY_MS))
        ],
    ),
    "trade_effective_spread": (
        TRADES,
        [(A, SYMBOL, DAY, 3, 2, 1, (400 + 3 * 200) / 4, 200.0)],
    ),
    "missed_trades": (TRADES, [(A, SYMBOL, 8, 9, 2)]),
    "feed_gaps": (FEED, [(A, SYMBOL, T + 3_000, T + 8_001, 5_001, 1)]),
    "frozen_quotes": (FEED, [(A, SYMBOL, T, T + 3_000, 2, 99.0, 101.0)]),
    "time_weighted_spread": (
        {
            "raw_bbo": [
                make_quote(A, T - 4_000, 99, 101),
                make_quote(A, T - 1_000, 199, 201),
            ]
        },
        [
            (A, SYMBOL, T - 60_000, 4_000, 125.0, 175.0),
            (A, SYMBOL, T, 4_000, 200.0, 100.0),
        ],
    ),
    "price_spikes": (
        make_quotes_per_second([100, 99, 150, 101, 100, 103], []),
        [(A, SYMBOL, T + 5_000, 103.0, 5, 100.0, 3.0)],
    ),
    "opportunity_episodes": (
        make_quotes_per_second([100] * 6, [101, 100, 103, 100, 100, 102]),
        [
            (SYMBOL, FORWARD, SEC, SEC + 2, 2, 3.0, 1.0),
            (SYMBOL, FORWARD, SEC + 5, SEC + 5, 1, 2.0, 2.0),
        ],
    ),
    # With venue A at 10,000, one price unit equals one basis point.
    "gap_zscore_alerts": (
        make_quotes_per_second([10_000] * 11, [10_001, 10_003] * 5 + [10_012]),
        [(SYMBOL, SEC + 10, 12.0, 10, 2.0, math.sqrt(10) / 3, 3 * math.sqrt(10))],
    ),
    # The next gap is 4 in two of six cases after a gap of 0, and in four of six after a gap of 4.
    "gap_reversion_fit": (
        make_quotes_per_second(
            [10_000] * 13, ([10_000] * 3 + [10_004] * 3) * 2 + [10_000]
        ),
        [(SYMBOL, 12, 4 / 3, 1 / 3, math.sqrt(32) / 3, math.log(2) / math.log(3))],
    ),
    # Venue B lags venue A by one second, so it repeats each move just as A reverses it.
    "venue_lead_lag": (
        make_quotes_per_second([1_000, 1_001] * 6, [1_001, 1_000] * 6),
        [(SYMBOL, -1, 10, 1.0), (SYMBOL, 0, 11, -1.0), (SYMBOL, 1, 10, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def small_runs(request, spark, tmp_path_factory):
    def run_query(name: str):
        tables = {table: messages(*events) for table, events in CASES[name][0].items()}
        return QUERIES[name](
            spark, write_captures(tmp_path_factory.mktemp(name), **tables)
        ).toArrow()

    yield from submit_test_cases(request, "name", run_query)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(small_runs, name):
    assert_rows_equal(small_runs[name].result(), CASES[name][1])
