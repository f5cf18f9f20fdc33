"""Deduplicate order books to one per second, pair them across venues and simulate fills for an order size.

A *pair* is a row with ``symbol`` and the structs ``a`` and ``b``, one book from each venue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstick.frames import (
    all_not_null,
    derive,
    with_columns_once,
    struct_of,
    aggregate_by,
)
from crosstick.functions import clock, routes
from crosstick.functions.books import (
    sum_levels,
    buy_walk,
    is_valid_level,
    match_ladders,
    sell_walk,
    filter_valid_levels,
)
from crosstick.functions.values import EPSILON, double_literal
from crosstick.settings import DEFAULTS, Settings
from crosstick.sources.events import parse_market_events, parse_lines

SIDES = ("bids", "asks")

BOOK_STRUCT = struct_of(["msg_id", "ts_ms", "input_dt", *SIDES])

_BEST_BID = "array_max(bids.price)"
_BEST_ASK = "array_min(asks.price)"

# Floating-point tolerance for comparing a sum over many levels with a target.
TOLERANCE = "1e-6"


def explode_levels(lines: DataFrame) -> DataFrame:
    """Explode books into one row per message, side and price level, with levels numbered from 1."""
    messages = aggregate_by(lines, ["msg_id"], line="first(line)")
    books = parse_lines(messages, ["exchange", "symbol", "ts_ingest_ms", *SIDES])
    header_columns = ["exchange", "symbol", "ts_ingest_ms"]
    sides = books.selectExpr(
        "msg_id",
        *header_columns,
        "stack(2, 'bid', bids, 'ask', asks) AS (side, levels)",
    )
    levels = sides.selectExpr(
        "msg_id", "side", *header_columns, "posexplode(levels) AS (position, level)"
    )
    return levels.selectExpr(
        "msg_id",
        "side",
        "position + 1 AS level_no",
        *header_columns,
        "level.*",
        f"{is_valid_level('level')} AS usable",
    )


def read_unfiltered_books(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse order books, keeping all levels, including invalid ones."""
    return parse_market_events(lines, SIDES, settings)


def read_books(
    lines: DataFrame, settings: Settings = DEFAULTS, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Parse order books, keeping the valid levels of the requested sides. Duplicates are not removed."""
    ladders = {side: filter_valid_levels(side) for side in sides}
    if settings.sort_levels:
        ladders = {
            side: f"sort_array({levels}, {side == 'asks'})"
            for side, levels in ladders.items()
        }
    return derive(parse_market_events(lines, sides, settings), **ladders)


def _dedup_aggregate(value: str, settings: Settings) -> str:
    return f"min_by({value}, struct({'-ts_ms' if settings.keep_last_book else 'ts_ms'}, msg_id))"


def deduplicate_books(
    books: DataFrame,
    settings: Settings = DEFAULTS,
    per_day: bool = False,
    carry: Sequence[str] = SIDES,
) -> DataFrame:
    """Keep one book per venue, symbol and second, with the ``carry`` columns and the row count in ``copies``."""
    keys = ["exchange", "symbol", "time_sec", *(["input_dt"] if per_day else [])]
    book = struct_of(["msg_id", "ts_ms", *carry])
    return aggregate_by(
        books, keys, book=_dedup_aggregate(book, settings), copies="count(*)"
    ).selectExpr(*keys, "book.*", "copies")


def compute_book_metrics(
    books: DataFrame, settings: Settings, /, **metrics: str
) -> DataFrame:
    """Compute metrics for each distinct book. They are evaluated before deduplication to avoid shuffling levels."""
    return deduplicate_books(derive(books, **metrics), settings, carry=list(metrics))


def count_levels(books: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the bid and ask levels of each distinct book."""
    return compute_book_metrics(
        books,
        settings,
        bid_levels="bigint(size(bids))",
        ask_levels="bigint(size(asks))",
    )


def get_top_of_book(books: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``best_bid`` and ``best_ask`` for each distinct book that has both."""
    best_prices = compute_book_metrics(
        books, settings, best_bid=_BEST_BID, best_ask=_BEST_ASK
    )
    return best_prices.filter(all_not_null("best_bid", "best_ask"))


def book_pairs(
    books: DataFrame, settings: Settings = DEFAULTS, within: Sequence[str] = ()
) -> DataFrame:
    """Pair the venues' books by symbol, second and the ``within`` columns, dropping incomplete pairs.

    A single aggregation deduplicates and pairs the books, so they are shuffled once. A pair's
    ``input_dt`` is the later of its two books' archive dates.
    """
    pairs = aggregate_by(
        books.filter(routes.is_compared_venue(settings)),
        ["symbol", "time_sec", *within],
        a=f"{_dedup_aggregate(BOOK_STRUCT, settings)} FILTER (WHERE {routes.is_first_venue(settings)})",
        b=f"{_dedup_aggregate(BOOK_STRUCT, settings)} FILTER (WHERE {routes.is_second_venue(settings)})",
    )
    return derive(
        pairs.filter(all_not_null("a", "b")),
        input_dt="greatest(a.input_dt, b.input_dt)",
    )


def is_crossed(buy: str, sell: str) -> str:
    """Build a SQL predicate that is true when the best bid of ``sell`` exceeds the best ask of ``buy``."""
    return (
        f"coalesce(array_max({sell}.bids.price) > array_min({buy}.asks.price), false)"
    )


def walk_routes(
    pairs: DataFrame, settings: Settings = DEFAULTS, notional: str | None = None
) -> DataFrame:
    """Simulate buying the notional on one venue and selling that quantity on the other, in both directions.

    Adds the better route's metrics and ``profitable``. ``notional`` may name a column that
    overrides the setting. Stateless, so it also works on streaming DataFrames.
    """
    budget = notional or double_literal(settings.notional)
    with_buys = derive(
        pairs, a_buy=buy_walk("a.asks", budget), b_buy=buy_walk("b.asks", budget)
    )
    with_sells = with_columns_once(
        with_buys,
        b_sell=sell_walk("b.bids", "a_buy.base_qty"),
        a_sell=sell_walk("a.bids", "b_buy.base_qty"),
    )
    forward_profit = routes.net_of_fees(
        "b_sell.revenue", "a_buy.cost_used", settings.fee_rate
    )
    backward_profit = routes.net_of_fees(
        "a_sell.revenue", "b_buy.cost_used", settings.fee_rate
    )
    best_routes = derive(
        derive(
            with_sells,
            forward=routes.is_forward_better(forward_profit, backward_profit),
        ),
        buy="if(forward, a_buy, b_buy)",
        sell="if(forward, b_sell, a_sell)",
        profit=f"if(forward, {forward_profit}, {backward_profit})",
    )
    return best_routes.selectExpr(
        *pairs.columns,
        "forward",
        f"{routes.direction(settings, routes.BOOK_ARROW)} AS direction",
        "buy.cost_used AS cost_used_usdt",
        "buy.base_qty",
        "buy.vwap_buy",
        "buy.levels_buy",
        "sell.revenue AS revenue_usdt",
        "sell.vwap_sell",
        "sell.levels_sell",
        "sell.unsold_qty",
        "try_divide(100 * profit, buy.cost_used) AS roi_depth_500_pct",
        "profit AS profit_depth_500_usdt",
        f"profit > {EPSILON} AS profitable",
    )


def find_profitable_routes(
    pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pairs whose better route is profitable. Uncrossed pairs never are, so they are filtered out first."""
    return walk_routes(
        pairs.filter(f"{is_crossed('a', 'b')} OR {is_crossed('b', 'a')}"), settings
    ).filter("profitable")


def find_depth_opportunities(
    books: DataFrame, settings: Settings = DEFAULTS, per_day: bool = False
) -> DataFrame:
    """Find the seconds in which walking both books for the notional is profitable."""
    opportunities = find_profitable_routes(
        book_pairs(books, settings, ["input_dt"] if per_day else []), settings
    )
    return opportunities.selectExpr("*", *clock.SECOND_LABELS).drop(
        "a", "b", "profitable"
    )


def simulate_buy_fills(books: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Simulate a market buy for the notional against each distinct book."""
    fills = compute_book_metrics(
        books, settings, fill=buy_walk("asks", double_literal(settings.notional))
    )
    return fills.selectExpr("exchange", "symbol", "time_sec", "fill.*")


def simulate_sell_fills(books: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Simulate a market sell against each distinct book, sized as the notional divided by its first bid price."""
    offered_qty = (
        f"coalesce({double_literal(settings.notional)} / get(bids, 0).price, 0D)"
    )
    fills = compute_book_metrics(
        books, settings, offered_qty=offered_qty, fill=sell_walk("bids", offered_qty)
    )
    return fills.selectExpr("exchange", "symbol", "time_sec", "offered_qty", "fill.*")


def _get_crossed_ladders(pairs: DataFrame, settings: Settings) -> DataFrame:
    both_routes = pairs.selectExpr(
        "symbol",
        "time_sec",
        "stack(2, true, a, b, false, b, a) AS (forward, buy, sell)",
    )
    return both_routes.filter(is_crossed("buy", "sell")).selectExpr(
        "symbol",
        "time_sec",
        f"{routes.direction(settings, routes.BOOK_ARROW)} AS direction",
        "sort_array(buy.asks) AS asks",
        "sort_array(sell.bids, false) AS bids",
    )


def compute_optimal_sizes(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each crossed route's profit-maximizing order size by matching levels while the bid exceeds the ask."""
    matched = derive(
        _get_crossed_ladders(pairs, settings),
        best=match_ladders("asks", "bids", spend_profit=False),
    )
    return matched.selectExpr(
        "symbol",
        "time_sec",
        "direction",
        "best.qty AS base_qty",
        "best.cost AS cost_usdt",
        "best.profit AS profit_usdt",
        "try_divide(100 * best.profit, best.cost) AS roi_pct",
    )


def compute_breakeven_sizes(
    pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the largest order size that at least breaks even for each crossed route."""
    matched = derive(
        _get_crossed_ladders(pairs, settings),
        even=match_ladders("asks", "bids", spend_profit=True),
        book_qty=f"least({sum_levels('asks', 'level.qty')}, {sum_levels('bids', 'level.qty')})",
    )
    return matched.selectExpr(
        "symbol",
        "time_sec",
        "direction",
        "book_qty",
        "if(even.stopped, least(even.qty, book_qty), book_qty) AS breakeven_qty",
        "even.cost AS breakeven_cost_usdt",
    )


def compute_liquidity_bands(
    books: DataFrame, bands_bps: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the notional depth of distinct two-sided books, per market and band around the mid price."""
    in_band_notional = f"if(10000 * abs(level.price - mid) / mid <= band + {TOLERANCE}, level.price * level.qty, 0D)"
    depth_struct = struct_of(
        [
            "band AS band_bps",
            *(f"{sum_levels(side, in_band_notional)} AS {side}_usdt" for side in SIDES),
        ]
    )
    bands = (
        f"transform(array({', '.join(map(str, bands_bps))}), band -> {depth_struct})"
    )
    with_mid = derive(books, mid=f"({_BEST_BID} + {_BEST_ASK}) / 2")
    band_depths = compute_book_metrics(
        with_mid, settings, bands=f"if(mid IS NULL, NULL, {bands})"
    )
    return aggregate_by(
        band_depths.selectExpr("exchange", "symbol", "inline(bands)"),
        ["exchange", "symbol", "band_bps"],
        books="count(*)",
        mean_bid_usdt="avg(bids_usdt)",
        mean_ask_usdt="avg(asks_usdt)",
        deep_books=f"count_if(least(bids_usdt, asks_usdt) > {double_literal(settings.notional)} - {TOLERANCE})",
    )


def count_book_violations(
    unfiltered_books: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the distinct books that violate each assumption of the fill simulation, per market."""
    cleaned = derive(
        unfiltered_books,
        listed="size(bids) + size(asks)",
        bids=filter_valid_levels("bids"),
        asks=filter_valid_levels("asks"),
    )
    violations = {
        "side_missing": "size(bids) = 0 OR size(asks) = 0",
        "bad_level": "size(bids) + size(asks) < listed",
        "unsorted": "asks.price != sort_array(asks.price) OR bids.price != sort_array(bids.price, false)",
        "price_repeated": " OR ".join(
            f"size(array_distinct({side}.price)) < size({side})" for side in SIDES
        ),
        "crossed": f"{_BEST_BID} > {_BEST_ASK}",
        "thin": f"{sum_levels('asks', 'level.price * level.qty')} < {double_literal(settings.notional)} - {TOLERANCE}",
    }
    counts = {name: f"count_if({name})" for name in violations}
    return aggregate_by(
        compute_book_metrics(cleaned, settings, **violations),
        ["exchange", "symbol"],
        books="count(*)",
        **counts,
    )
