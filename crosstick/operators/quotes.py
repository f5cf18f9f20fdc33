"""Best bid and offer: cleaning quotes, pairing the venues and pricing the better route.

A *pair* is a row with ``symbol`` and the structs ``a`` and ``b``, one quote from each venue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstick.frames import (
    max_row_per_key,
    derive,
    replicate_rows,
    struct_of,
    aggregate_by,
)
from crosstick.functions import clock, routes
from crosstick.functions.values import EPSILON, snap_to_zero, double_literal, quoted
from crosstick.operators.timeline import BLOCK_MS, range_join, assign_time_blocks, over
from crosstick.settings import DEFAULTS, Settings
from crosstick.sources.events import parse_market_events
from crosstick.sources.schemas import QUOTE_FIELDS

IS_VALID_QUOTE = "coalesce(bid_price > 0 AND bid_qty > 0 AND ask_qty > 0 AND bid_price <= ask_price, false)"

QUOTE_STRUCT = struct_of(["ts_ms", *QUOTE_FIELDS])


def read_quotes(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Typed quotes, repeats included."""
    return parse_market_events(lines, QUOTE_FIELDS, settings)


def deduplicate_quotes(quotes: DataFrame, per_day: bool = False) -> DataFrame:
    """The first message with a bid for each venue, symbol and millisecond.

    ``copies`` counts the candidates, and ``sound`` tells whether the kept quote is complete,
    positive and not crossed. With ``per_day`` each archive day is looked at by itself.
    """
    keys = ["exchange", "symbol", "ts_ms", *(["input_dt"] if per_day else [])]
    # Column by column, the buffers stay fixed-width and the aggregation hash-based.
    kept = {
        name: f"min_by({name}, msg_id)"
        for name in ("input_dt", *QUOTE_FIELDS)
        if name not in keys
    }
    first = aggregate_by(
        quotes.filter("bid_price IS NOT NULL"),
        keys,
        msg_id="min(msg_id)",
        **kept,
        copies="count(*)",
    )
    return derive(first, time_sec=clock.to_epoch_second("ts_ms"), sound=IS_VALID_QUOTE)


def sound_quotes(quotes: DataFrame) -> DataFrame:
    """The distinct quotes that prices can be computed from."""
    return (
        deduplicate_quotes(quotes)
        .filter("sound")
        .selectExpr("exchange", "symbol", "ts_ms", "time_sec", *QUOTE_FIELDS)
    )


def add_best_route(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the route with the higher return and its prices, size and profit, profitable or not."""
    chosen = derive(
        pairs,
        forward=routes.is_forward_better(
            routes.roi_pct("a", "b"), routes.roi_pct("b", "a")
        ),
    )
    priced = derive(
        chosen,
        direction=routes.direction(settings, routes.QUOTE_ARROW),
        buy_price="if(forward, a.ask_price, b.ask_price)",
        sell_price="if(forward, b.bid_price, a.bid_price)",
        trade_qty=f"if(forward, {routes.volume('a', 'b')}, {routes.volume('b', 'a')})",
        roi_pct=f"if(forward, {routes.roi_pct('a', 'b')}, {routes.roi_pct('b', 'a')})",
    )
    margin = routes.net_of_fees("sell_price", "buy_price", settings.fee_rate)
    return derive(
        priced,
        profit_usdt=f"trade_qty * {margin}",
        net_roi_pct=f"try_divide(100 * {margin}, buy_price * {double_literal(1 + settings.fee_rate)})",
    )


def find_opportunities_per_second(
    quotes: DataFrame, settings: Settings = DEFAULTS, per_day: bool = False
) -> DataFrame:
    """Every pair of distinct quotes from the same second whose better route has a positive return.

    Distinct quotes differ in their millisecond, so a second holds at most 1000 per venue, however
    often they were sent. A pair's ``input_dt`` is the archive day on which it became complete.
    """
    distinct = deduplicate_quotes(
        quotes.filter(routes.is_compared_venue(settings)), per_day
    )
    quote = struct_of(["input_dt", "ts_ms", "sound", *QUOTE_FIELDS])
    same_second = (
        f"OVER (PARTITION BY symbol, time_sec{', input_dt' if per_day else ''})"
    )

    def of_others(aggregate: str, value: str) -> str:
        return f"{aggregate}(if({routes.is_second_venue(settings)}, {value}, NULL)) {same_second}"

    firsts = derive(
        distinct,
        others=of_others("collect_list", quote),
        best_bid=of_others("max", "bid_price"),
        best_ask=of_others("min", "ask_price"),
    ).filter(routes.is_first_venue(settings))
    # A quote gets partners only if it crosses the other venue's best prices of the second. A
    # negative ask turns a return's sign around, so it rules nothing out.
    promising = firsts.filter(
        "ask_price < best_bid OR bid_price > best_ask OR least(ask_price, best_ask) < 0"
    )
    pairs = promising.selectExpr(
        "symbol", "time_sec", f"{quote} AS a", "explode(others) AS b"
    )
    found = add_best_route(pairs, settings).filter("roi_pct > 0")
    return found.selectExpr(
        "*",
        *clock.SECOND_LABELS,
        "a.ts_ms AS a_ts_ms",
        "b.ts_ms AS b_ts_ms",
        "greatest(a.input_dt, b.input_dt) AS input_dt",
    )


def join_quotes_within_window(
    quotes: DataFrame, settings: Settings = DEFAULTS, merge_resent: bool = False
) -> DataFrame:
    """Pairs of messages at most ``window_ms`` apart, as the live job matches them.

    Copies of a message are counted instead of joined: each side has its number of ``copies``
    and, where the arrival is known, its least ``delay_ms``. With ``merge_resent``, an equal quote
    under a later message number counts as a copy too.
    """
    merged = {"msg_id": "min(msg_id)", "copies": "count(*)"}
    if "arrived_at" in quotes.columns:
        merged["delay_ms"] = f"min({clock.delay_ms('ts_ms')})"
    # The sides are told apart by an aggregate, so that they share one parse and shuffle.
    messages = aggregate_by(
        quotes.filter(routes.is_compared_venue(settings)),
        [
            "exchange",
            "symbol",
            "ts_ms",
            *QUOTE_FIELDS,
            *([] if merge_resent else ["msg_id AS message"]),
        ],
        on_first=f"bool_or({routes.is_first_venue(settings)})",
        **merged,
    )
    quote = struct_of(["ts_ms", *QUOTE_FIELDS, *merged])
    first = messages.filter("on_first").selectExpr("symbol", f"{quote} AS a")
    second = messages.filter("NOT on_first").selectExpr("symbol", f"{quote} AS b")
    return range_join(
        first,
        second,
        ["symbol"],
        ("a.ts_ms", "b.ts_ms"),
        (-settings.window_ms, settings.window_ms),
    )


def compute_pair_signals(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The live rule: keep the pairs that earn something after fees. Works on streams too.

    Direction, return and ``exec_volume`` describe the route with the higher return. The profit
    is that of the route that earns more, which is another one only if a quote is crossed or has
    a negative size; ``consistent_signals`` rules that out.
    """
    priced = add_best_route(pairs, settings).withColumnRenamed(
        "trade_qty", "exec_volume"
    )
    if not settings.consistent_signals:
        forward = routes.profit("a", "b", settings.fee_rate)
        backward = routes.profit("b", "a", settings.fee_rate)
        priced = derive(
            priced,
            profit_usdt=f"if({routes.is_forward_better(forward, backward)}, {forward}, {backward})",
        )
    return priced.filter(f"profit_usdt > {EPSILON}")


def compute_interval_signals(
    quotes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The live rule over all quotes, whenever they arrived. Every copy of a message signals again."""
    signals = compute_pair_signals(
        join_quotes_within_window(quotes.drop("arrived_at"), settings), settings
    ).selectExpr(
        "symbol",
        *(
            f"{venue}.{field} AS {venue}_{field}"
            for field in ("msg_id", "ts_ms")
            for venue in "ab"
        ),
        "direction",
        "exec_volume",
        "profit_usdt",
        "roi_pct",
        "a.copies * b.copies AS copies",
    )
    return replicate_rows(signals, "copies")


def compute_storable_signals(
    pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The signals that can be shown, which one without a return cannot."""
    return compute_pair_signals(pairs, settings).filter("roi_pct IS NOT NULL")


def build_signal_candidates(
    pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Storable signals, timed by the first venue's quote. Those with one symbol and time compete for a key."""
    return compute_storable_signals(pairs, settings).selectExpr(
        "symbol",
        "a.ts_ms AS ts_ms",
        "direction",
        "exec_volume",
        "profit_usdt",
        "roi_pct",
        "a.msg_id AS a_msg_id",
        "b.msg_id AS b_msg_id",
    )


def select_best_signals(
    candidates: DataFrame, profit: str = "profit_usdt"
) -> DataFrame:
    """For each rowkey the most profitable candidate; among equals, that of the earliest messages."""
    best = max_row_per_key(
        candidates, ["symbol", "ts_ms"], [profit, "~a_msg_id", "~b_msg_id"]
    )
    return derive(
        best,
        rowkey=clock.rowkey("symbol", "ts_ms"),
        readable_time=clock.format_utc_timestamp("ts_ms"),
    )


def replay_signals(quotes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """What the live job's keyed table holds after it has seen these quotes, computed in batch."""
    timely = quotes.filter(clock.is_on_time("ts_ms", settings.lateness_ms))
    return select_best_signals(
        build_signal_candidates(
            join_quotes_within_window(timely, settings, merge_resent=True), settings
        )
    )


def compute_spreads_per_second(
    quotes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One row per symbol and second in which both venues have a sound quote, from their last ones."""
    sound = sound_quotes(quotes.filter(routes.is_compared_venue(settings)))
    venues = {
        "a": routes.is_first_venue(settings),
        "b": routes.is_second_venue(settings),
    }
    latest = {
        f"{venue}_{name}": f"max_by({name}, ts_ms) FILTER (WHERE {on_venue})"
        for venue, on_venue in venues.items()
        for name in QUOTE_FIELDS
    }
    both = aggregate_by(sound, ["symbol", "time_sec"], **latest).filter(
        "a_bid_price > 0 AND b_bid_price > 0"
    )
    pairs = both.selectExpr(
        "symbol",
        "time_sec",
        *(
            f"{struct_of(f'{venue}_{name} AS {name}' for name in QUOTE_FIELDS)} AS {venue}"
            for venue in venues
        ),
    )
    return derive(
        add_best_route(pairs, settings),
        a_mid=routes.mid_price("a"),
        b_mid=routes.mid_price("b"),
        a_spread="a.ask_price - a.bid_price",
        b_spread="b.ask_price - b.bid_price",
        gap_bps=snap_to_zero(routes.gap_bps("a", "b")),
        cross_spread="sell_price - buy_price",
    ).drop("a", "b")


def compute_asof_signals(
    quotes: DataFrame, settings: Settings = DEFAULTS, look_ahead_ms: Sequence[int] = ()
) -> DataFrame:
    """The moments at which the two venues' latest sound quotes cross, neither older than ``window_ms``.

    For backtests, ``later`` lists ``struct<delay_ms, a, b>``: the latest quotes after each of the
    delays in ``look_ahead_ms``.
    """
    sound = sound_quotes(quotes.filter(routes.is_compared_venue(settings)))
    blocks = assign_time_blocks(
        sound,
        "ts_ms",
        BLOCK_MS,
        back=settings.window_ms,
        ahead=max(look_ahead_ms, default=0),
    )
    marked = derive(
        blocks,
        a_given=f"if({routes.is_first_venue(settings)}, {QUOTE_STRUCT}, NULL)",
        b_given=f"if({routes.is_second_venue(settings)}, {QUOTE_STRUCT}, NULL)",
    )

    def latest(venue: str, delay: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {delay} FOLLOWING"
        return f"last({venue}_given, true) {over(['symbol', 'block'], 'ts_ms', frame)}"

    known = {"a": latest("a", 0), "b": latest("b", 0)}
    if look_ahead_ms:
        moments = (
            f"struct({ms} AS delay_ms, {latest('a', ms)} AS a, {latest('b', ms)} AS b)"
            for ms in look_ahead_ms
        )
        known["later"] = f"array({', '.join(moments)})"
    # Where both venues quote in one millisecond, the first venue's row stands for the moment.
    instants = derive(marked, **known).filter(
        "own AND (a_given IS NOT NULL OR a.ts_ms < ts_ms)"
    )
    pairs = instants.filter("b IS NOT NULL").selectExpr(
        "symbol", "ts_ms", *known, "ts_ms - least(a.ts_ms, b.ts_ms) AS age_ms"
    )
    return add_best_route(
        pairs.filter(f"age_ms <= {settings.window_ms}"), settings
    ).filter("sell_price > buy_price")


def find_best_routes(quotes: DataFrame, venues: Sequence[str]) -> DataFrame:
    """Among any number of venues, where to buy and where to sell in each second, if that pays.

    Ties go to the alphabetically first venue.
    """
    ranked = sorted(venues)
    sound = sound_quotes(quotes.filter(quotes["exchange"].isin(ranked)))
    offer = struct_of(["exchange", *QUOTE_FIELDS])
    latest = ", ".join(
        f"max_by({offer}, ts_ms) FILTER (WHERE exchange = {quoted(venue)})"
        for venue in ranked
    )
    seconds = aggregate_by(
        sound, ["symbol", "time_sec"], offers=f"array_compact(array({latest}))"
    )
    best = derive(
        seconds,
        buy="reduce(offers, offers[0], (best, next) -> if(next.ask_price < best.ask_price, next, best))",
        sell="reduce(offers, offers[0], (best, next) -> if(next.bid_price > best.bid_price, next, best))",
    )
    return best.filter(
        "array_max(offers.bid_price) > array_min(offers.ask_price)"
    ).selectExpr(
        "symbol",
        "time_sec",
        "size(offers) AS venues",
        "buy.exchange AS buy_exchange",
        "sell.exchange AS sell_exchange",
        "buy.ask_price AS buy_price",
        "sell.bid_price AS sell_price",
        f"{routes.volume('buy', 'sell')} AS trade_qty",
        f"{routes.profit('buy', 'sell', 0.0)} AS profit_usdt",
        f"{routes.roi_pct('buy', 'sell')} AS roi_pct",
    )
