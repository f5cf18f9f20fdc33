"""Order book calculations implemented as folds over ``array<struct<price, qty>>``.

Each book is stored in a single row, so walking it needs neither a shuffle nor a Python worker.
"""

from pyspark.sql import SparkSession

from crosstick.functions.values import INFINITY

LEVELS = "array<struct<price: double, qty: double>>"

# An order counts as filled once its remaining amount is at or below this threshold.
DUST_THRESHOLD = "1e-12"


def is_valid_level(level: str) -> str:
    """Check that price and quantity are both positive. Never evaluates to null."""
    return f"coalesce({level}.price > 0 AND {level}.qty > 0, false)"


def filter_valid_levels(levels: str) -> str:
    """Keep only tradable levels, preserving their order."""
    return f"filter({levels}, level -> {is_valid_level('level')})"


def sum_levels(levels: str, level_expr: str) -> str:
    """Sum ``level_expr`` over all levels. The expression refers to the current element as ``level``."""
    return f"aggregate({levels}, 0D, (so_far, level) -> so_far + {level_expr})"


def buy_walk(asks: str, budget: str) -> str:
    """Simulate a market buy that spends ``budget`` on ``asks`` in order. Expects valid levels.

    Returns ``struct<base_qty, vwap_buy, cost_used, levels_buy>``. If the book has insufficient
    liquidity, ``cost_used`` is less than the budget.
    """
    fill_cost = "least(level.price * level.qty, fill.rest)"
    return f"""aggregate(
        {asks},
        named_struct('rest', double({budget}), 'qty', 0D, 'cost', 0D, 'levels', 0L),
        (fill, level) -> if(fill.rest > {DUST_THRESHOLD}, named_struct(
            'rest', fill.rest - {fill_cost},
            'qty', fill.qty + {fill_cost} / level.price,
            'cost', fill.cost + {fill_cost},
            'levels', fill.levels + 1), fill),
        fill -> named_struct(
            'base_qty', fill.qty,
            'vwap_buy', if(fill.qty > 0, fill.cost / fill.qty, 0D),
            'cost_used', fill.cost,
            'levels_buy', fill.levels))"""


def sell_walk(bids: str, quantity: str) -> str:
    """Simulate a market sell of ``quantity`` into ``bids`` in order. Expects valid levels.

    Returns ``struct<revenue, vwap_sell, levels_sell, unsold_qty>``. Unfilled quantity
    contributes no revenue.
    """
    fill_qty = "least(level.qty, fill.rest)"
    return f"""aggregate(
        {bids},
        named_struct('rest', double({quantity}), 'qty', 0D, 'revenue', 0D, 'levels', 0L),
        (fill, level) -> if(fill.rest > {DUST_THRESHOLD}, named_struct(
            'rest', fill.rest - {fill_qty},
            'qty', fill.qty + {fill_qty},
            'revenue', fill.revenue + {fill_qty} * level.price,
            'levels', fill.levels + 1), fill),
        fill -> named_struct(
            'revenue', fill.revenue,
            'vwap_sell', if(fill.qty > 0, fill.revenue / fill.qty, 0D),
            'levels_sell', fill.levels,
            'unsold_qty', if(fill.levels > 0 AND fill.rest <= {DUST_THRESHOLD}, 0D, fill.rest)))"""


def match_ladders(asks: str, bids: str, spend_profit: bool) -> str:
    """Match price-sorted, non-empty ``asks`` and ``bids`` lot by lot, in linear time.

    Matching stops at the first unprofitable lot. With ``spend_profit`` it continues through
    loss-making lots until it breaks even. In the resulting struct, ``qty``, ``cost`` and
    ``profit`` are totals, and ``stopped`` is false if either side was exhausted first.
    """
    margin = f"({bids}[m.bid].price - {asks}[m.ask].price)"
    lot_qty = "least(m.ask_left, m.bid_left)"
    if spend_profit:
        fill_qty = (
            f"if({margin} >= 0, {lot_qty}, least({lot_qty}, m.profit / -{margin}))"
        )
    else:
        fill_qty = f"if({margin} > 0, {lot_qty}, 0D)"
    return f"""aggregate(
        sequence(1, size({asks}) + size({bids})),
        named_struct(
            'ask', 0, 'ask_left', {asks}[0].qty, 'bid', 0, 'bid_left', {bids}[0].qty,
            'qty', 0D, 'cost', 0D, 'profit', 0D, 'stopped', false),
        (m, step) -> if(m.stopped OR m.ask_left IS NULL OR m.bid_left IS NULL, m, named_struct(
            'ask', if(m.ask_left > m.bid_left, m.ask, m.ask + 1),
            'ask_left', if(m.ask_left > m.bid_left, m.ask_left - m.bid_left, get({asks}, m.ask + 1).qty),
            'bid', if(m.bid_left > m.ask_left, m.bid, m.bid + 1),
            'bid_left', if(m.bid_left > m.ask_left, m.bid_left - m.ask_left, get({bids}, m.bid + 1).qty),
            'qty', m.qty + {fill_qty},
            'cost', m.cost + {fill_qty} * {asks}[m.ask].price,
            'profit', m.profit + {fill_qty} * {margin},
            'stopped', {fill_qty} < {lot_qty})))"""


def register_book_walk_functions(spark: SparkSession) -> None:
    """Register ``buy_walk(levels, amount)`` and ``sell_walk(levels, amount)`` as temporary SQL functions.

    Both accept unvalidated levels: a null array is treated as empty, and null, non-positive or
    non-finite levels are skipped. Spark inlines SQL functions into the calling query.
    """
    finite_levels = f"filter(coalesce(levels, array()), level -> greatest(level.price, level.qty) < {INFINITY})"
    for walk_fn in (buy_walk, sell_walk):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {walk_fn.__name__}(levels {LEVELS}, amount double)"
            f" RETURN {walk_fn(filter_valid_levels(finite_levels), 'amount')}"
        )
