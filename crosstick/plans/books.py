"""Queries over order books."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.functions.books import register_book_walk_functions
from crosstick.operators import books
from crosstick.plans.inputs import Inputs
from crosstick.settings import DEFAULTS
from crosstick.sources.schemas import BOOKS

ROUND_TRIP_SQL = """
WITH bought AS (
    SELECT exchange, symbol, bids, buy_walk(asks, {notional}) AS buy
    FROM {books}
    WHERE size(bids) > 0 AND size(asks) > 0
), sold AS (
    SELECT exchange, symbol, buy, sell_walk(bids, buy.base_qty) AS sell FROM bought
)
SELECT exchange, symbol,
       count(*) AS books,
       sum(buy.cost_used) AS total_cost,
       sum(sell.revenue) AS total_revenue,
       avg(try_divide(sell.revenue, buy.cost_used)) AS mean_recovery,
       min(try_divide(sell.revenue, buy.cost_used)) AS worst_recovery,
       max(buy.levels_buy + sell.levels_sell) AS max_levels
FROM sold
GROUP BY exchange, symbol
"""


def depth_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode book messages into one row per price level, with its original position and a validity flag.

    A level is valid if its price and size are both positive. Redelivered messages are
    deduplicated.
    """
    return books.explode_levels(Inputs(spark, data_dir).lines(BOOKS))


def depth_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first book per venue, symbol and second, with counts of its valid levels and copies."""
    return books.count_levels(Inputs(spark, data_dir).books()).selectExpr(
        "exchange",
        "symbol",
        "time_sec",
        "msg_id",
        "ts_ms AS ts_ingest_ms",
        "bid_levels",
        "ask_levels",
        "copies",
    )


def book_buy_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filled quantity and average price of buying a notional of 500 from each book's asks.

    Levels are consumed in listed order. A ``cost_used`` below 500 indicates insufficient depth.
    """
    return books.simulate_buy_fills(Inputs(spark, data_dir).books(sides=("asks",)))


def book_sell_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue and unfilled quantity of selling a notional of 500 into each book's bids.

    ``offered_qty`` is the notional converted to a quantity at the first listed bid.
    """
    return books.simulate_sell_fills(Inputs(spark, data_dir).books(sides=("bids",)))


def book_round_trip_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-market recovery on an immediate round trip of 500, using the SQL book walk functions.

    Recovery is revenue divided by cost, so 1 means that the round trip broke even. One-sided books are
    excluded.
    """
    register_book_walk_functions(spark)
    deduplicated = books.deduplicate_books(Inputs(spark, data_dir).books())
    return spark.sql(ROUND_TRIP_SQL, books=deduplicated, notional=DEFAULTS.notional)


def depth_best_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most profitable order size for each crossed book pair, instead of using a fixed notional.

    The lowest asks are matched with the highest bids while the bid exceeds the ask. Returns one row
    per crossed direction.
    """
    return books.compute_optimal_sizes(Inputs(spark, data_dir).book_pairs())


def depth_breakeven_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest order that each crossed book pair can fill without a net loss.

    ``book_qty`` is the total quantity on the thinner side, and therefore the upper bound of ``breakeven_qty``.
    """
    return books.compute_breakeven_sizes(Inputs(spark, data_dir).book_pairs())


def book_liquidity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-market resting liquidity within 5 to 100 basis points of the mid, to help choose a notional.

    ``deep_books`` counts the books with a notional of at least 500 within the band on both sides.
    """
    return books.compute_liquidity_bands(
        Inputs(spark, data_dir).books(), (5, 10, 25, 100)
    )
