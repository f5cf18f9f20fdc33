"""Data quality checks for the market data feeds."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.jobs.upkeep import TradeSketches
from crosstick.operators import books, estimates, feed_quality, lateness, quotes
from crosstick.plans.inputs import Inputs, with_venue_names
from crosstick.session import repartition_if_narrow, new_work_dir
from crosstick.settings import DEFAULTS
from crosstick.sources.archive import CaptureArchive
from crosstick.sources.captures import DELAYED_QUOTE_FEED
from crosstick.sources.events import parse_market_events
from crosstick.sources.schemas import BOOKS, DATASETS


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five seconds in a venue's quotes.

    ``other_quotes`` counts the other venue's quotes during the gap. A positive count indicates an
    outage; 0 means the symbol was not being polled at all.
    """
    return feed_quality.find_quote_gaps(Inputs(spark, data_dir).quotes())


def venue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many quoted seconds are covered by both venues, per symbol and date."""
    return with_venue_names(
        feed_quality.compute_quote_coverage(Inputs(spark, data_dir).sound_quotes())
    )


def false_signal_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the quote job's opportunities to bad data or real market conditions, per symbol.

    ``cause`` is ``unsound_quote`` (invalid quote), ``bad_tick`` (mid prices at least 1% apart) or
    otherwise ``market``.
    """
    return feed_quality.summarize_opportunity_causes(
        quotes.find_opportunities_per_second(
            Inputs(spark, data_dir).quotes(), per_day=True
        )
    )


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale periods of at least three seconds in which a venue repeated the same quote.

    All prices and sizes must be unchanged, with at most five seconds between consecutive valid quotes.
    """
    return feed_quality.find_stale_quote_periods(Inputs(spark, data_dir).sound_quotes())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that deviate by more than 2% from their market's 30-second rolling median.

    The median is exact and requires at least five preceding valid quotes, counted in ``neighbours``.
    """
    return feed_quality.detect_price_spikes(
        Inputs(spark, data_dir).sound_quotes()
    ).withColumnRenamed("ts_ms", "ts_ingest_ms")


def book_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order books per market that are one-sided, malformed, unsorted, crossed or too thin for the notional.

    A book may be counted under several violations.
    """
    return books.count_book_violations(
        books.read_unfiltered_books(Inputs(spark, data_dir).lines(BOOKS))
    )


def bbo_depth_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each top of book with the same market's nearest quote within one second.

    ``offset_ms`` is positive if the quote came after the book. Differences are book minus quote, or
    null if no quote matches.
    """
    inputs = Inputs(spark, data_dir)
    return feed_quality.compare_books_to_quotes(
        books.get_top_of_book(inputs.books()), inputs.sound_quotes()
    )


def missed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ID ranges of missing or corrupt trades so that they can be backfilled.

    Venues assign consecutive trade IDs per market, so any gap between two valid trades is such a
    range.
    """
    return feed_quality.find_missing_trade_ids(
        Inputs(spark, data_dir).distinct_trades()
    )


def lateness_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes each lateness rule drops per venue, on a day with delayed and idle feeds.

    Compares the rules of ``bbo_stream_job``, ``bbo_stream_from_broker`` and ``stream_per_venue_lateness``
    to show the benefit of waiting for the slower venue. Each message is counted once.
    """
    return lateness.count_drops_by_rule(
        parse_market_events(
            repartition_if_narrow(Inputs(spark, data_dir).table(DELAYED_QUOTE_FEED)),
            [],
            DEFAULTS,
        )
    )


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate venue-to-broker latency percentiles per feed, for tuning lateness thresholds.

    ``period`` is an archive day or ``all``. Counts and maxima are exact.
    """
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_feed_latency(
        {dataset.name: inputs.lines(dataset) for dataset in DATASETS}
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per venue and day, and use them to estimate daily and cumulative distinct trade counts.

    Comparing the estimates with the exact ``messages`` count shows how much the polls overlap. The
    relative error is about 1%.
    """
    sketches = TradeSketches(
        CaptureArchive(spark, data_dir), new_work_dir(spark, "sketches")
    )
    sketches.run()
    return sketches.distinct_trades()
