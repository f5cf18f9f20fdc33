"""Streaming jobs, each run by replaying the captured messages to completion."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crosstick.jobs.batch_layer import BatchLayer
from crosstick.jobs.stores import StoreReader
from crosstick.plans.inputs import with_venue_names
from crosstick.session import run_concurrently, new_work_dir
from crosstick.sinks.put_log import PutLog
from crosstick.sources import broker
from crosstick.sources.schemas import QUOTES
from crosstick.streaming import alerts, delivery, depth, feed, lateness, signals, views
from crosstick.streaming.job import StreamOptions
from crosstick.streaming.replay import replay

log = logging.getLogger(__name__)


def bbo_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live signals: the best match within two seconds for each on-time quote from the first venue.

    A quote is on time if the broker received it within 20 seconds of its timestamp. The most profitable
    match is selected.
    """
    return replay(spark, data_dir, signals.QuoteSignals).result()


def bbo_stream_from_broker(
    spark: SparkSession, data_dir: str, servers: str | None = None, seconds: float = 60
) -> DataFrame:
    """Return live signals, dropping quotes more than 20 seconds behind the latest timestamp seen.

    If ``servers`` is set, consume the quote topic from its latest offsets for ``seconds``. Otherwise,
    replay the capture. Each quote's watermark is derived from the quotes that arrived before it, so
    the result does not depend on micro-batch boundaries.
    """
    if not servers:
        return replay(spark, data_dir, lateness.MaxWatermarkSignals).result()
    job = lateness.MaxWatermarkSignals(spark, new_work_dir(spark, "broker"))
    with job.running(broker.subscribe(spark, servers, QUOTES.topic)) as query:
        query.awaitTermination(seconds)
    return job.result()


def stream_per_venue_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live signals using the slower venue's watermark, so its lag does not cause dropped quotes.

    A quote is dropped if it is more than 20 seconds behind the latest quotes already received from both
    venues. The lag of an idle or delayed venue is capped at 15 minutes behind the other.
    """
    return replay(spark, data_dir, lateness.MinWatermarkSignals).result()


def stream_signal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal counts and profits over five-minute windows sliding every minute, including open windows."""
    return replay(spark, data_dir, signals.SignalRollup).result()


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle signals to one alert per symbol and direction every 20 seconds, and count those suppressed.

    Suppressed signals do not extend the cooldown. Signals are processed in event-time order rather than
    arrival order.
    """
    return replay(spark, data_dir, alerts.SignalAlerts).result()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each time a venue stopped quoting a symbol for more than 20 seconds, and when it resumed.

    For an ongoing gap, ``resumed_ms`` is null and ``silent_ms`` is measured up to the latest quote on
    any feed.
    """
    return replay(spark, data_dir, alerts.StaleFeedAlerts).result()


def stream_depth_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of on-time order books within two seconds that are profitable at a notional of 500.

    Every book is evaluated, whereas the daily job uses only the first of each second. ``ts_ms`` is the
    later book's timestamp.
    """
    return with_venue_names(replay(spark, data_dir, depth.DepthSignals).result())


def stream_depth_to_keyed_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best live depth signal per symbol and timestamp to a key-value store, and return its final cells.

    Uses a client that logs its writes; ``live depth_realtime --hbase`` runs the same job against a
    server. ``num_val`` holds decoded numeric cells and ``text_val`` holds all others.
    """
    store = PutLog(spark, new_work_dir(spark, "puts"))
    job = replay(
        spark,
        data_dir,
        depth.BestDepthSignals,
        options=StreamOptions(store=store.connect),
    )
    return job.layout.read_back(store.contents(spark, job.layout.store)).drop(
        "store_name"
    )


def stream_confirm_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live depth signals where both legs traded within 20 seconds, with the first trade on each leg."""
    return with_venue_names(replay(spark, data_dir, depth.ConfirmedSignals).result())


def stream_trade_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, volume by side and average price of deduplicated trades per market and minute.

    Windowing and lateness use the venue's event time, which does not change when a trade is fetched again.
    """
    return replay(spark, data_dir, views.TradeWindows).result()


def stream_latest_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest quote per venue, the cross-venue spread, and whether the quotes are close in time."""
    return with_venue_names(replay(spark, data_dir, views.LatestSpread).result())


def stream_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes that arrived on time, late, early or without a timestamp, per venue and hour.

    Each line is counted in exactly one of the four columns. Lines with an unknown or missing venue are
    grouped under ``other``.
    """
    return replay(spark, data_dir, delivery.LateDataReport).result()


def stream_route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the mixed feed, and return each message's destination topic and any dead-letter reason.

    The reasons are those of ``archive_validation``, plus ``encoding`` for invalid UTF-8.
    """
    routed_df = replay(spark, data_dir, delivery.EventRouter).result()
    return routed_df.selectExpr(
        "msg_id",
        "msg_key",
        "topic",
        "reason",
        "bigint(length(payload)) AS payload_bytes",
    )


def stream_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mixed feed to a text archive partitioned by dataset and arrival date, and return the result.

    Any JSON object with a known event type is archived, with line breaks removed. Field values are not
    validated.
    """
    return replay(spark, data_dir, delivery.EventArchiver).result()


def feed_to_serving(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch and speed layers on the mixed feed's valid events, and return their four stores' entries.

    Live signals are computed while the stream is archived, and the daily jobs then process the archive.
    The initial dashboard views are logged. Rerun with the same ``output`` to resume every step.
    """
    output = output or new_work_dir(spark, "feed")

    def run_batch_layer() -> None:
        BatchLayer(
            replay(spark, data_dir, feed.FeedArchiver, output).archive, output
        ).catch_up()

    run_concurrently(
        spark,
        run_batch_layer,
        partial(replay, spark, data_dir, feed.FeedSignals, output),
    )
    store_reader = StoreReader(spark, output, feed.FeedSignals)
    for view_df in (store_reader.latest_signals(), store_reader.confirmed_trades()):
        for row in view_df.orderBy("place").collect():
            log.info("%s", row)
    return store_reader.entries()
