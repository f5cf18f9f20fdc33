"""Tests for streaming jobs, using small micro-batches, restarts and simulated failures."""

import logging
import random
from functools import partial
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from crosstick.jobs.stores import StoreReader
from crosstick.plans import live
from crosstick.plans.inputs import with_venue_names
from crosstick.session import configured, map_concurrently
from crosstick.settings import DEFAULTS, Settings
from crosstick.sources.captures import stream_capture
from crosstick.streaming import alerts, delivery, depth, lateness, signals, views
from crosstick.streaming.job import STATE_DEFAULTS, LiveJob, StreamOptions
from crosstick.streaming.replay import replay
from tests.builders import (
    NOON_MS,
    SYMBOL,
    make_capture_table,
    make_single_level_book,
    make_df,
    make_message,
    messages,
    make_quote,
    make_trade,
    write_captures,
)
from tests.comparing import assert_matches_definition, assert_rows_equal
from tests.overlap import submit_test_cases
from tests.recording import RecordingStore


class IncrementalFeed:
    """Appends batches of capture files. After each batch, a new job instance resumes, processes it and stops."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        kind: type[LiveJob],
        settings: Settings = DEFAULTS,
        **options,
    ):
        self._new_job = lambda: kind(
            spark, str(base_dir / "output"), settings, StreamOptions(None, **options)
        )
        self._captures = base_dir / "captures"
        self._deliveries = 0
        self.job = self._new_job()
        self.states = []

    def deliver(self, **rows: list[dict]) -> None:
        self._deliveries += 1
        for name in self.job.inputs:
            table_dir = self._captures / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_capture_table(name, rows.get(name, [])),
                table_dir / f"{self._deliveries}.parquet",
            )
        self.job = self._new_job()
        query = self.job.start(
            *(
                stream_capture(self.job.spark, str(self._captures), name)
                for name in self.job.inputs
            )
        )
        query.awaitTermination()
        self.job.report_losses()
        self.states = query.lastProgress.stateOperators

    @property
    def state_rows(self) -> int:
        return sum(state.numRowsTotal for state in self.states)

    def quotes(self, *events: dict) -> None:
        self.deliver(raw_bbo=messages(*events, first_id=1_000 * self._deliveries))

    def lose_last_commit(self) -> None:
        """Delete the last commit to simulate a crash after writing output, so Spark reprocesses the batch."""
        commits_dir = Path(self.job.checkpoint_folder, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def low(ts_ms: int, **fields) -> dict:
    return make_quote("binance", NOON_MS + ts_ms, 99, 100, **fields)


def high(ts_ms: int, bid: float = 101, **fields) -> dict:
    return make_quote("kraken", NOON_MS + ts_ms, bid, bid + 1, **fields)


def select_relative_to_noon(rows, *columns: str):
    return rows.selectExpr(
        *(
            f"{column} - {NOON_MS}" if column.endswith("_ms") else column
            for column in columns
        )
    )


SQL_DEFINITION_BY_JOB = {
    signals.QuoteSignals: "bbo_stream_job",
    signals.SignalRollup: "stream_signal_rollup",
    alerts.SignalAlerts: "stream_signal_alerts",
    alerts.StaleFeedAlerts: "stream_silence_alerts",
    depth.DepthSignals: "stream_depth_signals",
    depth.ConfirmedSignals: "stream_confirm_signals",
    views.TradeWindows: "stream_trade_windows",
    views.LatestSpread: "stream_latest_spread",
    delivery.LateDataReport: "stream_late_report",
    delivery.EventArchiver: "stream_archive_by_day",
}


def run_interrupted(
    spark, odd_dir: str, folders: pytest.TempPathFactory, kind: type[LiveJob]
):
    """Return a job's result after four input batches, with a restart before each and one batch processed twice."""
    rows = [
        (name, row)
        for name in kind.inputs
        for row in pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
    ]
    rows.sort(key=lambda item: item[1]["arrived_at"])
    feed = IncrementalFeed(spark, folders.mktemp(kind.name), kind, partition_ms=60_000)
    for batch_index, (start, end) in enumerate(pairwise((0, 0.3, 0.45, 0.7, 1))):
        batch = rows[int(start * len(rows)) : int(end * len(rows))]
        feed.deliver(
            **{
                name: [row for source, row in batch if source == name]
                for name in kind.inputs
            }
        )
        if batch_index == 1:
            feed.lose_last_commit()
    return with_venue_names(feed.job.result()).toArrow()


@pytest.fixture(scope="module")
def plain_spark(spark):
    """Return a session with no state store configuration, so the library defaults apply."""
    session = spark.newSession()
    for name in STATE_DEFAULTS:
        session.conf.unset(name)
    return session


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, odd_dir, tmp_path_factory):
    yield from submit_test_cases(
        request, "kind", partial(run_interrupted, spark, odd_dir, tmp_path_factory)
    )


@pytest.fixture(scope="module")
def interrupted_joins(request, plain_spark, odd_dir, tmp_path_factory):
    yield from submit_test_cases(
        request,
        "kind",
        partial(run_interrupted, plain_spark, odd_dir, tmp_path_factory),
    )


def test_state_store_defaults_to_rocksdb(plain_spark, tmp_path):
    feed = IncrementalFeed(plain_spark, tmp_path, signals.QuoteSignals)

    feed.quotes(low(0), high(0))

    assert (
        feed.job.result().count() == 1
        and "rocksdbPutCount" in feed.states[0].customMetrics
    )
    assert feed.states[0].numStateStoreInstances == feed.states[0].numShufflePartitions


@pytest.mark.parametrize(
    ("kind", "signals_found"),
    [(signals.QuoteSignals, None), (signals.SignalRollup, 20_000**2)],
)
def test_quotes_resent_with_new_ids_are_joined_once(
    spark, tmp_path, kind, signals_found
):
    batch_row_counts = []

    class InstrumentedJob(kind):
        def write_batch(self, batch_df, batch_id):
            batch_row_counts.append(batch_df.persist().count())
            super().write_batch(batch_df, batch_id)

    rows = messages(*[low(0), high(0)] * 20_000)
    result = (
        replay(
            spark, write_captures(tmp_path, raw_bbo=rows + rows[:500]), InstrumentedJob
        )
        .result()
        .first()
    )

    assert batch_row_counts == [1] and result.asDict().get("signals") == signals_found


def test_logged_signal_count_is_independent_of_partitioning(spark, tmp_path, caplog):
    rows = messages(low(0), high(0), high(1, bid=102), low(5)) * 50

    with caplog.at_level(logging.INFO, "crosstick"):
        replay(
            spark,
            write_captures(tmp_path / "spread", raw_bbo=rows),
            signals.QuoteSignals,
        )
        IncrementalFeed(spark, tmp_path, signals.QuoteSignals).deliver(raw_bbo=rows)

    assert (
        caplog.text.count("batch 0: 2 signals") == 2
        and caplog.text.count("profit 2.00") == 4
    )


def test_resent_book_pairs_are_distributed_across_partitions(spark, tmp_path):
    partition_sizes = []

    class InstrumentedJob(depth.DepthSignals):
        def write_batch(self, batch_df, batch_id):
            partition_ids_df = batch_df.selectExpr("spark_partition_id() AS task")
            partition_sizes.extend(
                row_count
                for _, row_count in partition_ids_df.groupBy("task").count().collect()
            )

    rows = messages(
        *[
            make_single_level_book("binance", NOON_MS, 99),
            make_single_level_book("kraken", NOON_MS, 110),
        ]
        * 600
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "6"}):
        job = InstrumentedJob(
            spark, str(tmp_path / "output"), options=StreamOptions(None)
        )
        query = job.start(
            stream_capture(spark, write_captures(tmp_path, raw_depth=rows), "raw_depth")
        )
    query.awaitTermination()

    assert (
        sum(partition_sizes) == 600**2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_worse_depth_signal_does_not_overwrite_stored_signal(spark, tmp_path):
    store = RecordingStore(tmp_path / "store")
    feed = IncrementalFeed(spark, tmp_path, depth.BestDepthSignals, store=store.connect)

    feed.deliver(
        raw_depth=messages(
            make_single_level_book("binance", NOON_MS + 250, 99),
            make_single_level_book("kraken", NOON_MS, 110),
        )
    )
    feed.lose_last_commit()
    feed.deliver(
        raw_depth=messages(
            make_single_level_book("kraken", NOON_MS + 1, 105, delay_ms=900), first_id=3
        )
    )

    [((name, key), cells)] = store.contents().items()
    assert (name, key, len(cells), len(store.batches())) == (
        "depth_realtime",
        f"{SYMBOL}|{NOON_MS + 250}",
        11,
        2,
    )
    assert (cells["time:val"], cells["profit_metrics:profit_depth_500_usdt"]) == (
        "2024-03-04 12:00:00.25",
        "50.0",
    )
    with pytest.raises(ValueError, match="sends nothing"):
        IncrementalFeed(spark, tmp_path, depth.DepthSignals, store=store.connect)


def test_latest_signals_read_only_latest_partitions(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, signals.QuoteSignals)
    offset_ms_by_symbol = {"Z": 0, "B": 90_000, "A": 90_001}
    feed.quotes(
        *(
            quote_factory(ms, symbol=symbol)
            for symbol, ms in offset_ms_by_symbol.items()
            for quote_factory in (low, high)
        )
    )
    reader = StoreReader(spark, str(tmp_path / "output"))

    latest_df = reader.latest_signals(2, by_time=True)

    assert_rows_equal(latest_df.select("place", "symbol"), [(1, "A"), (2, "B")])
    assert set(latest_df.inputFiles()) < set(feed.job.result().inputFiles())
    assert_rows_equal(
        reader.latest_signals(2).select("place", "symbol"), [(1, "Z"), (2, "B")]
    )
    assert (
        reader.latest_signals(9, by_time=True).count() == 3
        and reader.confirmed_trades().isEmpty()
    )


def test_dropped_late_rows_and_idle_input_are_logged(spark, tmp_path, caplog):
    quote_feed = IncrementalFeed(spark, tmp_path, signals.QuoteSignals)
    book_feed = IncrementalFeed(spark, tmp_path, depth.ConfirmedSignals)

    for ms in (100_000, 101_000, 0):
        quote_feed.quotes(low(ms))
    for ms in range(2):
        book_feed.deliver(
            raw_depth=messages(
                make_single_level_book("binance", NOON_MS + ms, 99), first_id=ms
            )
        )

    assert (
        "bbo_signals dropped 1 rows" in caplog.text
        and "for an input that is silent" in caplog.text
    )


def test_quotes_join_within_window_and_best_signal_is_kept(spark, tmp_path, caplog):
    store = RecordingStore(tmp_path / "store")
    feed = IncrementalFeed(spark, tmp_path, signals.QuoteSignals, store=store.connect)

    with caplog.at_level(logging.INFO, "crosstick"):
        feed.quotes(
            low(250),
            high(2_250, bid=103.456),
            high(2_251, bid=200),
            high(-1_751, bid=200),
        )
    feed.quotes(high(300, bid=102, delay_ms=5_000))

    assert_rows_equal(
        select_relative_to_noon(feed.job.result(), "ts_ms", "profit_usdt"),
        [(250, 3.456)],
    )
    assert (
        "batch 0: 1 signals" in caplog.text
        and "Binance->Kraken profit 3.46" in caplog.text
    )
    assert store.contents()["bbo_signals", f"{SYMBOL}|{NOON_MS + 250}"] == {
        "time:val": "2024-03-04 12:00:00.25",
        "info:sym": SYMBOL,
        "info:dir": "Binance->Kraken",
        "info:volume": "1.0",
        "signal:roi": "3.456",
        "signal:profit_usdt": "3.46",
    }


def test_signal_with_null_roi_does_not_fail_batch(spark, tmp_path):
    feed = IncrementalFeed(
        spark, tmp_path, signals.QuoteSignals, Settings(fee_rate=0.001, window_ms=100)
    )

    feed.quotes(
        low(0),
        make_quote("kraken", NOON_MS, 1, 0),
        low(5_000),
        high(5_100),
        high(5_101, bid=200),
    )

    assert_rows_equal(
        select_relative_to_noon(feed.job.result(), "ts_ms", "profit_usdt"),
        [(5_000, 101 * 0.999 - 100 * 1.001)],
    )


@pytest.mark.parametrize(
    "kind", [signals.QuoteSignals, depth.ConfirmedSignals, views.TradeWindows]
)
def test_expired_state_is_evicted(spark, tmp_path, kind):
    def make_activity(start_ms: int, seconds: int) -> dict[str, list[dict]]:
        timestamps = range(
            NOON_MS + start_ms, NOON_MS + start_ms + 1_000 * seconds, 1_000
        )
        venues = (("binance", 100, "buy"), ("kraken", 110, "sell"))
        events = {
            "raw_bbo": [
                make_quote(venue, ms, bid, bid + 1)
                for ms in timestamps
                for venue, bid, _ in venues
            ],
            "raw_depth": [
                make_single_level_book(venue, ms, bid)
                for ms in timestamps
                for venue, bid, _ in venues
            ],
            "raw_trades": [
                make_trade(venue, ms, side)
                for ms in timestamps
                for venue, _, side in venues
            ],
        }
        return {
            name: messages(*table_events, first_id=start_ms)
            for name, table_events in events.items()
        }

    feed = IncrementalFeed(spark, tmp_path, kind)
    feed.deliver(**make_activity(0, 100))
    peak_state_rows = feed.state_rows
    feed.deliver(**make_activity(600_000, 1))
    feed.deliver(**make_activity(1_200_000, 1))

    assert feed.state_rows < peak_state_rows / 20


def generate_market_activity() -> dict[str, list[dict]]:
    """Generate events for two symbols, with late arrivals, duplicates, resent lines and pairs at the window boundary."""
    rng = random.Random(9)
    events = {"raw_bbo": [], "raw_depth": [], "raw_trades": []}
    for second, symbol, venue in product(range(1_800), "AB", DEFAULTS.venues):
        if rng.random() < 0.4:
            ms = NOON_MS + 1_000 * second + rng.choice((-1, 0, 0, 1))
            bid = rng.randrange(97, 103)
            for _ in range(rng.choice((1, 1, 1, 2))):
                fields = {"symbol": symbol, "delay_ms": rng.choice((0, 300, 20_000))}
                events["raw_bbo"].append(make_quote(venue, ms, bid, bid + 1, **fields))
                events["raw_depth"].append(
                    make_single_level_book(venue, ms, bid, **fields)
                )
                events["raw_trades"].append(
                    make_trade(venue, ms, ("buy", "sell")[bid % 2], **fields)
                )
    messages_by_table = {
        name: messages(*table_events) for name, table_events in events.items()
    }
    return {name: rows + rows[::7] for name, rows in messages_by_table.items()}


def run_long_batches(spark, folders: pytest.TempPathFactory, kind: type[LiveJob]):
    data_dir = write_captures(
        folders.mktemp(f"long-{kind.name}"), **generate_market_activity()
    )
    return (
        with_venue_names(replay(spark, data_dir, kind, batches=3).result()).toArrow(),
        SQL_DEFINITION_BY_JOB[kind],
        data_dir,
    )


@pytest.fixture(scope="module")
def long_runs(request, spark, tmp_path_factory):
    yield from submit_test_cases(
        request, "kind", partial(run_long_batches, spark, tmp_path_factory)
    )


def test_task_exceeding_buffer_limit_falls_back_to_state_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("crosstick.streaming.enclosed.HELD_ROWS", 100)
    rows = generate_market_activity()
    feed = IncrementalFeed(spark, tmp_path, signals.SignalRollup)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        feed.deliver(**rows)

    assert feed.state_rows > len(rows["raw_bbo"])
    result = feed.job.result().toArrow()
    assert_matches_definition(
        result, "stream_signal_rollup", write_captures(tmp_path / "whole", **rows)
    )


def test_batch_behind_watermark_is_logged_even_if_no_rows_are_dropped(
    spark, tmp_path, caplog
):
    feed = IncrementalFeed(spark, tmp_path, signals.QuoteSignals)

    feed.quotes(low(100_000))
    assert "out of order" not in caplog.text
    feed.quotes(low(0))

    assert "bbo_signals took rows that came out of order" in caplog.text


@pytest.mark.parametrize(
    ("kind", "found"),
    [(lateness.MaxWatermarkSignals, []), (lateness.MinWatermarkSignals, [(50_000,)])],
)
def test_only_min_watermark_waits_for_lagging_venue(spark, tmp_path, kind, found):
    feed = IncrementalFeed(spark, tmp_path, kind)

    feed.quotes(low(0), high(50_500), high(100_000))
    feed.quotes(high(101_000))
    feed.lose_last_commit()
    feed.quotes(low(50_000, delay_ms=52_000))

    assert_rows_equal(select_relative_to_noon(feed.job.result(), "ts_ms"), found)


def test_replay_with_max_and_min_watermark_policies(spark, tmp_path):
    """The first venue lags by ten minutes. The synthetic input also has one far-future quote and one malformed line."""
    offsets_ms = range(0, 900_000, 10_000)
    events = [
        *(low(ms, delay_ms=600_000) for ms in offsets_ms[:30]),
        *(high(ms + 500) for ms in offsets_ms),
    ]
    rows = [
        *messages(*events, high(3_600_000, delay_ms=-3_600_000)),
        make_message(0, "{", NOON_MS),
    ]
    data_dir = write_captures(tmp_path, raw_bbo=rows)

    assert_rows_equal(
        select_relative_to_noon(
            live.stream_per_venue_lateness(spark, data_dir), "ts_ms"
        ),
        [(ms,) for ms in offsets_ms[:30]],
    )
    assert live.bbo_stream_from_broker(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "kind", [lateness.MaxWatermarkSignals, lateness.MinWatermarkSignals]
)
def test_late_data_handling_is_independent_of_batch_count(spark, tmp_path, kind):
    """The first venue temporarily lags by 90 seconds. Later it is idle for 20 minutes, then sends its backlog."""
    rng, events = random.Random(4), []
    for ms in range(0, 2_400_000, 8_000):
        lag = (
            90_000
            if 200_000 < ms < 500_000
            else 2_000_000 - ms if 800_000 < ms < 2_000_000 else 0
        )
        delays = rng.choices(
            [0, 20_000, 28_000, 28_001, -20_000, -20_001], [30, 2, 2, 2, 1, 1], k=2
        )
        events += [low(ms, delay_ms=lag + delays[0]), high(ms, delay_ms=delays[1])]
    max_ms_by_venue = {"binance": -1, "kraken": -1}
    drop_reasons = {}
    for event in sorted(
        events, key=lambda event: event["ts_ingest_ms"] + event["delay_ms"]
    ):
        venue, ms = event["exchange"], event["ts_ingest_ms"]
        stream_time_ms = max(
            min(max_ms_by_venue.values()),
            max(max_ms_by_venue.values()) - kind.patience_ms,
        )
        drop_reasons[venue, ms] = (
            "early"
            if event["delay_ms"] < -20_000
            else "late" if ms < stream_time_ms - 20_000 else None
        )
        if drop_reasons[venue, ms] != "early":
            max_ms_by_venue[venue] = max(max_ms_by_venue[venue], ms)
    data_dir = write_captures(tmp_path, raw_bbo=messages(*events))

    jobs = map_concurrently(
        spark,
        (1, 3, 12),
        lambda num_batches: replay(spark, data_dir, kind, batches=num_batches),
    )

    expected_matches = {
        (ms,)
        for _, ms in drop_reasons
        if not drop_reasons["binance", ms] and not drop_reasons["kraken", ms]
    }
    for num_batches, job in jobs.items():
        assert (
            len(list(Path(job.checkpoint_folder, "commits").glob("[0-9]*")))
            == num_batches
        )
        assert_rows_equal(job.result().select("ts_ms"), expected_matches)
        dropped_df = job.dropped.read().select("exchange", "ts_ms", "verdict")
        assert_rows_equal(
            dropped_df,
            [(*key, reason) for key, reason in drop_reasons.items() if reason],
        )


def test_streams_quote_signals_from_kafka(spark, tmp_path, monkeypatch):
    """A file stream of synthetic records replaces Spark's Kafka source."""
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = [
        (None, row["line"].encode(), 0, row["msg_id"], row["arrived_at"])
        for row in messages(low(0), high(1))
    ]
    make_df(spark, schema, records).write.parquet(f"{tmp_path}/topic")
    stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/topic")
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: stream_df)
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda query, seconds: query.processAllAvailable(),
    )

    signals_df = live.bbo_stream_from_broker(
        spark, "unused", servers="made-up-host:9092"
    )

    assert_rows_equal(
        select_relative_to_noon(signals_df, "ts_ms", "profit_usdt"), [(0, 1.0)]
    )


def test_late_signal_revises_previously_written_alert(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, alerts.SignalAlerts)

    feed.quotes(low(10_000), high(10_000), low(21_000), high(21_000))
    assert_rows_equal(
        select_relative_to_noon(feed.job.result(), "alert_ms", "muted_times"),
        [(10_000, 1)],
    )

    feed.quotes(low(1_000, delay_ms=20_000), high(1_000, delay_ms=20_000))
    assert_rows_equal(
        select_relative_to_noon(feed.job.result(), "alert_ms", "muted_times"),
        [(1_000, 1), (21_000, 0)],
    )


def test_stale_feed_alert_opens_during_gap_and_closes_on_resume(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, alerts.StaleFeedAlerts)

    def read_alerts():
        return select_relative_to_noon(
            feed.job.result(), "exchange", "last_seen_ms", "resumed_ms"
        )

    feed.quotes(low(0), high(0), high(10_000), high(20_000))
    assert_rows_equal(read_alerts(), [])
    feed.quotes(high(20_001))
    assert_rows_equal(read_alerts(), [("binance", 0, None)])
    feed.quotes(low(30_000))
    assert_rows_equal(read_alerts(), [("binance", 0, 30_000)])


def test_router_writes_each_payload_exactly_once(spark, odd_dir, tmp_path):
    rows = pq.read_table(f"{odd_dir}/event_feed.parquet").to_pylist()
    feed = IncrementalFeed(spark, tmp_path, delivery.EventRouter)

    feed.deliver(event_feed=rows[:100])
    feed.lose_last_commit()
    feed.deliver(event_feed=rows[100:])

    routed_df = feed.job.result()
    assert_rows_equal(
        routed_df.select("msg_id", "payload"),
        [(row["msg_id"], row["payload"]) for row in rows],
    )
    assert routed_df.filter(
        "(topic = 'crypto.deadletter') != (reason IS NOT NULL)"
    ).isEmpty()


@pytest.mark.parametrize("kind", [delivery.EventRouter, delivery.EventArchiver])
def test_batches_from_new_checkpoint_are_not_skipped_as_duplicates(
    spark, tmp_path, kind
):
    [row] = messages(low(0))
    IncrementalFeed(spark, tmp_path, kind).deliver(
        event_feed=[row | {"payload": b"{}"}]
    )
    new_checkpoint_feed = IncrementalFeed(spark, tmp_path, kind, checkpoint="afresh")

    new_checkpoint_feed.deliver(
        event_feed=[row | {"payload": row["line"].encode()}] * 2
    )

    assert new_checkpoint_feed.job.result().count() == 2


def test_unarchived_events_go_to_dead_letter_table(spark, odd_dir):
    job = replay(spark, odd_dir, delivery.EventArchiver)

    dead_letters_df = job.dead_letters.read()
    assert (
        job.result().count() + dead_letters_df.count()
        == pq.read_metadata(f"{odd_dir}/event_feed.parquet").num_rows
    )
    assert_rows_equal(
        dead_letters_df.select("reason").distinct(),
        [("encoding",), ("event_type",), ("unreadable",)],
    )


def test_late_early_and_untimed_quotes_are_retained_unchanged(spark, tmp_path):
    rows = [
        *messages(
            low(0, delay_ms=20_000), low(0, delay_ms=20_001), low(0, delay_ms=-1)
        ),
        make_message(4, None, NOON_MS),
    ]
    feed = IncrementalFeed(spark, tmp_path, delivery.LateDataReport)

    feed.deliver(raw_bbo=rows)

    flagged_df = feed.job.not_timely.read().select("line", "verdict")
    assert_rows_equal(
        flagged_df,
        [(rows[1]["line"], "late"), (rows[2]["line"], "early"), (None, "untimed")],
    )
