"""Tests for batch layer runs, reruns, failure recovery and reprocessing."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from crosstick.files import Files
from crosstick.functions.clock import DAY_MS
from crosstick.jobs.batch_layer import BatchLayer
from crosstick.jobs.daily import ConfirmJob, DepthJob, QuoteJob
from crosstick.jobs.late_merge import LateBookMerge
from crosstick.jobs.rollup import Rollup
from crosstick.session import temporary_database
from crosstick.settings import Settings
from crosstick.sources.archive import CaptureArchive, TextArchive
from crosstick.sources.days import ALL_DAYS, DateRange, today
from crosstick.sources.schemas import QUOTES
from tests.builders import (
    MONDAY,
    NOON_MS,
    SYMBOL,
    TUESDAY,
    TUESDAY_MS,
    WEDNESDAY,
    make_single_level_book,
    make_lines_df,
    messages,
    make_quote,
    make_trade,
    write_captures,
)
from tests.comparing import assert_rows_equal
from tests.recording import RecordingStore


def make_crossed_books(ts_ms: int, profit: float, **fields) -> list[dict]:
    """Build two crossed books where buying a notional of 500 on Binance and selling on Kraken yields ``profit``."""
    return [
        make_single_level_book("binance", ts_ms, 99, **fields),
        make_single_level_book("kraken", ts_ms, 100 + profit / 5, **fields),
    ]


def make_archive(spark, tmp_path, books=(), trades=(), quotes=()) -> CaptureArchive:
    tables = {
        "raw_depth": messages(*books),
        "raw_trades": messages(*trades),
        "raw_bbo": messages(*quotes),
    }
    return CaptureArchive(spark, write_captures(tmp_path / "captures", **tables))


def select_profits(df):
    return df.selectExpr("string(dt)", "profit_depth_500_usdt")


def test_job_defaults_to_today_and_serves_results_as_cells(spark, tmp_path, output):
    now_ms = int(datetime.now(UTC).timestamp()) * 1_000
    bids = {"binance": 1995, "kraken": 2010}
    events = [
        make_quote(venue, ms, bid, bid + 5)
        for ms in (now_ms, NOON_MS)
        for venue, bid in bids.items()
    ]
    archive = TextArchive(spark, str(tmp_path / "raw"))
    archive.append(QUOTES, make_lines_df(spark, *events))
    job = QuoteJob(archive, output)

    assert job.run() == [today()]

    [result], [served] = job.recorded().collect(), job.served().collect()
    assert (
        result.processed_at is not None
        and served.rowkey == result.rowkey == f"{SYMBOL}|{now_ms}"
    )
    assert served.cells == {
        "time:val": result.readable_time,
        "info:sym": SYMBOL,
        "info:dir": "Binance->Kraken",
        "trade_info:buy": "2000.0",
        "trade_info:sell": "2010.0",
        "trade_info:qty": "1.0",
        "profit_metrics:profit": "10.0",
        "profit_metrics:roi": "0.5",
    }


def test_day_without_input_writes_nothing(spark, tmp_path, output):
    (tmp_path / "raw" / "bbo" / f"dt={MONDAY}").mkdir(parents=True)
    archive_without_trades = make_archive(
        spark, tmp_path, books=make_crossed_books(NOON_MS, 5)
    )

    for job in (
        QuoteJob(TextArchive(spark, str(tmp_path / "raw")), output),
        DepthJob(TextArchive(spark, str(tmp_path / "nowhere")), output),
        DepthJob(CaptureArchive(spark, str(tmp_path / "nowhere")), output),
        ConfirmJob(archive_without_trades, output),
    ):
        assert job.run(DateRange.only(MONDAY)) == []
        assert job.results().isEmpty()
    assert not Path(output).exists()


def test_rerun_overwrites_own_day_and_latest_day_takes_precedence(
    spark, tmp_path, output
):
    late_books = make_crossed_books(NOON_MS, 10, delay_ms=DAY_MS)
    archive = make_archive(
        spark,
        tmp_path,
        books=[
            *make_crossed_books(NOON_MS, 50),
            *late_books,
            *make_crossed_books(TUESDAY_MS, 60),
        ],
    )
    job = DepthJob(archive, output)

    for day in (TUESDAY, MONDAY, MONDAY):
        job.run(DateRange.only(day))
    assert_rows_equal(
        select_profits(job.results()), [(MONDAY, 50.0), (MONDAY, 10.0), (TUESDAY, 60.0)]
    )
    assert_rows_equal(
        select_profits(job.keyed.read()), [(MONDAY, 10.0), (TUESDAY, 60.0)]
    )

    # Fees make the late pair unprofitable, so its key falls back to the earlier day's result.
    DepthJob(archive, output, Settings(fee_rate=0.01)).run(DateRange.only(TUESDAY))
    expected_after_fees = [(MONDAY, 50.0), (TUESDAY, 560 * 0.99 - 505)]
    assert_rows_equal(select_profits(job.results()), expected_after_fees)
    assert_rows_equal(select_profits(job.keyed.read()), expected_after_fees)


def test_parquet_directory_and_catalog_table_reflect_current_history(
    spark, tmp_path, output, monkeypatch
):
    late_book = make_single_level_book("kraken", NOON_MS, 99, delay_ms=DAY_MS)
    archive = make_archive(
        spark,
        tmp_path,
        [
            *make_crossed_books(NOON_MS + 500, 5),
            late_book,
            *make_crossed_books(TUESDAY_MS, 6),
        ],
    )
    job = DepthJob(archive, output)
    original_rename = Files.rename

    def fail_on_commit(files, source, target):
        assert "_landing" not in source, "made-up stop"
        original_rename(files, source, target)

    with temporary_database(spark) as database:

        def assert_history_equals(*expected):
            catalog_df = spark.table(f"{database}.arbitrage_depth_batch")
            for df in (job.results(), spark.read.parquet(job.history.path), catalog_df):
                assert_rows_equal(select_profits(df), expected)

        job.expose(database)
        for _ in range(2):
            DepthJob(archive, output).run(ALL_DAYS)
            assert_history_equals((MONDAY, 5.0), (TUESDAY, 6.0))

        with monkeypatch.context() as patched, pytest.raises(
            AssertionError, match="made-up"
        ):
            patched.setattr(Files, "rename", fail_on_commit)
            job.run(DateRange.only(TUESDAY))
        assert_history_equals((MONDAY, 5.0))

        BatchLayer(archive, output).reprocess()
        assert_history_equals((TUESDAY, 6.0))
        assert_rows_equal(
            select_profits(spark.table(f"{database}.depth_results")), [(TUESDAY, 6.0)]
        )


def test_rerun_deletes_stale_keys_from_external_store(spark, tmp_path, output):
    late_books = make_crossed_books(NOON_MS, 10, delay_ms=DAY_MS)
    archive = make_archive(
        spark,
        tmp_path,
        [
            *make_crossed_books(NOON_MS, 50),
            *late_books,
            *make_crossed_books(TUESDAY_MS, 5),
        ],
    )
    store = RecordingStore(tmp_path / "store")

    def get_stored_profits() -> dict[str, str]:
        return {
            key: cells["profit_metrics:profit_depth_500_usdt"]
            for (_, key), cells in store.contents().items()
        }

    DepthJob(archive, output, store=store.connect).run(ALL_DAYS)
    assert get_stored_profits() == {
        f"{SYMBOL}|{NOON_MS}": "10.0",
        f"{SYMBOL}|{TUESDAY_MS}": "5.0",
    }

    DepthJob(archive, output, Settings(fee_rate=0.01), store.connect).run(
        DateRange.only(TUESDAY)
    )
    assert get_stored_profits() == {f"{SYMBOL}|{NOON_MS}": "50.0"}


def test_next_catch_up_confirms_with_late_arriving_trades(spark, tmp_path, output):
    legs = [
        make_trade("binance", NOON_MS, "buy"),
        make_trade("kraken", NOON_MS, "sell"),
    ]

    for trades, status in (([], "no_input"), (legs, "written")):
        ledger_df = BatchLayer(
            make_archive(spark, tmp_path, make_crossed_books(NOON_MS, 5), trades),
            output,
        ).catch_up()

        assert ledger_df.filter("job = 'confirm'").first().status == status


def test_rollup_refresh_does_not_recompute_other_days(spark, tmp_path, output):
    def refresh_rollup(books: list[dict], date_range: DateRange) -> None:
        archive = make_archive(spark, tmp_path, books)
        Rollup(spark, output).refresh(
            *(
                job_cls(archive, output).compute(ALL_DAYS)
                for job_cls in (QuoteJob, DepthJob)
            ),
            date_range,
        )

    refresh_rollup(
        [*make_crossed_books(NOON_MS, 5), *make_crossed_books(TUESDAY_MS, 6)], ALL_DAYS
    )
    refresh_rollup(make_crossed_books(TUESDAY_MS, 10), DateRange.only(TUESDAY))

    totals_df = (
        Rollup(spark, output)
        .read()
        .filter("grain != 'hour'")
        .select("period", "total_profit", "mean_roi_pct")
    )
    assert_rows_equal(
        totals_df, [(MONDAY, 5.0, 1.0), (TUESDAY, 10.0, 2.0), ("all", 15.0, 1.5)]
    )


def test_catch_up_resumes_after_interruption(spark, tmp_path, output, monkeypatch):
    legs = [
        make_trade("binance", TUESDAY_MS, "buy"),
        make_trade("kraken", TUESDAY_MS, "sell"),
    ]
    books = [*make_crossed_books(NOON_MS, 5), *make_crossed_books(TUESDAY_MS, 6)]
    archive = make_archive(
        spark, tmp_path, books, legs, [make_quote("kraken", NOON_MS, 1, 2)]
    )

    def fail_on_publish(job, days):
        raise InterruptedError("made-up stop")

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ConfirmJob, "publish", fail_on_publish)
        BatchLayer(archive, output).catch_up(days_per_step=1)
    layer = BatchLayer(archive, output)
    committed_files = layer.depth.recorded([MONDAY]).inputFiles()

    ledger_df = layer.catch_up()

    assert_rows_equal(
        ledger_df,
        [
            ("bbo", MONDAY, "no_result", 1, 0, 0),
            ("depth", MONDAY, "written", 2, 1, 1),
            ("confirm", MONDAY, "no_input", 2, 0, 0),
            ("bbo", TUESDAY, "no_input", 0, 0, 0),
            ("depth", TUESDAY, "written", 2, 1, 1),
            ("confirm", TUESDAY, "written", 4, 1, 1),
        ],
    )
    assert layer.depth.recorded([MONDAY]).inputFiles() == committed_files
    assert [job.served().count() for job in layer.jobs] == [0, 2, 1]


def test_reprocessing_adds_and_removes_keys(spark, tmp_path, output):
    # A late book with an earlier event time invalidates Monday's pair. Tuesday's pair is confirmed after midnight.
    late_book = make_single_level_book("kraken", NOON_MS, 99, delay_ms=DAY_MS)
    midnight_ms = TUESDAY_MS + DAY_MS
    books = [
        *make_crossed_books(NOON_MS + 500, 5),
        late_book,
        *make_crossed_books(midnight_ms - 1_000, 6),
    ]
    legs = [
        make_trade("binance", midnight_ms, "buy"),
        make_trade("kraken", midnight_ms, "sell"),
    ]
    layer = BatchLayer(make_archive(spark, tmp_path, books, legs), output)
    layer.run()

    report = layer.reprocess(DateRange(MONDAY, WEDNESDAY))

    monday = date.fromisoformat(MONDAY)
    tuesday = date.fromisoformat(TUESDAY)
    expected = [
        ("depth", monday, 1, 0, 0, 1, 0),
        ("depth", tuesday, 1, 1, 0, 0, 1),
        ("confirm", tuesday, 0, 1, 1, 0, 0),
    ]
    assert_rows_equal(report, expected)
    assert (
        layer.depth.history.partitions("dt")
        == layer.depth.keyed.partitions("dt")
        == {TUESDAY}
    )


def test_reprocessing_preserves_results_for_days_missing_from_archive(
    spark, tmp_path, output
):
    BatchLayer(
        make_archive(
            spark,
            tmp_path,
            [*make_crossed_books(NOON_MS, 5), *make_crossed_books(TUESDAY_MS, 6)],
        ),
        output,
    ).run()
    layer = BatchLayer(
        make_archive(spark, tmp_path, make_crossed_books(TUESDAY_MS, 7)), output
    )

    layer.reprocess()
    BatchLayer(TextArchive(spark, str(tmp_path / "nowhere")), output).reprocess()

    assert_rows_equal(
        select_profits(layer.depth.results()), [(MONDAY, 5.0), (TUESDAY, 7.0)]
    )


def test_late_books_insert_update_and_delete_results(spark, tmp_path, output):
    insert_ms, update_ms, delete_ms = (NOON_MS + 1_000 * n for n in range(3))
    on_time_books = [
        make_single_level_book("binance", insert_ms, 99),
        *make_crossed_books(update_ms + 1, 5),
        *make_crossed_books(delete_ms + 1, 6),
    ]
    late_books = [
        make_single_level_book("kraken", ms, bid, delay_ms=DAY_MS)
        for ms, bid in ((insert_ms, 102), (update_ms, 104), (delete_ms, 99))
    ]
    ignored_book = make_single_level_book(
        "kraken", update_ms + 2, 200, delay_ms=2 * DAY_MS
    )
    archive = make_archive(
        spark,
        tmp_path,
        [
            *on_time_books,
            *late_books,
            ignored_book,
            *make_crossed_books(NOON_MS + 2 * DAY_MS, 7),
        ],
    )

    def make_merge_job() -> LateBookMerge:
        return LateBookMerge(archive, output)

    make_merge_job().catch_up(DateRange.only(MONDAY))
    assert_rows_equal(
        select_profits(make_merge_job().results.read()), [(MONDAY, 5.0), (MONDAY, 6.0)]
    )

    make_merge_job().catch_up(DateRange(last=TUESDAY))
    assert_rows_equal(
        select_profits(make_merge_job().results.read()),
        [(MONDAY, 10.0), (MONDAY, 20.0)],
    )
    monday_files = make_merge_job().results.read({MONDAY}).inputFiles()

    make_merge_job().catch_up(ALL_DAYS)
    assert make_merge_job().results.read({MONDAY}).inputFiles() == monday_files

    make_merge_job().feed(MONDAY)
    assert_rows_equal(
        select_profits(make_merge_job().results.read()),
        [(MONDAY, 10.0), (MONDAY, 20.0), (WEDNESDAY, 7.0)],
    )
    assert make_merge_job().merged_until == WEDNESDAY


@pytest.mark.parametrize(
    "bounds",
    [("2024-3-4", None), ("20240304", None), (TUESDAY, MONDAY), ("' OR true", None)],
)
def test_date_range_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        DateRange(*bounds)
