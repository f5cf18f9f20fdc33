"""End-to-end CLI tests, from raw venue responses to the serving views."""

import time

import pytest

from crosstick import cli
from crosstick.sources.days import today
from tests.builders import (
    MONDAY,
    NOON_MS,
    SYMBOL,
    make_single_level_book,
    messages,
    put,
    make_quote,
    make_trade,
    write_captures,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def captures(tmp_path) -> str:
    return write_captures(
        tmp_path / "captures",
        raw_bbo=messages(
            make_quote("binance", NOON_MS, 99, 100),
            make_quote("kraken", NOON_MS + 500, 110, 111),
        ),
        raw_depth=messages(
            make_single_level_book("binance", NOON_MS, 99),
            make_single_level_book("kraken", NOON_MS, 110),
        ),
        raw_trades=messages(
            make_trade("binance", NOON_MS, "buy"), make_trade("kraken", NOON_MS, "sell")
        ),
        store_puts=[put(1, "K|1", [("a", "b")])],
    )


def test_batch_layer_runs_on_registered_text_archive(
    spark, run, captures, tmp_path, output
):
    spark.sql("CREATE DATABASE market")

    run(f"compact --captures {captures} --output {tmp_path}/raw")
    run(f"register --archive {tmp_path}/raw --database market")
    run(
        f"daily depth {MONDAY} --database market --output {output} --notional 100 --expose market"
    )
    assert (
        spark.table("market.arbitrage_depth_batch").first().profit_depth_500_usdt == 10
    )

    assert (
        run(
            f"catch-up --archive {tmp_path}/raw --output {output} --from {MONDAY}"
        ).count("written")
        == 3
    )
    assert f"{SYMBOL}|{NOON_MS}" in run(f"serve confirmed --output {output}")
    assert run(f"serve overview --output {output}").count(SYMBOL) == 3
    assert run(f"rollup --output {output}").count(SYMBOL) == 2


def test_live_signals_appear_in_serving_views(run, captures, output):
    run(
        f"live bbo_signals --captures {captures} --output {output} --fee-rate 0.01 --window-ms 500 --once"
    )

    assert "|Binance->Kraken|7.9 " in run(f"serve signals --output {output} --limit 1")
    assert "|speed|" in run(f"serve merged --output {output} --open-day {MONDAY}")
    assert SYMBOL in run(f"serve agreement --output {output}")


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("reprocess", "keys_gained"),
        ("merge-late", ""),
        ("validate", "accepted_rows"),
        ("sketch-trades", "trades_to_date"),
        ("replay-captures latest_spread", SYMBOL),
    ],
)
def test_other_jobs_write_to_output_directory(run, captures, tmp_path, command, shown):
    assert shown in run(f"{command} --captures {captures} --output {tmp_path}/tables")
    assert list(tmp_path.glob("tables/**/*.parquet"))


def test_catch_up_does_not_mark_current_day_complete(run, tmp_path, output):
    quotes = [
        make_quote("kraken", ms, 1, 2) for ms in (NOON_MS, int(time.time() * 1_000))
    ]

    ledger = run(
        f"catch-up --captures {write_captures(tmp_path, raw_bbo=messages(*quotes))} --output {output}"
    )

    assert MONDAY in ledger and today() not in ledger


def test_applied_puts_can_be_served(run, captures, output):
    run(f"apply-puts --captures {captures} --output {output}")

    assert "K|1" in run(f"serve signals --output {output} --from-puts")


def test_normalize_populates_archive(run, odd_dir, tmp_path):
    run(
        f"normalize --captures {odd_dir} --archive {tmp_path}/raw --output {tmp_path}/tables"
    )

    assert sorted(path.parent.name for path in tmp_path.glob(f"raw/*/dt={MONDAY}")) == [
        "bbo",
        "depth",
        "trades",
    ]


def test_query_saves_result_as_parquet(spark, run, captures, output):
    run(f"query venue_spreads --captures {captures} --save {output}")

    assert spark.read.parquet(output).first().cross_spread == 10


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])

    help_text = capsys.readouterr().out
    assert (
        "bbo_interval_signals\n    The live rule applied to the whole archive at a fee of 0.1 % a leg"
        in help_text
    )
