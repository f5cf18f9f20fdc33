"""Tests for query plan properties that determine performance on large or skewed data."""

import re

import pytest

from crosstick.functions.clock import DAY_MS
from crosstick.jobs.daily import DAILY_JOBS
from crosstick.learning import examples
from crosstick.operators import books, quotes
from crosstick.plans.catalog import QUERIES
from crosstick.plans.inputs import Inputs
from crosstick.session import configured
from crosstick.sources.archive import CaptureArchive
from crosstick.sources.days import ALL_DAYS, DateRange
from crosstick.sources.schemas import QUOTES
from tests.builders import (
    MONDAY,
    MONDAY_MS,
    make_single_level_book,
    make_lines_df,
    messages,
    make_quote,
    make_trade,
    write_captures,
)
from tests.comparing import get_query_plan

SHUFFLE_PARTITIONS = 16

# These settings make Spark plan a few thousand rows the way it would plan terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": str(SHUFFLE_PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
}


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory) -> str:
    """Write skewed data: one symbol over five days, with one duplicated message making up a third of each table."""
    timestamps = range(MONDAY_MS, MONDAY_MS + 5 * DAY_MS, 400_000)
    venues = (("binance", 100, "buy"), ("kraken", 110, "sell"))
    tables = {
        "raw_bbo": messages(
            *(
                make_quote(venue, ms, bid, bid + 1)
                for ms in timestamps
                for venue, bid, _ in venues
            )
        ),
        "raw_depth": messages(
            *(
                make_single_level_book(venue, ms, bid)
                for ms in timestamps
                for venue, bid, _ in venues
            )
        ),
        "raw_trades": messages(
            *(
                make_trade(venue, ms, side)
                for ms in timestamps
                for venue, _, side in venues
            )
        ),
    }
    skewed_tables = {
        name: rows + rows[:1] * (len(rows) // 2) for name, rows in tables.items()
    }
    return write_captures(tmp_path_factory.mktemp("lopsided"), **skewed_tables)


@pytest.mark.parametrize(
    "name",
    [
        "venue_spreads",
        "bbo_asof_signals",
        "bbo_depth_agreement",
        "confirm_summary",
        "confirm_fill_time",
        "gap_smoothed",
        "backtest_position_limit",
    ],
)
def test_single_symbol_is_distributed_across_partitions(spark, lopsided_dir, name):
    with configured(spark, LARGE_SCALE_CONF):
        partition_ids = (
            QUERIES[name](spark, lopsided_dir)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
            .task
        )

    assert partition_ids.value_counts(normalize=True).max() < 3 / SHUFFLE_PARTITIONS


def test_quote_resent_with_new_ids_triggers_skew_join(spark):
    lines_df = make_lines_df(
        spark,
        make_quote("binance", MONDAY_MS, 99, 100),
        make_quote("kraken", MONDAY_MS, 101, 102),
    )
    resent_df = lines_df.selectExpr(
        "* EXCEPT (msg_id)",
        "explode(sequence(msg_id * 2, if(msg_id = 1, 2, 20003))) AS msg_id",
    )
    with configured(spark, LARGE_SCALE_CONF):
        signals_df = quotes.compute_interval_signals(
            quotes.read_quotes(resent_df.repartition(4))
        )

        assert len(signals_df.collect()) == 20_000
        assert "skew=true" in get_query_plan(signals_df)


@pytest.mark.parametrize(
    "name",
    ["bbo_dedup", "bbo_interval_signals", "backtest_lateness_sweep", "venue_lead_lag"],
)
def test_quotes_are_scanned_and_parsed_once(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    result_df.collect()

    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == final_plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["gap_zscore_alerts", "venue_lead_lag", "bbo_interval_signals", "examples"]
)
def test_shuffles_after_parsing_have_no_fixed_partition_count(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("crosstick.session.is_narrow", lambda scan: False)
    if name in QUERIES:
        result_df = QUERIES[name](spark, odd_dir)
    else:
        inputs = Inputs(spark, odd_dir)
        result_df = examples.build_confirmation_examples(
            inputs.opportunities(), inputs.distinct_trades()
        )

    assert "Exchange" in get_query_plan(
        result_df
    ) and "REPARTITION_BY_NUM" not in get_query_plan(result_df)


@pytest.mark.parametrize("kind", DAILY_JOBS.values(), ids=DAILY_JOBS)
def test_daily_job_parses_each_dataset_once_and_stays_in_jvm(
    spark, odd_dir, output, kind
):
    result_df = kind(CaptureArchive(spark, odd_dir), output).compute(ALL_DAYS)
    result_df.collect()

    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Arrow|ExistingRDD|SinglePartition",
        final_plan,
    )
    for field in ("bid_price", "bids", "side"):
        assert (
            len(re.findall(rf"from_json\(.*StructField\({field},.*", final_plan)) <= 1
        )
    assert final_plan.count("FileScan") == len(kind.datasets)


def test_each_side_of_book_pair_is_aggregated_once(spark, odd_dir):
    assert (
        get_query_plan(
            books.find_depth_opportunities(Inputs(spark, odd_dir).books())
        ).count(" aggregate(")
        == 4
    )


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, odd_dir):
    lines_df = CaptureArchive(spark, odd_dir).read(QUOTES, DateRange.only(MONDAY))

    scan = get_query_plan(
        quotes.find_opportunities_per_second(quotes.read_quotes(lines_df))
    ).partition("FileScan")[2]

    assert f"GreaterThanOrEqual(dt,{MONDAY})" in scan
    assert "ReadSchema: struct<msg_id:bigint,dt:string,line:string>" in scan


def test_store_scan_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(QUERIES["serve_latest_signals"](spark, odd_dir)),
    )
