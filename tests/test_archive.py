"""Tests for archive ingestion and maintenance. The malformed lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crosstick.jobs import upkeep
from crosstick.jobs.ingest import Ingest
from crosstick.operators import normalize
from crosstick.plans import ingestion
from crosstick.sinks.broker import to_kafka_records
from crosstick.sources import broker
from crosstick.sources.archive import CaptureArchive, StagedPartitions, TextArchive
from crosstick.sources.catalog import CatalogArchive
from crosstick.sources.days import DateRange
from crosstick.sources.events import parse_lines
from crosstick.sources.schemas import DATASETS, QUOTES, TRADES
from tests.builders import (
    MONDAY,
    NOON_MS,
    TUESDAY,
    WEDNESDAY,
    make_df,
    ms_to_datetime,
    make_message,
    messages,
    make_quote,
    write_captures,
)
from tests.comparing import assert_rows_equal
from tests.counting import counted


def make_text_lines_df(spark, day: str, *lines: str | None):
    return make_df(spark, "dt string, line string", [(day, line) for line in lines])


def make_messages_for_day(day: str | None, *lines: str | None) -> list[dict]:
    return [make_message(1, line, NOON_MS) | {"dt": day} for line in lines]


def test_scan_prunes_partitions_outside_date_range(spark, output):
    archive = TextArchive(spark, output)
    archive.append(
        QUOTES,
        make_text_lines_df(spark, MONDAY, "one").union(
            make_text_lines_df(spark, TUESDAY, "two")
        ),
    )

    scanned_df = archive.scan(QUOTES, DateRange.only(TUESDAY))

    assert {Path(path).parent.name for path in scanned_df.inputFiles()} == {
        f"dt={TUESDAY}"
    }
    assert_rows_equal(scanned_df.select("dt", "line"), [(TUESDAY, "two")])


def test_registered_tables_discover_new_partitions_once(spark, output):
    text_archive = TextArchive(spark, f"{output}/it's raw")
    catalog = CatalogArchive(spark, "discovery")
    catalog.create_database(f"{output}/database")
    text_archive.append(QUOTES, make_text_lines_df(spark, MONDAY, *"abcdef", None))
    catalog.register(QUOTES, text_archive)
    text_archive.append(QUOTES, make_text_lines_df(spark, TUESDAY, "é\r"))
    assert catalog.stored_days(QUOTES) == [MONDAY]

    catalog.discover(QUOTES)
    catalog.register(QUOTES, text_archive)

    assert (
        catalog.stored_days(QUOTES) == [MONDAY, TUESDAY]
        and catalog.stored_days(TRADES) == []
    )
    assert catalog.preview(QUOTES).count() == 5
    assert_rows_equal(catalog.scan(QUOTES), text_archive.scan(QUOTES))
    assert_rows_equal(
        upkeep.summarize_archive(catalog),
        [("bbo", MONDAY, 7, 1, 6, 1), ("bbo", TUESDAY, 1, 0, 3, 3)],
    )


def test_captures_are_exported_in_one_pass(spark, tmp_path):
    rows = [
        *make_messages_for_day(MONDAY, "é", "é", None),
        *make_messages_for_day(TUESDAY, "", " "),
    ] * 10
    data_dir = write_captures(tmp_path / "captures", raw_bbo=rows)

    with counted(spark) as metrics:
        report = ingestion.register_raw_partitions(spark, data_dir)

    assert_rows_equal(
        report, [("bbo", MONDAY, 30, 10, 40, 2), ("bbo", TUESDAY, 20, 10, 10, 1)]
    )
    # One scan each for the date listing, the export and the archive summary, plus five preview rows.
    assert metrics.rows_read == 3 * len(rows) + 5


def test_latest_partition_is_published_after_table_registration(
    spark, tmp_path, monkeypatch
):
    quotes = [
        *make_messages_for_day(WEDNESDAY, "c"),
        *make_messages_for_day(MONDAY, "a"),
        *make_messages_for_day(TUESDAY, None),
    ]
    data_dir = write_captures(
        tmp_path / "captures",
        raw_bbo=quotes,
        raw_trades=make_messages_for_day(MONDAY, None),
    )
    original_register = CatalogArchive.register
    days_at_registration = {}

    def spy_on_register(catalog, dataset, text_archive):
        original_register(catalog, dataset, text_archive)
        days_at_registration[dataset.name] = text_archive.stored_days(dataset)

    monkeypatch.setattr(CatalogArchive, "register", spy_on_register)

    report = ingestion.register_raw_partitions(spark, data_dir).select("dataset", "dt")

    assert days_at_registration == {"bbo": [MONDAY, TUESDAY], "depth": [], "trades": []}
    assert_rows_equal(
        report,
        [("bbo", MONDAY), ("bbo", TUESDAY), ("bbo", WEDNESDAY), ("trades", MONDAY)],
    )


def test_staging_preserves_existing_partitions_and_discards_unpublished_ones(
    spark, output
):
    archive = TextArchive(spark, output)
    archive.append(QUOTES, make_text_lines_df(spark, MONDAY, "old"))
    lines_df = make_df(
        spark,
        "dt string, line string",
        [(day, "new") for day in (MONDAY, TUESDAY, WEDNESDAY)],
    )

    with StagedPartitions(archive) as staged:
        staged.add_days(QUOTES, lines_df)
        staged.land(QUOTES, DateRange(MONDAY, TUESDAY))

    assert_rows_equal(
        archive.scan(QUOTES).select("dt", "line"), [(MONDAY, "old"), (TUESDAY, "new")]
    )
    assert not Path(staged.root).exists()


def test_compaction_is_idempotent_and_preserves_source(spark, tmp_path):
    partition_dir = tmp_path / "raw" / "bbo" / f"dt={MONDAY}"
    partition_dir.mkdir(parents=True)
    for i in range(20):
        (partition_dir / f"{i}.json").write_text(f"line {i % 5}\n  \n")
    source = TextArchive(spark, str(tmp_path / "raw"))
    target = TextArchive(spark, str(tmp_path / "compact"))

    for _ in range(2):
        assert_rows_equal(
            upkeep.compact_archive(source, target), [("bbo", MONDAY, 40, 20, 15, 5, 30)]
        )

    assert (
        len(target.scan(QUOTES).inputFiles()) == 1
        and len(list(partition_dir.iterdir())) == 20
    )


def test_compaction_scans_source_and_target_once_each(spark, tmp_path):
    rows = [
        *make_messages_for_day(MONDAY, "a", "b", "a", None),
        *make_messages_for_day(TUESDAY, "a", " "),
    ] * 10
    data_dir = write_captures(tmp_path / "captures", raw_bbo=rows)

    with counted(spark) as metrics:
        report = ingestion.compact_raw_archive(spark, data_dir).collect()

    assert_rows_equal(
        report, [("bbo", MONDAY, 40, 10, 28, 2, 2), ("bbo", TUESDAY, 20, 10, 9, 1, 1)]
    )
    assert metrics.rows_read == len(rows) + 3


def test_resumed_compaction_reports_existing_new_and_blank_partitions(
    spark, tmp_path, output
):
    quotes = [
        *make_messages_for_day(MONDAY, "a", "a", ""),
        *make_messages_for_day(TUESDAY, "é", "é ", "\t", "é"),
        *make_messages_for_day(WEDNESDAY, None, "  "),
    ]
    data_dir = write_captures(
        tmp_path / "captures",
        raw_bbo=quotes,
        raw_trades=make_messages_for_day(MONDAY, None, ""),
    )
    source = CaptureArchive(spark, data_dir)
    target = TextArchive(spark, output)
    upkeep.compact_archive(source, target, DateRange.only(MONDAY))

    assert_rows_equal(
        upkeep.compact_archive(source, target),
        [
            ("bbo", MONDAY, 3, 1, 1, 1, 1),
            ("bbo", TUESDAY, 4, 0, 1, 3, 6),
            ("bbo", WEDNESDAY, 2, 2, 0, 0, 0),
            ("trades", MONDAY, 2, 2, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("day", [None, "2024-3-4", "someday"])
def test_compaction_keeps_lines_with_invalid_partition_dates(
    spark, tmp_path, output, day
):
    data_dir = write_captures(
        tmp_path / "captures",
        raw_bbo=[
            *make_messages_for_day(MONDAY, "a"),
            *make_messages_for_day(day, "b", "b", None),
        ],
    )

    report = upkeep.compact_archive(
        CaptureArchive(spark, data_dir), TextArchive(spark, output)
    )

    assert_rows_equal(
        report, [("bbo", MONDAY, 1, 0, 0, 1, 1), ("bbo", day, 3, 1, 2, 0, 0)]
    )
    written_df = spark.read.schema("line string, dt string").text(f"{output}/bbo")
    assert_rows_equal(written_df, [("a", MONDAY), ("b", day)])


def test_compaction_writes_empty_dates_to_null_partition(spark, tmp_path, output):
    data_dir = write_captures(
        tmp_path / "captures",
        raw_bbo=[*make_messages_for_day(None, "a"), *make_messages_for_day("", "b")],
    )

    report = upkeep.compact_archive(
        CaptureArchive(spark, data_dir), TextArchive(spark, output)
    )

    assert_rows_equal(
        report, [("bbo", None, 1, 0, 1, 0, 0), ("bbo", "", 1, 0, 1, 0, 0)]
    )
    assert_rows_equal(
        spark.read.schema("line string, dt string").text(f"{output}/bbo"),
        [("a", None), ("b", None)],
    )


def test_quarantine_preserves_raw_lines_and_counts_duplicates(spark, tmp_path, output):
    valid, negative = messages(
        make_quote("kraken", NOON_MS, 1, 2), make_quote("kraken", NOON_MS, -1, 2)
    )
    data_dir = write_captures(
        tmp_path / "captures",
        raw_bbo=[valid, negative, negative, make_message(9, "{cut", NOON_MS)],
    )
    quarantine = upkeep.Quarantine(CaptureArchive(spark, data_dir), output)

    for _ in range(2):
        quarantine.run()

    quarantined_df = quarantine.messages.read().select("line", "reason")
    assert_rows_equal(
        quarantined_df, [(negative["line"], "value"), ("{cut", "unreadable")]
    )
    assert_rows_equal(quarantine.counts.read(), [("bbo", MONDAY, 1, 3)])


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_normalized_events_round_trip_through_archive(
    spark, mixed_dir, output, dataset
):
    archive = TextArchive(spark, output, id_field="response_id")
    ingest = Ingest(mixed_dir, archive, output)

    ingest.archive_events(dataset)

    events_df = ingest.archived_events(dataset)
    parsed_df = parse_lines(archive.scan(dataset), dataset.fields)
    assert_rows_equal(
        parsed_df.select("msg_id", *dataset.fields),
        events_df.select("response_id", *dataset.fields),
    )


def test_dead_letters_preserve_response_bodies(spark, odd_dir, output):
    original_bodies = pq.read_table(f"{odd_dir}/venue_responses.parquet")[
        "body"
    ].to_pylist()
    ingest = Ingest(odd_dir, TextArchive(spark, output), output)

    ingest.store_dead_letters()

    dead_letters = ingest.dead_letters().collect()
    assert {row.reason for row in dead_letters} == {
        "http",
        "unreadable",
        "venue_error",
        "unmapped",
        "shape",
    }
    assert all(row.body == original_bodies[row.response_id] for row in dead_letters)


def test_response_body_must_be_single_json_value(spark):
    """The bodies are synthetic: two try to close the enclosing JSON early, and one has a duplicate key."""
    bodies = [
        '{"bidPrice":"1"}],"x":[1',
        '{"bidPrice":"1"}],"sealed":true}',
        '{"bidPrice":"1","z":1,"z":2}',
    ]
    schema = "venue string, endpoint string, source_symbol string, http_status int, body string"
    responses_df = make_df(
        spark, schema, [("binance", "bbo", "S", 200, body) for body in bodies]
    )
    symbols_df = make_df(
        spark,
        "venue string, source_symbol string, symbol string",
        [("binance", "S", "S")],
    )

    validated_df = normalize.validate_responses(responses_df, symbols_df)

    assert_rows_equal(
        validated_df.select("body", "reason"),
        zip(bodies, ["unreadable", "unreadable", None], strict=True),
    )


def test_ingest_is_idempotent(spark, odd_dir, output):
    row_counts = []
    for _ in range(2):
        ingest = Ingest(odd_dir, TextArchive(spark, output), output)
        ingest.run((QUOTES,))
        row_counts.append(
            (ingest.archive.scan(QUOTES).count(), ingest.dead_letters().count())
        )

    assert row_counts[0] == row_counts[1] and all(row_counts[0])


def test_incremental_ingest_appends_only_new_responses(spark, mixed_dir, tmp_path):
    responses, symbols = (
        pq.read_table(f"{mixed_dir}/{name}.parquet").to_pylist()
        for name in ("venue_responses", "symbol_map")
    )
    initial_dir = write_captures(
        tmp_path / "earlier", venue_responses=responses[::2], symbol_map=symbols
    )

    def run_ingest(data_dir: str, output: Path) -> Ingest:
        ingest = Ingest(data_dir, TextArchive(spark, str(output)), str(output))
        ingest.run((TRADES,))
        return ingest

    initial_count = (
        run_ingest(initial_dir, tmp_path / "in_steps").archive.scan(TRADES).count()
    )
    incremental_load, full_load = (
        run_ingest(mixed_dir, tmp_path / name) for name in ("in_steps", "at_once")
    )

    assert 0 < initial_count < full_load.archive.scan(TRADES).count()
    assert_rows_equal(
        incremental_load.archive.scan(TRADES), full_load.archive.scan(TRADES)
    )
    assert_rows_equal(incremental_load.dead_letters(), full_load.dead_letters())


def test_converts_kafka_records_to_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    end_of_day_ms = NOON_MS + 43_199_999
    records = [
        (b"k", "é".encode(), 0, 7, ms_to_datetime(end_of_day_ms)),
        (None, b"\xff", 1, 7, ms_to_datetime(end_of_day_ms + 1)),
    ]

    messages_df = broker.from_kafka_records(make_df(spark, schema, records))

    assert_rows_equal(
        messages_df.select("msg_key", "dt", "line"),
        [("k", MONDAY, "é"), (None, TUESDAY, None)],
    )
    assert messages_df.select("msg_id").distinct().count() == 2
    assert (
        broker.kafka_source_options("servers", QUOTES.topic)["startingOffsets"]
        == "latest"
    )


def test_converts_routed_messages_to_kafka_records(spark):
    schema = "topic string, msg_key string, payload binary, reason string"
    routed_df = make_df(
        spark, schema, [("good", "k", b"{}", None), ("dead", None, b"\xff", "encoding")]
    )

    assert_rows_equal(
        to_kafka_records(routed_df),
        [
            ("good", "k", b"{}", None),
            ("dead", None, b"\xff", [("reason", b"encoding")]),
        ],
    )
