"""Test WARC write/read round trips. All pages and URLs are synthetic."""

import gzip
import re
from pathlib import Path

import pytest

from crosstick.llm import definitions, queries, warc
from crosstick.llm.warc_records import Record
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import run_reference_sql, generate_text, with_conflicting_columns

PAGES = [
    (5, "https://made-up.example/copy", "<p>Été</p>"),
    (2, "https://made-up.example/first", "<p>Été</p>"),
    (2, "https://made-up.example/first", "<p>Été</p>"),
    (None, "https://made-up.example/anonymous", "<p>Été</p>"),
    (3, None, None),
    (4, "https://made-up.example/a b\r\nWARC-Type: é", ""),
    (
        6,
        "https://made-up.example/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (7, "https://made-up.example/long", generate_text(7, 400_000)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def test_edge_case_pages_round_trip(spark, output):
    index_df = warc.write_archives(
        make_pages_df(spark, PAGES), output, archive_bytes=500
    )

    records_df = warc.read_records(index_df, output, max_gap=0, max_read=700)

    assert_rows_equal(
        records_df.drop("payload"), index_df.drop("archive", "offset", "length")
    )
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes", "payload"
    )
    assert_rows_equal(revisits_df, [(5, 2, 12, None), (4, 3, 0, None)])
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[3], urls[4]) == (
        "about:blank",
        "https://made-up.example/a%20b%0D%0AWARC-Type:%20%C3%A9",
    )
    assert_rows_equal(
        warc.read_pages(index_df, output).drop("url"),
        [(page_id, html or "") for page_id, _, html in PAGES],
    )
    assert_rows_equal(
        warc.read_pages(index_df.filter("url LIKE '%/copy'"), output), PAGES[:1]
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, PAGES), output)


def test_writes_standard_warc_files_and_reads_only_selected_ranges(spark, output):
    rows = [
        (n, f"https://made-up.example/{n}", html)
        for n, html in enumerate(["tiny", "tiny", "larger", "larger"])
    ]
    index_df = warc.write_archives(
        make_pages_df(spark, rows).coalesce(1), output, min_revisit_bytes=5
    )

    [path] = Path(output).glob("*.warc.gz")
    text = gzip.decompress(path.read_bytes()).decode()
    assert re.findall(r"WARC/1.1\r\nWARC-Type: (\w+)", text) == ["response"] * 3 + [
        "revisit"
    ]
    assert (
        re.findall(r"WARC-Refers-To: (\S+)", text)
        == re.findall(r"WARC-Record-ID: (\S+)", text)[2:3]
    )

    # Deliberately corrupt everything except the target record.
    target = index_df.filter("page_id = 2").first()
    data = path.read_bytes()
    path.write_bytes(
        bytes(target.offset)
        + data[target.offset : target.offset + target.length]
        + b"rubbish"
    )
    assert (
        warc.read_records(index_df.filter("page_id = 2"), output).first().payload
        == b"larger"
    )


def test_coalesces_ranges_within_gap_and_size_limits():
    ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 100), (151, 1)]

    reads = warc.coalesce_ranges(iter(ranges), max_gap=5, max_read=50)

    assert list(reads) == [ranges[:3], ranges[3:4], ranges[4:5], ranges[5:]]


def test_tampered_payload_fails_digest_check():
    member = Record.of_page(1, None, b"original", None).member(
        "2024-03-04T00:00:00Z", None, 1
    )

    with pytest.raises(ValueError, match="digest"):
        Record.parse(
            gzip.compress(gzip.decompress(member).replace(b"original", b"made up!"))
        )


def test_handles_empty_input(spark, output):
    assert (
        warc.read_records(
            warc.write_archives(make_pages_df(spark, []), output), output
        ).collect()
        == []
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.warc_round_trip(spark, sample_dir),
        run_reference_sql(definitions.WARC_ROUND_TRIP, sample_dir),
    )
