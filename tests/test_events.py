"""Tests for JSON line parsing. All malformed lines are synthetic."""

import json
import math
import random
import re

import pytest

from crosstick.settings import Settings
from crosstick.sources.events import parse_market_events, parse_lines
from tests.builders import NOON_MS, make_book, make_df, make_lines_df, make_quote
from tests.comparing import assert_rows_equal


def parse_and_collect(spark, lines: list[str | None], *fields: str) -> list[tuple]:
    numbered_df = make_df(spark, "number int, line string", enumerate(lines))
    return [
        row[1:]
        for row in sorted(parse_lines(numbered_df, fields).drop("line").collect())
    ]


def test_only_single_well_formed_json_object_is_readable(spark):
    valid = [
        '{"symbol":"X"}',
        ' {\r\n"symbol" : "\\u0058" }\n',
        '{"relay":{"symbol":"Y"},"symbol":"X","more":[1]}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "5",
        '"X"',
        "[]",
        '[{"symbol":"X"}]',
        "<html>",
        '{"symbol":"X"',
        '{"symbol":"X",}',
    ]
    invalid += [
        '{"symbol":"X"}' + suffix
        for suffix in ("x", "{}", ",{}", "]", "]}", "}", '],"x":[1', '],"sealed":true}')
    ]
    invalid += [
        "{'symbol':'X'}",
        '{"symbol":"X","qty":NaN}',
        '{"symbol":"X","qty":01}',
        '{"symbol":"X\t"}',
    ]

    assert parse_and_collect(spark, valid, "symbol") == [(True, "X")] * len(valid)
    assert parse_and_collect(spark, invalid, "symbol") == [(False, None)] * len(invalid)
    assert parse_and_collect(spark, invalid, "symbol", "bids") == [
        (False, None, [])
    ] * len(invalid)


@pytest.mark.parametrize(
    ("field", "meanings"),
    [
        (
            "price",
            {
                "1.5": 1.5,
                '"1.5"': 1.5,
                '" -2e2 "': -200.0,
                '"+.5"': 0.5,
                '"7."': 7.0,
                "0": 0.0,
                "1E+2": 100.0,
            },
        ),
        (
            "price",
            dict.fromkeys(
                [
                    '"NaN"',
                    '"Infinity"',
                    '"inf"',
                    '"1,5"',
                    '""',
                    '"1.5d"',
                    '"0x10"',
                    '"1_000"',
                ]
            ),
        ),
        (
            "price",
            dict.fromkeys(
                [
                    "1e999",
                    '"1e999"',
                    "9" * 400,
                    '"1 2"',
                    '"1\\n"',
                    '"١"',
                    "true",
                    "[1]",
                    "null",
                ]
            ),
        ),
        ("ts_ingest_ms", {"5": 5, '"007"': 7, "1709510400000": 1_709_510_400_000}),
        (
            "ts_ingest_ms",
            dict.fromkeys(
                ["17095104000000", "-5", "5.0", "1e3", '" 5"', '"2024-03-04"', '""']
            ),
        ),
    ],
)
def test_invalid_value_parses_as_null_without_affecting_other_fields(
    spark, field, meanings
):
    lines = [f'{{"{field}": {text}, "symbol": "X"}}' for text in meanings]

    assert parse_and_collect(spark, lines, field, "symbol") == [
        (True, value, "X") for value in meanings.values()
    ]


def test_malformed_bids_parse_as_empty_without_affecting_asks(spark):
    level = {"price": 1, "qty": 2}
    invalid_bids = [
        None,
        [],
        [[1, 2], [3, 4]],
        [level, [1, 2]],
        [[1, 2], level],
        [level, 5],
        [level, ""],
        level,
        "text",
        7,
    ]
    lines = [
        json.dumps({"bids": bids, "asks": [level, None, {"price": "x"}]})
        for bids in invalid_bids
    ]

    assert_rows_equal(
        parse_and_collect(spark, lines, "bids", "asks"),
        [(True, [], [(1.0, 2.0), *[(None, None)] * 2])] * len(invalid_bids),
    )


def test_fuzzed_lines_match_python_json_parser(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_number(text) -> float | None:
        is_numeric = isinstance(text, str) and re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text
        )
        return float(text) if is_numeric and math.isfinite(float(text)) else None

    def parse_levels(side) -> list[tuple]:
        if not isinstance(side, list) or not all(
            isinstance(entry, dict | None) for entry in side
        ):
            return []
        return [
            (
                parse_number((entry or {}).get("price")),
                parse_number((entry or {}).get("qty")),
            )
            for entry in side
        ]

    def parse_with_python(line: str) -> tuple:
        try:
            event = json.loads(
                line, parse_float=str, parse_int=str, parse_constant=reject_constant
            )
        except ValueError:
            event = None
        if not isinstance(event, dict):
            return False, None, [], []
        return (
            True,
            parse_number(event.get("price")),
            parse_levels(event.get("bids")),
            parse_levels(event.get("asks")),
        )

    rng = random.Random(3)
    valid_line = json.dumps(
        {
            "bids": [{"price": "9.5", "qty": 1}, None],
            "price": -2.5,
            "asks": [{"price": 1, "qty": "3"}],
        }
    )
    lines = []
    for _ in range(4_000):
        line = valid_line
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(line))
            replacement = rng.choice(
                ("", "", "", *'{}[]",:\\ 0e.-', "null", "[]", "{}", ",1")
            )
            line = (
                line[:start]
                + replacement
                + line[start + rng.choice((0, 1, 1, 3, 12)) :]
            )
        lines.append(line)

    actual = parse_and_collect(spark, lines, "price", "bids", "asks")
    assert_rows_equal(
        zip(lines, actual, strict=True),
        [(line, parse_with_python(line)) for line in lines],
    )


def test_event_time_uses_configured_timestamp_field(spark):
    lines_df = make_lines_df(
        spark,
        make_quote("kraken", NOON_MS + 1_999, 1, 2, ts_event_ms=NOON_MS - 1),
        make_book("kraken", NOON_MS, [], [], ts_event_ms=None),
        make_quote(None, NOON_MS, 1, 2),
    )
    noon_sec = NOON_MS // 1_000

    assert_rows_equal(
        parse_market_events(lines_df, [], Settings()).select("time_sec"),
        [(noon_sec + 1,), (noon_sec,)],
    )
    assert_rows_equal(
        parse_market_events(lines_df, [], Settings(clock="ts_event_ms")).select(
            "time_sec"
        ),
        [(noon_sec - 1,)],
    )
