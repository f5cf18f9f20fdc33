"""Parse JSON lines into typed columns in a single pass, for both batch and streaming jobs."""

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from crosstick.frames import all_not_null, with_columns_once
from crosstick.functions import clock, values
from crosstick.settings import Settings
from crosstick.sources.schemas import FIELDS, FieldType

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"
_LEVELS_AS_TEXT = "array<struct<price: string, qty: string>>"

# Randomly generated so that input data cannot forge it.
SENTINEL_KEY = f"k{secrets.token_hex(8)}"


def parse_lines(lines_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse the JSON ``line`` column, adding a ``readable`` flag and the requested event ``fields``.

    A line is readable if it is exactly one well-formed JSON object; otherwise all its fields are null.
    Each field is parsed as a string and cast independently, so one invalid value does not affect the
    others. An order book side that is not an array of objects and nulls becomes an empty array.
    """
    fields = list(fields)
    parsed_df = with_columns_once(
        lines_df.selectExpr("*", f"{_parse_envelope(fields)} AS envelope"),
        event=_extract_event(fields),
    )
    typed_df = with_columns_once(
        parsed_df,
        readable="event IS NOT NULL",
        **{field: _cast_field(field) for field in fields},
    )
    return typed_df.drop("envelope", "event")


def parse_market_events(
    lines_df: DataFrame, fields: Iterable[str], settings: Settings
) -> DataFrame:
    """Parse market events, keeping those with a non-null ``exchange``, ``symbol`` and timestamp.

    The timestamp is added as ``ts_ms`` (epoch milliseconds) and ``time_sec`` (epoch seconds). The
    archive date becomes the date column ``input_dt``, leaving ``dt`` available for the result date.
    """
    selected_fields = dict.fromkeys(("exchange", "symbol", settings.clock, *fields))
    valid_df = parse_lines(lines_df, selected_fields).filter(
        all_not_null("exchange", "symbol", settings.clock)
    )
    return valid_df.selectExpr(
        "* EXCEPT (line, dt, readable)",
        f"{settings.clock} AS ts_ms",
        f"{clock.to_epoch_second(settings.clock)} AS time_sec",
        "try_cast(dt AS date) AS input_dt",
    )


def wrap_in_envelope(json_expr: str) -> str:
    """Return SQL that wraps the input as ``{SENTINEL_KEY: [input, {SENTINEL_KEY: true}]}``.

    Spark's JSON parsers stop after the first value and ignore trailing content. The sentinel is the array's
    second element only if the input is exactly one value: extra content causes a syntax error, closes the
    array early or shifts the sentinel. The input cannot forge either the array or the sentinel.
    """
    return f"""concat('{{"{SENTINEL_KEY}":[', {json_expr}, ',{{"{SENTINEL_KEY}":true}}]}}')"""


def _parse_envelope(fields: Sequence[str]) -> str:
    """Return SQL that parses the wrapped line into a struct of raw strings and the corrupt record field ``damage``."""
    fields_ddl = ", ".join(
        f"{field}: {_LEVELS_AS_TEXT if FIELDS[field] is FieldType.LEVELS else 'string'}"
        for field in fields
    )
    schema = f"{SENTINEL_KEY} array<struct<{fields_ddl}, {SENTINEL_KEY}: boolean>>, damage string"
    return f"from_json({wrap_in_envelope('line')}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _extract_event(fields: Sequence[str]) -> str:
    """Return SQL that extracts the event from ``envelope``, or null unless it is a single well-formed object."""
    is_well_formed = "envelope.damage IS NULL"
    if any(FIELDS[field] is FieldType.LEVELS for field in fields):
        # A schema mismatch in an order book side also marks the record as corrupt. Reparse only
        # those few corrupt lines, without the book sides, to distinguish this from malformed JSON.
        is_well_formed += f" OR exists(array({_parse_envelope(['symbol'])}), header -> header.damage IS NULL)"
    return f"if(get(envelope.{SENTINEL_KEY}, 1).{SENTINEL_KEY} AND ({is_well_formed}), get(envelope.{SENTINEL_KEY}, 0), NULL)"


def _cast_field(field: str) -> str:
    field_expr = f"event.{field}"
    match FIELDS[field]:
        case FieldType.TEXT:
            return field_expr
        case FieldType.NUMBER:
            return values.number(field_expr)
        case FieldType.TIME:
            return values.parse_epoch_ms(field_expr)
        case FieldType.COUNT:
            return f"int({values.parse_bigint(field_expr, 9)})"
        case FieldType.LEVELS:
            level_expr = f"struct({values.number('level.price')} AS price, {values.number('level.qty')} AS qty)"
            return f"coalesce(transform({field_expr}, level -> {level_expr}), array())"
