"""Message validation against the canonical event schemas, and message routing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstick.frames import all_not_null, derive
from crosstick.functions import clock, routes
from crosstick.functions.books import is_valid_level
from crosstick.settings import CLOCKS, DEFAULTS, Settings
from crosstick.sources.events import parse_lines
from crosstick.sources.schemas import (
    BOOKS,
    DATASETS,
    DEAD_LETTER_TOPIC,
    QUOTE_FIELDS,
    QUOTES,
    TRADES,
    EventDataset,
)

_VALUE_RULES = {
    QUOTES: " AND ".join(f"{field} > 0" for field in QUOTE_FIELDS),
    BOOKS: " AND ".join(
        f"exists({side}, level -> {is_valid_level('level')})"
        for side in ("bids", "asks")
    ),
    TRADES: "price > 0 AND qty > 0 AND trade_id != '' AND side IN ('buy', 'sell')",
}

_NOT_UTF8 = "payload IS NOT NULL AND line IS NULL"
_ARCHIVE_COLUMN_EXPRS = (
    f"string({clock.utc_date('unix_millis(arrived_at)')}) AS dt",
    r"replace(replace(line, '\r', ''), '\n', '') AS line",
)


def _case_by_event_type(exprs_by_dataset: dict[EventDataset, str]) -> str:
    cases = " ".join(
        f"WHEN '{dataset.event_type}' THEN {expr}"
        for dataset, expr in exprs_by_dataset.items()
    )
    return f"CASE event_type {cases} END"


def validate_lines(
    lines: DataFrame,
    allowed_datasets: Sequence[EventDataset],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``event_type`` and ``reason``: the first validation rule the line fails, or null if it is valid."""
    rules = {
        "unreadable": "readable",
        "event_type": _case_by_event_type(dict.fromkeys(allowed_datasets, "true")),
        "exchange": routes.is_compared_venue(settings),
        "identity": "symbol != '' AND source_symbol != '' AND ingest_id != ''",
        "time": all_not_null(*CLOCKS),
        "value": _case_by_event_type(
            {dataset: _VALUE_RULES[dataset] for dataset in allowed_datasets}
        ),
    }
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in rules.items()
    )
    fields = dict.fromkeys(
        field for dataset in allowed_datasets for field in dataset.fields
    )
    return parse_lines(lines, fields).selectExpr(
        *lines.columns, "event_type", f"CASE {cases} END AS reason"
    )


def _decode_payloads(messages: DataFrame) -> DataFrame:
    return derive(messages, line="try_validate_utf8(string(payload))")


def route_messages(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Validate each binary ``payload`` and assign a ``topic``; invalid messages are dead-lettered with a ``reason``."""
    validated = validate_lines(_decode_payloads(messages), DATASETS, settings)
    topic = _case_by_event_type({dataset: f"'{dataset.topic}'" for dataset in DATASETS})
    return validated.selectExpr(
        "msg_id",
        "msg_key",
        "arrived_at",
        "payload",
        f"if(reason IS NULL, {topic}, '{DEAD_LETTER_TOPIC}') AS topic",
        f"if({_NOT_UTF8}, 'encoding', reason) AS reason",
    )


def validate_and_classify_messages(
    messages: DataFrame,
    allowed_datasets: Sequence[EventDataset],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate as ``route_messages`` does, and add ``capture``, ``dt`` and a newline-free ``line``."""
    return validate_lines(
        _decode_payloads(messages), allowed_datasets, settings
    ).selectExpr(
        "msg_id",
        "msg_key",
        "arrived_at",
        "payload",
        _case_by_event_type(
            {dataset: f"'{dataset.capture}'" for dataset in allowed_datasets}
        )
        + " AS capture",
        *_ARCHIVE_COLUMN_EXPRS,
        f"if({_NOT_UTF8}, 'encoding', reason) AS reason",
    )


def assign_archive_partitions(messages: DataFrame) -> DataFrame:
    """Add each message's archive ``dataset``, ``dt`` and newline-free ``line``, or a rejection ``reason``.

    Any message with a recognised event type is archived; value validation is left to downstream readers.
    """
    parsed = parse_lines(_decode_payloads(messages), ["event_type"])
    classified = derive(
        parsed,
        dataset=_case_by_event_type(
            {dataset: f"'{dataset.name}'" for dataset in DATASETS}
        ),
    )
    return classified.selectExpr(
        "msg_id",
        "msg_key",
        "arrived_at",
        "payload",
        "dataset",
        *_ARCHIVE_COLUMN_EXPRS,
        f"""CASE WHEN {_NOT_UTF8} THEN 'encoding' WHEN NOT readable THEN 'unreadable'
            WHEN dataset IS NULL THEN 'event_type' END AS reason""",
    )
