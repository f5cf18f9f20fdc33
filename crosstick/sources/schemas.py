"""Canonical event schemas, plus the dataset and topic names for each event type."""

from dataclasses import dataclass
from enum import Enum, auto


class FieldType(Enum):
    """Logical type that determines how a JSON field is parsed."""

    TEXT = auto()
    NUMBER = auto()
    TIME = auto()
    COUNT = auto()
    LEVELS = auto()


COMMON_FIELDS = {
    "event_type": FieldType.TEXT,
    "exchange": FieldType.TEXT,
    "symbol": FieldType.TEXT,
    "source_symbol": FieldType.TEXT,
    "ts_event_ms": FieldType.TIME,
    "ts_ingest_ms": FieldType.TIME,
    "ingest_id": FieldType.TEXT,
}
QUOTE_FIELDS = {
    "bid_price": FieldType.NUMBER,
    "bid_qty": FieldType.NUMBER,
    "ask_price": FieldType.NUMBER,
    "ask_qty": FieldType.NUMBER,
}
BOOK_FIELDS = {
    "depth": FieldType.COUNT,
    "bids": FieldType.LEVELS,
    "asks": FieldType.LEVELS,
}
TRADE_FIELDS = {
    "trade_id": FieldType.TEXT,
    "price": FieldType.NUMBER,
    "qty": FieldType.NUMBER,
    "side": FieldType.TEXT,
}
FIELDS = COMMON_FIELDS | QUOTE_FIELDS | BOOK_FIELDS | TRADE_FIELDS


@dataclass(frozen=True)
class EventDataset:
    """Dataset definition for one event type: archive directory, ``event_type``, topic and fields."""

    name: str
    event_type: str
    topic: str
    fields: tuple[str, ...]

    @property
    def capture(self) -> str:
        """Name of the Parquet table that stores the topic's captured messages."""
        return f"raw_{self.name}"


QUOTES = EventDataset("bbo", "bbo", "crypto.bbo", (*COMMON_FIELDS, *QUOTE_FIELDS))
BOOKS = EventDataset("depth", "depth", "crypto.depth", (*COMMON_FIELDS, *BOOK_FIELDS))
TRADES = EventDataset(
    "trades", "trade", "crypto.trades", (*COMMON_FIELDS, *TRADE_FIELDS)
)
DATASETS = (QUOTES, BOOKS, TRADES)

DEAD_LETTER_TOPIC = "crypto.deadletter"
