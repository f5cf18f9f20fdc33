"""Date ranges for selecting the archive partitions that a job processes."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from crosstick.functions.values import is_one_of


def calendar_day(text: str) -> str:
    """Validate and return ``text``. Dates must use ``yyyy-MM-dd`` so that they sort correctly as strings."""
    if date.fromisoformat(text).isoformat() != text:
        raise ValueError(f"write days as yyyy-MM-dd, not {text!r}")
    return text


def today() -> str:
    """Return the current UTC date."""
    return datetime.now(UTC).date().isoformat()


def yesterday() -> str:
    """Return the previous UTC date, which is the latest day with a complete archive partition."""
    return (datetime.now(UTC).date() - timedelta(days=1)).isoformat()


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of ``yyyy-MM-dd`` dates, optionally restricted to those in ``chosen``.

    A bound of ``None`` leaves that end of the range unbounded.
    """

    first: str | None = None
    last: str | None = None
    chosen: frozenset[str] | None = None

    def __post_init__(self) -> None:
        for day in (self.first, self.last, *(self.chosen or ())):
            if day is not None:
                calendar_day(day)
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"{self.first} lies after {self.last}")

    @classmethod
    def only(cls, day: str) -> Self:
        return cls(day, day)

    @classmethod
    def listed(cls, days: Collection[str]) -> Self:
        """Create a range containing exactly ``days``, which must not be empty."""
        return cls(min(days), max(days), frozenset(days))

    def __contains__(self, day: str) -> bool:
        return (self.first or day) <= day <= (self.last or day) and (
            not self.chosen or day in self.chosen
        )

    def condition(self, column: str) -> str:
        """Return the range as a SQL predicate on ``column`` that Spark can push down to the scan."""
        if self.chosen:
            return is_one_of(column, sorted(self.chosen))
        predicates = [
            f"{column} {op} '{day}'"
            for op, day in ((">=", self.first), ("<=", self.last))
            if day
        ]
        return " AND ".join(predicates) or "true"


ALL_DAYS = DateRange()
