"""Time arithmetic on epoch milliseconds. Results are in UTC regardless of the session time zone."""

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def to_epoch_second(epoch_ms: str) -> str:
    """Truncate non-negative epoch milliseconds to epoch seconds."""
    return f"({epoch_ms} div {SECOND_MS})"


def floor_to(value: str, step: int | str) -> str:
    """Round ``value`` down to a multiple of ``step``."""
    return f"({value} - pmod({value}, {step}))"


def utc_date(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(try_cast({floor_to(epoch_ms, DAY_MS)} div {DAY_MS} AS int))"


def day_start_ms(day: str) -> str:
    """Return the start of a ``yyyy-MM-dd`` day in epoch milliseconds."""
    return f"(unix_date(DATE'{day}') * {DAY_MS}L)"


def format_utc_timestamp(epoch_ms: str) -> str:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds if non-zero."""
    return f"string(timestampadd(MILLISECOND, {epoch_ms}, TIMESTAMP_NTZ'1970-01-01 00:00:00'))"


def rowkey(symbol: str, epoch_ms: str) -> str:
    """Build the serving store row key, ``symbol|epoch_ms``."""
    return f"concat({symbol}, '|', string({epoch_ms}))"


def delay_ms(epoch_ms: str) -> str:
    """Compute the delay in milliseconds from ``epoch_ms`` to the message's arrival at the broker."""
    return f"(unix_millis(arrived_at) - {epoch_ms})"


def is_on_time(epoch_ms: str, allowed_lateness_ms: int) -> str:
    """Check that the message arrived between 0 and ``allowed_lateness_ms`` after ``epoch_ms``, inclusive."""
    return (
        f"({delay_ms(epoch_ms)} >= 0 AND {delay_ms(epoch_ms)} <= {allowed_lateness_ms})"
    )


DATE_OF_SECOND = utc_date(f"time_sec * {SECOND_MS}")

# Row key, display timestamp and partition date for a result identified by ``symbol`` and ``time_sec``.
SECOND_LABELS = (
    f"{rowkey('symbol', f'time_sec * {SECOND_MS}')} AS rowkey",
    f"{format_utc_timestamp(f'time_sec * {SECOND_MS}')} AS readable_time",
    f"{DATE_OF_SECOND} AS dt",
)
