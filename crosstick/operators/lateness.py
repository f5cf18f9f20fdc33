"""Late-data detection using the stream's event-time clock instead of relying on the broker's clock.

Quotes are classified in order of ``arrived_at``, then ``msg_id``. The stream clock is the lower of
the two venues' maximum event times, but never trails the higher by more than the idle timeout.
A quote is ``late`` if it trails the clock by more than the allowed lateness. A quote timestamped
more than that ahead of its arrival would make all subsequent quotes look late, so it is marked
``early`` and does not advance the clock.
"""

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock, routes
from crosstick.operators.timeline import FRAME_BEFORE_CURRENT_ROW, over
from crosstick.session import stage
from crosstick.settings import DEFAULTS, Settings

# How long to wait for a lagging or idle venue, when waiting is enabled.
IDLE_TIMEOUT_MS = 15 * clock.MINUTE_MS
# Sentinel maximum event time for a venue that has not quoted yet.
NO_TIMESTAMP = -1

# Width of an arrival-time block. Each block is processed by a single task.
_BLOCK_MS = 5_000


def stream_clock(
    max_event_time_a: int | str, max_event_time_b: int | str, idle_timeout_ms: int
) -> str:
    """Build the SQL expression for the stream clock from each venue's maximum event time."""
    return f"greatest(least({max_event_time_a}, {max_event_time_b}), greatest({max_event_time_a}, {max_event_time_b}) - {idle_timeout_ms})"


def with_max_event_times(
    quotes: DataFrame,
    settings: Settings = DEFAULTS,
    initial_times: tuple[int, int] = (NO_TIMESTAMP, NO_TIMESTAMP),
) -> DataFrame:
    """Add the ``early`` flag and each venue's maximum event time (``newest_a``, ``newest_b``) as of each arrival.

    Running maxima start from ``initial_times``. They are computed within arrival-time blocks and
    propagated across blocks using one aggregate row per block.
    """
    blocks = derive(
        quotes,
        early=f"{clock.delay_ms('ts_ms')} < {-settings.lateness_ms}",
        block=f"coalesce(unix_millis(arrived_at) div {_BLOCK_MS}, 0)",
    )
    block_max, prior_max, running_max = {}, {}, {}
    for name, venue, initial_time in zip(
        ("newest_a", "newest_b"), settings.venues, initial_times, strict=True
    ):
        block_max[name] = f"max(if(exchange = '{venue}' AND NOT early, ts_ms, NULL))"
        prior_max[name] = (
            f"greatest(max({name}) OVER (ORDER BY block {FRAME_BEFORE_CURRENT_ROW}), {initial_time})"
        )
        running_max[name] = (
            f"greatest({name}, {block_max[name]} {over(['block'], 'arrived_at, msg_id')})"
        )
    return derive(
        blocks.join(
            derive(aggregate_by(blocks, ["block"], **block_max), **prior_max), "block"
        ),
        **running_max,
    ).drop("block")


def classify_lateness(settings: Settings, idle_timeout_ms: int) -> str:
    """Build a SQL expression that labels a ``with_max_event_times`` row as ``early``, ``late`` or ``timely``."""
    is_late = f"ts_ms < {stream_clock('newest_a', 'newest_b', idle_timeout_ms)} - {settings.lateness_ms}"
    return f"CASE WHEN early THEN 'early' WHEN {is_late} THEN 'late' ELSE 'timely' END"


def count_drops_by_rule(quotes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the distinct messages per venue that each of the streaming jobs' three lateness rules would drop."""
    messages = (
        quotes.filter(routes.is_compared_venue(settings))
        .select("msg_id", "exchange", "ts_ms", "arrived_at")
        .distinct()
    )
    return aggregate_by(
        with_max_event_times(stage(messages, "arrivals"), settings),
        ["exchange"],
        quotes="count(*)",
        lost_by_broker_clock=f"count_if(NOT {clock.is_on_time('ts_ms', settings.lateness_ms)})",
        lost_by_newest_clock=f"count_if({classify_lateness(settings, 0)} != 'timely')",
        lost_by_slowest_clock=f"count_if({classify_lateness(settings, IDLE_TIMEOUT_MS)} != 'timely')",
    )
