"""Business parameters shared by all batch and streaming jobs."""

import re
from dataclasses import dataclass

CLOCKS = ("ts_ingest_ms", "ts_event_ms")


@dataclass(frozen=True)
class Settings:
    """Venue, pricing and timing parameters for the cross-venue comparison.

    Throughout the library the first venue is called ``a`` and the second ``b``. A route is
    ``forward`` when it buys on ``a`` and sells on ``b``.

    Attributes:
        first_venue, second_venue: the ``exchange`` values to compare.
        notional: order size in quote currency used to walk an order book. Result column names such as
            ``profit_depth_500_usdt`` do not change with this value.
        fee_rate: fee per leg, as a fraction (0.001 is 0.1%).
        window_ms: maximum time difference for joining two live quotes or order books.
        horizon_sec: how long after an opportunity trades may confirm it.
        lateness_ms: maximum allowed delay between a message's timestamp and its arrival at the broker.
        clock: the timestamp field used as a message's event time.
        sort_levels: sort order book levels by price instead of relying on the source order.
        keep_last_book: use the last order book of each second instead of the first.
        consistent_signals: take a live signal's profit from the route with the higher ROI,
            instead of the route with the higher absolute profit.
    """

    first_venue: str = "binance"
    second_venue: str = "kraken"
    notional: float = 500.0
    fee_rate: float = 0.0
    window_ms: int = 2_000
    horizon_sec: int = 20
    lateness_ms: int = 20_000
    clock: str = "ts_ingest_ms"
    sort_levels: bool = False
    keep_last_book: bool = False
    consistent_signals: bool = False

    def __post_init__(self) -> None:
        for venue in self.venues:
            if not re.fullmatch(r"[A-Za-z]\w*", venue, re.ASCII):
                raise ValueError(f"venue names become column names; {venue!r} cannot")
        if self.first_venue == self.second_venue:
            raise ValueError("the two venues must differ")
        if self.clock not in CLOCKS:
            raise ValueError(f"clock must be one of {CLOCKS}")
        if not self.notional > 0 or not 0 <= self.fee_rate < 1:
            raise ValueError("notional must be positive and fee_rate from 0 to below 1")
        if min(self.window_ms, self.horizon_sec, self.lateness_ms) < 0:
            raise ValueError(
                "window_ms, horizon_sec and lateness_ms cannot be negative"
            )

    @property
    def venues(self) -> tuple[str, str]:
        return self.first_venue, self.second_venue


DEFAULTS = Settings()
