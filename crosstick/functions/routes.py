"""SQL expressions for arbitrage routes, which buy at one venue's ask and sell at the other's bid.

``buy_quote`` and ``sell_quote`` are the names of quote struct columns.
"""

from crosstick.functions.values import double_literal
from crosstick.settings import Settings

# Quote results and order book results use different separators in their direction labels.
QUOTE_ARROW = "->"
BOOK_ARROW = " -> "


def is_first_venue(settings: Settings) -> str:
    """Check whether a row's ``exchange`` is the first venue."""
    return f"(exchange = '{settings.first_venue}')"


def is_second_venue(settings: Settings) -> str:
    """Check whether a row's ``exchange`` is the second venue."""
    return f"(exchange = '{settings.second_venue}')"


def is_compared_venue(settings: Settings) -> str:
    """Check whether a row's ``exchange`` is one of the two compared venues."""
    return f"(exchange IN ('{settings.first_venue}', '{settings.second_venue}'))"


def direction(settings: Settings, arrow: str) -> str:
    """The display name of the route in column ``forward``, such as ``Binance->Kraken``."""
    first, second = (venue.capitalize() for venue in settings.venues)
    return f"if(forward, '{first}{arrow}{second}', '{second}{arrow}{first}')"


def is_forward_better(forward: str, backward: str) -> str:
    """Check whether the forward route is strictly better. Ties and nulls select the backward route."""
    return f"coalesce({forward} > {backward}, false)"


def net_of_fees(revenue: str, cost: str, fee_rate: float | str) -> str:
    """Compute profit after fees on both legs. ``fee_rate`` is a constant or a column name."""
    rate_expr = fee_rate if isinstance(fee_rate, str) else double_literal(fee_rate)
    return f"({revenue} * (1 - {rate_expr}) - {cost} * (1 + {rate_expr}))"


def mid_price(quote: str) -> str:
    """Compute the midpoint of the bid and ask prices."""
    return f"(({quote}.bid_price + {quote}.ask_price) / 2)"


def gap_bps(first_quote: str, second_quote: str) -> str:
    """Compute the mid-price premium of the second quote over the first, in basis points."""
    return f"try_divide(10000 * ({mid_price(second_quote)} - {mid_price(first_quote)}), {mid_price(first_quote)})"


def roi_pct(buy_quote: str, sell_quote: str) -> str:
    """Compute the return before fees as a percentage of the buy price."""
    return f"try_divide(100 * ({sell_quote}.bid_price - {buy_quote}.ask_price), {buy_quote}.ask_price)"


def volume(buy_quote: str, sell_quote: str) -> str:
    """Compute the quantity that both quotes can fill. A null quantity imposes no limit."""
    return f"least({buy_quote}.ask_qty, {sell_quote}.bid_qty)"


def profit(buy_quote: str, sell_quote: str, fee_rate: float) -> str:
    """Compute the profit after fees from trading the full ``volume``."""
    margin = net_of_fees(f"{sell_quote}.bid_price", f"{buy_quote}.ask_price", fee_rate)
    return f"({volume(buy_quote, sell_quote)} * {margin})"
