"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crosstick.plans import (
    backtests,
    books,
    daily,
    ingestion,
    live,
    quality,
    quotes,
    research,
    serving,
    trades,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        daily,
        ingestion,
        quotes,
        books,
        trades,
        serving,
        live,
        backtests,
        quality,
        research,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
