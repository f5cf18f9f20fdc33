"""Typed input DataFrames for queries, built with the default settings."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.operators import books, quotes, trades
from crosstick.session import repartition_if_narrow
from crosstick.settings import DEFAULTS, Settings
from crosstick.sources.captures import read_capture
from crosstick.sources.schemas import BOOKS, QUOTES, TRADES, EventDataset


class Inputs:
    """Lazily evaluated DataFrames over a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_capture(self.spark, self.data_dir, name)

    def lines(self, dataset: EventDataset) -> DataFrame:
        """Read a dataset's raw messages, with enough partitions to parse them on all cores."""
        return repartition_if_narrow(self.table(dataset.capture))

    def quotes(self) -> DataFrame:
        return quotes.read_quotes(self.lines(QUOTES))

    def sound_quotes(self) -> DataFrame:
        return quotes.sound_quotes(self.quotes())

    def spreads(self) -> DataFrame:
        """Compute spreads from each venue's last valid quote per second."""
        return quotes.compute_spreads_per_second(self.quotes())

    def books(self, sides: tuple[str, ...] = books.SIDES) -> DataFrame:
        return books.read_books(self.lines(BOOKS), sides=sides)

    def book_pairs(self) -> DataFrame:
        """Pair the two venues' first order books of each second, across all archive days combined."""
        return books.book_pairs(self.books())

    def opportunities(self) -> DataFrame:
        """Find depth opportunities across all archive days combined, at most one per symbol and second."""
        return books.find_depth_opportunities(self.books())

    def distinct_trades(self) -> DataFrame:
        return trades.distinct_trades(trades.read_trades(self.lines(TRADES)))


def with_venue_names(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace the ``a_`` and ``b_`` column prefixes with venue names, e.g. ``a_mid`` becomes ``binance_mid``."""
    venues = dict(zip(("a_", "b_"), settings.venues, strict=True))
    return df.toDF(
        *(
            f"{venues[name[:2]]}{name[1:]}" if name[:2] in venues else name
            for name in df.columns
        )
    )
