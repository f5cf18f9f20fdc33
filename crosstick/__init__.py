"""Cross-venue market analytics on Spark: detect arbitrage opportunities in quotes, order books and trades."""

import sys

from pyspark import cloudpickle

from crosstick.settings import Settings

# Pickle by value so the few functions that run in Python workers are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
