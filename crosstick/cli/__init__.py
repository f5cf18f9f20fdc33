"""Command-line interface. Run ``python -m crosstick COMMAND``, or pass ``__main__.py`` to ``spark-submit``."""

import logging
from collections.abc import Sequence

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from crosstick.cli.arguments import build_parser

# Default Spark session config. Explicitly configured values take precedence.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Each job generates about 70 classes, so alternating jobs thrash the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crosstick").setLevel(logging.INFO)
    result = args.run(
        SparkSession.getActiveSession() or _create_session(args.run.__name__), args
    )
    if result is not None:
        result.show(args.rows, truncate=False)


def _create_session(command_name: str) -> SparkSession:
    conf = SparkContext.getOrCreate(
        SparkConf().setAppName(f"crosstick {command_name}")
    ).getConf()
    options = {
        option: conf.get(option, value) for option, value in SESSION_DEFAULTS.items()
    }
    return SparkSession.builder.config(map=options).getOrCreate()
