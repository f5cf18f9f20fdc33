"""Captured inputs, stored in a directory with one Parquet table (``NAME.parquet``) per input."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.session import read_if_present

MESSAGE_SCHEMA = (
    "msg_id bigint, msg_key string, arrived_at timestamp, dt string, line string"
)

# Events of all three types on one stream, before routing.
MIXED_FEED = "event_feed"
# The quote topic on a day with venue-wide delays or outages. It was never archived, so its ``dt`` is null.
DELAYED_QUOTE_FEED = "broker_bbo"

CAPTURE_SCHEMAS = {
    "raw_bbo": MESSAGE_SCHEMA,
    "raw_depth": MESSAGE_SCHEMA,
    "raw_trades": MESSAGE_SCHEMA,
    DELAYED_QUOTE_FEED: MESSAGE_SCHEMA,
    MIXED_FEED: "msg_id bigint, msg_key string, arrived_at timestamp, payload binary",
    "venue_responses": (
        "response_id bigint, ingest_id string, venue string, endpoint string, source_symbol string,"
        " ts_ingest_ms bigint, http_status int, body string"
    ),
    "symbol_map": "source_symbol string, venue string, symbol string",
    "store_puts": (
        "put_id bigint, store_name string, rowkey string, written_at timestamp,"
        " cells array<struct<cell: string, val: string>>"
    ),
}


def capture_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a capture table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(CAPTURE_SCHEMAS[name]).parquet(
        capture_path(data_dir, name)
    )


def read_optional_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_capture``, but return an empty DataFrame if the table does not exist yet."""
    return read_if_present(spark, capture_path(data_dir, name), CAPTURE_SCHEMAS[name])


def stream_capture(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a capture table, including files added later, reading about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(CAPTURE_SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The braces turn the path into a glob; the streaming file source rejects a plain path to a single file.
    return reader.parquet(capture_path(data_dir, f"{{{name}}}"))
