"""Kafka source for live messages, with the same columns as captured messages.

Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession

from crosstick.functions import clock

# The low bits of a message ID hold the topic partition; the high bits hold the offset.
_PARTITION_BITS = 16


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    offsets: str = "latest",
    batch_limit: int | None = None,
) -> dict:
    """Build the Kafka source options. ``batch_limit`` caps the number of messages per micro-batch."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": offsets,
    }
    if batch_limit:
        options["maxOffsetsPerTrigger"] = str(batch_limit)
    return options


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``msg_id``, ``msg_key``, ``arrived_at``, ``dt``, ``line`` and ``payload``.

    ``line`` is null if the payload is not valid UTF-8. Topics should use ``LogAppendTime`` so that
    a record's timestamp is the time the broker received it.
    """
    return records_df.selectExpr(
        f"shiftleft(`offset`, {_PARTITION_BITS}) + `partition` AS msg_id",
        "try_validate_utf8(string(key)) AS msg_key",
        "`timestamp` AS arrived_at",
        f"string({clock.utc_date('unix_millis(`timestamp`)')}) AS dt",
        "try_validate_utf8(string(value)) AS line",
        "value AS payload",
    )


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    offsets: str = "latest",
    batch_limit: int | None = None,
) -> DataFrame:
    """Read a topic as a stream. The starting ``offsets`` only apply when there is no checkpoint to resume from."""
    options = kafka_source_options(bootstrap_servers, topic, offsets, batch_limit)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )
