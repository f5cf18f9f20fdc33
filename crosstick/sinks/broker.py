"""Kafka sink for routed messages. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def to_kafka_records(routed_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keeping payloads unchanged and adding any dead-letter reason as a header."""
    headers_expr = "array(named_struct('key', 'reason', 'value', binary(reason)))"
    return routed_df.selectExpr(
        "topic",
        "msg_key AS key",
        "payload AS value",
        f"if(reason IS NULL, NULL, {headers_expr}) AS headers",
    )


def topic_writer(routed_df: DataFrame, bootstrap_servers: str) -> DataStreamWriter:
    """Return a stream writer that sends each message to the Kafka topic in its ``topic`` column."""
    return (
        to_kafka_records(routed_df)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
    )
