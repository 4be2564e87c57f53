"""Kafka source and sink for the live topic. Both require the ``spark-sql-kafka`` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.clock import to_exchange_time

_OFFSET_BITS = 48


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Read the topic as a stream of wire messages. ``options`` are passed to Spark's Kafka source."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        **options,
    }
    return from_records(spark.readStream.format("kafka").options(**options).load())


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to wire messages. The topic should use ``LogAppendTime`` timestamps."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("key").cast("string").alias("message_key"),
        F.col("partition").alias("topic_partition"),
        to_exchange_time("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("body"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert wire messages to the key and value columns that Spark's Kafka sink expects."""
    return messages.select(
        F.col("message_key").alias("key"), F.col("body").alias("value")
    )


def topic_writer(
    messages: DataFrame, bootstrap_servers: str, topic: str
) -> DataStreamWriter:
    """Return a stream writer that publishes wire messages to the topic with at-least-once delivery."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    return to_records(messages).writeStream.format("kafka").options(**options)
