"""Streaming jobs that publish to the topic: relaying the shipper's posts and capturing changes from vendor polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.market import BAR_VALUE_COLUMNS, RAW_VALUE_COLUMNS
from barcast.plans.feed import detect_bar_changes
from barcast.schemas import WIRE_MESSAGES
from barcast.sinks.stream_table import StreamTable
from barcast.sinks.table import Table
from barcast.sources.kafka import topic_writer
from barcast.sources.payloads import (
    filter_payload_bars,
    get_payload_rejects,
    validate_payload_bars,
)
from barcast.sources.posts import parse_post_records
from barcast.sources.wire import encode_body, extract_wire_fields
from barcast.streaming.event_time import is_heartbeat
from barcast.streaming.runner import for_each_batch, run

RELAYED_MESSAGES = f"{WIRE_MESSAGES}, post_id bigint, record_no int"
REJECTED_RECORDS = "post_id bigint, record_no int, reason string, received_at timestamp_ntz, event_time string, body string"
BAR_CHANGES = (
    "payload_id bigint, bar_time timestamp_ntz, symbol string, change_kind string, open_price double, "
    "high_price double, low_price double, close_price double, volume int, fetched_at timestamp_ntz, bar_date date"
)

_RECORD_KEY = ("post_id", "record_no")


def relay_posts(
    posts: DataFrame, target: str, topic_partitions: int = 2, live: bool = False
) -> DataFrame:
    """Publish a wire message for each posted record with a valid timestamp, and return all the records.

    The ``messages`` table has the topic's schema, so the live jobs can read it as a stream. Unparseable posts and
    records without a valid timestamp go to ``quarantine``.
    """
    spark = posts.sparkSession
    run(spark, target, live, **relay_writers(posts, target, topic_partitions))
    published = (
        StreamTable(spark, f"{target}/messages", RELAYED_MESSAGES)
        .read()
        .filter(~is_heartbeat())
    )
    bad_time_records = (
        StreamTable(spark, f"{target}/quarantine", REJECTED_RECORDS)
        .read()
        .filter("reason = 'bad_time'")
    )
    records = published.select(*_RECORD_KEY, "body").unionByName(
        bad_time_records.select(*_RECORD_KEY, "body")
    )
    return extract_wire_fields(records).select(
        *_RECORD_KEY, "symbol", "epoch_seconds", *RAW_VALUE_COLUMNS
    )


def relay_writers(
    posts: DataFrame, target: str, topic_partitions: int = 2
) -> dict[str, DataStreamWriter]:
    """Return the stream writers for :func:`relay_posts`. Input heartbeats are forwarded as heartbeat messages."""
    spark = posts.sparkSession
    is_post = F.isnotnull("post_id")
    records = parse_post_records(posts).withColumn(
        "body", F.when(is_post, encode_body("other_fields"))
    )
    published = records.filter(F.isnotnull("epoch_seconds") | ~is_post).select(
        F.when(is_post, F.xxhash64(*_RECORD_KEY)).alias("message_id"),
        F.col("symbol").alias("message_key"),
        F.pmod(F.hash("symbol"), F.lit(topic_partitions)).alias("topic_partition"),
        F.col("received_at").alias("arrived_at"),
        "body",
        *_RECORD_KEY,
    )
    is_unparseable = F.isnull("record_no")
    rejected = records.filter(F.isnull("epoch_seconds") & is_post).select(
        *_RECORD_KEY,
        F.when(is_unparseable, "unreadable").otherwise("bad_time").alias("reason"),
        "received_at",
        "event_time",
        F.when(is_unparseable, F.col("unread_body"))
        .otherwise(F.col("body"))
        .alias("body"),
    )
    return {
        "messages": StreamTable(spark, f"{target}/messages", RELAYED_MESSAGES).writer(
            published
        ),
        "quarantine": StreamTable(
            spark, f"{target}/quarantine", REJECTED_RECORDS
        ).writer(rejected),
    }


def forward_to_kafka(
    messages: DataFrame, target: str, servers: str, topic: str, live: bool = False
) -> None:
    """Stream wire messages to a Kafka topic with at-least-once delivery. ``target`` holds the checkpoint."""
    run(
        messages.sparkSession,
        target,
        live,
        topic=topic_writer(messages.filter("body IS NOT NULL"), servers, topic),
    )


def publish_changes(payloads: DataFrame, target: str, live: bool = False) -> DataFrame:
    """Append new and revised bars to the ``changes`` table. Payloads must arrive in fetch order.

    A revision can apply to a bar of any age, so earlier versions are looked up in that same table, in the
    date partitions a micro-batch affects. Unparseable payloads and entries go to ``quarantine``.
    """
    spark = payloads.sparkSession
    changes = Table(spark, f"{target}/changes", partition_by="bar_date").create(
        BAR_CHANGES
    )
    validated = validate_payload_bars(payloads)
    quarantine = StreamTable(
        spark, f"{target}/quarantine", get_payload_rejects(validated).schema
    )

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        quarantine.append(get_payload_rejects(entries), batch_id)
        bars = filter_payload_bars(entries).withColumn(
            "bar_date", F.to_date("bar_time")
        )
        changes.append(
            detect_bar_changes(bars, known=changes.read_touched(bars)), batch_id
        )

    run(spark, target, live, changes=for_each_batch(validated, process_batch))
    return changes.read().select(
        "payload_id", "bar_time", "symbol", "change_kind", *BAR_VALUE_COLUMNS
    )
