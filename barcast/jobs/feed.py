"""Jobs that ingest vendor payloads and validate topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.market import RAW_VALUE_COLUMNS
from barcast.plans.feed import (
    get_latest_revisions,
    build_minute_posts,
    sequence_entries,
)
from barcast.plans.topic import find_rejected_messages
from barcast.scratch import cached
from barcast.sinks.table import Table
from barcast.sources.payloads import (
    parse_payload_entries,
    get_payload_rejects,
    validate_payload_times,
)
from barcast.sources.wire import encode_body, extract_wire_fields

TIMELINE_ORDER = ("hhmm", "seq_no")


def flatten_payloads(payloads: DataFrame, target: str) -> DataFrame:
    """Write the latest revision of each bar in the payloads to the ``bars`` table."""
    bars = get_latest_revisions(parse_payload_entries(payloads))
    return Table(payloads.sparkSession, f"{target}/bars").publish(bars).read()


def publish_feed(payloads: DataFrame, target: str) -> DataFrame:
    """Publish each payload entry as a wire message, and return the fields parsed from the written messages.

    Each row of the ``messages`` table stores its timeline position, which :func:`read_published_feed` uses as
    the replay order. Payloads without a series and entries without a valid timestamp are written to ``quarantine``.
    """
    spark = payloads.sparkSession
    with cached(validate_payload_times(payloads)) as entries:
        Table(spark, f"{target}/quarantine").publish(get_payload_rejects(entries))
        messages = sequence_entries(entries).select(
            *TIMELINE_ORDER,
            "payload_id",
            F.col("symbol").alias("message_key"),
            encode_body().alias("body"),
        )
        messages_table = Table(spark, f"{target}/messages").publish(messages)
    return extract_wire_fields(messages_table.read()).select(
        *TIMELINE_ORDER, "payload_id", "symbol", "epoch_seconds", *RAW_VALUE_COLUMNS
    )


def read_published_feed(spark: SparkSession, target: str) -> DataFrame:
    """Read the messages written by :func:`publish_feed`, in timeline order."""
    return Table(spark, f"{target}/messages").read().orderBy(*TIMELINE_ORDER)


def publish_posts(
    payloads: DataFrame, target: str, records_per_post: int = 500
) -> DataFrame:
    """Batch the payloads' bars into log shipper requests and write them to the ``posts`` table."""
    posts = build_minute_posts(parse_payload_entries(payloads), records_per_post)
    return Table(payloads.sparkSession, f"{target}/posts").publish(posts).read()


def quarantine_messages(
    messages: DataFrame, models: DataFrame, locations: DataFrame, target: str
) -> DataFrame:
    """Write messages that produce no live forecast document to the ``quarantine`` table, partitioned by reason."""
    quarantine_table = Table(
        messages.sparkSession, f"{target}/quarantine", partition_by="reason"
    )
    return quarantine_table.publish(
        find_rejected_messages(messages, models, locations)
    ).read()
