"""Process a topic's backlog after an outage.

A rate-limited reader consumes the same fraction of every partition, so their event times drift hours apart. A watermark
based on the latest bar would drop bars from the slower partitions, so this job's watermark tracks the slowest one.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import add_minutes, time_bucket_index
from barcast.market import BAR_KEY, DEFAULT_TIMING, Timing
from barcast.operators.ordered import RowNumber, Series, Total, with_window_measures
from barcast.plans.forecasts import score
from barcast.scratch import cached
from barcast.sinks.stream_table import StreamTable
from barcast.sinks.table import Table, column_types
from barcast.sources.locations import filter_valid_locations
from barcast.sources.models import get_serving_models
from barcast.sources.wire import ARRIVAL_ORDER, decode_messages, rejection_reason
from barcast.streaming.event_time import QUARANTINE_SCHEMA
from barcast.streaming.offers import match_join_candidates, build_join_candidates
from barcast.streaming.runner import for_each_batch, run
from barcast.streaming.source import replay

PartitionOffsets = dict[int, int]

CAUGHT_UP_DOCUMENTS = (
    "symbol string, original_timestamp timestamp_ntz, geohash string, close_price double, prediction double, "
    "difference double, message_id bigint, earlier_message_id bigint, batch_no int, topic_partition int"
)
PROGRESS = (
    "batch_no int, topic_partition int, first_position bigint, n_messages bigint, n_waiting bigint, n_bars bigint, "
    "read_until timestamp_ntz"
)

_SHARE = ("batch_no", "topic_partition")


def catch_up(
    messages: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    target: str,
    starting_positions: PartitionOffsets | None = None,
    max_messages_per_batch: int | None = None,
    n_batches: int = 5,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Backfill the live job's documents in bounded batches and return progress metrics per batch and partition.

    Each partition's messages get zero-based offsets in arrival order and are read from its starting offset.
    Every batch reads the same fraction of each partition, rounded up: ``1 / n_batches``, or less if that would exceed
    ``max_messages_per_batch``. Writes the ``documents``, ``progress`` and ``quarantine`` tables. A rerun resumes
    where the previous run stopped.
    """
    numbered = with_window_measures(
        messages,
        Series(["topic_partition"], ARRIVAL_ORDER),
        {"n_read": RowNumber(), "n_total": Total(F.lit(1))},
        block=time_bucket_index("arrived_at", 60),
    )
    start_offset = F.lit(0)
    for partition, offset in (starting_positions or {}).items():
        start_offset = F.when(F.col("topic_partition") == partition, offset).otherwise(
            start_offset
        )
    backlog = numbered.withColumns(
        {"position": F.col("n_read") - 1, "start": start_offset}
    )
    if starting_positions:
        # This filter forces a sort and row numbering, even just to count the backlog.
        backlog = backlog.filter("position >= start")
    if max_messages_per_batch:
        n_batches = max(n_batches, -(-backlog.count() // max_messages_per_batch))
    batch_no = F.expr(
        f"(position - start) div ((n_total - start - 1) div {n_batches} + 1) + 1"
    ).cast("int")
    n_remaining = (F.col("n_total") - F.col("n_read")).alias("n_after")
    with cached(get_serving_models(models)):
        return replay(
            backlog.select(
                *messages.columns, "position", n_remaining, batch_no.alias("batch_no")
            ),
            "wire_messages",
            target,
            lambda stream: _process_backlog(stream, models, locations, target, timing),
            batch=F.col("batch_no"),
        )


def _process_backlog(
    messages: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    target: str,
    timing: Timing,
) -> DataFrame:
    spark = messages.sparkSession
    documents = StreamTable(spark, f"{target}/documents", CAUGHT_UP_DOCUMENTS)
    quarantine = StreamTable(spark, f"{target}/quarantine", QUARANTINE_SCHEMA)
    progress = Table(spark, f"{target}/progress").create(PROGRESS)
    join_state = Table(spark, f"{target}/open_offers")
    is_scorable = F.isnull("reason") & F.isnotnull("model_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def write_documents(new_documents: DataFrame) -> None:
            documents.append(
                new_documents.select(*column_types(CAUGHT_UP_DOCUMENTS)), batch_id
            )

        partition_stats = batch.groupBy(*_SHARE).agg(
            F.min("position").alias("first_position"),
            F.count("*").alias("n_messages"),
            F.min("n_after").alias("n_waiting"),
            F.count_if(is_scorable).alias("n_bars"),
            F.max("arrived_at").alias("read_until"),
        )
        with cached(partition_stats):
            min_watermark = partition_stats.filter("n_waiting > 0").agg(
                add_minutes(F.min("read_until"), -timing.lateness_minutes)
            )
            watermark = min_watermark.first()[0] or datetime.max
            quarantine.append(
                batch.filter("reason IS NOT NULL").select(
                    *column_types(QUARANTINE_SCHEMA)
                ),
                batch_id,
            )
            candidates = build_join_candidates(
                batch.filter(is_scorable), timing.bar_minutes, *_SHARE
            )
            match_join_candidates(
                join_state,
                candidates,
                watermark,
                filter_valid_locations(locations),
                write_documents,
                batch_id,
            )
            progress.append(partition_stats, batch_id)

    validated = decode_messages(messages).withColumn(
        "reason", rejection_reason(timing.lateness_minutes)
    )
    # Only quarantined rows need a body, so null out the rest before the model lookup, which may shuffle them.
    scored = score(
        validated.withColumn("body", F.when(F.isnotnull("reason"), F.col("body"))),
        models,
        "left",
    )
    metadata_columns = (*ARRIVAL_ORDER, *_SHARE, "position", "n_after")
    rows = scored.select(
        *metadata_columns,
        *BAR_KEY,
        "close_price",
        "model_id",
        "forecast",
        "reason",
        "body",
    )
    run(spark, target, False, documents=for_each_batch(rows, process_batch))

    count_exprs = F.count("*").alias("n_docs"), F.count("earlier_message_id").alias(
        "n_predicted"
    )
    document_counts = documents.read().groupBy(*_SHARE).agg(*count_exprs)
    return (
        progress.read()
        .drop("read_until")
        .join(document_counts, list(_SHARE), "left")
        .fillna(0)
    )
