"""Low-latency forecast job that also accepts late bars until the watermark passes them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import floor_time, add_minutes, timestamp_ntz_literal
from barcast.market import BAR_KEY, DEFAULT_TIMING, Timing
from barcast.plans.forecasts import score
from barcast.sinks.stream_table import StreamTable
from barcast.sinks.table import Table, column_types
from barcast.sources.locations import filter_valid_locations
from barcast.sources.wire import ARRIVAL_ORDER, decode_messages, rejection_reason
from barcast.streaming.event_time import QUARANTINE_SCHEMA, is_heartbeat
from barcast.streaming.offers import match_join_candidates, build_join_candidates
from barcast.streaming.runner import for_each_batch, run

PERIOD_MINUTES = 720

LOW_LATENCY_DOCUMENTS = (
    "message_id bigint, earlier_message_id bigint, symbol string, original_timestamp timestamp_ntz, geohash string, "
    "close_price double, prediction double, difference double, written_batch timestamp_ntz"
)
PROGRESS_SCHEMA = "batch_id bigint, batch_start timestamp_ntz, watermark timestamp_ntz, n_dropped_offers bigint"


def forecast_at_once(
    messages: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    target: str,
    period_minutes: int = PERIOD_MINUTES,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Write a bar's documents to the ``documents`` table in the same micro-batch that matches it to a forecast.

    Only unmatched closes are delayed, until the watermark reaches them. The watermark is the latest bar time seen
    minus the allowed lateness. Closes and forecasts arriving behind it are dropped and counted in the ``batches`` table.
    Malformed and future-dated messages go to ``quarantine``. ``written_batch`` identifies a micro-batch by the arrival
    period of its last message, and is null for heartbeat-only batches.
    """
    spark = messages.sparkSession
    documents = StreamTable(spark, f"{target}/documents", LOW_LATENCY_DOCUMENTS)
    quarantine = StreamTable(spark, f"{target}/quarantine", QUARANTINE_SCHEMA)
    progress = Table(spark, f"{target}/batches").create(PROGRESS_SCHEMA)
    join_state = Table(spark, f"{target}/open_offers")
    is_scored_bar = F.isnull("reason") & F.isnotnull("model_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= progress.last_batch_id():
            return
        prev_watermark = (
            progress.read().agg(F.max("watermark")).first()[0] or datetime.min
        )
        drop_conditions = (
            is_scored_bar
            & (
                add_minutes("bar_time", lead_minutes)
                <= timestamp_ntz_literal(prev_watermark)
            )
            for lead_minutes in (0, timing.bar_minutes)
        )
        row_count, period_start, max_event_time, *dropped_counts = batch_df.agg(
            F.count("*"),
            F.max(F.when(~is_heartbeat(), floor_time("arrived_at", period_minutes))),
            F.max(
                F.when(is_heartbeat(), F.col("arrived_at")).when(
                    is_scored_bar, F.col("bar_time")
                )
            ),
            *map(F.count_if, drop_conditions),
        ).first()
        if not row_count:
            return
        watermark_delay = timedelta(
            minutes=timing.lateness_minutes,
            microseconds=max_event_time.microsecond % 1000 if max_event_time else 0,
        )
        watermark = (
            max(prev_watermark, max_event_time - watermark_delay)
            if max_event_time
            else prev_watermark
        )
        batch_start = (
            timestamp_ntz_literal(period_start)
            if period_start
            else F.lit(None).cast("timestamp_ntz")
        )

        def write_documents(new_documents: DataFrame) -> None:
            documents.append(
                new_documents.withColumn("written_batch", batch_start).select(
                    *column_types(LOW_LATENCY_DOCUMENTS)
                ),
                batch_id,
            )

        rejected_messages = batch_df.filter(F.isnotnull("reason") & ~is_heartbeat())
        quarantine.append(
            rejected_messages.select(*column_types(QUARANTINE_SCHEMA)), batch_id
        )
        candidates = build_join_candidates(
            batch_df.filter(is_scored_bar), timing.bar_minutes
        ).filter(F.col("bar_time") > timestamp_ntz_literal(prev_watermark))
        match_join_candidates(
            join_state,
            candidates,
            watermark,
            filter_valid_locations(locations),
            write_documents,
            batch_id,
        )
        progress_values = (
            F.lit(batch_id).cast("bigint"),
            batch_start,
            timestamp_ntz_literal(watermark),
            F.lit(sum(dropped_counts)).cast("bigint"),
        )
        progress.append(
            spark.range(1, numPartitions=1)
            .select(*progress_values)
            .toDF(*column_types(PROGRESS_SCHEMA)),
            batch_id,
        )

    validated_messages = decode_messages(messages).withColumn(
        "reason", F.nullif(rejection_reason(), F.lit("late"))
    )
    rejected_body = F.when(F.isnotnull("reason"), F.col("body")).alias("body")
    scored_messages = score(validated_messages, models, "left")
    stream_df = scored_messages.select(
        *ARRIVAL_ORDER,
        *BAR_KEY,
        "close_price",
        "model_id",
        "forecast",
        "reason",
        rejected_body,
    )
    run(
        spark,
        target,
        live,
        documents=for_each_batch(stream_df, process_batch, count_first=False),
    )
    return documents.read()
