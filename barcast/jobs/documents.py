"""Batch jobs that build forecast documents and write them to the ``documents`` table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import epoch_seconds, month_start
from barcast.market import BAR_VALUE_COLUMNS, RAW_VALUE_COLUMNS
from barcast.operators.projection import select_with_pushdown_barrier
from barcast.plans.charts import aggregate_latest_bar_values
from barcast.plans.feed import get_latest_revisions
from barcast.plans.forecasts import build_forecast_documents
from barcast.schemas import DOCUMENTS
from barcast.scratch import cached
from barcast.sinks.table import Table
from barcast.sources.history import get_deduplicated_history_bars
from barcast.sources.locations import filter_valid_locations
from barcast.sources.payloads import get_payload_rejects, validate_payload_bars
from barcast.sources.wire import CALENDAR_EPOCH_RANGE, decode_messages, encode_body


def backfill(
    history: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    target: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill the documents that the streaming job would have produced from the history for a date range.

    Documents in the range are replaced atomically and all others are preserved, so a long history can be
    backfilled incrementally and any range can be rerun. Returns the full table.
    """
    table = Table(history.sparkSession, f"{target}/documents", partition_by="month")
    table.create(f"{DOCUMENTS}, month date")

    # Valid timestamp strings sort chronologically, so this filter can be pushed down to the scan. It starts
    # a day early to include bars whose forecasts fall just after midnight.
    scan_start = first_day - timedelta(days=first_day > date.min)
    source_df = history.filter(
        F.col("time_text").between(f"{scan_start} 00:00:00", f"{last_day} 23:59:59")
    )
    documents = build_forecast_documents(
        get_deduplicated_history_bars(source_df),
        models,
        filter_valid_locations(locations).distinct(),
    )

    in_range = F.to_date("original_timestamp").between(
        _date_literal(first_day), _date_literal(last_day)
    )
    first_month, last_month = (
        day.replace(day=1).isoformat() for day in (first_day, last_day)
    )
    retained_boundary_df = table.read(
        lambda month: month in (first_month, last_month)
    ).filter(~in_range)
    # If pushed down, the range filter would differ between the two sides of the self-join and cause two scans.
    flagged_df = select_with_pushdown_barrier(
        documents,
        documents.columns,
        {"month": month_start("original_timestamp"), "wanted": in_range},
    )
    backfill_df = flagged_df.filter("wanted").drop("wanted")
    table.replace_partitions(
        backfill_df.unionByName(retained_boundary_df),
        also=lambda month: first_month <= month <= last_month,
    )
    return table.read().drop("month")


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def payloads_to_chart(
    payloads: DataFrame, models: DataFrame, locations: DataFrame, target: str
) -> DataFrame:
    """Run the pipeline end to end: payloads to ``messages``, then ``documents``, then chart values.

    Each stage reads the previous stage's stored output and overwrites its own table, so reruns create no duplicates.
    Malformed payloads and entries are written to ``quarantine``.
    """
    spark = payloads.sparkSession
    with cached(validate_payload_bars(payloads)) as entries:
        Table(spark, f"{target}/quarantine").publish(get_payload_rejects(entries))
        raw_cols = {
            raw: F.col(parsed).cast("string")
            for raw, parsed in zip(RAW_VALUE_COLUMNS, BAR_VALUE_COLUMNS)
        }
        wire_df = get_latest_revisions(entries).withColumns(
            {**raw_cols, "epoch_seconds": epoch_seconds("bar_time")}
        )
        encoded_df = wire_df.select(
            F.col("symbol").alias("message_key"), encode_body().alias("body")
        )
        messages = Table(spark, f"{target}/messages").publish(encoded_df).read()

    documents_table = Table(spark, f"{target}/documents").create(DOCUMENTS)
    with cached(
        decode_messages(messages, CALENDAR_EPOCH_RANGE)
        .filter("is_bar")
        .drop(*messages.columns)
    ) as bars:
        documents_table.publish(
            build_forecast_documents(bars, models, filter_valid_locations(locations))
        )
    return aggregate_latest_bar_values(documents_table.read())
