"""Streaming jobs for bar archiving, hourly rollups, delivery sessions and late-arrival detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.clock import floor_time, from_instant, add_minutes
from barcast.market import BAR_KEY, BAR_VALUE_COLUMNS, DEFAULT_TIMING, Timing
from barcast.operators.latest import keep_latest
from barcast.plans.history import ohlcv_aggregates
from barcast.sinks.stream_table import StreamTable
from barcast.sinks.table import Table
from barcast.sources.wire import ARRIVAL_ORDER, is_future_dated, get_wire_bars
from barcast.streaming.event_time import quarantine_writer, get_on_time_bars
from barcast.streaming.runner import for_each_batch, run, run_append_job

LATE_BARS = "message_id bigint, symbol string, bar_time timestamp_ntz, batch_start timestamp_ntz, watermark_time timestamp_ntz"
BATCH_REPORT = (
    "batch_start timestamp_ntz, newest_bar timestamp_ntz, n_bars bigint, n_late bigint"
)


def archive_bars(
    messages: DataFrame,
    target: str,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Append on-time bars to the ``bars`` table, partitioned by date. Each distinct version of a bar is written once.

    Deduplication uses an aggregation, which unlike ``dropDuplicates`` starts before the shuffle. A bar is emitted
    and evicted from state when the watermark passes it. It carries the ``arrived_at`` of its last duplicate, which
    distinguishes a correction from the original. All other messages go to ``quarantine``.
    """
    grouped_versions = get_on_time_bars(messages, timing).groupBy(
        "symbol", "event_time", *BAR_VALUE_COLUMNS
    )
    distinct_versions = grouped_versions.agg(F.max("arrived_at").alias("arrived_at"))
    bars = distinct_versions.select(
        "symbol",
        from_instant("event_time").alias("bar_time"),
        *BAR_VALUE_COLUMNS,
        "arrived_at",
    )
    bars_with_date = bars.withColumn("bar_date", F.to_date("bar_time"))
    table = StreamTable(messages.sparkSession, f"{target}/bars", bars_with_date.schema)
    writers = {
        "bars": table.writer(bars_with_date, "bar_date"),
        "quarantine": quarantine_writer(messages, target, timing),
    }
    run(messages.sparkSession, target, live, **writers)
    return table.read().drop("arrived_at", "bar_date")


def roll_up_hours(
    messages: DataFrame,
    target: str,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Append one bar per symbol and completed hour to ``hourly_bars``, using the latest version of each on-time bar."""
    latest_bars = keep_latest(
        get_on_time_bars(messages, timing).drop("lead"),
        ["symbol", "event_time"],
        ARRIVAL_ORDER,
    )
    hourly_aggregates = latest_bars.groupBy(
        "symbol", F.window("event_time", "1 hour")
    ).agg(*ohlcv_aggregates("event_time"))
    hourly_bars = hourly_aggregates.select(
        "symbol",
        from_instant("window.start").alias("hour_start"),
        *BAR_VALUE_COLUMNS,
        "n_bars",
    )
    return run_append_job(hourly_bars, target, "hourly_bars", live)


def track_sessions(
    messages: DataFrame,
    target: str,
    gap_minutes: int = 10,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Sessionize each symbol's on-time bars with a maximum gap of ``gap_minutes``; append closed sessions to ``sessions``."""
    sessions = (
        get_on_time_bars(messages, timing)
        .groupBy("symbol", F.session_window("event_time", f"{gap_minutes} minutes"))
        .agg(
            from_instant(F.min("event_time")).alias("first_bar"),
            from_instant(F.max("event_time")).alias("last_bar"),
            F.count("*").alias("n_bars"),
        )
    )
    return run_append_job(sessions.drop("session_window"), target, "sessions", live)


def catch_late_bars(
    messages: DataFrame,
    target: str,
    period_minutes: int = 720,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Append to ``late_bars`` the bars a watermark would drop if the topic were batched by arrival period.

    A period's watermark is the latest bar time of all earlier periods minus the allowed lateness. The ``batches``
    table persists those times across restarts and records the late bar count for each period. Messages
    must be in arrival order, but micro-batches do not need to align with the periods.
    """
    spark = messages.sparkSession
    late_bars = StreamTable(spark, f"{target}/late_bars", LATE_BARS)
    report = Table(spark, f"{target}/batches").create(BATCH_REPORT)

    def merge_period_stats(
        existing_stats: DataFrame, new_stats: DataFrame
    ) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_bars", "n_late"))
        return (
            existing_stats.unionByName(new_stats)
            .groupBy("batch_start")
            .agg(F.max("newest_bar").alias("newest_bar"), *totals)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("bar_time") <= F.col("watermark_time")
        # Safe to broadcast: there is one watermark per calendar period, regardless of the number of bars.
        bars_with_watermark = batch_df.join(
            F.broadcast(
                _compute_watermarks(report.read(), batch_df, timing.lateness_minutes)
            ),
            "batch_start",
        )
        late_bars.append(bars_with_watermark.filter(is_late), batch_id)
        period_stats = bars_with_watermark.groupBy("batch_start").agg(
            F.max("bar_time").alias("newest_bar"),
            F.count("*").alias("n_bars"),
            F.count_if(is_late).alias("n_late"),
        )
        report.merge(period_stats, merge_period_stats, batch_id)

    period_start = floor_time("arrived_at", period_minutes).alias("batch_start")
    bars = (
        get_wire_bars(messages)
        .filter(~is_future_dated())
        .select("message_id", *BAR_KEY, period_start)
    )
    run(spark, target, live, late_bars=for_each_batch(bars, process_batch))
    return late_bars.read()


def _compute_watermarks(
    report: DataFrame, bars: DataFrame, lateness_minutes: int
) -> DataFrame:
    """Compute each period's watermark from the latest bar times in the stored report and the incoming bars."""
    latest_per_period = (
        report.select("batch_start", "newest_bar")
        .unionByName(bars.select("batch_start", F.col("bar_time").alias("newest_bar")))
        .groupBy("batch_start")
        .agg(F.max("newest_bar").alias("newest_bar"))
    )
    prior_periods_window = Window.orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_prior_bar_time = F.max("newest_bar").over(prior_periods_window)
    return latest_per_period.select(
        "batch_start",
        add_minutes(max_prior_bar_time, -lateness_minutes).alias("watermark_time"),
    )
