"""Streaming queries that replay the topic archive until all input is consumed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from barcast.functions.clock import time_bucket_index
from barcast.market import PLAIN_FIELDS, PRICES, DEFAULT_TIMING, VENDOR_FIELDS
from barcast.queries.definitions import (
    sql_forecast,
    sql_iso_text,
    sql_price,
    sql_time,
    with_shared_ctes,
)
from barcast.scratch import create_scratch_folder
from barcast.sources.tables import load, load_all, read_table, table_path
from barcast.streaming import bars, forecasts
from barcast.streaming.at_once import PERIOD_MINUTES, forecast_at_once
from barcast.streaming.catch_up import catch_up
from barcast.streaming.chain import run_live_chain
from barcast.streaming.event_time import decoded_once
from barcast.streaming.refit import refit_models
from barcast.streaming.retraining import DEFAULT_POLICY, forecast_and_retrain
from barcast.streaming.source import replay, read_input_stream


def _replay_archive(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataFrame],
    *tables: str,
    window_minutes: int = 0,
    batch: Column | None = None,
) -> DataFrame:
    """Replay the archive through ``job``, then close the feed to flush pending results.

    ``job`` receives the message stream, one DataFrame per name in ``tables`` and an output directory.
    """
    input_dfs = load_all(spark, data_dir, *tables)
    output_dir = create_scratch_folder(spark)
    return replay(
        _read_archive(spark, data_dir),
        "wire_messages",
        output_dir,
        lambda messages: job(messages, *input_dfs, output_dir),
        DEFAULT_TIMING.closing_minutes(window_minutes),
        batch,
        decoded_once,
    )


def _read_archive(
    spark: SparkSession, data_dir: str, name: str = "wire_messages"
) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), name)


def _read_unordered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_stream(
        spark, table_path(data_dir, "wire_messages"), "wire_messages", in_any_order=True
    )


def live_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build live documents containing each close, the forecast made five minutes earlier and a location."""
    return _replay_archive(
        spark, data_dir, forecasts.forecast_live, "saved_models", "symbol_locations"
    )


# Omits ``indexed_at`` from the documents because it is the processing time, which varies between runs.
UNSTAMPED_LIVE_DOCUMENTS_SQL = with_shared_ctes(f"""
    SELECT b.symbol, {sql_iso_text("b.bar_time")} AS original_timestamp, geohash, b.close_price,
           {sql_forecast("a", "m")} AS prediction, prediction - b.close_price AS difference
    FROM timely_bars b JOIN current_models m USING (symbol) JOIN valid_locations USING (symbol)
    LEFT JOIN timely_bars a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES
""")


def live_at_once_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the low-latency live job in 12-hour micro-batches, tagging each document with the batch that wrote it."""
    half_day_bucket = time_bucket_index("arrived_at", PERIOD_MINUTES)
    return _replay_archive(
        spark,
        data_dir,
        forecast_at_once,
        "saved_models",
        "symbol_locations",
        batch=half_day_bucket,
    )


LIVE_AT_ONCE_JOB_SQL = with_shared_ctes(f"""
    WITH used AS (
        SELECT message_id, symbol, bar_time, close_price, {sql_forecast("b", "m")} AS forecast,
               time_bucket(INTERVAL 12 HOURS, arrived_at) AS batch
        FROM wire_bars b JOIN current_models m USING (symbol) WHERE bar_time <= arrived_at),
    reached AS (
        SELECT batch, date_trunc('millisecond', max(max(bar_time)) OVER (ORDER BY batch)) - INTERVAL 10 MINUTES AS mark
        FROM used GROUP BY batch),
    offered AS (
        SELECT * FROM used
        JOIN (SELECT batch, lag(mark, 1, '-infinity') OVER (ORDER BY batch) AS behind FROM reached) USING (batch))
    SELECT b.message_id, a.message_id AS earlier_message_id, b.symbol, b.bar_time AS original_timestamp, geohash,
           b.close_price, a.forecast AS prediction, a.forecast - b.close_price AS difference,
           if(a.batch IS NULL, (SELECT min(batch) FROM reached WHERE mark >= b.bar_time), greatest(a.batch, b.batch))
               AS written_batch
    FROM offered b JOIN valid_locations USING (symbol)
    LEFT JOIN offered a
        ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES AND b.bar_time > a.behind
    WHERE b.bar_time > b.behind
""")


def live_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shipper, forecast, index and dashboard stages concurrently and return the chart values."""
    input_dfs = load_all(spark, data_dir, "saved_models", "symbol_locations")
    output_dir = create_scratch_folder(spark)
    posts = _read_archive(spark, data_dir, "shipper_posts")
    closing_minutes = DEFAULT_TIMING.closing_minutes()
    return replay(
        posts,
        "shipper_posts",
        output_dir,
        lambda stream: run_live_chain(stream, *input_dfs, output_dir),
        closing_minutes,
    )


_POSTED_PRICES = ", ".join(
    sql_price(
        f"""coalesce(record ->> '$.{plain_field}', record ->> '$."{vendor_field}"')"""
    )
    + f" AS {price_col}"
    for plain_field, vendor_field, price_col in zip(PLAIN_FIELDS, VENDOR_FIELDS, PRICES)
)

LIVE_CHAIN_JOB_SQL = with_shared_ctes(f"""
    WITH parsed AS (SELECT post_id, received_at, try_cast(body AS JSON) AS content FROM shipper_posts),
    listed AS (
        SELECT *, CASE json_type(content) WHEN 'OBJECT' THEN [content] WHEN 'ARRAY' THEN content -> '$[*]' END
               AS records
        FROM parsed),
    posted AS (
        SELECT post_id, received_at, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM listed
        WHERE len([r FOR r IN records IF json_type(r) = 'OBJECT']) = len(records)),
    kept AS (
        SELECT record ->> 'symbol' AS symbol, {sql_time("(record ->> 'event_time')")} AS bar_time, {_POSTED_PRICES}
        FROM posted
        WHERE {" + ".join(PRICES)} IS NOT NULL
            AND received_at >= bar_time AND received_at < bar_time + INTERVAL 10 MINUTES
        QUALIFY row_number() OVER (
            PARTITION BY symbol, bar_time ORDER BY received_at DESC, post_id DESC, place DESC) = 1)
    SELECT b.symbol, date_trunc('minute', b.bar_time) AS minute_start, count(*) AS n_docs,
           arg_max(b.close_price, b.bar_time) AS close_price,
           arg_max_null({sql_forecast("a", "m")}, b.bar_time) AS prediction
    FROM kept b JOIN current_models m USING (symbol) JOIN (SELECT DISTINCT * FROM valid_locations) USING (symbol)
    LEFT JOIN kept a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES
    GROUP BY ALL
""")


def topic_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a backlog in five batches, reporting messages read and documents produced per batch and partition."""
    input_dfs = load_all(spark, data_dir, "saved_models", "symbol_locations")
    return catch_up(
        _read_archive(spark, data_dir), *input_dfs, create_scratch_folder(spark)
    )


TOPIC_CATCH_UP_JOB_SQL = with_shared_ctes("""
    WITH placed AS (
        SELECT message_id, topic_partition, count(*) OVER (PARTITION BY topic_partition) AS n,
               row_number() OVER (PARTITION BY topic_partition ORDER BY arrived_at, message_id) - 1 AS place
        FROM wire_messages),
    used AS (SELECT * FROM timely_bars SEMI JOIN current_models USING (symbol)),
    made AS (
        SELECT message_id, (SELECT count(*) FROM valid_locations l WHERE l.symbol = b.symbol) AS n_sites,
               (SELECT count(*) FROM used a
                WHERE a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES) AS n_earlier
        FROM used b)
    SELECT (place // ((n + 4) // 5) + 1)::INTEGER AS batch_no, topic_partition, min(place) AS first_position,
           count(*) AS n_messages, min(n - 1 - place) AS n_waiting, count(n_sites) AS n_bars,
           coalesce(sum(greatest(n_earlier, 1) * n_sites), 0)::BIGINT AS n_docs,
           coalesce(sum(n_earlier * n_sites), 0)::BIGINT AS n_predicted
    FROM placed LEFT JOIN made USING (message_id) GROUP BY ALL
""")


def stream_bar_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive on-time bars as typed records, dropping redelivered duplicates."""
    return _replay_archive(spark, data_dir, bars.archive_bars)


STREAM_BAR_ARCHIVE_SQL = with_shared_ctes("""
    SELECT DISTINCT symbol, bar_time, open_price, high_price, low_price, close_price, volume FROM timely_bars
""")


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live bars into hourly bars, using the latest revision of each bar."""
    return _replay_archive(spark, data_dir, bars.roll_up_hours, window_minutes=60)


STREAM_HOURLY_BARS_SQL = with_shared_ctes("""
    WITH settled AS (
        SELECT * FROM timely_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY arrived_at DESC, message_id DESC) = 1)
    SELECT symbol, date_trunc('hour', bar_time) AS hour_start, arg_min(open_price, bar_time) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, bar_time) AS close_price,
           sum(volume)::BIGINT AS volume, count(*) AS n_bars
    FROM settled GROUP BY ALL
""")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's bars into session windows of uninterrupted delivery."""
    return _replay_archive(spark, data_dir, bars.track_sessions, window_minutes=10)


STREAM_FEED_SESSIONS_SQL = with_shared_ctes("""
    WITH steps AS (
        SELECT symbol, bar_time, bar_time - lag(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) AS step
        FROM timely_bars),
    numbered AS (
        SELECT *, count(*) FILTER (step > INTERVAL 10 MINUTES) OVER (PARTITION BY symbol ORDER BY bar_time) AS breaks
        FROM steps)
    SELECT symbol, min(bar_time) AS first_bar, max(bar_time) AS last_bar, count(*) AS n_bars
    FROM numbered GROUP BY symbol, breaks
""")


def stream_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late bars dropped by a 10-minute watermark when the topic is read in 12-hour micro-batches."""
    return _replay_archive(spark, data_dir, bars.catch_late_bars)


STREAM_LATE_BARS_SQL = with_shared_ctes("""
    WITH batched AS (
        SELECT message_id, symbol, bar_time, time_bucket(INTERVAL 12 HOURS, arrived_at) AS batch_start
        FROM wire_bars WHERE bar_time <= arrived_at)
    SELECT *, max(bar_time) OVER earlier - INTERVAL 10 MINUTES AS watermark_time FROM batched
    WINDOW earlier AS (ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 12 HOURS PRECEDING)
    QUALIFY bar_time <= watermark_time
""")


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each symbol's latest close and its five-minute-ahead forecast."""
    models = load(spark, data_dir, "saved_models")
    return forecasts.keep_forecast_board(
        _read_unordered_stream(spark, data_dir), models, create_scratch_folder(spark)
    )


STREAM_LATEST_FORECAST_SQL = with_shared_ctes(f"""
    SELECT symbol, message_id, bar_time, close_price, bar_time + INTERVAL 5 MINUTES AS target_time,
           {sql_forecast("b", "m")} AS forecast
    FROM wire_bars b LEFT JOIN current_models m USING (symbol) WHERE bar_time <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, arrived_at DESC, message_id DESC) = 1
""")


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's live forecast error over one-hour sliding windows."""
    return _replay_archive(
        spark, data_dir, forecasts.monitor_errors, "saved_models", window_minutes=60
    )


STREAM_ERROR_MONITOR_SQL = with_shared_ctes(f"""
    WITH pairs AS (
        SELECT b.symbol, {sql_forecast("a", "m")} - b.close_price AS error,
               time_bucket(INTERVAL 15 MINUTES, b.bar_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM timely_bars b JOIN current_models m USING (symbol)
        JOIN timely_bars a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES)
    SELECT symbol, window_start, count(*) AS n_pairs, avg(error) AS bias, sqrt(avg(error * error)) AS rmse
    FROM pairs GROUP BY ALL
""")


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar with the model version that was active at its arrival time."""
    return forecasts.forecast_with_model_in_force(
        _read_unordered_stream(spark, data_dir),
        lambda: load(spark, data_dir, "saved_models"),
        create_scratch_folder(spark),
    )


STREAM_MODEL_SWAP_SQL = with_shared_ctes(f"""
    SELECT message_id, b.symbol, bar_time, model_id, {sql_forecast("b", "m")} AS forecast
    FROM wire_bars b LEFT JOIN usable_models m ON m.symbol = b.symbol AND saved_at <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY saved_at DESC, model_id DESC) = 1
""")


def stream_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously refit each symbol's model on its live bars."""
    models = _replay_archive(spark, data_dir, refit_models)
    return models.select("symbol", "n_examples", "coefficients", "intercept", "loss")


def live_retraining_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live error, drift status and whether the model was swapped, per retraining cycle and symbol."""
    table_names = "history_bars", "saved_models", "symbol_locations"
    return _replay_archive(
        spark,
        data_dir,
        forecast_and_retrain,
        *table_names,
        window_minutes=DEFAULT_POLICY.cycle_minutes,
    )
