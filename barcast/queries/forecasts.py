"""Batch queries for forecasts and forecast documents."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.documents import backfill, payloads_to_chart
from barcast.market import BAR_KEY
from barcast.plans import forecasts
from barcast.queries.definitions import sql_forecast, with_shared_ctes
from barcast.scratch import create_scratch_folder
from barcast.sources.history import get_deduplicated_history_bars
from barcast.sources.tables import load_all
from barcast.sources.wire import get_wire_bars


def _load_bars_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    messages, models = load_all(spark, data_dir, "wire_messages", "saved_models")
    return get_wire_bars(messages), models


def score_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar on the topic with its symbol's serving model."""
    scored_bars = forecasts.score(*_load_bars_and_models(spark, data_dir))
    return scored_bars.select(
        "message_id", *BAR_KEY, "close_price", "model_id", "forecast"
    )


SCORE_BARS_SQL = with_shared_ctes(f"""
    SELECT message_id, symbol, bar_time, close_price, model_id, {sql_forecast("b", "m")} AS forecast
    FROM wire_bars b JOIN current_models m USING (symbol)
""")


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar on the topic with the forecast made five minutes earlier."""
    return forecasts.join_forecasts_to_actuals(*_load_bars_and_models(spark, data_dir))


FORECAST_VS_ACTUAL_SQL = with_shared_ctes(f"""
    SELECT b.message_id, a.message_id AS earlier_message_id, b.symbol, b.bar_time, b.close_price,
           {sql_forecast("a", "m")} AS prediction, prediction - b.close_price AS difference
    FROM wire_bars b JOIN current_models m USING (symbol)
    LEFT JOIN wire_bars a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES
""")


def forecast_across_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each history bar to the latest available forecast, with no limit on forecast age."""
    history, models = load_all(spark, data_dir, "history_bars", "saved_models")
    return forecasts.join_forecasts_asof(get_deduplicated_history_bars(history), models)


FORECAST_ACROSS_GAPS_SQL = with_shared_ctes(f"""
    SELECT b.symbol, b.bar_time, b.close_price, a.bar_time AS forecast_time,
           date_diff('second', a.bar_time, b.bar_time) AS age_seconds,
           {sql_forecast("a", "m")} AS prediction, prediction - b.close_price AS difference
    FROM settled_stored_bars b JOIN current_models m USING (symbol)
    ASOF LEFT JOIN settled_stored_bars a ON a.symbol = b.symbol AND b.bar_time - INTERVAL 5 MINUTES >= a.bar_time
""")


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next hour by recursively feeding predictions back into its model."""
    return forecasts.forecast_recursively(*_load_bars_and_models(spark, data_dir))


RECURSIVE_FORECAST_SQL = with_shared_ctes(f"""
    WITH RECURSIVE newest AS (
        SELECT * FROM wire_bars WHERE bar_time <= arrived_at
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, arrived_at DESC, message_id DESC) = 1),
    steps AS (
        SELECT symbol, 1 AS step_no, bar_time + INTERVAL 5 MINUTES AS target_time, {sql_forecast("b", "m")} AS forecast
        FROM newest b JOIN current_models m USING (symbol)
        UNION ALL
        SELECT symbol, step_no + 1, target_time + INTERVAL 5 MINUTES, intercept + list_sum(coefficients) * forecast
        FROM steps JOIN current_models USING (symbol) WHERE step_no < 12)
    SELECT * FROM steps
""")


def forecast_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dashboard documents for the full stored history."""
    input_dfs = load_all(
        spark, data_dir, "history_bars", "saved_models", "symbol_locations"
    )
    return backfill(*input_dfs, create_scratch_folder(spark))


FORECAST_BACKFILL_SQL = with_shared_ctes(f"""
    SELECT b.symbol, b.bar_time AS original_timestamp, geohash, b.close_price,
           {sql_forecast("a", "m")} AS prediction, prediction - b.close_price AS difference
    FROM settled_stored_bars b JOIN current_models m USING (symbol)
    JOIN (SELECT DISTINCT * FROM valid_locations) USING (symbol)
    LEFT JOIN settled_stored_bars a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES
""")


def payload_to_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from vendor payloads to chart values."""
    input_dfs = load_all(
        spark, data_dir, "vendor_payloads", "saved_models", "symbol_locations"
    )
    return payloads_to_chart(*input_dfs, create_scratch_folder(spark))


PAYLOAD_TO_CHART_JOB_SQL = with_shared_ctes(f"""
    WITH documents AS (
        SELECT b.symbol, b.bar_time, date_trunc('minute', b.bar_time) AS minute_start, b.close_price,
               {sql_forecast("a", "m")} AS prediction
        FROM settled_payload_bars b JOIN current_models m USING (symbol) JOIN valid_locations USING (symbol)
        LEFT JOIN settled_payload_bars a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES)
    SELECT symbol, minute_start, count(*) OVER (PARTITION BY symbol, minute_start) AS n_docs,
           close_price, prediction, prediction - close_price AS difference
    FROM documents QUALIFY row_number() OVER (PARTITION BY symbol, minute_start ORDER BY bar_time DESC) = 1
""")
