"""Queries for versioning and evaluating saved models."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.models import promote_models, publish_registry
from barcast.plans import models
from barcast.queries.definitions import sql_forecast, with_shared_ctes
from barcast.scratch import create_scratch_folder
from barcast.sources.history import history_bars, get_deduplicated_history_bars
from barcast.sources.tables import load, load_all
from barcast.sources.wire import get_wire_bars


def model_registry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registry with each saved model's version number and status: current, superseded or unusable."""
    versions = publish_registry(
        load(spark, data_dir, "saved_models"), create_scratch_folder(spark)
    )
    return versions.select(
        "model_id",
        "symbol",
        "status",
        "version_no",
        "saved_at",
        "replaced_at",
        "params.*",
    )


MODEL_REGISTRY_PUBLISH_SQL = with_shared_ctes("""
    WITH versions AS (
        SELECT model_id, (row_number() OVER saves)::INTEGER AS version_no, lead(saved_at) OVER saves AS replaced_at
        FROM usable_models WINDOW saves AS (PARTITION BY symbol ORDER BY saved_at, model_id))
    SELECT model_id, symbol,
           CASE WHEN version_no IS NULL THEN 'unusable' WHEN replaced_at IS NULL THEN 'current'
                ELSE 'superseded' END AS status,
           version_no, saved_at, replaced_at,
           params.label_col, params.reg_param, params.elastic_net_param, params.max_iter
    FROM saved_models LEFT JOIN versions USING (model_id)
""")


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable model's RMSE on the topic's bars and promote the best model per symbol."""
    comparison = promote_models(
        *load_all(spark, data_dir, "saved_models", "wire_messages"),
        create_scratch_folder(spark),
    )
    return comparison.select(
        "model_id", "symbol", "n_pairs", "rmse", "is_current", "promoted"
    )


MODEL_PROMOTION_SQL = with_shared_ctes(f"""
    WITH measured AS (
        SELECT model_id, m.symbol, saved_at, count(*) AS n_pairs,
               sqrt(list_avg(list(pow({sql_forecast("a", "m")} - b.close_price, 2) ORDER BY a.bar_time))) AS rmse
        FROM usable_models m JOIN settled_wire_bars a USING (symbol)
        JOIN settled_wire_bars b ON b.symbol = a.symbol AND b.bar_time = a.bar_time + INTERVAL 5 MINUTES
        GROUP BY ALL)
    SELECT model_id, symbol, n_pairs, rmse, model_id IN (SELECT model_id FROM current_models) AS is_current,
           row_number() OVER (PARTITION BY symbol ORDER BY rmse, saved_at DESC, model_id DESC) = 1 AS promoted
    FROM measured
""")


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five predictions per symbol with their features and labels."""
    history, saved_models = load_all(spark, data_dir, "history_bars", "saved_models")
    return models.preview_predictions(history_bars(history), saved_models)


SCORE_PREVIEW_SQL = with_shared_ctes(f"""
    SELECT symbol, (place - 1)::INTEGER AS preview_no, bar_id,
           [open_price, high_price, low_price, close_price] AS features, previous_close AS next_close,
           {sql_forecast("b", "m")} AS prediction
    FROM labelled_bars b JOIN current_models m USING (symbol) WHERE place BETWEEN 2 AND 6
""")


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving model's RMSE on history, against both its training label and the actual next close."""
    history, saved_models = load_all(spark, data_dir, "history_bars", "saved_models")
    return models.compute_history_rmse(history_bars(history), saved_models)


SAVED_MODEL_RMSE_SQL = with_shared_ctes(f"""
    SELECT symbol, model_id, count(*) - 1 AS n_examples,
           sqrt(avg(pow({sql_forecast("b", "m")} - previous_close, 2))) AS rmse_previous,
           sqrt(avg(pow({sql_forecast("b", "m")} - following_close, 2))) AS rmse_following
    FROM labelled_bars b JOIN current_models m USING (symbol) GROUP BY ALL HAVING count(*) > 1
""")


def forecast_horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving model's error metrics at forecast horizons from 5 to 60 minutes."""
    history, saved_models = load_all(spark, data_dir, "history_bars", "saved_models")
    return models.compute_horizon_errors(
        get_deduplicated_history_bars(history), saved_models
    )


FORECAST_HORIZON_ERRORS_SQL = with_shared_ctes(f"""
    WITH errors AS (
        SELECT a.symbol, horizon_minutes, {sql_forecast("a", "m")} - b.close_price AS error
        FROM (SELECT *, unnest([5, 15, 30, 60]) AS horizon_minutes FROM settled_stored_bars) a
        JOIN current_models m USING (symbol)
        JOIN settled_stored_bars b ON b.symbol = a.symbol AND b.bar_time = a.bar_time + to_minutes(horizon_minutes))
    SELECT symbol, horizon_minutes, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
           sqrt(avg(error * error)) AS rmse
    FROM errors GROUP BY ALL
""")


def live_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each symbol's live closes fall outside the price range of its training data."""
    history, messages = load_all(spark, data_dir, "history_bars", "wire_messages")
    return models.measure_extrapolation(history_bars(history), get_wire_bars(messages))


LIVE_EXTRAPOLATION_SQL = with_shared_ctes("""
    WITH trained AS (
        SELECT symbol, min(close_price) AS trained_low, max(close_price) AS trained_high,
               avg(close_price) AS mean, stddev_pop(close_price) AS deviation
        FROM stored_bars GROUP BY symbol)
    SELECT symbol, trained_low, trained_high, count(*) AS n_live,
           count(*) FILTER (close_price < trained_low) AS n_below,
           count(*) FILTER (close_price > trained_high) AS n_above,
           CASE WHEN trained_low < trained_high THEN avg((close_price - mean) / deviation) END AS shift
    FROM wire_bars JOIN trained USING (symbol) GROUP BY symbol, trained_low, trained_high
""")
