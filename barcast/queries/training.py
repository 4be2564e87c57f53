"""Queries that build training examples from historical bars and fit models on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.jobs import training as jobs
from barcast.plans import examples, training
from barcast.queries.definitions import with_shared_ctes
from barcast.scratch import create_scratch_folder
from barcast.sources.history import history_bars, get_deduplicated_history_bars
from barcast.sources.tables import load, load_all


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "history_bars")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history bar's features with the previous close, next close and close five minutes later."""
    return jobs.write_examples(_history(spark, data_dir), create_scratch_folder(spark))


TRAINING_EXAMPLES_SQL = with_shared_ctes("""
    SELECT b.bar_id, b.symbol, b.bar_time, [b.open_price, b.high_price, b.low_price, b.close_price] AS features,
           previous_close, following_close, later.close_price AS horizon_close
    FROM labelled_bars b LEFT JOIN settled_stored_bars later
        ON later.symbol = b.symbol AND later.bar_time = b.bar_time + INTERVAL 5 MINUTES
""")


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the history bars."""
    return examples.random_split(history_bars(_history(spark, data_dir)))


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard training job and return each example with its saved model's prediction and test RMSE."""
    return jobs.train_models(_history(spark, data_dir), create_scratch_folder(spark))


def slices_to_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offline pipeline: assemble downloaded slices into CSV histories, then train and save models."""
    models = jobs.train_from_slices(
        load(spark, data_dir, "history_slices"), create_scratch_folder(spark)
    )
    return models.select(
        "symbol",
        F.col("n_examples").alias("n_train"),
        "n_test",
        "coefficients",
        "intercept",
        "test_rmse",
    )


def train_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each symbol's model to minimum loss on its full history."""
    models = jobs.train_on_everything(
        _history(spark, data_dir), create_scratch_folder(spark)
    )
    return models.select("symbol", "n_examples", "coefficients", "intercept", "loss")


def train_close_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a baseline model per symbol with the close price as the only feature."""
    models = jobs.train_close_baseline(
        _history(spark, data_dir), create_scratch_folder(spark)
    )
    slope = F.element_at("coefficients", -1).alias("slope")
    return models.select("symbol", "n_examples", slope, "intercept", "train_rmse")


TRAIN_CLOSE_ONLY_SQL = with_shared_ctes("""
    WITH examples AS (SELECT symbol, close_price AS x, previous_close AS y FROM labelled_bars WHERE place > 1),
    models AS (
        SELECT symbol, stddev_pop(x) AS sx, stddev_pop(y) AS sy, covar_pop(x, y) AS c,
               CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN 0
                    ELSE sign(c) * greatest(abs(c) / sx - 0.24, 0) / (sx * (1 + 0.06 / sy)) END AS slope,
               avg(y) - slope * avg(x) AS intercept
        FROM examples GROUP BY symbol)
    SELECT symbol, count(*) AS n_examples, slope, intercept, sqrt(avg(pow(intercept + slope * x - y, 2))) AS train_rmse
    FROM examples JOIN models USING (symbol) GROUP BY ALL
""")


def train_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per symbol to predict the actual next close, testing on the latest 20% of its history."""
    models = jobs.train_forecasters(
        _history(spark, data_dir), create_scratch_folder(spark)
    )
    return models.select(
        "symbol",
        F.col("n_examples").alias("n_train"),
        "n_test",
        "coefficients",
        "intercept",
        "test_rmse",
        "naive_rmse",
    )


def train_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether adding volume as a fifth feature improves each symbol's forecast."""
    return training.compare_with_volume(history_bars(_history(spark, data_dir)))


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE of six regularization settings per symbol, flagging the selected one."""
    trials = jobs.tune_penalties(
        _history(spark, data_dir), create_scratch_folder(spark)
    )
    validation_rmse = F.col("test_rmse").alias("validation_rmse")
    return trials.select(
        "symbol", "reg_param", "elastic_net_param", validation_rmse, "chosen"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining each symbol's model at the start of every month."""
    return training.validate_walk_forward(
        get_deduplicated_history_bars(_history(spark, data_dir))
    )


def train_and_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload models, then generate forecasts for the topic's bars."""
    return jobs.train_and_forecast(
        *load_all(spark, data_dir, "history_bars", "wire_messages"),
        create_scratch_folder(spark)
    )


def train_pooled_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast bars whose symbol has no model, using a fallback model pooled across all symbols."""
    inputs = load_all(spark, data_dir, "history_bars", "wire_messages", "saved_models")
    return jobs.forecast_with_fallback(*inputs, create_scratch_folder(spark))
