"""Track saved model versions and evaluate them on historical and live bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.moments import model_rmse, aggregate_moments
from barcast.functions.values import rms
from barcast.market import BAR_KEY, PRICES
from barcast.operators.joins import join_dimension, join_lagged
from barcast.operators.latest import top_n_per_key
from barcast.operators.ordered import (
    LastValue,
    Following,
    RowNumber,
    Previous,
    Series,
    with_window_measures,
)
from barcast.plans.examples import (
    NEIGHBOUR_LABELS,
    with_series_measures,
    build_horizon_examples,
)
from barcast.plans.forecasts import score
from barcast.scratch import materialize_if_large
from barcast.sources.history import HISTORY_SERIES
from barcast.sources.models import SAVE_ORDER, is_usable


def build_version_history(models: DataFrame) -> DataFrame:
    """Add ``status``, ``version_no`` and ``replaced_at`` to every saved model."""
    usable = F.col("usable")
    next_saved_at = F.col("successor")
    versions = with_window_measures(
        models.withColumn("usable", is_usable()),
        Series(["symbol", "usable"], SAVE_ORDER),
        {"place": RowNumber(), "successor": Following("saved_at")},
    )
    return versions.select(
        *models.columns,
        F.when(~usable, "unusable")
        .when(next_saved_at.isNull(), "current")
        .otherwise("superseded")
        .alias("status"),
        F.when(usable, F.col("place").cast("int")).alias("version_no"),
        F.when(usable, next_saved_at).alias("replaced_at"),
    )


def compare_versions(models: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each usable model's RMSE on its symbol's bars, flagging the best per symbol as ``promoted``.

    ``bars`` must have one row per symbol and time. They are aggregated to moments first, so extra versions need
    no additional scan, and identical models get exactly equal errors. Ties go to the newer model.
    """
    model_id = F.col("model_id")
    moments = (
        build_horizon_examples(bars)
        .groupBy("symbol")
        .agg(aggregate_moments([*PRICES, "label"]).alias("moments"))
    )
    evaluated = (
        models.filter(is_usable())
        .join(moments, "symbol")
        .select(
            *models.columns,
            F.col("moments.n").alias("n_pairs"),
            (-model_rmse("moments")).alias("merit"),
        )
    )
    with_latest_id = with_window_measures(
        materialize_if_large(evaluated),
        Series(["symbol"], SAVE_ORDER),
        {"newest": LastValue(model_id)},
    )
    ranked = with_window_measures(
        with_latest_id,
        Series(["symbol"], ["merit", *SAVE_ORDER]),
        {"best": LastValue(model_id)},
    )
    return ranked.select(
        *models.columns,
        "n_pairs",
        (-F.col("merit")).alias("rmse"),
        (model_id == F.col("newest")).alias("is_current"),
        (model_id == F.col("best")).alias("promoted"),
    )


def preview_predictions(
    bars: DataFrame, models: DataFrame, n_examples: int = 5
) -> DataFrame:
    """Return each symbol's first ``n_examples`` training examples with its current model's predictions."""
    first_bars = top_n_per_key(bars, *HISTORY_SERIES, n_examples + 1, "place")
    labelled = with_window_measures(
        first_bars,
        HISTORY_SERIES,
        {"next_close": Previous("close_price")},
        bounded=True,
    )
    return score(labelled.filter("next_close IS NOT NULL"), models).select(
        "symbol",
        (F.col("place") - 1).alias("preview_no"),
        "bar_id",
        F.array(*PRICES).alias("features"),
        "next_close",
        F.col("forecast").alias("prediction"),
    )


def compute_history_rmse(bars: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each current model's RMSE on history, against both the previous and the following close."""
    forecast = F.col("forecast")
    return (
        score(with_series_measures(bars.drop("volume"), NEIGHBOUR_LABELS), models)
        .groupBy("symbol", "model_id")
        .agg(
            F.count("previous_close").alias("n_examples"),
            rms(forecast - F.col("previous_close")).alias("rmse_previous"),
            rms(forecast - F.col("following_close")).alias("rmse_following"),
        )
        .filter("n_examples > 0")
    )


def compute_horizon_errors(
    bars: DataFrame, models: DataFrame, horizons: Sequence[int] = (5, 15, 30, 60)
) -> DataFrame:
    """Compute each current model's bias, MAE and RMSE at the given forecast horizons, in minutes.

    ``bars`` must have one row per symbol and time.
    """
    error = F.col("forecast") - F.col("close_price")
    forecasts = score(bars, models).select(
        *BAR_KEY, "forecast", F.explode(F.lit(list(horizons))).alias("horizon_minutes")
    )
    return (
        join_lagged(bars.select(*BAR_KEY, "close_price"), forecasts, "horizon_minutes")
        .groupBy("symbol", "horizon_minutes")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            rms(error).alias("rmse"),
        )
    )


def measure_extrapolation(history: DataFrame, live: DataFrame) -> DataFrame:
    """Count each symbol's ``live`` bars that close outside the range of the training closes in ``history``.

    A regularized model shrinks its forecasts towards the mean training close, so its error grows as prices
    drift. ``shift`` is the mean live close minus that training mean, in standard deviations of the history.
    """
    close, low, high = map(F.col, ("close_price", "trained_low", "trained_high"))
    training_stats = history.groupBy("symbol").agg(
        F.min(close).alias("trained_low"),
        F.max(close).alias("trained_high"),
        F.avg(close).alias("trained_mean"),
        F.when(F.min(close) < F.max(close), F.stddev_pop(close)).alias(
            "trained_deviation"
        ),
    )
    return (
        join_dimension(live, materialize_if_large(training_stats))
        .groupBy(*training_stats.columns)
        .agg(
            F.count("*").alias("n_live"),
            F.count_if(close < low).alias("n_below"),
            F.count_if(close > high).alias("n_above"),
            F.try_divide(
                F.avg(close) - F.col("trained_mean"), "trained_deviation"
            ).alias("shift"),
        )
        .drop("trained_mean", "trained_deviation")
    )
