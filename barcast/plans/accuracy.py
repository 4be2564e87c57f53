"""Accuracy reports computed from published forecast documents.

A bar has one document per location and replay; every report deduplicates to the latest document per bar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.clock import hhmm, add_minutes, time_bucket_index
from barcast.functions.values import quantiles, rms, squared
from barcast.market import BAR_MINUTES
from barcast.operators.joins import join_dimension, join_lagged
from barcast.operators.latest import top_n_per_key
from barcast.operators.ordered import (
    RowNumber,
    Series,
    SumAfter,
    SumBefore,
    Total,
    with_window_measures,
)
from barcast.scratch import materialize_if_large
from barcast.sources.documents import get_document_bars, get_scored_bars


def compute_daily_errors(documents: DataFrame) -> DataFrame:
    """Compute coverage, bias and error metrics per symbol and day."""
    return (
        get_document_bars(documents)
        .groupBy("symbol", "bar_date")
        .agg(
            F.count("*").alias("n_bars"),
            F.count("difference").alias("n_scored"),
            F.avg("difference").alias("bias"),
            F.avg(F.abs("difference")).alias("mae"),
            rms("difference").alias("rmse"),
            F.max(F.abs("difference")).alias("max_abs_error"),
        )
    )


def evaluate_bias_correction(documents: DataFrame) -> DataFrame:
    """Compute the RMSE per symbol and day, before and after subtracting the previous trading day's bias.

    A penalised model is biased in one direction for as long as prices stay away from its training mean. Where
    ``corrected_rmse`` is well below ``rmse``, adjusting the intercept would give much of the benefit of retraining.
    """
    difference, bias, correction = map(F.col, ("difference", "bias", "correction"))
    daily_stats = (
        get_scored_bars(documents)
        .groupBy("symbol", "bar_date")
        .agg(
            F.count("*").alias("n_scored"),
            F.avg(difference).alias("bias"),
            F.var_pop(difference).alias("scatter"),
        )
    )

    def rmse_with_offset(offset: Column) -> Column:
        return F.sqrt(F.col("scatter") + squared(bias - offset))

    # A plain window is safe here because each symbol has only one row per day.
    return (
        daily_stats.withColumn(
            "correction",
            F.lag(bias).over(Window.partitionBy("symbol").orderBy("bar_date")),
        )
        .filter(correction.isNotNull())
        .withColumns(
            {
                "rmse": rmse_with_offset(F.lit(0.0)),
                "corrected_rmse": rmse_with_offset(correction),
            }
        )
        .drop("scatter")
    )


def compute_forecast_skill(
    documents: DataFrame, lag_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Compare each symbol's RMSE with a naive last-close baseline and compute its directional hit rate."""
    close, prediction, baseline = map(F.col, ("close_price", "prediction", "base"))
    bars = get_document_bars(documents).filter(close.isNotNull())
    baselines = bars.select("symbol", "original_timestamp", close.alias("base"))
    model_rmse = rms(prediction - close)
    naive_rmse = rms(baseline - close)
    n_moves = F.count_if(close != baseline)
    n_hits = F.count_if(F.sign(close - baseline) * F.sign(prediction - baseline) > 0)
    return (
        join_lagged(
            bars.filter(prediction.isNotNull()),
            baselines,
            lag_minutes,
            time="original_timestamp",
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_cases"),
            model_rmse.alias("model_rmse"),
            naive_rmse.alias("naive_rmse"),
            F.try_divide(model_rmse, naive_rmse).alias("rmse_ratio"),
            n_moves.alias("n_moves"),
            F.try_divide(n_hits, n_moves).alias("hit_rate"),
        )
    )


def compute_errors_by_time_of_day(
    documents: DataFrame, step_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Compute coverage and error relative to price for each time of day, across all symbols and days."""
    relative_error = F.col("difference") / F.col("close_price")
    return (
        get_document_bars(documents)
        .filter("close_price > 0")
        .groupBy(hhmm("original_timestamp", step_minutes).alias("hhmm"))
        .agg(
            F.count("*").alias("n_bars"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.count("difference").alias("n_scored"),
            F.avg(relative_error).alias("mean_relative_error"),
            F.avg(F.abs(relative_error)).alias("mean_abs_relative_error"),
        )
    )


def compute_error_drift(documents: DataFrame, window_minutes: int = 60) -> DataFrame:
    """At every scored bar, compare the symbol's rolling RMSE over ``window_minutes`` with its RMSE before that window.

    Each bar emits two events: an entry at its own time and an expiry ``window_minutes`` later. The earlier
    bars are then a running sum of expiries. With time bucketed into periods of the window length, the recent
    bars are those that have entered in the current period plus those still to expire in it. The cost is
    linear regardless of bar density, and running sums are never subtracted, which avoids catastrophic
    cancellation after a single large error.
    """
    is_entry = F.col("enters")
    squared_error = F.col("square")
    is_expiry = 1 - is_entry
    bars = get_scored_bars(documents).select(
        "symbol", "original_timestamp", squared("difference").alias("square")
    )
    events = (
        materialize_if_large(bars)
        .withColumn("enters", F.explode(F.lit([0, 1])))
        .withColumn("at", add_minutes("original_timestamp", window_minutes * is_expiry))
        .withColumn("period", time_bucket_index("at", window_minutes))
    )
    entering_error = F.when(is_entry == 1, squared_error)
    expiring_error = F.when(is_entry == 0, squared_error)
    recent_measures = {
        "n_entered": SumBefore(is_entry),
        "entered": SumBefore(entering_error),
        "n_remaining": SumAfter(is_expiry),
        "remaining": SumAfter(expiring_error),
    }
    earlier_measures = {
        "n_earlier": SumBefore(is_expiry),
        "earlier": SumBefore(expiring_error),
    }
    order = ["at", "enters"]
    period_sums = with_window_measures(
        events, Series(["symbol", "period"], order), recent_measures
    )
    series_sums = with_window_measures(
        period_sums, Series(["symbol"], order), earlier_measures, block=F.col("period")
    )

    n_recent = F.col("n_entered") + F.col("n_remaining") + 1
    recent_rmse = F.sqrt(
        (F.col("entered") + F.col("remaining") + squared_error) / n_recent
    )
    earlier_rmse = F.sqrt(F.try_divide("earlier", "n_earlier"))
    return series_sums.filter(is_entry == 1).select(
        "symbol",
        "original_timestamp",
        n_recent.alias("n_recent"),
        recent_rmse.alias("recent_rmse"),
        "n_earlier",
        earlier_rmse.alias("earlier_rmse"),
        F.try_divide(recent_rmse, earlier_rmse).alias("drift_ratio"),
    )


def find_outliers(documents: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return the bars whose error is more than ``z_threshold`` standard deviations from their symbol's mean."""
    difference = F.col("difference")
    bars = materialize_if_large(
        get_scored_bars(documents).select("symbol", "original_timestamp", difference)
    )
    symbol_stats = bars.groupBy("symbol").agg(
        F.avg(difference).alias("mean_difference"),
        F.when(F.min(difference) < F.max(difference), F.stddev_pop(difference)).alias(
            "deviation"
        ),
    )
    return (
        join_dimension(bars, materialize_if_large(symbol_stats))
        .withColumn(
            "z_score", F.try_divide(difference - F.col("mean_difference"), "deviation")
        )
        .filter(F.abs("z_score") > z_threshold)
    )


def find_worst_daily_forecasts(documents: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's ``n`` worst forecasts across all symbols, ranked by error relative to the close."""
    bars = get_scored_bars(documents).filter("close_price > 0")
    errors = bars.withColumn(
        "relative_error", F.abs("difference") / F.col("close_price")
    )
    worst_first = [F.desc("relative_error"), "symbol", "original_timestamp"]
    return top_n_per_key(errors, ["bar_date"], worst_first, n, "rank_no").select(
        "bar_date",
        "rank_no",
        "symbol",
        "original_timestamp",
        "close_price",
        "difference",
        "relative_error",
    )


def compute_band_coverage(documents: DataFrame, percent: int = 90) -> DataFrame:
    """Compute the fraction of each day's errors within the band that covered ``percent`` of the previous day's.

    The band is an exact quantile, computed by ranking the absolute errors in blocks of similar magnitude.
    """
    day_keys = ["symbol", "bar_date"]
    error = F.col("error")
    errors = materialize_if_large(
        get_scored_bars(documents).select(*day_keys, F.abs("difference").alias("error"))
    )
    magnitude = F.floor(2 * F.log2(F.greatest(error, F.lit(1e-12))))
    ranked = with_window_measures(
        errors,
        Series(day_keys, ["error"]),
        {"place": RowNumber(), "n": Total(F.lit(1))},
        block=magnitude,
    )
    quantile_rows = ranked.filter(F.col("place") == F.ceil(percent * F.col("n") / 100))
    # A plain window is safe here because each symbol has only one row per day.
    next_day = F.lead("bar_date").over(Window.partitionBy("symbol").orderBy("bar_date"))
    bands = quantile_rows.select(
        "symbol",
        next_day.alias("bar_date"),
        F.col("bar_date").alias("band_date"),
        error.alias("half_width"),
    )
    return (
        join_dimension(errors, materialize_if_large(bands), day_keys)
        .groupBy(*day_keys, "band_date", "half_width")
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(error <= F.col("half_width")).alias("n_inside"),
        )
        .withColumn("coverage", F.col("n_inside") / F.col("n_scored"))
    )


def estimate_error_quantiles(documents: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each symbol's absolute error."""
    return (
        get_scored_bars(documents)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_scored"),
            *quantiles(F.abs("difference"), p50=0.5, p90=0.9, p99=0.99)
        )
    )
