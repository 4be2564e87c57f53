"""Reports on the accuracy of the published forecasts."""

from pyspark.sql import DataFrame, SparkSession

from barcast.plans import accuracy
from barcast.plans.trading import run_trading_backtest
from barcast.queries.definitions import with_shared_ctes
from barcast.sources.tables import load


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "forecast_docs")


def daily_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast coverage, bias and error per symbol and day."""
    return accuracy.compute_daily_errors(_load_documents(spark, data_dir))


DAILY_FORECAST_ERROR_SQL = with_shared_ctes("""
    SELECT symbol, bar_date, count(*) AS n_bars, count(difference) AS n_scored, avg(difference) AS bias,
           avg(abs(difference)) AS mae, sqrt(avg(pow(difference, 2))) AS rmse, max(abs(difference)) AS max_abs_error
    FROM document_bars GROUP BY ALL
""")


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's daily RMSE before and after subtracting the previous trading day's bias."""
    return accuracy.evaluate_bias_correction(_load_documents(spark, data_dir))


FORECAST_BIAS_CORRECTION_SQL = with_shared_ctes("""
    WITH days AS (
        SELECT symbol, bar_date, lag(avg(difference)) OVER (PARTITION BY symbol ORDER BY bar_date) AS correction
        FROM scored_bars GROUP BY symbol, bar_date)
    SELECT symbol, bar_date, count(*) AS n_scored, avg(difference) AS bias, correction,
           sqrt(avg(pow(difference, 2))) AS rmse, sqrt(avg(pow(difference - correction, 2))) AS corrected_rmse
    FROM scored_bars JOIN days USING (symbol, bar_date) WHERE correction IS NOT NULL GROUP BY ALL
""")


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's forecasts with a naive baseline that predicts the previous close."""
    return accuracy.compute_forecast_skill(_load_documents(spark, data_dir))


FORECAST_SKILL_SQL = with_shared_ctes("""
    WITH cases AS (
        SELECT b.symbol, b.prediction, b.close_price, a.close_price AS base
        FROM document_bars b JOIN document_bars a
            ON a.symbol = b.symbol AND a.original_timestamp = b.original_timestamp - INTERVAL 5 MINUTES
        WHERE b.prediction IS NOT NULL AND b.close_price IS NOT NULL AND a.close_price IS NOT NULL)
    SELECT symbol, count(*) AS n_cases, sqrt(avg(pow(prediction - close_price, 2))) AS model_rmse,
           sqrt(avg(pow(base - close_price, 2))) AS naive_rmse, model_rmse / nullif(naive_rmse, 0) AS rmse_ratio,
           count(*) FILTER (close_price <> base) AS n_moves,
           count(*) FILTER (close_price > base AND prediction > base OR close_price < base AND prediction < base)
               / nullif(n_moves, 0) AS hit_rate
    FROM cases GROUP BY symbol
""")


def forecast_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each symbol's forecasts, reporting total return and maximum drawdown at three transaction costs."""
    return run_trading_backtest(load(spark, data_dir, "forecast_docs"))


FORECAST_TRADING_BACKTEST_SQL = with_shared_ctes("""
    WITH cases AS (
        SELECT b.symbol, b.original_timestamp, b.close_price, b.prediction, a.close_price AS base,
               unnest([0, 2, 10]) AS cost_bps
        FROM document_bars b JOIN document_bars a
            ON a.symbol = b.symbol AND a.original_timestamp = b.original_timestamp - INTERVAL 5 MINUTES
        WHERE b.prediction IS NOT NULL AND b.close_price IS NOT NULL AND a.close_price > 0),
    gains AS (
        SELECT *, CASE WHEN abs(prediction - base) > cost_bps / 10000 * base
                       THEN sign(prediction - base) * (close_price - base) / base - cost_bps / 10000 END AS gain
        FROM cases),
    balances AS (
        SELECT *, coalesce(sum(gain) OVER (PARTITION BY symbol, cost_bps ORDER BY original_timestamp), 0) AS balance
        FROM gains),
    peaks AS (
        SELECT *, greatest(max(balance) OVER (PARTITION BY symbol, cost_bps ORDER BY original_timestamp), 0) AS peak
        FROM balances)
    SELECT symbol, cost_bps, count(*) AS n_cases, count(gain) AS n_trades, coalesce(sum(gain), 0) AS total_gain,
           max(peak - balance) AS max_drawdown
    FROM peaks GROUP BY ALL
""")


def error_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast coverage and relative error by time of day."""
    return accuracy.compute_errors_by_time_of_day(_load_documents(spark, data_dir))


ERROR_BY_TIME_OF_DAY_SQL = with_shared_ctes("""
    SELECT (100 * hour(original_timestamp) + minute(original_timestamp) // 5 * 5)::INTEGER AS hhmm,
           count(*) AS n_bars, count(DISTINCT symbol) AS n_symbols, count(difference) AS n_scored,
           avg(difference / close_price) AS mean_relative_error,
           avg(abs(difference / close_price)) AS mean_abs_relative_error
    FROM document_bars WHERE close_price > 0 GROUP BY ALL
""")


def rolling_error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's rolling one-hour RMSE with its RMSE before that window, at every bar."""
    return accuracy.compute_error_drift(_load_documents(spark, data_dir))


ROLLING_ERROR_DRIFT_SQL = with_shared_ctes("""
    SELECT symbol, original_timestamp,
           count(*) OVER recent AS n_recent, sqrt(avg(difference * difference) OVER recent) AS recent_rmse,
           count(*) OVER earlier AS n_earlier, sqrt(avg(difference * difference) OVER earlier) AS earlier_rmse,
           recent_rmse / nullif(earlier_rmse, 0) AS drift_ratio
    FROM (SELECT *, epoch_us(original_timestamp) AS micros FROM scored_bars)
    WINDOW recent AS (PARTITION BY symbol ORDER BY micros RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
           earlier AS (PARTITION BY symbol ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 3600000000 PRECEDING)
""")


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose residual is more than three standard deviations from their symbol's mean."""
    return accuracy.find_outliers(_load_documents(spark, data_dir))


RESIDUAL_OUTLIERS_SQL = with_shared_ctes("""
    SELECT symbol, original_timestamp, difference, avg(difference) OVER peers AS mean_difference,
           stddev_pop(difference) OVER peers AS deviation, (difference - mean_difference) / deviation AS z_score
    FROM scored_bars WINDOW peers AS (PARTITION BY symbol)
    QUALIFY min(difference) OVER peers < max(difference) OVER peers AND abs(z_score) > 3
""")


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 forecasts per day with the largest absolute error relative to the close."""
    return accuracy.find_worst_daily_forecasts(_load_documents(spark, data_dir))


WORST_FORECASTS_SQL = with_shared_ctes("""
    SELECT bar_date, (row_number() OVER worst_first)::INTEGER AS rank_no,
           symbol, original_timestamp, close_price, difference, relative_error
    FROM (SELECT *, abs(difference) / close_price AS relative_error FROM scored_bars WHERE close_price > 0)
    WINDOW worst_first AS (PARTITION BY bar_date ORDER BY relative_error DESC, symbol, original_timestamp)
    QUALIFY rank_no <= 20
""")


def forecast_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of closes within the 90% error band from each symbol's previous trading day."""
    return accuracy.compute_band_coverage(_load_documents(spark, data_dir))


FORECAST_BAND_COVERAGE_SQL = with_shared_ctes("""
    WITH shares AS (
        SELECT symbol, bar_date, abs(difference) AS error, count(*) OVER (PARTITION BY symbol, bar_date) AS n,
               count(*) OVER (PARTITION BY symbol, bar_date ORDER BY abs(difference)) AS n_not_above
        FROM scored_bars),
    bands AS (
        SELECT symbol, bar_date AS band_date, min(error) AS half_width,
               lead(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS next_date
        FROM shares WHERE 10 * n_not_above >= 9 * n GROUP BY symbol, bar_date)
    SELECT s.symbol, bar_date, band_date, half_width, count(*) AS n_scored,
           count(*) FILTER (error <= half_width) AS n_inside, n_inside / n_scored AS coverage
    FROM shares s JOIN bands b ON b.symbol = s.symbol AND next_date = bar_date
    GROUP BY s.symbol, bar_date, band_date, half_width
""")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each symbol's absolute error."""
    return accuracy.estimate_error_quantiles(_load_documents(spark, data_dir))
