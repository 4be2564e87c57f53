"""Backtest of a trading strategy based on the published forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import epoch_days
from barcast.market import BAR_MINUTES
from barcast.operators.joins import join_lagged
from barcast.operators.ordered import MaxBefore, Series, SumBefore, with_window_measures
from barcast.scratch import materialize, materialize_if_large
from barcast.sources.documents import get_document_bars


def run_trading_backtest(
    documents: DataFrame,
    costs_bps: Sequence[int] = (0, 2, 10),
    horizon_minutes: int = BAR_MINUTES,
) -> DataFrame:
    """Compute total return and maximum drawdown per symbol and transaction cost (basis points).

    When the absolute predicted return exceeds the cost, a one-unit position is opened in the predicted direction
    and held until the next close. Returns are relative to the close at forecast time and are not compounded.
    """
    close, prediction, base, cost = (
        *map(F.col, ("close_price", "prediction", "base")),
        F.col("cost_bps") / 10_000,
    )
    bars = get_document_bars(documents).filter(close.isNotNull())
    base_prices = bars.filter(close > 0).select(
        "symbol", "original_timestamp", close.alias("base")
    )
    is_trade = F.abs(prediction - base) > cost * base
    net_return = F.when(
        is_trade, F.sign(prediction - base) * (close - base) / base - cost
    ).otherwise(0.0)
    bar_returns = materialize(
        join_lagged(
            bars.filter(prediction.isNotNull()),
            base_prices,
            horizon_minutes,
            time="original_timestamp",
        )
        .withColumn("cost_bps", F.explode(F.lit(list(costs_bps))))
        .select(
            "symbol",
            "cost_bps",
            "original_timestamp",
            is_trade.alias("is_trade"),
            net_return.alias("gain"),
        )
    )
    series = Series(["symbol", "cost_bps"], ["original_timestamp"])
    day = epoch_days("original_timestamp")
    running_totals = with_window_measures(
        bar_returns, series, {"before": SumBefore("gain")}, day
    )
    balances = materialize_if_large(
        running_totals.withColumn("balance", F.col("before") + F.col("gain"))
    )
    drawdown = F.greatest("peak", "balance", F.lit(0.0)) - F.col("balance")
    return (
        with_window_measures(balances, series, {"peak": MaxBefore("balance")}, day)
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if("is_trade").alias("n_trades"),
            F.sum("gain").alias("total_gain"),
            F.max(drawdown).alias("max_drawdown"),
        )
    )
