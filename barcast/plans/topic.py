"""Health metrics for the live topic: rejected messages, arrival delays and traffic by symbol."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import MINUTES_PER_DAY, floor_time, seconds_between
from barcast.functions.values import quantiles
from barcast.market import BAR_KEY, BAR_MINUTES, LATENESS_MINUTES
from barcast.operators.joins import join_dimension, join_lagged
from barcast.sources.history import history_bars
from barcast.sources.locations import filter_valid_locations
from barcast.sources.models import filter_usable_models
from barcast.sources.wire import (
    decode_messages,
    is_future_dated,
    rejection_reason,
    get_wire_bars,
)

# Theta sketches with 2 ** 14 entries are exact up to that many distinct values, with about 0.8% error above that.
_SKETCH_SIZE_LOG2 = 14


def find_rejected_messages(
    messages: DataFrame, models: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return messages that produce no live document, with the first matching rejection reason."""
    symbol_counts = _count_by_symbol(
        n_models=filter_usable_models(models),
        n_locations=filter_valid_locations(locations),
    )
    decoded = decode_messages(messages).select(
        "message_id",
        "arrived_at",
        "body",
        "symbol",
        rejection_reason().alias("unusable"),
    )
    lookup_error = F.when(F.coalesce("n_models", F.lit(0)) == 0, "no_model").when(
        F.col("n_locations") == 0, "no_location"
    )
    return (
        join_dimension(decoded, symbol_counts, how="left")
        .select(
            "message_id",
            F.coalesce("unusable", lookup_error).alias("reason"),
            "arrived_at",
            "body",
        )
        .filter("reason IS NOT NULL")
    )


def check_symbol_readiness(
    messages: DataFrame, history: DataFrame, models: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each symbol's input counts and a status naming its first missing dashboard prerequisite, if any."""
    counts = _count_by_symbol(
        n_wire_bars=get_wire_bars(messages),
        n_history_bars=history_bars(history),
        n_models=filter_usable_models(models),
        n_locations=filter_valid_locations(locations),
    )
    no_model = F.col("n_models") == 0
    status = (
        F.when(F.col("n_wire_bars") == 0, "silent")
        .when(no_model & (F.col("n_history_bars") < 2), "needs_history")
        .when(no_model, "needs_model")
        .when(F.col("n_locations") == 0, "needs_location")
        .otherwise("served")
    )
    return counts.withColumn("status", status)


def _count_by_symbol(**tables: DataFrame) -> DataFrame:
    """Count rows per symbol in each table, using one aggregation instead of a chain of outer joins."""
    tagged = (
        df.select("symbol", F.lit(i).alias("origin"))
        for i, df in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("origin") == i).alias(name) for i, name in enumerate(tables)
    )
    return reduce(DataFrame.unionByName, tagged).groupBy("symbol").agg(*counts)


def summarize_arrival_delays(
    messages: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Compute exact bar counts and approximate delay quantiles (seconds) per arrival hour and topic partition."""
    return (
        get_wire_bars(messages)
        .withColumn("delay", seconds_between("bar_time", "arrived_at"))
        .groupBy(floor_time("arrived_at", 60).alias("arrival_hour"), "topic_partition")
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(F.col("delay") >= 60 * lateness_minutes).alias("n_late"),
            *quantiles("delay", p50=0.5, p95=0.95, p99=0.99),
        )
    )


def evaluate_lateness_limits(
    messages: DataFrame,
    models: DataFrame,
    limits_minutes: Sequence[int] = (1, 2, 5, 10, 30, 60, 240),
) -> DataFrame:
    """Count the bars the live job would keep and predict, per day and candidate lateness limit.

    A bar is kept if its earliest message arrives within the limit. It is predicted if the previous bar is
    also kept, so each dropped bar loses the ``difference`` of two documents. A higher limit recovers both
    at the cost of more streaming state. Symbols without a model are excluded, as in the live job.
    """
    delay = F.col("delay")
    previous_delay = F.col("earlier_delay")
    first_arrivals = (
        join_dimension(
            get_wire_bars(messages),
            filter_usable_models(models).select("symbol"),
            how="semi",
        )
        .filter(~is_future_dated())
        .groupBy(*BAR_KEY)
        .agg(F.min(seconds_between("bar_time", "arrived_at")).alias("delay"))
    )
    pairs = join_lagged(
        first_arrivals,
        first_arrivals.withColumnRenamed("delay", "earlier_delay"),
        BAR_MINUTES,
        "left",
    )
    limit_seconds = 60 * F.col("limit_minutes")
    return (
        pairs.withColumn("limit_minutes", F.explode(F.lit(list(limits_minutes))))
        .groupBy(F.to_date("bar_time").alias("bar_date"), "limit_minutes")
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(delay < limit_seconds).alias("n_kept"),
            F.count(previous_delay).alias("n_predictable"),
            F.count_if(
                (delay < limit_seconds) & (previous_delay < limit_seconds)
            ).alias("n_predicted"),
        )
    )


def estimate_distinct_bars(messages: DataFrame) -> DataFrame:
    """Estimate distinct symbols and bars per hour and per day. Daily estimates merge the hourly sketches."""

    def build_sketch(*key_columns: str) -> Column:
        return F.theta_sketch_agg(F.xxhash64(*key_columns), _SKETCH_SIZE_LOG2)

    def estimate_cardinality(sketch_column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_column, _SKETCH_SIZE_LOG2)
        )

    hourly_sketches = (
        get_wire_bars(messages)
        .groupBy(floor_time("bar_time", 60).alias("hour"))
        .agg(
            F.count("*").alias("n_messages"),
            build_sketch("symbol").alias("symbols"),
            build_sketch(*BAR_KEY).alias("bars"),
        )
    )
    return (
        hourly_sketches.withColumn("day", floor_time("hour", MINUTES_PER_DAY))
        .unpivot(
            ["n_messages", "symbols", "bars"], ["hour", "day"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            estimate_cardinality("symbols").alias("n_symbols"),
            estimate_cardinality("bars").alias("n_distinct_bars"),
        )
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return symbols that account for at least ``min_share`` of the bars received on a day.

    Each task shuffles one counter per symbol and day. This costs no more than a sketch of useful
    width, so the counts are computed exactly.
    """
    counts = (
        get_wire_bars(messages)
        .groupBy(F.to_date("arrived_at").alias("arrival_date"), "symbol")
        .agg(F.count("*").alias("n_estimated"))
    )
    totals = counts.groupBy("arrival_date").agg(F.sum("n_estimated").alias("n_total"))
    return (
        join_dimension(counts, totals, ["arrival_date"])
        .filter(F.col("n_estimated") >= F.col("n_total") * F.lit(min_share))
        .select("arrival_date", "symbol", "n_total", "n_estimated")
    )
