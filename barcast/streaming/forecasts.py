"""Streaming jobs that score the live bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.clock import (
    from_instant,
    format_iso_timestamp,
    processing_time,
    add_minutes,
)
from barcast.functions.linear import linear_prediction
from barcast.functions.values import squared
from barcast.market import BAR_KEY, PRICES, DEFAULT_TIMING, Timing
from barcast.operators.joins import version_in_force
from barcast.operators.latest import keep_latest
from barcast.operators.projection import select_with_pushdown_barrier
from barcast.operators.repeats import may_have_hot_keys, repeat_rows
from barcast.plans.forecasts import (
    RECENCY_ORDER,
    join_sites,
    get_latest_bars,
    predict,
    score,
)
from barcast.schemas import LIVE_DOCUMENTS
from barcast.scratch import cached
from barcast.sinks.keyed_table import KeyedTable
from barcast.sinks.stream_table import StreamTable
from barcast.sources.locations import filter_valid_locations
from barcast.sources.models import get_serving_models, filter_usable_models
from barcast.sources.wire import ARRIVAL_ORDER, get_wire_bars
from barcast.streaming.event_time import (
    aggregate_finalized_versions,
    pair_by_self_join,
    pair_versions,
    quarantine_writer,
    get_on_time_bars,
)
from barcast.streaming.runner import for_each_batch, run, run_append_job

FORECAST_BOARD = (
    "symbol string, message_id bigint, bar_time timestamp_ntz, close_price double, target_time timestamp_ntz, "
    "forecast double, arrived_at timestamp_ntz"
)
VERSIONED_FORECASTS = "message_id bigint, symbol string, bar_time timestamp_ntz, model_id bigint, forecast double"


def build_live_documents(
    pairs: DataFrame, models: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build documents from paired bars, adding the processing time and formatting timestamps for the index."""
    predicted = predict(pairs, models)
    time_column = "original_timestamp"
    # Without the barrier, the timestamp would be formatted again for each of the bar's locations.
    formatted = select_with_pushdown_barrier(
        predicted,
        predicted.drop(time_column).columns,
        {time_column: format_iso_timestamp(time_column)},
    )
    return join_sites(
        formatted.withColumn("indexed_at", format_iso_timestamp(processing_time())),
        filter_valid_locations(locations),
    )


def forecast_live(
    messages: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    target: str,
    at_once: bool = False,
    salts: int = 4,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Join each on-time bar's close to the forecast made one interval earlier, for each of its locations.

    Results are appended to the ``documents`` table; malformed, early and late messages go to ``quarantine``.
    A bar's documents are written once its allowed lateness has elapsed. With ``at_once`` they are written as soon
    as both bars have arrived, using a stream-stream self-join that spreads a hot key over ``salts`` buckets
    and stores every bar that many times. Both modes produce the same documents, but the settings must not
    change between runs on the same target.
    """
    spark = messages.sparkSession
    table = StreamTable(spark, f"{target}/documents", LIVE_DOCUMENTS)

    def process_batch(finalized: DataFrame, batch_id: int) -> None:
        may_be_skewed = may_have_hot_keys(finalized, BAR_KEY, "n_copies")
        documents = build_live_documents(
            pair_versions(finalized, may_be_skewed), models, locations
        )
        table.append(repeat_rows(documents, "n_copies", may_be_skewed), batch_id)

    if at_once:
        writer = table.writer(
            build_live_documents(
                pair_by_self_join(messages, timing, salts), models, locations
            )
        )
    else:
        writer = for_each_batch(
            aggregate_finalized_versions(messages, timing, own_prices=["close_price"]),
            process_batch,
        )
    with cached(get_serving_models(models)):
        run(
            spark,
            target,
            live,
            documents=writer,
            quarantine=quarantine_writer(messages, target, timing),
        )
    return table.read()


def monitor_errors(
    messages: DataFrame,
    models: DataFrame,
    target: str,
    window_minutes: int = 60,
    slide_minutes: int = 15,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Append each symbol's forecast bias and RMSE per finalized sliding window to the ``errors`` table.

    Every forecast for a given time is compared with every close at that time. The totals over all those pairs are
    derived from each side's count, mean and variance, which avoids a many-to-many join.
    """
    forecast = F.when(F.col("lead") > 0, F.col("forecast"))
    close = F.when(F.col("lead") == 0, F.col("close_price"))
    event_time_stats = (
        score(get_on_time_bars(messages, timing, [0, timing.bar_minutes]), models)
        .groupBy("symbol", "event_time")
        .agg(
            (F.count(forecast) * F.count(close)).alias("n"),
            (F.avg(forecast) - F.avg(close)).alias("bias"),
            (F.var_pop(forecast) + F.var_pop(close)).alias("scatter"),
        )
    )
    n, bias = F.col("n"), F.col("bias")
    window_stats = (
        event_time_stats.filter(n > 0)
        .groupBy(
            "symbol",
            F.window(
                "event_time", f"{window_minutes} minutes", f"{slide_minutes} minutes"
            ),
        )
        .agg(
            F.sum(n).alias("n_pairs"),
            (F.sum(n * bias) / F.sum(n)).alias("bias"),
            F.sqrt(F.sum(n * (squared(bias) + F.col("scatter"))) / F.sum(n)).alias(
                "rmse"
            ),
        )
    )
    metrics = window_stats.select(
        "symbol",
        from_instant("window.start").alias("window_start"),
        "n_pairs",
        "bias",
        "rmse",
    )
    return run_append_job(metrics, target, "errors", live)


def keep_forecast_board(
    messages: DataFrame,
    models: DataFrame,
    target: str,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Upsert each symbol's latest bar and its forecast into the ``board`` table. An older bar never overwrites it."""
    spark = messages.sparkSession
    board = forecast_board_table(spark, target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest_forecasts = score(get_latest_bars(batch), models, "left").select(
            "symbol",
            *RECENCY_ORDER,
            "close_price",
            add_minutes("bar_time", timing.bar_minutes).alias("target_time"),
            "forecast",
        )
        board.upsert(latest_forecasts, batch_id)

    run(
        spark,
        target,
        live,
        board=get_wire_bars(messages).writeStream.foreachBatch(process_batch),
    )
    return board.current().drop("arrived_at")


def forecast_board_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by :func:`keep_forecast_board`."""
    return KeyedTable(
        spark,
        f"{target}/board",
        FORECAST_BOARD,
        lambda rows: keep_latest(rows, ["symbol"], RECENCY_ORDER),
    )


def forecast_with_model_in_force(
    messages: DataFrame,
    read_models: Callable[[], DataFrame],
    target: str,
    live: bool = False,
) -> DataFrame:
    """Score each bar with the latest model as of its arrival time, and append the result to ``forecasts``.

    ``read_models`` is called for each micro-batch, so newly saved models take effect immediately.
    """
    spark = messages.sparkSession
    forecasts = StreamTable(spark, f"{target}/forecasts", VERSIONED_FORECASTS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        model_versions = keep_latest(
            filter_usable_models(read_models()), ["symbol", "saved_at"], ["model_id"]
        )
        joined = version_in_force(
            batch, F.col("arrived_at"), model_versions, since="saved_at", name="model"
        )
        forecast = linear_prediction(model="model").alias("forecast")
        forecasts.append(
            joined.select("message_id", *BAR_KEY, "model.model_id", forecast), batch_id
        )

    bars = get_wire_bars(messages).select(*ARRIVAL_ORDER, *BAR_KEY, *PRICES)
    run(spark, target, live, forecasts=bars.writeStream.foreachBatch(process_batch))
    return forecasts.read()
