"""Score bars with each symbol's model and join forecasts to actuals.

Models are rows of a table, so scoring is one join and some arithmetic for any number of symbols.
``models`` arguments hold saved models; each symbol's current one is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import seconds_between, add_minutes
from barcast.functions.linear import linear_prediction
from barcast.market import BAR_KEY, BAR_MINUTES, PRICES
from barcast.operators.joins import as_of, join_dimension, join_lagged
from barcast.operators.latest import keep_latest
from barcast.operators.projection import select_with_pushdown_barrier
from barcast.operators.repeats import skew_join
from barcast.plans.training import has_positive_prices, pooled_forecast
from barcast.scratch import materialize
from barcast.sources.documents import DOCUMENT_KEY
from barcast.sources.models import get_serving_models
from barcast.sources.wire import ARRIVAL_ORDER, is_future_dated

RECENCY_ORDER = ("bar_time", *ARRIVAL_ORDER)


def difference() -> Column:
    """Return the prediction minus the close, or null if there is no prediction."""
    return (F.col("prediction") - F.col("close_price")).alias("difference")


def score(bars: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``model_id`` and ``forecast`` to bars. Symbols without a model are dropped unless ``how`` is "left"."""
    bars_with_models = join_dimension(bars, get_serving_models(models), how=how)
    return bars_with_models.select(
        *bars.columns, "model_id", linear_prediction().alias("forecast")
    )


def join_forecasts_to_actuals(
    bars: DataFrame, models: DataFrame, horizon_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Join each wire bar to every forecast made exactly ``horizon_minutes`` earlier, with nulls after a gap."""
    # Both sides of the join read these rows, and materializing them is cheaper than decoding the topic twice.
    scored = materialize(
        score(bars, models).select("message_id", *BAR_KEY, "close_price", "forecast")
    )
    lagged_forecasts = scored.select(
        "symbol",
        add_minutes("bar_time", horizon_minutes).alias("bar_time"),
        F.col("message_id").alias("earlier_message_id"),
        F.col("forecast").alias("prediction"),
    )
    return skew_join(scored.drop("forecast"), lagged_forecasts, BAR_KEY).select(
        "message_id",
        "earlier_message_id",
        *BAR_KEY,
        "close_price",
        "prediction",
        difference(),
    )


def build_forecast_documents(
    bars: DataFrame,
    models: DataFrame,
    sites: DataFrame,
    horizon_minutes: int = BAR_MINUTES,
) -> DataFrame:
    """Build one document per bar and site, comparing its close with the forecast from ``horizon_minutes`` earlier."""
    closes = bars.select(*BAR_KEY, "close_price")
    earlier_prices = bars.select(*BAR_KEY, F.struct(*PRICES).alias("earlier"))
    return join_sites(
        predict(join_lagged(closes, earlier_prices, horizon_minutes, "left"), models),
        sites,
    )


def predict(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Compute ``prediction`` and ``difference`` from the previous bar's prices in the ``earlier`` struct.

    Scoring after the self-join needs one model lookup instead of one for each side.
    """
    prediction = linear_prediction([f"earlier.{price}" for price in PRICES])
    return (
        join_dimension(pairs, get_serving_models(models))
        .withColumn("prediction", prediction)
        .select(
            *(name for name in pairs.columns if name != "earlier"),
            "prediction",
            difference(),
        )
        .withColumnRenamed("bar_time", "original_timestamp")
    )


def join_sites(predictions: DataFrame, sites: DataFrame) -> DataFrame:
    """Join predictions to ``sites`` on symbol, producing one document per bar and site."""
    value_columns = (name for name in predictions.columns if name not in DOCUMENT_KEY)
    return join_dimension(predictions, sites).select(*DOCUMENT_KEY, *value_columns)


def join_forecasts_asof(
    bars: DataFrame, models: DataFrame, min_age_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Join each bar to the latest forecast that is at least ``min_age_minutes`` old, and add that forecast's age.

    ``bars`` must have at most one row per symbol and whole second, as the deduplicated history does.
    """
    # The as-of join reads these rows four times across its two inputs, so materializing them is cheaper.
    scored = materialize(
        score(bars, models).select(*BAR_KEY, "close_price", "forecast")
    )
    forecasts = scored.select(
        "symbol",
        F.col("bar_time").alias("forecast_time"),
        F.col("forecast").alias("prediction"),
    )
    joined = as_of(
        probes=scored.drop("forecast"),
        at=add_minutes("bar_time", -min_age_minutes),
        states=forecasts,
        since="forecast_time",
        name="made",
        bounded=True,
    ).select(*BAR_KEY, "close_price", "made.*")
    age = (
        seconds_between("forecast_time", "bar_time").cast("bigint").alias("age_seconds")
    )
    return joined.select(
        *BAR_KEY, "close_price", "forecast_time", age, "prediction", difference()
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest wire bar for each symbol, ignoring bars dated after their arrival."""
    return keep_latest(
        bars.filter(~is_future_dated()).select("symbol", *RECENCY_ORDER, *PRICES),
        ["symbol"],
        RECENCY_ORDER,
    )


def forecast_recursively(
    bars: DataFrame, models: DataFrame, steps: int = 12, step_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Forecast ``steps`` bars past each symbol's latest, using each forecast as all prices of the next input bar."""

    def append_forecast(acc: Column, _: Column) -> Column:
        return F.array_append(
            acc, linear_prediction([F.element_at(acc, -1)] * len(PRICES))
        )

    forecasts = F.reduce(
        F.array_repeat(F.lit(0), steps - 1),
        F.array(linear_prediction()),
        append_forecast,
    )
    return (
        join_dimension(get_latest_bars(bars), get_serving_models(models))
        .select(*BAR_KEY, F.posexplode(forecasts).alias("steps_before", "forecast"))
        .withColumn("step_no", F.col("steps_before") + 1)
        .select(
            "symbol",
            "step_no",
            add_minutes("bar_time", step_minutes * F.col("step_no")).alias(
                "target_time"
            ),
            "forecast",
        )
    )


def compute_fallback_forecasts(
    bars: DataFrame, models: DataFrame, pooled_model: DataFrame
) -> DataFrame:
    """Use the single pooled model to score wire bars whose symbol has no model of its own."""
    bars_without_model = join_dimension(
        bars, get_serving_models(models).select("symbol"), how="anti"
    )
    model = pooled_model.select(
        F.struct("coefficients", "intercept", "n_examples")
    ).scalar()
    return (
        select_with_pushdown_barrier(
            bars_without_model, bars.columns, {"is_positive": has_positive_prices()}
        )
        .withColumn("model", model)
        .filter("is_positive AND model IS NOT NULL")
        .select(
            "message_id",
            *BAR_KEY,
            "close_price",
            "model.n_examples",
            pooled_forecast("model").alias("forecast"),
        )
    )
