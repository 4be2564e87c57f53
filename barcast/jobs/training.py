"""Jobs that train models on historical bars and save them to the ``models`` table under the target path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.elastic_net import Penalty
from barcast.functions.linear import linear_prediction
from barcast.jobs.history import assemble_histories
from barcast.market import BAR_KEY, PRICES
from barcast.operators.joins import join_dimension
from barcast.plans.examples import (
    build_chronological_examples,
    is_held_out,
    build_neighbour_examples,
    with_all_labels,
)
from barcast.plans.forecasts import compute_fallback_forecasts
from barcast.plans.history import count_invalid_rows
from barcast.plans.training import (
    DEFAULT_PENALTY,
    fit_and_test,
    fit_pooled,
    fit_symbols,
    search_penalties,
)
from barcast.sinks.model_store import load_models, report_unconverged, save_models
from barcast.sinks.table import Table
from barcast.sources.history import (
    history_bars,
    read_history_csv,
    get_deduplicated_history_bars,
)
from barcast.sources.models import is_usable
from barcast.sources.wire import get_wire_bars

# Label name stored with saved models. Despite the name, "next_close" is the previous bar's close.
PREVIOUS_CLOSE_LABEL = "next_close"
FOLLOWING_CLOSE_LABEL = "following_close"


def write_examples(history: DataFrame, target: str) -> DataFrame:
    """Write the features and three candidate labels of every historical bar to the ``all_labels`` table."""
    return (
        Table(history.sparkSession, f"{target}/all_labels")
        .publish(with_all_labels(history_bars(history)))
        .read()
    )


def train_models(
    history: DataFrame,
    target: str,
    penalty: Penalty = DEFAULT_PENALTY,
    seed: int = 0,
    split_by: Sequence[str] = ("bar_id",),
) -> DataFrame:
    """Run the standard training job: label each bar with the previous close, hold out 20%, fit and save.

    Writes each symbol's model and held-out ``test_rmse`` to ``models``, the labelled bars to ``examples``,
    and invalid row counts to ``left_out``. Returns every example with the saved model's prediction.
    """
    spark = history.sparkSession
    with Table(spark, f"{target}/left_out").publishing(count_invalid_rows(history)):
        labelled_df = build_neighbour_examples(history_bars(history).drop("volume"))
        split_df = labelled_df.withColumn("held_out", is_held_out(*split_by, seed=seed))
        examples_df = Table(spark, f"{target}/examples").publish(split_df).read()
    models = save_models(
        fit_and_test(examples_df, penalty), f"{target}/models", PREVIOUS_CLOSE_LABEL
    )
    joined_df = join_dimension(
        examples_df,
        models.select("symbol", "coefficients", "intercept", "test_rmse"),
        how="left",
    )
    label = F.col("label").alias(PREVIOUS_CLOSE_LABEL)
    return joined_df.select(
        "bar_id",
        "symbol",
        label,
        "held_out",
        linear_prediction().alias("prediction"),
        "test_rmse",
    )


def train_from_slices(
    slices: DataFrame, target: str, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Run the full offline pipeline: assemble the CSV histories, train on them, and return the saved models.

    Slices overlap, so the train/test split is keyed by symbol and time to keep duplicate bars in the same set.
    """
    spark = slices.sparkSession
    assemble_histories(slices, target)
    train_models(
        read_history_csv(spark, f"{target}/histories"),
        target,
        penalty,
        split_by=BAR_KEY,
    )
    return load_models(spark, f"{target}/models")


def train_on_everything(
    history: DataFrame, target: str, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit and save a previous-close model per symbol with no holdout set, warning about unconverged fits."""
    fitted_df = fit_symbols(
        build_neighbour_examples(history_bars(history)), penalty=penalty
    )
    models = save_models(fitted_df, f"{target}/models", PREVIOUS_CLOSE_LABEL)
    report_unconverged(models)
    return models


def train_close_baseline(
    history: DataFrame, target: str, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit and save baseline models on the close price only, to measure what the other three prices contribute."""
    fitted_df = fit_symbols(
        build_neighbour_examples(history_bars(history)), ["close_price"], penalty
    )
    padded_coefficients = F.concat(
        F.array_repeat(F.lit(0.0), PRICES.index("close_price")), "coefficients"
    )
    return save_models(
        fitted_df.withColumn("coefficients", padded_coefficients),
        f"{target}/models",
        PREVIOUS_CLOSE_LABEL,
    )


def train_forecasters(
    history: DataFrame, target: str, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit and save models that predict the following close, evaluated on the latest 20% of each symbol's history."""
    evaluated_df = fit_and_test(
        build_chronological_examples(history_bars(history)), penalty
    )
    return save_models(evaluated_df, f"{target}/models", FOLLOWING_CLOSE_LABEL)


def tune_penalties(history: DataFrame, target: str) -> DataFrame:
    """Grid search penalties per symbol, write all results to ``trials``, and save each symbol's best model."""
    trials_df = (
        Table(history.sparkSession, f"{target}/trials")
        .publish(search_penalties(history_bars(history)))
        .read()
    )
    save_models(trials_df.filter("chosen"), f"{target}/models", FOLLOWING_CLOSE_LABEL)
    return trials_df


def train_and_forecast(
    history: DataFrame, messages: DataFrame, target: str, retrain: bool = False
) -> DataFrame:
    """Score wire bars with the saved models, training first if none exist or ``retrain`` is set."""
    spark = history.sparkSession
    if retrain or not Table(spark, f"{target}/models").exists():
        train_on_everything(history, target)
    models = load_models(spark, f"{target}/models").filter(is_usable())
    joined_df = join_dimension(
        get_wire_bars(messages),
        models.select("symbol", "coefficients", "intercept", "n_examples"),
    )
    return joined_df.select(
        "message_id", *BAR_KEY, "n_examples", linear_prediction().alias("forecast")
    )


def forecast_with_fallback(
    history: DataFrame, messages: DataFrame, models: DataFrame, target: str
) -> DataFrame:
    """Fit one model on all symbols, save it to ``pooled_model``, and score bars that have no per-symbol model."""
    pooled_model_table = Table(history.sparkSession, f"{target}/pooled_model").publish(
        fit_pooled(get_deduplicated_history_bars(history))
    )
    return compute_fallback_forecasts(
        get_wire_bars(messages), models, pooled_model_table.read()
    )
