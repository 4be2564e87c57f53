"""Drift detection for serving models and evaluation of retrained challengers on recent live bars."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import MINUTES_PER_DAY
from barcast.functions.elastic_net import Penalty
from barcast.functions.moments import model_rmse, aggregate_moments, merge_moments
from barcast.functions.values import squared
from barcast.market import PRICES
from barcast.operators.joins import join_dimension
from barcast.operators.repeats import rebalance_by_key
from barcast.plans.training import fit_moments
from barcast.sources.models import get_serving_models, is_usable


@dataclass(frozen=True)
class DriftPolicy:
    """Criteria for replacing a serving model.

    Models are evaluated on the examples from each ``cycle_minutes`` of bar time. A model has drifted if, on at least
    ``least_examples`` examples, its RMSE exceeds ``drift_ratio`` times that of the naive last-close baseline. Its
    challenger must reduce the held-out RMSE by the fraction ``least_gain``. The penalty is weaker than in regular
    training, where it shrinks forecasts towards the long-run mean price.
    """

    cycle_minutes: int = MINUTES_PER_DAY
    least_examples: int = 20
    drift_ratio: float = 1.25
    least_gain: float = 0.05
    penalty: Penalty = Penalty(reg_param=0.003, elastic_net_param=0.2)


def evaluate_challengers(
    examples: DataFrame,
    models: DataFrame,
    prior_moments: DataFrame,
    policy: DriftPolicy,
) -> DataFrame:
    """Return one evaluation result for each symbol that has recent ``examples`` and a serving model.

    ``prior_moments`` holds the moments of each symbol's history and earlier live examples. The challenger, whose
    columns are those of a fitted model, is trained on these and on the first half of the recent time span.
    The second half, held out from both models, determines whether it is promoted (``swapped``).
    """
    serving = get_serving_models(models).select(
        "symbol",
        F.struct("model_id", "saved_at", "coefficients", "intercept").alias("serving"),
    )
    symbol_moments = (
        _compute_train_test_moments(examples)
        .join(serving, "symbol")
        .join(prior_moments, "symbol", "left")
        .withColumn("recent", merge_moments(F.array_compact(F.array("train", "test"))))
        .withColumn(
            "moments", merge_moments(F.array_compact(F.array("moments", "train")))
        )
    )
    rmse_columns = {
        "live_rmse": model_rmse("recent", "serving"),
        "serving_test_rmse": model_rmse("test", "serving"),
        "challenger_test_rmse": model_rmse("test"),
    }
    has_enough_examples = F.col("recent.n") >= policy.least_examples
    improves_rmse = F.col("challenger_test_rmse") < (1 - policy.least_gain) * F.col(
        "serving_test_rmse"
    )
    return (
        fit_moments(symbol_moments, policy.penalty)
        .withColumns(rmse_columns)
        .withColumn(
            "drifting",
            has_enough_examples
            & (F.col("live_rmse") > policy.drift_ratio * F.col("naive_rmse")),
        )
        .withColumn(
            "swapped", F.col("drifting") & is_usable() & improves_rmse.eqNullSafe(True)
        )
        .drop("train", "test", "moments")
    )


def _compute_train_test_moments(examples: DataFrame) -> DataFrame:
    """Compute moments for the earlier (``train``) and later (``test``) half of each symbol's time span."""
    first_bar = F.min("bar_time")
    last_bar = F.max("bar_time")
    held_out = F.col("held_out")
    midpoints = examples.groupBy("symbol").agg(
        (first_bar + (last_bar - first_bar) / 2).alias("middle")
    )
    return (
        rebalance_by_key(join_dimension(examples, midpoints), "symbol")
        .groupBy("symbol", (F.col("bar_time") > F.col("middle")).alias("held_out"))
        .agg(
            aggregate_moments([*PRICES, "label"]).alias("half"),
            F.sum(squared(F.col("close_price") - F.col("label"))).alias(
                "naive_squares"
            ),
            last_bar.alias("last_bar"),
        )
        .groupBy("symbol")
        .agg(
            F.any_value(F.when(~held_out, F.col("half")), True).alias("train"),
            F.any_value(F.when(held_out, F.col("half")), True).alias("test"),
            F.sqrt(F.sum("naive_squares") / F.sum("half.n")).alias("naive_rmse"),
            F.max("last_bar").alias("last_bar"),
        )
    )
