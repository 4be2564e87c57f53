"""Train one linear model per symbol, for all symbols at once.

Examples are reduced to moments in a single aggregation. Fitting, the penalty grid search and holdout
evaluation then use only these per-symbol sufficient statistics.

The training functions return *fitted models*: rows with ``symbol``, ``coefficients``, ``intercept``,
``loss``, ``converged``, ``n_examples``, ``reg_param`` and ``elastic_net_param``.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.clock import month_start
from barcast.functions.columns import alias_columns
from barcast.functions.elastic_net import Penalty, fit
from barcast.functions.linear import linear_prediction
from barcast.functions.moments import model_rmse, aggregate_moments, merge_moments
from barcast.functions.values import rms
from barcast.market import PRICES
from barcast.plans.examples import build_chronological_examples, build_horizon_examples

DEFAULT_PENALTY = Penalty()
PENALTY_GRID = tuple(
    Penalty(*params) for params in product((0.03, 0.3, 3.0), (0.2, 0.8))
)


def fit_moments(
    df: DataFrame, *penalties: Penalty, moments: str = "moments"
) -> DataFrame:
    """Fit a model from each row's moments, returning one row per input row and penalty."""
    param_grid = F.array(
        *(F.struct(*alias_columns(_penalty_literals(penalty))) for penalty in penalties)
    )
    return (
        df.select("*", F.inline(param_grid))
        .withColumn("_fit", fit(moments))
        .select("*", "_fit.*", F.col(moments)["n"].alias("n_examples"))
        .drop("_fit")
    )


def _penalty_literals(penalty: Penalty) -> dict[str, Column]:
    return {name: F.lit(float(value)) for name, value in penalty._asdict().items()}


def _naive_rmse() -> Column:
    """Return an aggregate expression for the RMSE of the naive baseline, which predicts the current close."""
    return rms(F.col("close_price") - F.col("label"))


def fit_symbols(
    examples: DataFrame,
    features: Sequence[str] = PRICES,
    penalty: Penalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a model per symbol to predict ``label`` using all its examples, and add ``train_rmse``."""
    symbol_moments = examples.groupBy("symbol").agg(
        aggregate_moments([*features, "label"]).alias("moments")
    )
    return (
        fit_moments(symbol_moments, penalty)
        .withColumn("train_rmse", model_rmse("moments"))
        .drop("moments")
    )


def fit_and_test(examples: DataFrame, *penalties: Penalty) -> DataFrame:
    """Fit on the training examples and evaluate on those marked ``held_out``.

    Adds ``n_test``, ``test_rmse`` and ``naive_rmse`` (the baseline that predicts the current close).
    Symbols without training examples are excluded.
    """
    split_stats = _aggregate_by_split(
        examples,
        moments=aggregate_moments([*PRICES, "label"]),
        naive_rmse=_naive_rmse(),
    )
    return (
        fit_moments(split_stats, *penalties, moments="train.moments")
        .select(
            "*",
            F.coalesce("test.moments.n", F.lit(0)).alias("n_test"),
            model_rmse("test.moments").alias("test_rmse"),
            "test.naive_rmse",
        )
        .drop("train", "test")
    )


def _aggregate_by_split(examples: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one row per symbol, with each split's aggregates in the ``train`` and ``test`` structs."""
    held_out, stats = F.col("held_out"), F.col("side")
    return (
        examples.groupBy("symbol", held_out)
        .agg(F.struct(*alias_columns(aggregations)).alias("side"))
        .groupBy("symbol")
        .agg(
            F.any_value(F.when(~held_out, stats), True).alias("train"),
            F.any_value(F.when(held_out, stats), True).alias("test"),
        )
        .filter("train IS NOT NULL")
    )


def search_penalties(
    bars: DataFrame, grid: Sequence[Penalty] = PENALTY_GRID
) -> DataFrame:
    """Fit a model per symbol and penalty; ``chosen`` marks the lowest RMSE on the latest 20% of the history.

    Ties are broken in favour of the stronger penalty, which gives the simpler model.
    """
    rank_window = Window.partitionBy("symbol").orderBy(
        "test_rmse", F.desc("reg_param"), F.desc("elastic_net_param")
    )
    results = fit_and_test(build_chronological_examples(bars), *grid)
    return results.withColumn("chosen", F.row_number().over(rank_window) == 1)


def compare_with_volume(
    bars: DataFrame, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Compare each symbol's holdout RMSE with and without volume as a fifth feature."""
    variants = {
        "prices": [*PRICES, "label"],
        "with_volume": [*PRICES, "volume", "label"],
    }
    examples = build_chronological_examples(bars, required="volume")
    split_stats = _aggregate_by_split(
        examples,
        **{name: aggregate_moments(columns) for name, columns in variants.items()},
    )
    fitted = split_stats.withColumns(_penalty_literals(penalty)).withColumns(
        {name: fit(f"train.{name}") for name in variants}
    )
    return fitted.select(
        "symbol",
        F.col("train.prices.n").alias("n_train"),
        F.col("test.prices.n").alias("n_test"),
        *(model_rmse(f"test.{name}", name).alias(f"rmse_{name}") for name in variants),
    )


def validate_walk_forward(
    bars: DataFrame, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Compute the test RMSE per symbol and month, using a model trained on all prior months.

    ``bars`` must have one row per symbol and timestamp. It is read once: each model is fitted from the
    merged moments of the prior months, so the window holds only one row per month.
    """
    monthly_stats = (
        build_horizon_examples(bars)
        .groupBy("symbol", month_start("bar_time").alias("test_month"))
        .agg(
            aggregate_moments([*PRICES, "label"]).alias("test"),
            _naive_rmse().alias("naive_rmse"),
        )
    )
    train_window = (
        Window.partitionBy("symbol")
        .orderBy("test_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    folds = (
        monthly_stats.withColumn("earlier", F.collect_list("test").over(train_window))
        .filter(F.size("earlier") > 0)
        .withColumn("moments", merge_moments("earlier"))
    )
    return fit_moments(folds, penalty).select(
        "symbol",
        "test_month",
        F.col("n_examples").alias("n_train"),
        F.col("test.n").alias("n_test"),
        model_rmse("test").alias("test_rmse"),
        "naive_rmse",
    )


def has_positive_prices() -> Column:
    return F.least(*PRICES) > 0


def _relative_to_close(*price_columns: str) -> list[Column]:
    """Convert prices to returns relative to the close, so symbols at different price levels are comparable."""
    return [F.col(column) / F.col("close_price") - 1 for column in price_columns]


def fit_pooled(bars: DataFrame) -> DataFrame:
    """Fit one unpenalised model of the next return across all symbols; return no rows if there are no examples.

    ``bars`` must have one row per symbol and timestamp. The features are open, high and low relative to the close.
    """
    examples = build_horizon_examples(bars.filter(has_positive_prices()))
    pooled_moments = examples.agg(
        aggregate_moments(_relative_to_close(*PRICES[:3], "label")).alias("moments")
    )
    return fit_moments(
        pooled_moments.filter("moments.n > 0"),
        Penalty(reg_param=0.0, elastic_net_param=0.0),
    ).drop("moments")


def pooled_forecast(model_column: str) -> Column:
    """Predict the next close using the pooled model stored as a struct in ``model_column``."""
    return F.col("close_price") * (
        1 + linear_prediction(_relative_to_close(*PRICES[:3]), model_column)
    )
