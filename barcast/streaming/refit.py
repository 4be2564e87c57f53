"""Refit models incrementally on live bars without rereading the topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.elastic_net import Penalty
from barcast.functions.moments import (
    MOMENTS_TYPE,
    aggregate_moments,
    aggregate_paired_moments,
    merge_moments,
)
from barcast.market import BAR_KEY, PRICES, DEFAULT_TIMING, Timing
from barcast.operators.latest import keep_latest
from barcast.operators.repeats import rebalance_by_key, skew_join
from barcast.plans.training import DEFAULT_PENALTY, fit_moments
from barcast.scratch import cached
from barcast.sinks.keyed_table import KeyedTable
from barcast.streaming.finishing import for_each_finalized_batch
from barcast.streaming.runner import run

LIVE_MODELS = (
    "symbol string, n_examples bigint, coefficients array<double>, intercept double, loss double, "
    f"converged boolean, reg_param double, elastic_net_param double, moments {MOMENTS_TYPE}"
)


def refit_models(
    messages: DataFrame,
    target: str,
    penalty: Penalty = DEFAULT_PENALTY,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Maintain a next-close model per symbol in the ``models`` table, fitted on all its on-time bars so far.

    The table also stores each model's moments. New examples are merged into them and only the affected
    symbols are refitted, which gives the same model as fitting from scratch.
    """
    spark = messages.sparkSession
    models = refitted_models_table(spark, target)

    def refit_batch(finalized_bars: DataFrame, batch_id: int) -> None:
        with cached(_compute_example_moments(finalized_bars)) as new_moments:
            stored_moments = (
                models.current()
                .join(new_moments, "symbol", "semi")
                .select(new_moments.columns)
            )
            moments = (
                stored_moments.union(new_moments)
                .groupBy("symbol")
                .agg(merge_moments(F.collect_list("moments")).alias("moments"))
            )
            models.upsert(fit_moments(moments, penalty), batch_id)

    run(
        spark,
        target,
        live,
        models=for_each_finalized_batch(messages, target, timing, refit_batch),
    )
    return models.current().drop("moments")


def refitted_models_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by :func:`refit_models`."""
    deduplicate = partial(keep_latest, keys=["symbol"], order=["n_examples"])
    return KeyedTable(spark, f"{target}/models", LIVE_MODELS, deduplicate)


def _compute_example_moments(finalized_bars: DataFrame) -> DataFrame:
    """Aggregate moments by symbol and weight, where a bar's weight is the number of examples it appears in.

    A bar forms one example with each close at the next bar time. Those closes are pre-aggregated into moments, so the
    pairs are never materialized, however many corrections either bar has.
    """
    grouped_closes = finalized_bars.filter("lead = 0").groupBy(
        *BAR_KEY, F.col("n_copies").alias("copies_per_label")
    )
    label_moments = grouped_closes.agg(
        aggregate_moments(["close_price"]).alias("labels")
    )
    weight = F.col("n_copies") * F.col("copies_per_label") * F.col("labels.n")
    examples = skew_join(
        finalized_bars.filter("lead > 0"), label_moments, BAR_KEY
    ).withColumn("weight", weight)
    return (
        rebalance_by_key(examples.filter("weight IS NOT NULL"), "symbol")
        .groupBy("symbol", "weight")
        .agg(aggregate_paired_moments(PRICES, "labels", "weight").alias("moments"))
        .select("symbol", "moments")
    )
