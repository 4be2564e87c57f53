"""Build labelled examples from bars and split them into training and holdout sets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import epoch_days
from barcast.market import BAR_KEY, BAR_MINUTES, PRICES
from barcast.operators.joins import join_lagged
from barcast.operators.ordered import (
    LastValue,
    Following,
    WindowMeasure,
    Previous,
    SumBefore,
    Total,
    with_window_measures,
)
from barcast.sources.history import HISTORY_SERIES

HOLDOUT_FRACTION = 0.2

NEIGHBOUR_LABELS = {
    "previous_close": Previous("close_price"),
    "following_close": Following("close_price"),
}


def with_series_measures(
    bars: DataFrame, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Add window measures over each symbol's history bars in time order, computed in daily blocks."""
    return with_window_measures(
        bars, HISTORY_SERIES, measures, block=epoch_days("bar_time")
    )


def build_neighbour_examples(
    bars: DataFrame, label: str = "previous_close"
) -> DataFrame:
    """Add the adjacent bar's close as ``label``, dropping bars that have no such neighbour.

    Neighbours are matched across intraday and overnight gaps.
    The serving models are traditionally trained on "previous_close", which they call ``next_close``.
    Use "following_close" for a true forecast.
    """
    return with_series_measures(bars, {"label": NEIGHBOUR_LABELS[label]}).filter(
        "label IS NOT NULL"
    )


def build_horizon_examples(
    bars: DataFrame, horizon_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Label each bar's prices with the close exactly ``horizon_minutes`` later.

    ``bars`` must have one row per symbol and time. The output ``bar_time`` is the time of the label.
    """
    labels = bars.select(*BAR_KEY, F.col("close_price").alias("label"))
    return join_lagged(labels, bars.select(*BAR_KEY, *PRICES), horizon_minutes)


def with_all_labels(bars: DataFrame, horizon_minutes: int = BAR_MINUTES) -> DataFrame:
    """Return the feature array and all three candidate labels for each history bar."""
    closes = bars.groupBy(*BAR_KEY).agg(
        F.max_by("close_price", "bar_id").alias("horizon_close")
    )
    labelled = join_lagged(
        with_series_measures(bars, NEIGHBOUR_LABELS), closes, -horizon_minutes, "left"
    )
    features = F.array(*PRICES).alias("features")
    return labelled.select(
        "bar_id", *BAR_KEY, features, *NEIGHBOUR_LABELS, "horizon_close"
    )


def is_held_out(
    *key_columns: str, share: float = HOLDOUT_FRACTION, seed: int = 0
) -> Column:
    """Flag holdout rows by hashing their key, so the split is deterministic across reruns and retries."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(*key_columns, F.lit(seed).cast("bigint")), 11)
        / 2**53
    )
    return normalized_hash < share


def random_split(
    bars: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = 0
) -> DataFrame:
    """Flag holdout bars by symbol and time, so all duplicates of a bar fall in the same split."""
    return bars.select(
        "bar_id",
        *BAR_KEY,
        is_held_out(*BAR_KEY, share=share, seed=seed).alias("held_out")
    )


def build_chronological_examples(
    bars: DataFrame, required: str = "close_price"
) -> DataFrame:
    """Label bars with the following close and flag the latest 20% per symbol as ``held_out``.

    Bars with a null in the ``required`` column still supply labels, but are excluded as examples.
    """
    is_eligible = F.isnotnull(required)
    eligible_indicator = is_eligible.cast("bigint")
    measures = {
        "label": Following("close_price"),
        "_earlier": SumBefore(eligible_indicator),
        "_all": Total(eligible_indicator),
        "_unlabelled": LastValue(eligible_indicator),
    }
    n_train = F.floor(4 * (F.col("_all") - F.col("_unlabelled")) / 5)
    return (
        with_series_measures(bars, measures)
        .filter(is_eligible & F.isnotnull("label"))
        .select(
            *bars.columns, "label", (F.col("_earlier") >= n_train).alias("held_out")
        )
    )
