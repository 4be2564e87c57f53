"""Join close prices to forecasts as soon as both arrive, using a watermark managed by the job.

Each bar produces two join candidates: its close at its own bar time, and its forecast one interval later. Spark's
stream-stream join sends all rows for a symbol and time to one task and supports only one kind of watermark. Here the
pending candidates are kept in a small table, so each micro-batch runs a batch join that can split hot keys.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import add_minutes, timestamp_ntz_literal
from barcast.market import BAR_KEY
from barcast.operators.repeats import skew_join, may_have_hot_keys
from barcast.plans.forecasts import join_sites, difference
from barcast.scratch import cached
from barcast.sinks.table import Table

_PAIRS_PER_TASK = 100_000


def build_join_candidates(
    scored_bars: DataFrame, bar_minutes: int, *passthrough_cols: str
) -> DataFrame:
    """Return a close row and a forecast row per bar. ``origin`` holds the message id and ``passthrough_cols``."""
    is_close = F.col("is_close")
    return scored_bars.withColumn("is_close", F.explode(F.lit([True, False]))).select(
        "symbol",
        F.when(is_close, F.col("bar_time"))
        .otherwise(add_minutes("bar_time", bar_minutes))
        .alias("bar_time"),
        is_close,
        F.when(is_close, F.col("close_price"))
        .otherwise(F.col("forecast"))
        .alias("value"),
        F.struct("message_id", *passthrough_cols).alias("origin"),
    )


def match_join_candidates(
    pending_table: Table,
    new_df: DataFrame,
    watermark: datetime,
    sites: DataFrame,
    write_documents: Callable[[DataFrame], None],
    batch_id: int,
) -> None:
    """Join a micro-batch's candidates, write the resulting documents, then evict candidates up to the watermark.

    Documents are written for all new pairs and for closes that expire unmatched.
    ``write_documents`` must be idempotent per micro-batch. ``new_df`` is read several times, so it should come
    directly from a cached micro-batch.
    """
    if batch_id <= pending_table.create(new_df.schema).last_batch_id():
        return
    is_expired = F.col("bar_time") <= timestamp_ntz_literal(watermark)
    with cached(pending_table.read()) as pending_df:
        candidates = pending_df.withColumn("is_fresh", F.lit(False)).union(
            new_df.withColumn("is_fresh", F.lit(True))
        )
        may_be_skewed = may_have_hot_keys(candidates, BAR_KEY, F.lit(1))
        closes = candidates.filter("is_close").select(
            *BAR_KEY, "origin.*", F.col("value").alias("close_price"), "is_fresh"
        )
        forecasts = candidates.filter("NOT is_close").select(
            *BAR_KEY,
            F.col("origin.message_id").alias("earlier_message_id"),
            F.col("value").alias("prediction"),
            F.col("is_fresh").alias("is_fresh_forecast"),
        )
        is_new_pair = F.col("is_fresh") | F.col("is_fresh_forecast")
        pairs = (
            skew_join(closes, forecasts, BAR_KEY, _PAIRS_PER_TASK, may_be_skewed)
            .filter(
                F.when(F.isnull("earlier_message_id"), is_expired).otherwise(
                    is_new_pair
                )
            )
            .drop("is_fresh", "is_fresh_forecast")
        )
        write_documents(
            join_sites(
                pairs.select("*", difference()).withColumnRenamed(
                    "bar_time", "original_timestamp"
                ),
                sites,
            )
        )
        pending_table.publish(
            candidates.filter(~is_expired).drop("is_fresh"), batch_id
        ).remove_superseded()
