"""Test that backlog processing scales linearly, keeping little state and avoiding reprocessing."""

from pathlib import Path

from pyspark.sql import functions as F

from barcast.market import DEFAULT_TIMING
from barcast.operators.repeats import rebalance_by_key
from barcast.schemas import HISTORY_BARS
from barcast.session import configured
from barcast.streaming.event_time import aggregate_finalized_versions
from barcast.streaming.finishing import for_each_finalized_batch
from barcast.streaming.forecasts import forecast_live
from barcast.streaming.retraining import forecast_and_retrain
from barcast.streaming.runner import for_each_batch, run
from tests.feeds import (
    HEARTBEAT_MESSAGE,
    FileTopic,
    read_appended_table,
    make_message,
    make_offset_models,
    make_symbol_locations,
)
from tests.support import assert_same_rows, at, make_dataframe, read_table


def test_retraining_stores_only_pending_bars(spark, tmp_path, target):
    messages = FileTopic(spark, tmp_path).deliver(
        make_message("A", minute, 10.0) for minute in range(0, 301, 5)
    )
    inputs = (
        make_dataframe(spark, HISTORY_BARS, []),
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A"),
    )
    forecast_and_retrain(messages, *inputs, target)
    assert read_appended_table(spark, target, "documents").count() == 59
    assert not Path(target, "checkpoints/serving/state").exists()
    assert_same_rows(
        read_table(spark, target, "open_bars").select("bar_time"),
        [(at(290),), (at(295),), (at(300),)],
    )


def test_batch_finalization_matches_watermarked_aggregation(
    spark, tmp_path, target, caplog
):
    batches = [
        [
            make_message("A", 0, 1.0),
            make_message("A", 0, 1.0),
            make_message("A", 5, 2.0),
            make_message("B", 10, 3.0),
        ],
        # A duplicate, a correction, a bar behind the watermark whose forecast is still pending, and a late bar.
        [
            make_message("A", 5, 2.0, 6),
            make_message("A", 5, 2.5, 7),
            make_message("B", 0, 4.0),
            make_message("A", 1, 5.0, 30),
        ],
        [make_message("A", 20, 6.0), make_message("B", 20.5, 7.0)],
        [HEARTBEAT_MESSAGE],
        [make_message("A", 25, 8.0)],
    ]
    topic = FileTopic(spark, tmp_path)
    direct_rows = []
    stateful_rows = []

    def collect_into(rows):
        return lambda finalized_df, batch_id: rows.extend(finalized_df.collect())

    for batch, n_finalized in zip(batches, (1, 1, 8, 13, 13), strict=True):
        messages = topic.deliver(batch)
        writers = {
            "direct": for_each_finalized_batch(
                messages, target, DEFAULT_TIMING, collect_into(direct_rows)
            ),
            "stateful": for_each_batch(
                aggregate_finalized_versions(messages, DEFAULT_TIMING),
                collect_into(stateful_rows),
            ),
        }
        run(spark, target, False, **writers)
        assert (
            sorted(direct_rows) == sorted(stateful_rows)
            and len(direct_rows) == n_finalized
        )
    assert "dropped 1 bars in batch 1" in caplog.text


def test_backlog_checkpoint_has_no_changelog_to_replay(spark, tmp_path, target):
    messages = FileTopic(spark, tmp_path).deliver(
        make_message("A", minute, 10.0) for minute in range(0, 301, 5)
    )
    forecast_live(
        messages,
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A"),
        target,
    )
    suffixes = {
        file.suffix for file in Path(target, "checkpoints/documents/state").rglob("*")
    }
    assert ".zip" in suffixes and ".changelog" not in suffixes


def test_rebalance_colocates_rows_by_key_and_splits_skewed_keys(spark):
    key = F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id") % 2000).alias("key")
    df = spark.range(40_000, numPartitions=8).select("id", key)
    settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with configured(spark, settings):
        rebalanced_df = rebalance_by_key(df, "key").withColumn(
            "task", F.spark_partition_id()
        )
        totals = (
            rebalanced_df.groupBy("key")
            .agg(F.sum("id"), F.size(F.collect_set("task")))
            .collect()
        )
    assert_same_rows([total[:2] for total in totals], df.groupBy("key").sum("id"))
    partitions_per_key = {key: count for key, _, count in totals}
    assert partitions_per_key.pop(-1) > 1 and sum(
        partitions_per_key.values()
    ) < 1.5 * len(partitions_per_key)
