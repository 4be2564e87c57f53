"""Tests that jobs which pair bars as soon as both arrive write each document exactly once, in the expected batch."""

from collections import Counter

import pytest

from barcast.schemas import WIRE_MESSAGES
from barcast.streaming.at_once import forecast_at_once
from barcast.streaming.catch_up import catch_up
from barcast.streaming.forecasts import forecast_live
from tests.feeds import (
    HEARTBEAT_MESSAGE,
    FileTopic,
    read_appended_table,
    simulate_crash_before_last_commit,
    make_message,
    make_offset_models,
    make_symbol_locations,
)
from tests.support import assert_same_rows, at, make_dataframe, read_table

# Per micro-batch: input bars (symbol, minute, close[, delay]) and expected documents (symbol, minute, close, prediction).
TRACE = [
    ([("A", 0, 10), ("B", 0, 20)], []),
    ([("A", 5, 11)], [("A", 5, 11, 11)]),
    (
        [("A", 10, 12), ("B", 10, 22)],
        [("A", 10, 12, 12), ("A", 0, 10, None), ("B", 0, 20, None)],
    ),
    ([("A", 11, 1)], []),
    ([("A", 20, 13)], [("B", 10, 22, None)]),
    ([("A", 25, 14), ("A", 0, 99, 25)], [("A", 25, 14, 14), ("A", 11, 1, None)]),
    ([("A", 30, 15)], [("A", 30, 15, 15), ("A", 20, 13, None)]),
]


def test_emits_pairs_immediately_and_unmatched_closes_at_watermark(
    spark, tmp_path, target
):
    topic = FileTopic(spark, tmp_path)
    expected = Counter()
    lookups = make_offset_models(spark, A=1.0, B=1.0), make_symbol_locations(
        spark, "A", "B"
    )
    for bars, new_documents in TRACE:
        documents = forecast_at_once(
            topic.deliver(make_message(*bar) for bar in bars), *lookups, target
        ).collect()
        expected.update(new_documents)
        written = (
            (d.symbol, d.original_timestamp.minute, d.close_price, d.prediction)
            for d in documents
        )
        assert Counter(written) == expected
        simulate_crash_before_last_commit(target)
    report = read_table(spark, target, "batches").select(
        "watermark", "n_dropped_offers"
    )
    assert_same_rows(
        report,
        [(at(minute), 2 * (minute == 15)) for minute in (-10, -5, 0, 1, 10, 15, 20)],
    )
    assert_same_rows(
        read_table(spark, target, "open_offers").select("bar_time"),
        [(at(m),) for m in (25, 25, 30, 30, 35)],
    )


@pytest.mark.parametrize("job", [forecast_live, forecast_at_once])
def test_heavily_duplicated_adjacent_bars_are_written_in_parallel(
    spark, tmp_path, target, job
):
    duplicates = [
        make_message("A", minute, 10.0) for minute in (0, 5) for _ in range(1500)
    ]
    messages = FileTopic(spark, tmp_path).deliver([*duplicates, HEARTBEAT_MESSAGE])
    job(
        messages,
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A"),
        target,
    )
    row_counts = [
        count
        for _, count in read_appended_table(spark, target, "documents")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert (
        sum(row_counts) == 1500 * 1501
        and len(row_counts) >= 4
        and max(row_counts) < 0.45 * sum(row_counts)
    )


def test_catch_up_keeps_all_pairs_despite_event_time_skew_across_partitions(
    spark, target
):
    def with_partition(partition, message):
        return *message[:2], partition, *message[3:]

    # After the first batch, partition 1 is a day ahead and holds the bar that pairs with partition 0's last bar.
    lagging = [
        with_partition(0, make_message("A", minute, 1.0))
        for minute in (-99, 0, 5, 100, 205)
    ]
    leading = [
        with_partition(1, make_message("A", minute, 2.0, delay))
        for minute, delay in ((200, 0), (1500, 0), (1600, 10))
    ]
    inputs = (
        make_dataframe(spark, WIRE_MESSAGES, lagging + leading),
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A"),
    )
    expected = [
        (1, 0, 1, 2, 2, 2, 2, 1),
        (1, 1, 0, 2, 1, 2, 2, 0),
        (2, 0, 3, 2, 0, 2, 2, 1),
        (2, 1, 2, 1, 0, 0, 0, 0),
    ]
    for _ in range(2):
        assert_same_rows(
            catch_up(*inputs, target, {0: 1}, max_messages_per_batch=4, n_batches=1),
            expected,
        )
        simulate_crash_before_last_commit(target)
    assert_same_rows(
        read_appended_table(spark, target, "quarantine").select("reason"), [("late",)]
    )
