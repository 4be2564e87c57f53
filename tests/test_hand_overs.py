"""Test that job outputs are usable downstream and that reports measure what they are meant to."""

import pytest
from pyspark.sql import functions as F

from barcast.functions.elastic_net import Penalty
from barcast.jobs.index import replay_into_index
from barcast.jobs.training import train_close_baseline, train_on_everything
from barcast.plans.forecasts import score
from barcast.plans.history import find_price_spikes
from barcast.plans.index import reconcile_with_topic
from barcast.plans.topic import evaluate_lateness_limits
from barcast.schemas import HISTORY_BARS, LIVE_DOCUMENTS, WIRE_MESSAGES
from barcast.sources.documents import as_indexed_documents
from barcast.sources.history import get_deduplicated_history_bars
from barcast.sources.inputs import read_input
from barcast.sources.models import get_serving_models
from barcast.sources.wire import get_wire_bars
from barcast.streaming.bars import archive_bars
from tests.feeds import (
    HEARTBEAT_MESSAGE,
    FileTopic,
    make_message,
    make_offset_models,
    make_symbol_locations,
)
from tests.support import assert_same_rows, at, make_dataframe, read_table


def make_history_bars(spark, minute_close_pairs):
    """Build history bars for one symbol from (minute, close) pairs, with all prices equal to the close."""
    bars = [
        (n, "A", str(at(minute)), *[close] * 4, 1)
        for n, (minute, close) in enumerate(minute_close_pairs)
    ]
    return make_dataframe(spark, HISTORY_BARS, bars)


def test_price_spike_is_reported_for_each_duplicate(spark):
    spikes = find_price_spikes(
        make_history_bars(spark, [(0, 10.0), (5, 100.0), (5, 100.0), (10, 10.0)])
    )
    assert_same_rows(spikes.select("bar_id", "jump"), [(1, 9.0), (2, 9.0)])


def test_replay_backfills_all_bars_with_a_model_and_location(spark, odd, target):
    messages = make_dataframe(
        spark,
        WIRE_MESSAGES,
        [make_message(symbol, 0, 1.0) for symbol in ("A", "NO_MODEL", "NO_SITE")],
    )
    inputs = (
        messages,
        make_offset_models(spark, A=0.0, NO_SITE=0.0),
        make_symbol_locations(spark, "A", "NO_MODEL"),
    )
    empty_df = odd("forecast_docs").limit(0)
    unrecoverable_rows = [("NO_MODEL", 0, 0, 1), ("NO_SITE", 0, 0, 1)]
    for documents, n_missing in (
        (empty_df, 1),
        (as_indexed_documents(replay_into_index(empty_df, *inputs, target)), 0),
    ):
        report = reconcile_with_topic(documents, *inputs).drop("bar_date", "n_bars")
        assert_same_rows(report, [("A", n_missing, 0, 0), *unrecoverable_rows])


def test_lateness_limits_are_evaluated_only_for_symbols_with_a_model(spark):
    message_rows = [
        make_message(symbol, minute, 1.0, delay=minute)
        for symbol in "AB"
        for minute in (0, 5)
    ]
    report = evaluate_lateness_limits(
        make_dataframe(spark, WIRE_MESSAGES, message_rows),
        make_offset_models(spark, A=0.0),
        [5, 10],
    )
    assert_same_rows(report.drop("bar_date"), [(5, 2, 1, 1, 0), (10, 2, 2, 1, 1)])


def test_deduplicating_archived_bars_keeps_latest_correction(spark, tmp_path, target):
    message_rows = [
        make_message("A", minute, close, delay)
        for minute in range(20)
        for close, delay in ((98.0, 1), (102.0, 1.001))
    ]
    archive_bars(
        FileTopic(spark, tmp_path).deliver(
            [*reversed(message_rows), HEARTBEAT_MESSAGE]
        ),
        target,
    )
    deduplicated_df = get_deduplicated_history_bars(
        read_input(spark, "history_bars", f"{target}/bars")
    )
    assert_same_rows(deduplicated_df.select("close_price"), [(102.0,)] * 20)


def test_close_baseline_model_can_score_bars(spark, target):
    models = train_close_baseline(
        make_history_bars(spark, [(5 * n, 10.0 + n) for n in range(9)]),
        target,
        Penalty(0.0, 0.0),
    )
    bars = get_wire_bars(
        make_dataframe(spark, WIRE_MESSAGES, [make_message("A", 0, 50.0)])
    )
    assert score(bars, models).first().forecast == pytest.approx(49.0)


def test_failed_fit_does_not_replace_serving_model(spark, target):
    valid_model = train_on_everything(
        make_history_bars(spark, [(5 * n, 10.0 + n) for n in range(9)]), target
    ).first()
    assert (
        not train_on_everything(
            make_history_bars(spark, [(5 * n, 1e200 * n) for n in range(9)]), target
        )
        .first()
        .converged
    )
    assert_same_rows(
        get_serving_models(read_table(spark, target, "models")).select("model_id"),
        [(valid_model.model_id,)],
    )


def test_document_id_is_stable_across_corrections_and_reprocessing(spark):
    key = "A", "2023-06-13T12:00:00.000Z", "9q9hr"
    versions = [
        (*key, 1.0, None, None, "2023-06-13T12:01:00.000Z"),
        (*key, 2.0, None, None, "2023-06-14T09:00:00.000Z"),
    ]
    assert (
        as_indexed_documents(make_dataframe(spark, LIVE_DOCUMENTS, versions))
        .agg(F.count_distinct("doc_id"))
        .first()[0]
        == 1
    )
