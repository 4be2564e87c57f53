"""Tests that the streaming jobs avoid redundant computation and unnecessary data movement."""

from barcast.operators import repeats
from barcast.schemas import SAVED_MODELS, WIRE_MESSAGES
from barcast.streaming import catch_up as catching_up
from barcast.streaming import offers
from barcast.streaming.at_once import forecast_at_once
from barcast.streaming.catch_up import catch_up
from barcast.streaming.forecasts import forecast_live
from barcast.streaming.runner import for_each_batch, run
from tests.feeds import (
    HEARTBEAT_MESSAGE,
    FileTopic,
    read_appended_table,
    make_message,
    make_offset_models,
    make_symbol_locations,
)
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    physical_plan,
    read_table,
    make_wire_body,
)

# Synthetic messages: a duplicate id, null, empty and truncated bodies, and bars without a symbol or a model.
EDGE_CASE_MESSAGES = [
    (1, None, 0, at(0), make_wire_body("A", at(0), 10.0)),
    (1, None, 0, at(0), make_wire_body("A", at(0), 10.0)),
    (2, "A", 0, at(1), None),
    (3, "A", 0, at(2), ""),
    (4, "A", 0, at(3), '{"symbol":'),
    (5, None, 0, at(4), make_wire_body(None, at(4), 1.0)),
    (6, "B", 0, at(5), make_wire_body("B", at(5), 1.0)),
    (7, "A", 0, at(5), make_wire_body("A", at(5), 12.0)),
]
EXPECTED_REJECTS = [
    (message_id, body) for message_id, *_, body in EDGE_CASE_MESSAGES[2:6]
]


def spy_on_first_argument(monkeypatch, owner, name):
    """Patch a function on a module or class and return a list that records the first argument of each call."""
    captured, original = [], getattr(owner, name)

    def spy(first_arg, *args, **kwargs):
        captured.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(owner, name, spy)
    return captured


def test_counting_full_backlog_skips_row_numbering(spark, target, monkeypatch):
    backlogs = spy_on_first_argument(monkeypatch, catching_up, "replay")
    messages = make_dataframe(
        spark, WIRE_MESSAGES, [make_message("A", 0, 10.0), make_message("A", 5, 11.0)]
    )
    catch_up(
        messages,
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A"),
        target,
        n_batches=1,
    )
    assert "Window" not in physical_plan(backlogs[0].groupBy().count())


def test_catch_up_reads_models_once_across_batches(spark, target):
    n_read = spark.sparkContext.accumulator(0)

    def count_read(model):
        n_read.add(1)
        return model

    models = spark.createDataFrame(
        make_offset_models(spark, A=1.0).rdd.map(count_read), SAVED_MODELS
    )
    messages = make_dataframe(
        spark, WIRE_MESSAGES, [make_message("A", 0, 10.0), make_message("A", 5, 11.0)]
    )
    report = catch_up(
        messages, models, make_symbol_locations(spark, "A"), target, n_batches=2
    )
    assert_same_rows(
        report.select("batch_no", "n_docs", "n_predicted"), [(1, 1, 0), (2, 1, 1)]
    )
    assert n_read.value == 1


def test_only_rejected_messages_retain_body_in_model_lookup(
    spark, tmp_path, target, monkeypatch
):
    streams = spy_on_first_argument(monkeypatch, catching_up, "score")
    message_ids = []
    messages = make_dataframe(spark, WIRE_MESSAGES, EDGE_CASE_MESSAGES)
    catch_up(
        messages,
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A"),
        target,
        n_batches=1,
    )
    with_body_df = streams[0].filter("body IS NOT NULL").select("message_id")
    run(
        spark,
        f"{tmp_path}/seen",
        False,
        seen=for_each_batch(
            with_body_df, lambda batch_df, _: message_ids.extend(batch_df.collect())
        ),
    )
    assert_same_rows(message_ids, [(3,), (4,), (5,)])


def test_catch_up_handles_edge_case_messages(spark, target):
    lookups = make_offset_models(spark, A=1.0), make_symbol_locations(spark, "A", None)
    without_partition = (8, "A", None, at(5), make_wire_body("A", at(5), 13.0))
    report = catch_up(
        make_dataframe(spark, WIRE_MESSAGES, [*EDGE_CASE_MESSAGES, without_partition]),
        *lookups,
        target,
        n_batches=2,
    )
    assert_same_rows(report, [(1, 0, 0, 4, 4, 2, 2, 0), (2, 0, 4, 4, 0, 1, 2, 2)])
    assert_same_rows(
        read_appended_table(spark, target, "quarantine").select("message_id", "body"),
        EXPECTED_REJECTS,
    )
    assert catch_up(
        make_dataframe(spark, WIRE_MESSAGES, []), *lookups, f"{target}-empty"
    ).isEmpty()


def test_pairing_unskewed_batch_skips_count_cache_and_hot_key_scan(
    spark, tmp_path, target, monkeypatch
):
    messages = FileTopic(spark, tmp_path).deliver(
        [make_message("A", 0, 10.0), make_message("A", 5, 11.0)]
    )
    count_calls = spy_on_first_argument(monkeypatch, type(messages), "count")
    hot_key_scans = spy_on_first_argument(monkeypatch, repeats, "_crowded_keys")
    cached_dfs = spy_on_first_argument(monkeypatch, offers, "cached")
    documents = forecast_at_once(
        messages,
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A"),
        target,
    )
    assert_same_rows(documents.select("close_price", "prediction"), [(11.0, 11.0)])
    assert (
        not count_calls and not hot_key_scans and all(df.isEmpty() for df in cached_dfs)
    )


def test_hot_key_in_pending_offers_is_still_split(spark, tmp_path, target, monkeypatch):
    topic = FileTopic(spark, tmp_path)
    lookups = (make_offset_models(spark, A=1.0), make_symbol_locations(spark, "A"))
    forecast_at_once(
        topic.deliver(make_message("A", 0, 10.0) for _ in range(600)), *lookups, target
    )
    split_calls = spy_on_first_argument(monkeypatch, repeats, "_dealt")
    assert (
        forecast_at_once(
            topic.deliver([make_message("A", 5, 11.0)]), *lookups, target
        ).count()
        == 600
        and split_calls
    )


def test_forecast_at_once_handles_edge_case_messages_and_skips_empty_batch(
    spark, tmp_path, target
):
    topic = FileTopic(spark, tmp_path)
    lookups = (
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A", None),
    )
    assert forecast_at_once(topic.deliver([]), *lookups, target).isEmpty()
    assert read_table(spark, target, "batches").isEmpty()
    documents = forecast_at_once(
        topic.deliver([*EDGE_CASE_MESSAGES, HEARTBEAT_MESSAGE]), *lookups, target
    )
    paired = documents.select("message_id", "earlier_message_id", "prediction")
    assert_same_rows(paired, 2 * [(1, None, None), (7, 1, 11.0)])
    assert_same_rows(
        read_appended_table(spark, target, "quarantine").select("message_id", "body"),
        EXPECTED_REJECTS,
    )


def test_live_job_deduplicates_close_in_state_when_other_prices_are_corrected(
    spark, tmp_path, target
):
    topic = FileTopic(spark, tmp_path)
    lookups = (
        make_offset_models(spark, A=1.0),
        make_symbol_locations(spark, "A", None),
    )
    correction = (8, "A", 0, at(6), make_wire_body("A", at(5), 12.0, 3.0))
    forecast_live(topic.deliver([*EDGE_CASE_MESSAGES, correction]), *lookups, target)
    state = spark.read.format("statestore").load(f"{target}/checkpoints/documents")
    state_keys = state.select("key.lead", "key.high_price", "key.close_price").collect()

    documents = forecast_live(topic.deliver([HEARTBEAT_MESSAGE]), *lookups, target)
    assert_same_rows(
        documents.select("close_price", "prediction"),
        2 * [(10.0, None)] + 4 * [(12.0, 11.0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{target}/quarantine").select("message_id", "body"),
        EXPECTED_REJECTS,
    )
    close_keys = [(0, None, 1.0), (0, None, 10.0), (0, None, 12.0)]
    assert_same_rows(
        state_keys,
        [*close_keys, (5, 1.0, 1.0), (5, 10.0, 10.0), (5, 12.0, 12.0), (5, 15.0, 12.0)],
    )
