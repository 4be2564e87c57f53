"""Tests that jobs receive input in arrival order regardless of files, batch sizes and restarts, and can be closed."""

import random
from functools import partial
from pathlib import Path

import pytest

from barcast import cli
from barcast.market import DEFAULT_TIMING
from barcast.operators.sizing import core_count
from barcast.queries import live
from barcast.schemas import WIRE_MESSAGES
from barcast.streaming import bars, dashboard, inbox
from barcast.streaming.forecasts import forecast_live
from barcast.streaming.runner import run_concurrently
from barcast.streaming.source import follow, replay, read_input_stream
from tests import odd_tables
from tests.feeds import (
    FileTopic,
    read_appended_table,
    make_message,
    make_offset_models,
    make_symbol_locations,
    wait_until,
)
from tests.support import assert_matches_sql, assert_same_rows, at, make_dataframe

CLOSING_MINUTES = DEFAULT_TIMING.closing_minutes()


@pytest.fixture
def small_batches(spark, odd_dir, monkeypatch):
    archive_bytes = Path(odd_dir, "wire_messages.parquet").stat().st_size
    monkeypatch.setattr(
        inbox, "BATCH_BYTES_PER_CORE", archive_bytes // (3 * core_count(spark))
    )


@pytest.fixture
def job(spark, target):
    models = make_offset_models(spark, A=1.0)
    locations = make_symbol_locations(spark, "A")
    return partial(forecast_live, models=models, locations=locations, target=target)


def count_delivered(target):
    return len(list(Path(target).glob("inbox/delivered/*")))


def test_large_archive_replays_in_ordered_micro_batches(
    odd, odd_dir, target, small_batches
):
    job = partial(bars.roll_up_hours, target=target)
    hourly_bars = replay(
        odd("wire_messages"),
        "wire_messages",
        target,
        job,
        DEFAULT_TIMING.closing_minutes(60),
    )
    assert_matches_sql(hourly_bars, live.STREAM_HOURLY_BARS_SQL, odd_dir)
    assert Path(target, "checkpoints/hourly_bars/commits/4").exists()


@pytest.mark.parametrize("n_parts", [1, 4])
def test_replay_interrupted_after_staging_resumes_on_fewer_cores(
    odd, odd_dir, target, monkeypatch, request, n_parts
):
    def raise_interrupt(stream):
        raise KeyboardInterrupt

    if n_parts > 1:
        request.getfixturevalue("small_batches")
    with pytest.raises(KeyboardInterrupt):
        replay(
            odd("wire_messages"),
            "wire_messages",
            target,
            raise_interrupt,
            CLOSING_MINUTES,
        )
    monkeypatch.setattr(inbox, "core_count", lambda spark: 1)
    job = partial(
        forecast_live,
        models=odd("saved_models"),
        locations=odd("symbol_locations"),
        target=target,
    )
    documents = replay(
        odd("wire_messages"), "wire_messages", target, job, CLOSING_MINUTES
    )
    assert_matches_sql(
        documents.drop("indexed_at"), live.UNSTAMPED_LIVE_DOCUMENTS_SQL, odd_dir
    )
    assert count_delivered(target) == n_parts


def test_cli_processes_unordered_files_without_data_loss(
    spark, odd_dir, tmp_path, target, small_batches
):
    rows = odd_tables.TABLES["wire_messages"]
    topic = FileTopic(spark, tmp_path)
    shuffled = random.Random(0).sample(rows, len(rows))
    for file_index in range(3):
        topic.deliver(shuffled[file_index::3])
    lookup_args = f"--models {odd_dir}/saved_models.parquet --locations {odd_dir}/symbol_locations.parquet"
    cli.main(
        f"forecast-live --messages {topic.folder} {lookup_args} --target {target} --close".split()
    )
    documents = read_appended_table(spark, target, "documents").drop("indexed_at")
    assert_matches_sql(documents, live.UNSTAMPED_LIVE_DOCUMENTS_SQL, odd_dir)
    assert count_delivered(target) > 3


def test_closed_feed_accepts_new_input_and_retains_late_messages(
    spark, tmp_path, target, job
):
    topic = FileTopic(spark, tmp_path)
    late_message = make_message("A", 1, 7.0)
    for batch in (
        [make_message("A", 0, 10.0), make_message("A", 5, 11.0)],
        [late_message, make_message("A", 10, 12.0, delay=7)],
    ):
        documents = follow(
            topic.deliver(batch),
            "wire_messages",
            target,
            job,
            CLOSING_MINUTES,
            close=True,
        )
    assert_same_rows(
        documents.select("close_price", "prediction"),
        [(10.0, None), (11.0, 11.0), (12.0, 12.0)],
    )
    assert_same_rows(read_appended_table(spark, target, "overtaken"), [late_message])


def test_idle_source_advances_time_only_until_all_windows_close(
    spark, target, monkeypatch
):
    messages = make_dataframe(spark, WIRE_MESSAGES, [make_message("A", 0, 10.0)])
    monkeypatch.setattr(inbox, "monotonic", lambda: 0)
    message_inbox = inbox.Inbox(messages, "wire_messages", target, CLOSING_MINUTES)
    message_inbox.pass_on(messages, 0)
    for seconds in (5, 100, 300, 310, 5000, 9000):
        monkeypatch.setattr(inbox, "monotonic", lambda now=seconds: now)
        message_inbox.note_silence()
    assert_same_rows(
        read_appended_table(spark, target, "inbox/delivered").select("arrived_at"),
        [(at(0),), (at(4),), (at(11),)],
    )


def test_dashboard_tracks_running_live_job_from_empty_table(
    spark, tmp_path, target, job
):
    topic = FileTopic(spark, tmp_path)
    views_dir = f"{target}/views"
    messages = topic.deliver([])
    follow(messages, "wire_messages", target, job)

    def make_refresh_job(refresh_view):
        return lambda: refresh_view(
            read_input_stream(spark, f"{target}/documents", "forecast_docs", True),
            views_dir,
            live=True,
        )

    def get_doc_counts():
        tables = dashboard.read_current_charts(
            spark, views_dir
        ), dashboard.read_current_map(spark, views_dir)
        return [sum(row.n_docs for row in table.collect()) for table in tables]

    def deliver_two_batches():
        wait_until(lambda: len(spark.streams.active) == 6)
        topic.deliver([make_message("A", minute, 10.0) for minute in (0, 5, 15)])
        wait_until(lambda: get_doc_counts() == [2, 1])
        topic.deliver([make_message("A", minute, 10.0) for minute in (30, 35, 60)])
        wait_until(lambda: get_doc_counts() == [5, 2])

    live_job = partial(
        follow, messages, "wire_messages", target, job, CLOSING_MINUTES, live=True
    )
    run_concurrently(
        spark,
        target,
        live_job,
        make_refresh_job(dashboard.refresh_charts),
        make_refresh_job(dashboard.refresh_map),
        deliver_two_batches,
    )
    assert get_doc_counts() == [5, 2] and not spark.streams.active


def test_kafka_url_options_are_passed_to_reader(spark, tmp_path, target, monkeypatch):
    def fake_read_topic(session, *args, **options):
        assert args == ("one:1,two:2", "bars")
        assert options == {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "9"}
        return FileTopic(spark, tmp_path).deliver([make_message("A", 0, 1.0)])

    monkeypatch.setattr(cli, "read_topic", fake_read_topic)
    topic_url = (
        "kafka://one:1,two:2/bars?startingOffsets=earliest&maxOffsetsPerTrigger=9"
    )
    cli.main(["roll-up-hours", "--messages", topic_url, "--target", target, "--close"])
    assert spark.read.parquet(f"{target}/hourly_bars").count() == 1
