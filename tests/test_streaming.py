"""Tests that streaming jobs are unaffected by batch boundaries, restarts and crashes, and evict expired state."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from barcast.functions.clock import time_bucket_index
from barcast.market import Timing
from barcast.plans.index import INDEX_FIELD_TYPES
from barcast.queries import dashboard as dashboard_queries
from barcast.queries import feed as feed_queries
from barcast.queries import live
from barcast.schemas import INPUT_TABLES, SYMBOL_LOCATIONS, WIRE_MESSAGES
from barcast.session import configured
from barcast.sinks.table import column_types
from barcast.streaming import bars, dashboard, feed, forecasts
from barcast.streaming.chain import run_live_chain
from barcast.streaming.inbox import ROW_ORDER
from barcast.streaming.refit import refit_models
from barcast.streaming.runner import run
from barcast.streaming.source import replay, read_input_stream
from tests import odd_tables
from tests.feeds import (
    HEARTBEAT_MESSAGE,
    FileTopic,
    simulate_crash_before_last_commit,
    make_message,
    make_offset_models,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_dataframe,
    select_with_duckdb,
    read_table,
)


def run_with_crashes(
    spark: SparkSession, work_dir: Path, table: str, job: Callable[..., DataFrame]
) -> DataFrame:
    """Stream an edge-case table in three chunks, simulating a crash and restart after each of the first two."""
    columns = list(column_types(INPUT_TABLES[table]))
    rows = sorted(
        odd_tables.TABLES[table], key=itemgetter(*map(columns.index, ROW_ORDER[table]))
    )
    heartbeat_rows = {
        "wire_messages": [HEARTBEAT_MESSAGE],
        "shipper_posts": [HEARTBEAT_MESSAGE[2:]],
    }.get(table, [])
    topic = FileTopic(spark, work_dir, table)
    target = str(work_dir / "target")
    first_split = len(rows) // 9
    second_split = 3 * len(rows) // 4
    for chunk in (rows[:first_split], rows[first_split:second_split]):
        job(topic.deliver(chunk), target)
        simulate_crash_before_last_commit(target)
    return job(topic.deliver(rows[second_split:] + heartbeat_rows), target)


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        pytest.param(job, tables, sql, id=job.__name__)
        for job, *tables, sql in [
            (bars.archive_bars, "wire_messages", live.STREAM_BAR_ARCHIVE_SQL),
            (bars.roll_up_hours, "wire_messages", live.STREAM_HOURLY_BARS_SQL),
            (bars.track_sessions, "wire_messages", live.STREAM_FEED_SESSIONS_SQL),
            (
                forecasts.monitor_errors,
                "wire_messages",
                "saved_models",
                live.STREAM_ERROR_MONITOR_SQL,
            ),
            (
                forecasts.keep_forecast_board,
                "wire_messages",
                "saved_models",
                live.STREAM_LATEST_FORECAST_SQL,
            ),
            (feed.relay_posts, "shipper_posts", feed_queries.SHIPPER_RELAY_JOB_SQL),
            (
                run_live_chain,
                "shipper_posts",
                "saved_models",
                "symbol_locations",
                live.LIVE_CHAIN_JOB_SQL,
            ),
            (
                feed.publish_changes,
                "vendor_payloads",
                feed_queries.STREAM_PAYLOAD_CHANGES_SQL,
            ),
            (
                dashboard.refresh_charts,
                "forecast_docs",
                dashboard_queries.STREAM_CHART_REFRESH_SQL,
            ),
            (
                dashboard.refresh_map,
                "forecast_docs",
                dashboard_queries.STREAM_MAP_REFRESH_SQL,
            ),
        ]
    ],
)
def test_output_is_exactly_once_after_crashes(
    spark, odd, odd_dir, tmp_path, job, tables, sql
):
    stream_table, *static_tables = tables
    result = run_with_crashes(
        spark,
        tmp_path,
        stream_table,
        lambda df, target: job(df, *map(odd, static_tables), target),
    )
    assert_matches_sql(result, sql, odd_dir)


@pytest.mark.parametrize(
    ("at_once", "settings"),
    [(False, {}), (False, LARGE_INPUT_SETTINGS), (True, {})],
    ids=["finished", "huge", "at_once"],
)
def test_live_job_recovers_from_crashes(
    spark, odd, odd_dir, tmp_path, target, at_once, settings
):
    def job(messages, target):
        return forecasts.forecast_live(
            messages, odd("saved_models"), odd("symbol_locations"), target, at_once
        )

    with configured(spark, settings):
        documents = run_with_crashes(spark, tmp_path, "wire_messages", job)
    assert_matches_sql(
        documents.drop("indexed_at"), live.UNSTAMPED_LIVE_DOCUMENTS_SQL, odd_dir
    )
    assert datetime.strptime(
        documents.first().indexed_at, "%Y-%m-%dT%H:%M:%S.%fZ"
    ) > at(0)
    quarantine_sql = "SELECT message_id, body FROM wire_messages ANTI JOIN timely_bars USING (message_id)"
    quarantine = spark.read.parquet(f"{target}/quarantine").select("message_id", "body")
    assert_same_rows(quarantine, select_with_duckdb(odd_dir, quarantine_sql))


def test_late_bar_watermark_is_restored_after_crashes(spark, odd_dir, tmp_path, target):
    late_bars = run_with_crashes(spark, tmp_path, "wire_messages", bars.catch_late_bars)
    assert_matches_sql(late_bars, live.STREAM_LATE_BARS_SQL, odd_dir)
    reported_counts = (
        read_table(spark, target, "batches")
        .filter("n_late > 0")
        .select("batch_start", "n_late")
    )
    assert not reported_counts.isEmpty()
    assert_same_rows(reported_counts, late_bars.groupBy("batch_start").count())


def test_model_refit_recovers_from_crashes(spark, odd_dir, tmp_path):
    expected = live.stream_model_refit(spark, odd_dir)
    models = run_with_crashes(spark, tmp_path, "wire_messages", refit_models)
    assert_same_rows(models.select(expected.columns), expected, 1e-7)


def test_running_stream_loads_newly_saved_model(spark, target):
    messages = make_dataframe(
        spark, WIRE_MESSAGES, [make_message("A", minute, 10.0) for minute in range(40)]
    )
    model_snapshots = iter(
        [make_offset_models(spark, B=1.0), make_offset_models(spark, A=2.0)]
    )

    def run_scoring(read_models):
        job = partial(
            forecasts.forecast_with_model_in_force,
            read_models=read_models,
            target=target,
        )
        return replay(
            messages,
            "wire_messages",
            target,
            job,
            batch=time_bucket_index("arrived_at", 20),
        )

    scored = run_scoring(lambda: next(model_snapshots)).orderBy("bar_time").collect()
    assert (len(scored), scored[0].forecast, scored[-1].forecast) == (40, None, 12.0)

    simulate_crash_before_last_commit(target)
    assert_same_rows(run_scoring(lambda: make_offset_models(spark, A=2.0)), scored)


@pytest.mark.parametrize(
    ("at_once", "expected"),
    [
        (True, [{(5, 11.0)}, {(0, None), (10, 12.0)}, {(25, 14.0)}]),
        (False, [set(), {(0, None)}, {(5, 11.0), (10, 12.0)}]),
    ],
)
def test_document_emission_timing(spark, tmp_path, target, at_once, expected):
    """With `at_once`, bars matched to a previous bar are emitted immediately; all others wait for the watermark."""
    batches = [
        [make_message("A", 0, 10.0), make_message("A", 5, 11.0)],
        [make_message("A", 10, 12.0)],
        [
            make_message("A", 20, 13.0),
            make_message("A", 25, 14.0),
            make_message("A", 0, 99.0, delay=25),
        ],
    ]
    topic = FileTopic(spark, tmp_path)
    expected_rows = set()
    models = make_offset_models(spark, A=1.0)
    locations = make_dataframe(spark, SYMBOL_LOCATIONS, [("A", "9q9hr")])
    for batch, new_rows in zip(batches, expected, strict=True):
        documents = forecasts.forecast_live(
            topic.deliver(batch), models, locations, target, at_once
        ).collect()
        expected_rows |= new_rows
        assert_same_rows(
            (
                (datetime.fromisoformat(d.original_timestamp).minute, d.prediction)
                for d in documents
            ),
            expected_rows,
        )


def test_live_job_supports_custom_interval_and_allowed_lateness(
    spark, tmp_path, target
):
    rows = [
        make_message("A", 55, 5.0),
        make_message("A", 60, 2.0),
        make_message("A", 0, 1.0, 89),
        make_message("A", 120, 3.0, 90),
    ]
    messages = FileTopic(spark, tmp_path).deliver([*rows, HEARTBEAT_MESSAGE])
    locations = [("A", "9q9hr")]
    documents = forecasts.forecast_live(
        messages,
        make_offset_models(spark, A=0.5),
        make_dataframe(spark, SYMBOL_LOCATIONS, locations),
        target,
        timing=Timing(60, 90),
    )
    assert_same_rows(
        documents.select("close_price", "prediction"),
        [(1.0, None), (5.0, None), (2.0, 1.5)],
    )


def test_live_job_evicts_state_beyond_allowed_lateness(spark, tmp_path, target):
    messages = FileTopic(spark, tmp_path).deliver(
        make_message("A", minute, 10.0) for minute in range(0, 301, 5)
    )
    forecasts.forecast_live(
        messages,
        make_offset_models(spark, A=1.0),
        make_dataframe(spark, SYMBOL_LOCATIONS, []),
        target,
    )
    state = spark.read.format("statestore").load(f"{target}/checkpoints/documents")
    # The state store retains the closes of the last two bars and the prices of the last three.
    assert state.count() == 5


def test_relayed_messages_preserve_extra_fields(spark, odd_dir, target):
    feed.relay_posts(
        read_input_stream(spark, f"{odd_dir}/shipper_posts.parquet", "shipper_posts"),
        target,
    )
    body = (
        spark.read.parquet(f"{target}/messages")
        .filter("body LIKE '%exchange%'")
        .first()
        .body
    )
    assert body == (
        '{"@timestamp":1686657600.000000,"open":"10.5","high":"99.0","low":"1.25","close":"21","volume":"5",'
        '"symbol":"A","exchange":"X","tags":[1,{"a":true}]}'
    )
    rejection_counts = (
        spark.read.parquet(f"{target}/quarantine").groupBy("reason").count()
    )
    assert_same_rows(rejection_counts, [("unreadable", 9), ("bad_time", 4)])


def test_indexed_documents_use_index_field_names(spark, odd, odd_dir, target):
    documents = read_input_stream(
        spark, f"{odd_dir}/forecast_docs.parquet", "forecast_docs"
    )
    dashboard.forward_to_index(documents, target, f"{target}/index", connector="json")
    indexed = spark.read.json(f"{target}/index")
    rejected = spark.read.parquet(f"{target}/quarantine")
    mapping = json.loads(Path(target, "_mapping.json").read_text())["mappings"][
        "properties"
    ]
    assert mapping["location"] == {"type": "geo_point"}
    assert set(indexed.columns) == {"doc_id", *INDEX_FIELD_TYPES}
    assert_same_rows(
        indexed.select("doc_id").union(rejected.select("doc_id")),
        odd("forecast_docs").select("doc_id"),
    )


def test_dropped_out_of_order_bars_are_logged(spark, tmp_path, target, caplog):
    topic = FileTopic(spark, tmp_path)
    for minute in (100, 0):
        bars.archive_bars(topic.deliver([make_message("A", minute, 1.0)]), target)
    assert "bars dropped 1 rows" in caplog.text


def test_query_failure_stops_all_queries_in_live_job(spark, tmp_path, target):
    def fail_batch(batch_df, batch_id):
        raise OSError("the disk is full")

    messages = FileTopic(spark, tmp_path).deliver([make_message("A", 0, 1.0)])
    writers = {
        "sound": messages.writeStream.format("noop"),
        "failing": messages.writeStream.foreachBatch(fail_batch),
    }
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        run(spark, target, True, **writers)
    assert not spark.streams.active


def test_refit_updates_only_symbols_in_micro_batch(spark, tmp_path, target):
    topic = FileTopic(spark, tmp_path)
    initial_messages = [
        make_message(f"S{n}", minute, 10.0 + minute)
        for n in range(30)
        for minute in (0, 5, 10)
    ]
    refit_models(
        topic.deliver([*initial_messages, make_message("S0", 60, 1.0)]), target
    )
    models = refit_models(
        topic.deliver([make_message("S0", 65, 2.0), HEARTBEAT_MESSAGE]), target
    )
    assert_same_rows(
        models.select("symbol", "n_examples"),
        [(f"S{n}", 2 if n else 3) for n in range(30)],
    )
    assert read_table(spark, target, "models").count() == 31
