"""Tests for the batch jobs' side outputs and idempotency."""

import json
from collections import Counter
from datetime import date
from itertools import batched
from pathlib import Path

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from barcast.jobs.dashboard import publish_charts, publish_map
from barcast.jobs.documents import backfill, payloads_to_chart
from barcast.jobs.feed import publish_feed, publish_posts, read_published_feed
from barcast.jobs.history import assemble_histories, upsert_history
from barcast.jobs.index import (
    MAPPING_FILE,
    compact_index,
    export_index,
    replay_into_index,
)
from barcast.jobs.locations import load_locations
from barcast.jobs.models import export_ml_model, promote_models, publish_registry
from barcast.jobs.training import train_from_slices
from barcast.market import RAW_VALUE_COLUMNS, VENDOR_FIELDS
from barcast.queries.forecasts import FORECAST_BACKFILL_SQL, PAYLOAD_TO_CHART_JOB_SQL
from barcast.schemas import FORECAST_DOCS, HISTORY_SLICES
from barcast.sources.history import read_history_lines
from barcast.sources.slices import SLICE_NAMES
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_dataframe,
    select_with_duckdb,
    read_table,
)

HEADER = "time,open,high,low,close,volume"


def count_quarantine_reasons(spark, target):
    return Counter(
        row.reason for row in read_table(spark, target, "quarantine").collect()
    )


def read_lines(files):
    return [line for file in sorted(files) for line in file.read_text().splitlines()]


def test_published_feed_replays_in_timeline_order(spark, odd, target):
    publish_feed(odd("vendor_payloads"), target)
    messages = read_published_feed(spark, target).collect()
    sort_keys = [(message.hhmm, message.seq_no) for message in messages]
    assert sort_keys == sorted(sort_keys)
    first_bar = {
        "@timestamp": 1678588200,
        "open": "10.5",
        "high": "99.0",
        "low": "1.25",
        "close": "2",
        "volume": "5",
    }
    assert json.loads(messages[0].body) == {**first_bar, "symbol": "A"}
    assert count_quarantine_reasons(spark, target) == {
        "malformed": 4,
        "no_series": 6,
        "bad_time": 6,
    }


def test_posts_contain_each_latest_bar_once_in_order(odd, odd_dir, target):
    published = publish_posts(odd("vendor_payloads"), target, records_per_post=2)
    posts = published.orderBy("received_at", "post_no").collect()
    assert all(post.n_records == len(json.loads(post.body)) <= 2 for post in posts)
    assert len({post.post_id for post in posts}) == len(posts)
    fields = ("event_time", "symbol", *VENDOR_FIELDS)
    records = [
        (post.received_at, *map(record.get, fields))
        for post in posts
        for record in json.loads(post.body)
    ]
    latest_bars_sql = f"""
        SELECT date_trunc('minute', bar_time) + INTERVAL 1 MINUTE AS due, bar_time::VARCHAR, symbol,
               {", ".join(RAW_VALUE_COLUMNS)}
        FROM settled_payload_bars ORDER BY due, symbol, bar_time"""
    assert records == select_with_duckdb(odd_dir, latest_bars_sql)


def test_history_is_plain_csv_and_rerun_overwrites_only_input_symbols(spark, target):
    def make_slices(*downloads):
        return make_dataframe(
            spark,
            HISTORY_SLICES,
            [(i, *row[:2], NOON, row[2]) for i, row in enumerate(downloads)],
        )

    old = f"{at(-9000)},1.0,2.0,0.5,1.5,3"
    new = f"{at(0)},4.0,6.0,3.0,5.0,"
    downloads = [
        ("A", "year1month10", f"{HEADER}\n{old}"),
        ("A", "year1month2", f"{HEADER}\r\n{new}\r\n"),
    ]
    assemble_histories(
        make_slices(
            *downloads,
            ("B", "year1month1", f"{HEADER}\n{old}"),
            ("B", "year1month2", "No"),
        ),
        target,
    )
    written = read_lines(Path(target).glob("histories/*/symbol=A/*.csv"))
    assert written[0] == HEADER
    assert [line for line in written if line != HEADER] == [new, old]
    assert count_quarantine_reasons(spark, target) == {"unreadable": 1}

    replaced = assemble_histories(make_slices(downloads[1]), target)
    assert_same_rows(replaced.select("symbol", "close_price"), [("A", 5.0), ("B", 1.5)])
    emptied = assemble_histories(make_slices(("B", "year1month1", HEADER)), target)
    assert_same_rows(emptied.select("symbol", "close_price"), [("A", 5.0)])


def test_long_history_preserves_order_across_files(spark, target):
    lines = [f"{at(-minute)},1.0,1.0,1.0,1.0,{minute}" for minute in range(2400)]
    bodies = ("\n".join([HEADER, *month]) for month in batched(lines, 100))
    slices = [
        (i, "A/B", name, NOON, body)
        for i, (name, body) in enumerate(zip(SLICE_NAMES, bodies))
    ]
    assemble_histories(make_dataframe(spark, HISTORY_SLICES, reversed(slices)), target)
    files = list(Path(target).glob("histories/*/*/*.csv"))
    assert len(files) > 1
    assert [line for line in read_lines(files) if line != HEADER] == lines


def test_edge_case_symbols_get_history_and_model(spark, target):
    symbols = [
        "",
        "a b",
        "a+b",
        "100%",
        "\0",
        "..",
        "_x",
        "株" * 100,
        "X" * 300,
        "X" * 5000,
    ]
    body = "\n".join([HEADER, *(f"{at(5 * n)},1,1,1,{n},1" for n in range(20))])
    slices = make_dataframe(
        spark,
        HISTORY_SLICES,
        [(i, symbol, "year1month1", NOON, body) for i, symbol in enumerate(symbols)],
    )
    assert_same_rows(train_from_slices(slices, target).select("symbol"), zip(symbols))
    counts = read_history_lines(spark, f"{target}/histories").groupBy("symbol").count()
    assert_same_rows(counts, [(symbol, 20) for symbol in symbols])
    assert not count_quarantine_reasons(spark, target)


def test_upsert_history_is_idempotent(spark, odd, target):
    first = upsert_history(odd("history_bars"), odd("history_slices"), target)
    second = upsert_history(odd("history_bars"), odd("history_slices"), target)
    assert_same_rows(
        second, first.replace(["inserted", "updated"], "unchanged", "outcome")
    )
    assert count_quarantine_reasons(spark, target) == {"unreadable": 3, "bad_time": 6}


def test_replay_into_index_is_idempotent(spark, odd, target):
    inputs = [
        odd(name)
        for name in (
            "forecast_docs",
            "wire_messages",
            "saved_models",
            "symbol_locations",
        )
    ]
    first = replay_into_index(*inputs, target)
    assert_same_rows(
        replay_into_index(*inputs, target),
        first.replace("inserted", "replaced", "outcome"),
    )
    assert read_table(spark, target, "set_aside").count() == 11


def test_overlapping_backfills_match_full_backfill(odd, odd_dir, target):
    inputs = [
        odd(name) for name in ("history_bars", "saved_models", "symbol_locations")
    ]
    # The first range starts at midnight, five minutes after a bar, and ends on a day boundary.
    early_may = backfill(*inputs, target, date(2023, 5, 1), date(2023, 5, 14))
    assert {
        time.date() for (time,) in early_may.select("original_timestamp").collect()
    } == {
        date(2023, 5, 1),
        date(2023, 5, 14),
    }
    backfill(*inputs, target, last_day=date(2023, 4, 30))
    assert_matches_sql(
        backfill(*inputs, target, first_day=date(2023, 5, 14)),
        FORECAST_BACKFILL_SQL,
        odd_dir,
    )


def test_backfill_deletes_documents_without_source_bars(odd, target):
    history, *lookups = (
        odd(name) for name in ("history_bars", "saved_models", "symbol_locations")
    )
    all_documents = backfill(history, *lookups, target)
    remaining = backfill(
        history.limit(0), *lookups, target, date(2023, 4, 1), date(2023, 5, 14)
    )
    assert_same_rows(
        remaining,
        all_documents.filter(
            ~F.to_date("original_timestamp").between("2023-04-01", "2023-05-14")
        ),
    )


def test_end_to_end_pipeline_is_idempotent(spark, odd, odd_dir, target):
    inputs = [
        odd(name) for name in ("vendor_payloads", "saved_models", "symbol_locations")
    ]
    payloads_to_chart(*inputs, target)
    assert_matches_sql(
        payloads_to_chart(*inputs, target), PAYLOAD_TO_CHART_JOB_SQL, odd_dir
    )
    assert count_quarantine_reasons(spark, target) == {
        "malformed": 4,
        "no_series": 6,
        "bad_time": 6,
        "bad_price": 2,
    }


def test_compact_index_is_idempotent(odd, target):
    compacted = compact_index(odd("forecast_docs"), target).drop("n_copies")
    assert_same_rows(
        compact_index(compacted, target), compacted.withColumn("n_copies", F.lit(1))
    )


def test_exported_fields_match_index_mapping(odd, target):
    export_index(odd("forecast_docs").limit(0), target)
    accepted = export_index(odd("forecast_docs"), target).filter("rejection IS NULL")
    mapping = json.loads(Path(target, "documents", MAPPING_FILE).read_text())[
        "mappings"
    ]["properties"]
    exported = [
        json.loads(line) for line in read_lines(Path(target).glob("documents/*/*.json"))
    ]
    assert len(exported) == accepted.count()
    assert set().union(*exported) == {"doc_id", *mapping}
    assert mapping["location"] == {"type": "geo_point"}


def test_registry_serves_current_models(spark, odd, odd_dir, target):
    publish_registry(odd("saved_models"), target)
    columns = ["symbol", "model_id", "coefficients", "intercept"]
    expected = select_with_duckdb(
        odd_dir, f"SELECT {', '.join(columns)} FROM current_models"
    )
    assert_same_rows(read_table(spark, target, "serving").select(columns), expected)
    assert read_table(spark, target, "quarantine").count() == 16


def test_promotion_serves_lowest_rmse_models(spark, odd, target):
    comparison = promote_models(odd("saved_models"), odd("wire_messages"), target)
    serving = read_table(spark, target, "serving")
    assert_same_rows(
        serving.select("symbol", "rmse"), comparison.groupBy("symbol").min("rmse")
    )


def test_spark_ml_loads_exported_model(odd, target):
    export_ml_model(odd("saved_models"), "BRK-B", target)
    model = LinearRegressionModel.load(f"{target}/BRK-Bmodel")
    assert (model.predict(Vectors.dense(1, 2, 3, 6)), model.getLabelCol()) == (
        12.0,
        "next_close",
    )
    with pytest.raises(LookupError):
        export_ml_model(odd("saved_models"), "LOST", target)


def test_every_location_row_is_loaded_or_quarantined(spark, odd, target):
    loaded = load_locations(odd("symbol_locations"), target)
    assert count_quarantine_reasons(spark, target) == {"no_symbol": 2, "bad_geohash": 9}
    assert (
        loaded.agg(F.sum("n_rows")).first()[0] + 11 == odd("symbol_locations").count()
    )


@pytest.fixture
def four_documents(spark):
    """Return documents for bars at 0, 5, 30 and 60 minutes, each indexed ten minutes later."""
    documents = [
        (m, "A", at(m), at(m + 10), 10.0 + m, 10.0, -float(m), "9q9hr")
        for m in (0, 5, 30, 60)
    ]
    return make_dataframe(spark, FORECAST_DOCS, documents)


def test_charts_apply_processing_time_range_and_bucket_width(four_documents, target):
    charts = publish_charts(four_documents, target, at(10), at(60), bucket_minutes=15)
    expected = [(at(0), 2, 15.0), (at(15), 0, 27.5), (at(30), 1, 40.0)]
    assert_same_rows(charts.select("minute_start", "n_docs", "close_line"), expected)


def test_map_filters_by_bar_time_range(four_documents, target):
    points = publish_map(four_documents, target, at(10), at(60))
    assert_same_rows(points.select("doc_id", "shade"), [(30, 0.0), (60, 1.0)])
