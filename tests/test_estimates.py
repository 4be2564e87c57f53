"""Test that sketches, samples and splits stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.functions.clock import add_minutes, timestamp_ntz_literal
from barcast.plans.accuracy import estimate_error_quantiles
from barcast.plans.examples import random_split
from barcast.plans.maps import sample_points
from barcast.plans.topic import estimate_distinct_bars
from barcast.queries import accuracy, dashboard, topic, training
from barcast.schemas import FORECAST_DOCS, WIRE_MESSAGES
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    make_dataframe,
    select_with_duckdb,
    make_wire_body,
)

RANK_ERROR = 0.001


def assert_quantiles(quantiles, probabilities, values):
    values = np.array(values)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        assert (values < quantile - 1e-9).mean() <= probability + RANK_ERROR
        assert (values <= quantile + 1e-9).mean() >= probability - RANK_ERROR


def test_arrival_delays(spark, odd_dir):
    delays_sql = """
        SELECT date_trunc('hour', arrived_at), topic_partition, list((epoch_us(arrived_at) - epoch_us(bar_time)) / 1e6)
        FROM wire_bars GROUP BY ALL"""
    expected = {
        (hour, partition): values
        for hour, partition, values in select_with_duckdb(odd_dir, delays_sql)
    }
    for hour, partition, n_bars, n_late, *quantiles in topic.approx_arrival_delay(
        spark, odd_dir
    ).collect():
        values = expected.pop((hour, partition))
        assert (n_bars, n_late) == (len(values), sum(value >= 600 for value in values))
        assert_quantiles(quantiles, (0.5, 0.95, 0.99), values)
    assert not expected


def test_error_quantiles(spark, odd_dir):
    expected = dict(
        select_with_duckdb(
            odd_dir,
            "SELECT symbol, list(abs(difference)) FROM scored_bars GROUP BY ALL",
        )
    )
    for symbol, n_scored, *quantiles in accuracy.approx_error_quantiles(
        spark, odd_dir
    ).collect():
        values = expected.pop(symbol)
        assert n_scored == len(values)
        assert_quantiles(quantiles, (0.5, 0.9, 0.99), values)
    assert not expected


def test_error_quantiles_beyond_sketch_capacity(spark):
    errors = np.random.default_rng(1).standard_cauchy(30_000).tolist()
    documents = [
        (i, "A", at(i), at(i), 1.0, 1.0, error, None) for i, error in enumerate(errors)
    ]
    _, _, *quantiles = estimate_error_quantiles(
        make_dataframe(spark, FORECAST_DOCS, documents)
    ).first()
    assert_quantiles(quantiles, (0.5, 0.9, 0.99), np.abs(errors))


def test_distinct_bar_count_is_exact_at_low_cardinality(spark, odd_dir):
    expected_sql = """
        SELECT grain, date_trunc(grain, bar_time), count(*), count(DISTINCT symbol), count(DISTINCT (symbol, bar_time))
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM wire_bars) GROUP BY ALL"""
    assert_same_rows(
        topic.approx_distinct_bars(spark, odd_dir),
        select_with_duckdb(odd_dir, expected_sql),
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    message_rows = [
        (i, None, 0, NOON, make_wire_body(f"S{i // 2}", at(i % 2), 1.0))
        for i in range(50_000)
    ]
    messages = make_dataframe(spark, WIRE_MESSAGES, message_rows)
    estimates = estimate_distinct_bars(messages).drop("n_messages").collect()
    assert [row[-2:] for row in estimates] == [
        pytest.approx((25_000, 50_000), rel=0.03)
    ] * 2
    assert_same_rows(
        estimate_distinct_bars(messages.union(messages).repartition(3)).drop(
            "n_messages"
        ),
        estimates,
    )


def test_map_sample_preserves_documents_and_weights_sum_to_cell_counts(spark, odd_dir):
    geolocated_sql = """
        SELECT doc_id, left(d.geohash, 2), d.symbol, d.geohash, d.difference
        FROM forecast_docs d SEMI JOIN located_documents USING (doc_id)"""
    documents = {row[0]: row for row in select_with_duckdb(odd_dir, geolocated_sql)}
    cell_counts = Counter(cell for _, cell, *_ in documents.values())
    sample = dashboard.map_point_sample(spark, odd_dir).collect()

    assert max(cell_counts.values()) > 100
    assert Counter(row.cell for row in sample) == {
        cell: min(count, 100) for cell, count in cell_counts.items()
    }
    assert_same_rows(
        sample,
        [
            (*documents.pop(row.doc_id), max(cell_counts[row.cell] / 100, 1.0))
            for row in sample
        ],
    )


def test_map_sample_is_uniform_and_deterministic(spark):
    documents = make_dataframe(
        spark,
        FORECAST_DOCS,
        [(i, "A", NOON, at(i), 1.0, 1.0, 0.0, "9q9hr") for i in range(5000)],
    )
    sample = sample_points(documents).collect()
    assert np.mean([row.doc_id for row in sample]) == pytest.approx(2500, abs=500)
    assert_same_rows(sample_points(documents.orderBy(F.desc("doc_id"))), sample)


def test_split_covers_all_bars_and_keeps_duplicates_together(spark, odd_dir):
    split = training.training_split(spark, odd_dir).collect()
    bars = select_with_duckdb(
        odd_dir, "SELECT bar_id, symbol, bar_time FROM stored_bars"
    )
    assert_same_rows((row[:-1] for row in split), bars)
    holdout_flags = defaultdict(set)
    for row in split:
        holdout_flags[row.symbol, row.bar_time].add(row.held_out)
    assert {frozenset(flags) for flags in holdout_flags.values()} == {
        frozenset([True]),
        frozenset([False]),
    }


def test_split_holds_out_20_percent_and_is_stable_when_bars_are_added(spark):
    bars = spark.range(40_000).toDF("bar_id")
    bars = bars.withColumns(
        {
            "symbol": F.lit("A"),
            "bar_time": add_minutes(timestamp_ntz_literal(NOON), 5 * F.col("bar_id")),
        }
    )
    assert random_split(bars).filter("held_out").count() == pytest.approx(8000, abs=250)
    older_bars = bars.limit(1000).withColumn("bar_id", -F.col("bar_id"))
    assert (
        random_split(older_bars)
        .drop("bar_id")
        .exceptAll(random_split(bars).drop("bar_id"))
        .isEmpty()
    )
