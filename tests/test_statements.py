"""Tests that every query expressible in SQL matches its DuckDB reference query."""

import pytest

from barcast.queries.catalogue import QUERIES, get_reference_sql
from barcast.session import configured
from tests.support import LARGE_INPUT_SETTINGS, assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

QUERIES_WITH_HOT_KEYS = [
    "feed_publish_job",
    "stream_payload_changes",
    "wire_quarantine",
    "training_examples",
    "model_registry_publish",
    "model_promotion",
    "forecast_vs_actual",
    "forecast_across_gaps",
    "stream_error_monitor",
    "stream_model_swap",
    "rolling_error_drift",
    "forecast_band_coverage",
    "panel_series",
    "panel_viewport_points",
]


def assert_query_matches_sql(spark, query_name, data_dir):
    query = QUERIES[query_name]
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_HOT_KEYS)
def test_matches_sql_with_salted_joins_and_split_groups(spark, odd_dir, name):
    with configured(spark, LARGE_INPUT_SETTINGS):
        assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "history_assembly_job",
        "history_upsert",
        "model_training_job",
        "train_pooled_fallback",
        "payload_to_chart_job",
        "live_forecast_job",
        "stream_map_refresh",
        "dashboard_map_job",
        "index_export",
        "tick_grid",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0
