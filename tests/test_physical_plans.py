"""Tests for physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest

from barcast.plans.forecasts import build_forecast_documents
from barcast.queries.catalogue import QUERIES
from barcast.session import configured
from barcast.sources.locations import filter_valid_locations
from barcast.sources.wire import get_deduplicated_wire_bars
from tests.support import LARGE_INPUT_SETTINGS, physical_plan


@pytest.fixture
def plan_of(spark, odd_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: physical_plan(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "score_bars",
        "feed_reconciliation",
        "saved_model_rmse",
        "forecast_horizon_errors",
        "walk_forward_backtest",
        "rolling_error_drift",
        "residual_outliers",
        "panel_series",
        "panel_viewport_points",
    ],
)
def test_no_cartesian_product_forced_broadcast_single_partition_or_python_udf(
    spark, plan_of, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "CartesianProduct|Broadcast|SinglePartition|BatchEvalPython", plan_of(name)
        )


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_SETTINGS], ids=["small", "huge"])
def test_scoring_scans_and_decodes_topic_once_without_python_udfs(
    spark, plan_of, settings
):
    with configured(spark, settings):
        plan = plan_of("score_bars")
    assert plan.count("split(") == 1
    assert plan.count("wire_messages.parquet") == 1
    assert plan.count('"@timestamp":') == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "time"),
    [
        ("dashboard_chart_job", "indexed_at"),
        ("dashboard_map_job", "original_timestamp"),
    ],
)
def test_time_range_filters_are_pushed_down(plan_of, name, time):
    assert re.search(
        rf"PushedFilters: [^\]]*GreaterThanOrEqual\({time}[^\]]*LessThanOrEqual\({time}",
        plan_of(name),
    )


def test_counting_bars_skips_price_parsing(plan_of):
    assert "split(" not in plan_of("approx_heavy_symbols")


def test_minute_timeline_computes_row_numbers_separately_from_collect_list(
    spark, odd_dir
):
    plan = (
        QUERIES["minute_timeline"](spark, odd_dir)._jdf.queryExecution().optimizedPlan()
    )
    list_plan, numbering_plan = (
        plan.child().children().apply(side).toString() for side in range(2)
    )
    assert "collect_list" in list_plan and "Window" not in list_plan
    assert "Window" in numbering_plan and "collect_list" not in numbering_plan


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<difference:double,geohash:string>" in plan_of(
        "map_tile_counts"
    )


@pytest.mark.parametrize(
    "name", ["worst_forecasts", "map_point_sample", "score_preview"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_self_join_scans_topic_once(odd):
    bars = get_deduplicated_wire_bars(odd("wire_messages"))
    documents = build_forecast_documents(
        bars, odd("saved_models"), filter_valid_locations(odd("symbol_locations"))
    )
    documents.collect()
    final_plan = physical_plan(documents).partition("== Initial Plan ==")[0]
    assert final_plan.count('"@timestamp":') == 1
