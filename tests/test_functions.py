"""Test column expressions for timestamps, numeric parsing, geohashes and statistical moments."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.functions import clock
from barcast.functions.geo import is_geohash, tile_x, tile_y
from barcast.functions.moments import model_rmse, aggregate_moments, merge_moments
from barcast.functions.values import parse_price, parse_volume
from barcast.operators.projection import with_geohash_cell
from barcast.session import configured
from tests.support import make_dataframe

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30, 7, 250_999)


def assert_function_outputs(spark, function, input_type, cases):
    df = make_dataframe(spark, f"value {input_type}", [(value,) for value in cases])
    assert dict(df.select("value", function("value")).collect()) == cases


def test_parse_price_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -2 ": -2.0, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "0x10",
        "1,5",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    assert_function_outputs(
        spark, parse_price, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_volume_accepts_only_32_bit_integers(spark):
    valid = {"007": 7, " +3 ": 3, "-2147483648": -(2**31)}
    assert_function_outputs(
        spark,
        parse_volume,
        "string",
        valid | dict.fromkeys(["", "1.0", "1e3", "2147483648", "1\n"]),
    )


def test_parse_time_requires_exact_format(spark):
    valid = {
        text: datetime.fromisoformat(text)
        for text in ("2023-03-12 02:30:07", "2024-02-29 23:59:59")
    }
    invalid = [
        "2023-02-29 12:00:00",
        "2023-06-13 24:00:00",
        "2023-06-13 12:00:60",
        "2023-6-13 12:00:00",
        "2023-06-13",
    ]
    assert_function_outputs(
        spark, clock.parse_time, "string", valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize("zone", ["America/New_York", "UTC", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, zone):
    cases = [
        (clock.format_iso_timestamp("time"), "2023-03-12T02:30:07.250Z"),
        (clock.epoch_seconds("time"), 1678588207),
        (clock.floor_time("time", 60), datetime(2023, 3, 12, 2)),
        (clock.add_minutes("time", -35), DST_GAP_TIMESTAMP.replace(hour=1, minute=55)),
        (clock.hhmm("time", 20), 220),
        (clock.from_instant(clock.to_instant("time")), DST_GAP_TIMESTAMP),
        (clock.from_epoch_seconds(F.lit(1678588207.250999)), DST_GAP_TIMESTAMP),
    ]
    expressions, expected = zip(*cases)
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            make_dataframe(spark, "time timestamp_ntz", [(DST_GAP_TIMESTAMP,)])
            .select(*expressions)
            .first()
            == expected
        )


def test_buckets_before_1970_round_down(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1969, 12, 31, 23, 55)
    }
    assert_function_outputs(
        spark, lambda time: clock.floor_time(time, 5), "timestamp_ntz", cases
    )


def test_geohash_validation_is_strict(spark):
    cases = {"0": True, "z" * 12: True} | dict.fromkeys(
        [None, "", "z" * 13, "EZS42", "ezs4a", "ezs42\n"], False
    )
    assert_function_outputs(spark, is_geohash, "string", cases)


def test_known_geohash_decodes_to_expected_coordinates_and_tile(spark):
    cell_df = with_geohash_cell(make_dataframe(spark, "geohash string", [("ezs42",)]))
    actual = cell_df.select(
        "lat", "lon", tile_x("lon", F.lit(10)), tile_y("lat", F.lit(10))
    ).first()
    assert tuple(actual) == pytest.approx((42.60498, -5.60303, 496, 377), abs=1e-5)


def test_merged_moments_and_model_rmse_match_numpy(spark):
    values = np.random.default_rng(3).normal(1e6, 2, (50, 2))
    df = make_dataframe(
        spark,
        "part int, x double, y double",
        [(i // 15, *row) for i, row in enumerate(values.tolist())],
    )
    partial_moments_df = df.groupBy("part").agg(
        aggregate_moments(["x", "y"]).alias("moments")
    )
    merged_df = partial_moments_df.agg(
        merge_moments(F.collect_list("moments")).alias("moments")
    )
    model_df = merged_df.withColumns(
        {"coefficients": F.lit([0.5]), "intercept": F.lit(5e5)}
    )
    moments, rmse = model_df.select("moments", model_rmse("moments")).first()

    assert (moments.n, moments.low, moments.high) == (
        50,
        values.min(axis=0).tolist(),
        values.max(axis=0).tolist(),
    )
    assert np.array(moments.covariance) == pytest.approx(np.cov(values.T, bias=True))
    assert rmse == pytest.approx(
        np.sqrt(np.mean((5e5 + 0.5 * values[:, 0] - values[:, 1]) ** 2))
    )
