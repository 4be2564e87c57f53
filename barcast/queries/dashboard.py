"""Queries for the dashboard's charts and maps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.locations import load_locations
from barcast.plans import charts, maps
from barcast.queries.definitions import with_shared_ctes
from barcast.scratch import create_scratch_folder
from barcast.sources.tables import load, load_all, table_path
from barcast.streaming.dashboard import refresh_charts, refresh_map
from barcast.streaming.source import read_input_stream

# The dashboard's default time range.
SAVED_FROM = datetime(2023, 6, 12, 10, 30)
SAVED_TO = datetime(2023, 6, 12, 20, 0)

_IN_SAVED_RANGE = f"BETWEEN TIMESTAMP '{SAVED_FROM}' AND TIMESTAMP '{SAVED_TO}'"
_NEWEST = "ORDER BY indexed_at DESC, doc_id DESC"
_LAST_VALUES = f"first(close_price {_NEWEST}) AS last_close, first(prediction {_NEWEST}) AS last_prediction"
_COLOUR_RANGE = """
    greatest(min(difference) OVER (), avg(difference) OVER () - 3 * stddev_pop(difference) OVER ()) AS range_low,
    least(max(difference) OVER (), avg(difference) OVER () + 3 * stddev_pop(difference) OVER ()) AS range_high"""


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "forecast_docs")


def _read_document_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_stream(
        spark, table_path(data_dir, "forecast_docs"), "forecast_docs", in_any_order=True
    )


def dashboard_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted close per symbol and minute for the default time range."""
    return charts.build_chart_series(
        _load_documents(spark, data_dir), SAVED_FROM, SAVED_TO
    )


def _interpolation_sql(column: str, time: str = "minute_start") -> str:
    known_point = f"CASE WHEN {column} IS NOT NULL THEN [epoch({time}), {column}] END IGNORE NULLS"
    prev_point = f"(lag({known_point}) OVER series)"
    next_point = f"(lead({known_point}) OVER series)"
    slope = f"({next_point}[2] - {prev_point}[2]) / ({next_point}[1] - {prev_point}[1])"
    return f"coalesce({column}, {prev_point}[2] + {slope} * (epoch({time}) - {prev_point}[1]))"


DASHBOARD_CHART_JOB_SQL = with_shared_ctes(f"""
    WITH occupied AS (
        SELECT symbol, date_trunc('minute', original_timestamp) AS minute_start, count(*) AS n, {_LAST_VALUES}
        FROM finite_documents WHERE original_timestamp IS NOT NULL AND indexed_at {_IN_SAVED_RANGE} GROUP BY ALL),
    spine AS (
        SELECT symbol, unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
        FROM occupied GROUP BY symbol)
    SELECT symbol, minute_start, coalesce(n, 0) AS n_docs, last_close, last_prediction,
           {_interpolation_sql("last_close")} AS close_line, {_interpolation_sql("last_prediction")} AS prediction_line
    FROM spine LEFT JOIN occupied USING (symbol, minute_start)
    WINDOW series AS (PARTITION BY symbol ORDER BY minute_start)
""")


def panel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values per time bucket for all saved charts."""
    return panel_lines(spark, data_dir).drop("close_line", "prediction_line")


_PANEL_BUCKETS = rf"""
    WITH words AS (
        SELECT *, unnest(list_distinct(regexp_split_to_array(lower(symbol), '[^\pL\p{{Nd}}]'))) AS word
        FROM finite_documents WHERE original_timestamp IS NOT NULL),
    occupied AS (
        SELECT panel_id, to_minutes(bucket_minutes) AS width, count(*) AS n, {_LAST_VALUES},
               time_bucket(to_minutes(bucket_minutes), original_timestamp, TIMESTAMP '1970-01-01') AS bucket_start
        FROM dashboard_panels JOIN words ON word = lower(symbol_query)
        WHERE kind = 'chart' AND symbol_query <> '' AND bucket_minutes > 0
          AND indexed_at BETWEEN coalesce(time_from, indexed_at) AND coalesce(time_to, indexed_at)
        GROUP BY ALL),
    spine AS (
        SELECT panel_id, unnest(generate_series(min(bucket_start), max(bucket_start), width)) AS bucket_start
        FROM occupied GROUP BY panel_id, width)
    SELECT panel_id, bucket_start, coalesce(n, 0) AS n_docs, last_close, last_prediction
    FROM spine LEFT JOIN occupied USING (panel_id, bucket_start)
"""
PANEL_SERIES_SQL = with_shared_ctes(_PANEL_BUCKETS)


def panel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series for all saved charts, filling empty buckets by linear interpolation."""
    return charts.build_saved_chart_series(
        *load_all(spark, data_dir, "dashboard_panels", "forecast_docs")
    )


PANEL_LINES_SQL = with_shared_ctes(f"""
    SELECT *, {_interpolation_sql("last_close", "bucket_start")} AS close_line,
           {_interpolation_sql("last_prediction", "bucket_start")} AS prediction_line
    FROM ({_PANEL_BUCKETS}) WINDOW series AS (PARTITION BY panel_id ORDER BY bucket_start)
""")


def stream_chart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-minute chart values from the document stream."""
    return refresh_charts(
        _read_document_stream(spark, data_dir), create_scratch_folder(spark)
    )


STREAM_CHART_REFRESH_SQL = with_shared_ctes(f"""
    SELECT symbol, date_trunc('minute', original_timestamp) AS minute_start, count(*) AS n_docs, {_LAST_VALUES},
           max(indexed_at) AS last_indexed_at
    FROM finite_documents WHERE original_timestamp IS NOT NULL GROUP BY ALL
""")


def location_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each symbol's valid geohashes into bounding boxes and centre points."""
    return load_locations(
        load(spark, data_dir, "symbol_locations"), create_scratch_folder(spark)
    )


LOCATION_POINTS_SQL = with_shared_ctes("""
    SELECT symbol, geohash, count(*) AS n_rows, min_lat, max_lat, min_lon, max_lon, lat, lon
    FROM valid_locations JOIN cells USING (geohash) GROUP BY ALL
""")


def dashboard_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map point, shaded by forecast error, for each geolocated document in the default time range."""
    return maps.build_shaded_points(
        _load_documents(spark, data_dir), SAVED_FROM, SAVED_TO
    )


DASHBOARD_MAP_JOB_SQL = with_shared_ctes(f"""
    SELECT doc_id, symbol, lat, lon, difference, {_COLOUR_RANGE},
           CASE WHEN difference IS NOT NULL AND min(difference) OVER () < max(difference) OVER ()
                THEN least(greatest((range_high - difference) / (range_high - range_low), 0), 1) END AS shade
    FROM located_documents JOIN cells USING (geohash) WHERE original_timestamp {_IN_SAVED_RANGE}
""")


def panel_viewport_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate documents by location within each saved map's viewport and time range."""
    return maps.summarize_saved_map_sites(
        *load_all(spark, data_dir, "dashboard_panels", "forecast_docs")
    )


PANEL_VIEWPORT_POINTS_SQL = with_shared_ctes("""
    SELECT panel_id, geohash, lat, lon, count(*) AS n_docs, count(DISTINCT symbol) AS n_symbols,
           avg(difference) AS mean_difference
    FROM located_documents JOIN cells USING (geohash) JOIN dashboard_panels
        ON original_timestamp BETWEEN coalesce(time_from, '-infinity') AND coalesce(time_to, 'infinity')
    WHERE kind = 'map' AND lat BETWEEN coalesce(viewport.min_lat, -90) AND coalesce(viewport.max_lat, 90)
      AND coalesce(ceil((viewport.min_lon - lon) / 360) <= floor((viewport.max_lon - lon) / 360), true)
    GROUP BY ALL
""")


def map_cell_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast errors per geohash cell at five precision levels."""
    return maps.summarize_cells(_load_documents(spark, data_dir))


MAP_CELL_ROLLUP_SQL = with_shared_ctes("""
    SELECT c.geohash AS cell, cell_length, lat, lon, count(*) AS n_docs, count(DISTINCT symbol) AS n_symbols,
           count(difference) AS n_scored, avg(difference) AS mean_difference,
           min(difference) AS min_difference, max(difference) AS max_difference
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS cell_length FROM located_documents) d
    JOIN cells c ON c.geohash = left(d.geohash, cell_length)
    WHERE length(d.geohash) >= cell_length GROUP BY ALL
""")


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document and location counts and mean forecast error per web map tile at zoom levels 0 to 10."""
    return maps.summarize_tiles(_load_documents(spark, data_dir))


MAP_TILE_COUNTS_SQL = with_shared_ctes("""
    WITH placed AS (
        SELECT *, pow(2, zoom) AS n, floor(n * (lon + 180) / 360) AS x,
               floor(n * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS y
        FROM (SELECT *, unnest(range(11))::INTEGER AS zoom FROM located_documents JOIN cells USING (geohash)))
    SELECT zoom, least(greatest(x, 0), n - 1)::INTEGER AS tile_x, least(greatest(y, 0), n - 1)::INTEGER AS tile_y,
           count(*) AS n_docs, count(DISTINCT geohash) AS n_sites, avg(difference) AS mean_difference
    FROM placed GROUP BY ALL
""")


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of at most 100 points per region, with sampling weights."""
    return maps.sample_points(_load_documents(spark, data_dir))


def stream_map_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each location's latest forecast error and the colour range from the document stream."""
    return refresh_map(
        _read_document_stream(spark, data_dir), create_scratch_folder(spark)
    )


STREAM_MAP_REFRESH_SQL = with_shared_ctes(f"""
    SELECT geohash, lat, lon, count(*) AS n_docs, first(symbol {_NEWEST}) AS last_symbol,
           first(difference {_NEWEST}) AS last_difference, range_low, range_high
    FROM (SELECT *, {_COLOUR_RANGE} FROM located_documents WHERE difference IS NOT NULL)
    JOIN cells USING (geohash) GROUP BY ALL
""")
