"""Build the data for the dashboard's maps: points, cells and tiles, coloured by forecast difference."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import within
from barcast.functions.columns import all_of
from barcast.functions.geo import GEOHASH_ALPHABET, is_geohash, tile_x, tile_y
from barcast.operators.joins import join_dimension
from barcast.operators.latest import top_n_per_key
from barcast.operators.projection import with_geohash_cell
from barcast.plans.charts import in_panel_range
from barcast.sources.documents import filter_geolocated_documents

COLOUR_RANGE_STDDEVS = 3


def colour_range(low: Column, high: Column, mean: Column, deviation: Column) -> Column:
    """Return a struct of ``range_low`` and ``range_high``: the data's min and max, clipped to exclude outliers."""
    max_deviation = F.when(low < high, COLOUR_RANGE_STDDEVS * deviation)
    return F.struct(
        F.greatest(low, mean - max_deviation).alias("range_low"),
        F.least(high, mean + max_deviation).alias("range_high"),
    )


def build_shaded_points(
    documents: DataFrame,
    time_from: datetime | None = None,
    time_to: datetime | None = None,
) -> DataFrame:
    """Build a map point for each document whose bar time is in range, shaded from 0 (green) to 1 (red).

    The colour ramp is inverted: the further a forecast is below the close, the redder its point.
    """
    difference, low, high = map(F.col, ("difference", "range_low", "range_high"))
    points = filter_geolocated_documents(
        documents.filter(within("original_timestamp", time_from, time_to))
    )
    colour_bounds = colour_range(
        F.min(difference),
        F.max(difference),
        F.avg(difference),
        F.stddev_pop(difference),
    )
    shade = F.least(
        F.greatest((high - difference) / (high - low), F.lit(0.0)), F.lit(1.0)
    )
    return (
        with_geohash_cell(points)
        .withColumn("colours", points.agg(colour_bounds).scalar())
        .select("doc_id", "symbol", "lat", "lon", difference, "colours.*")
        .withColumn("shade", F.when(difference.isNotNull() & (low < high), shade))
    )


def summarize_saved_map_sites(panels: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the sites within each saved map's viewport and time range, with their mean difference.

    Each map is exploded to one row per top-level geohash cell it overlaps (at most 32), so documents can be
    matched to time ranges by an equi-join on their first geohash character. They are aggregated once per range,
    however many maps share it, and only the resulting sites are filtered against the exact bounds.
    """
    period = F.struct("time_from", "time_to").alias("period")
    maps = panels.filter("kind = 'map'").select("panel_id", period, "viewport")
    regions = with_geohash_cell(
        maps.withColumn("region", F.explode(F.lit(list(GEOHASH_ALPHABET)))), "region"
    )
    map_regions = regions.filter(
        _intersects_viewport("min_lat", "max_lat", "min_lon", "max_lon")
    ).select("region", *maps.columns)
    points = filter_geolocated_documents(documents).withColumn(
        "region", F.substring("geohash", 1, 1)
    )
    sites = (
        join_dimension(
            points, map_regions.select("region", "period.*").distinct(), ["region"]
        )
        .filter(in_panel_range("original_timestamp"))
        .groupBy("region", "geohash", "time_from", "time_to")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.avg("difference").alias("mean_difference"),
        )
    )
    return (
        join_dimension(
            with_geohash_cell(sites).select("*", period),
            map_regions,
            ["region", "period"],
        )
        .filter(_intersects_viewport("lat", "lat", "lon", "lon"))
        .select(
            "panel_id",
            "geohash",
            "lat",
            "lon",
            "n_docs",
            "n_symbols",
            "mean_difference",
        )
    )


def _intersects_viewport(south: str, north: str, west: str, east: str) -> Column:
    """Check whether a bounding box intersects ``viewport``, which may cross the antimeridian or be unbounded."""
    viewport = F.col("viewport")
    n_wraps = F.ceil((viewport["min_lon"] - F.col(east)) / 360)
    conditions = (
        F.col(north) >= viewport["min_lat"],
        F.col(south) <= viewport["max_lat"],
        F.col(west) + 360.0 * n_wraps <= viewport["max_lon"],
    )
    return all_of(F.coalesce(condition, F.lit(True)) for condition in conditions)


def _difference_totals() -> list[Column]:
    """Return additive aggregates over a site's documents, which can be rolled up to any larger area."""
    return [
        F.count("*").alias("n_docs"),
        F.count("difference").alias("n_scored"),
        F.sum("difference").alias("total"),
    ]


def _mean_difference() -> Column:
    return F.try_divide(F.sum("total"), F.sum("n_scored")).alias("mean_difference")


def summarize_cells(documents: DataFrame, max_precision: int = 5) -> DataFrame:
    """Aggregate counts and differences per geohash cell, at every geohash length up to ``max_precision``."""
    sites = (
        filter_geolocated_documents(documents)
        .groupBy(F.substring("geohash", 1, max_precision).alias("site"), "symbol")
        .agg(
            *_difference_totals(),
            F.min("difference").alias("lowest"),
            F.max("difference").alias("highest")
        )
    )
    cells = (
        sites.withColumn(
            "cell_length", F.explode(F.sequence(F.lit(1), F.length("site")))
        )
        .groupBy(F.left("site", "cell_length").alias("cell"), "cell_length")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.sum("n_scored").alias("n_scored"),
            _mean_difference(),
            F.min("lowest").alias("min_difference"),
            F.max("highest").alias("max_difference"),
        )
    )
    return with_geohash_cell(cells, "cell").select(
        *cells.columns[:2], "lat", "lon", *cells.columns[2:]
    )


def summarize_tiles(documents: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Compute counts and the mean difference for each non-empty web-map tile, from zoom 0 to ``max_zoom``."""
    sites = (
        filter_geolocated_documents(documents)
        .groupBy("geohash")
        .agg(*_difference_totals())
    )
    return (
        with_geohash_cell(sites)
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy(
            "zoom",
            tile_x("lon", "zoom").alias("tile_x"),
            tile_y("lat", "zoom").alias("tile_y"),
        )
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.count("*").alias("n_sites"),
            _mean_difference(),
        )
    )


def sample_points(
    documents: DataFrame, max_per_cell: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_per_cell`` documents per two-character cell, weighted by the inverse sampling fraction.

    Selecting the documents with the smallest hashes gives a uniform, deterministic sample.
    """
    points = documents.filter(is_geohash("geohash")).select(
        "doc_id",
        F.substring("geohash", 1, 2).alias("cell"),
        "symbol",
        "geohash",
        "difference",
    )
    weights = points.groupBy("cell").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(max_per_cell))).alias("weight")
    )
    hash_order = [F.xxhash64("doc_id", F.lit(seed).cast("bigint")), "doc_id"]
    sampled = top_n_per_key(points, ["cell"], hash_order, max_per_cell, "draw_no")
    # The weights are small enough to broadcast: there are at most 32 * 32 + 32 cells.
    return sampled.join(F.broadcast(weights), "cell").select(*points.columns, "weight")
