"""Projections whose columns are expensive to compute."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.columns import alias_columns
from barcast.functions.geo import decode_cell_extent, geohash_bits


def select_with_pushdown_barrier(
    df: DataFrame, passthrough: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Select ``passthrough`` and the new ``columns``, preventing downstream filters from recomputing them.

    Predicate pushdown moves a filter below a projection by inlining the definition of every column it
    references, so filtering on six decoded fields would parse the same JSON at least six more times.
    Filters on generator output are not pushed down, so the new columns are routed through a generator.
    """
    return df.select(*passthrough, *alias_columns(columns)).select(
        *passthrough, F.inline(F.array(F.struct(*columns)))
    )


def with_geohash_cell(df: DataFrame, geohash: str = "geohash") -> DataFrame:
    """Add the bounds (``min_lat`` to ``max_lon``) and centre (``lat``, ``lon``) of a valid geohash."""
    with_bits = df.withColumn("_bits", geohash_bits(geohash))
    south, west, height, width = map(
        F.col, ("min_lat", "min_lon", "lat_extent", "lon_extent")
    )
    return select_with_pushdown_barrier(
        with_bits, df.columns, decode_cell_extent(geohash, "_bits")
    ).select(
        *df.columns,
        south,
        (south + height).alias("max_lat"),
        west,
        (west + width).alias("max_lon"),
        (south + height / 2).alias("lat"),
        (west + width / 2).alias("lon"),
    )
