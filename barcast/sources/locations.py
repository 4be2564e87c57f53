"""Reading and validation of each symbol's map locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.geo import is_geohash

LOCATION_CSV_SCHEMA = "symbol string, location string"


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the locations CSV file, which has a header row. Blank lines are skipped."""
    return spark.read.csv(path, LOCATION_CSV_SCHEMA, header=True).withColumnRenamed(
        "location", "geohash"
    )


def filter_valid_locations(locations: DataFrame) -> DataFrame:
    """Return the rows with a symbol and a valid geohash. Duplicates are preserved."""
    return locations.filter(F.isnotnull("symbol") & is_geohash("geohash")).select(
        "symbol", "geohash"
    )


def get_rejected_locations(locations: DataFrame) -> DataFrame:
    """Return the rows with a missing symbol or an invalid geohash, along with the rejection reason."""
    reason = F.when(F.isnull("symbol"), "no_symbol").when(
        ~is_geohash("geohash"), "bad_geohash"
    )
    return locations.select("symbol", "geohash", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
