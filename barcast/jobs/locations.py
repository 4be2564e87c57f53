"""Job that loads the location file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.projection import with_geohash_cell
from barcast.sinks.table import Table
from barcast.sources.locations import get_rejected_locations, filter_valid_locations


def load_locations(locations: DataFrame, target: str) -> DataFrame:
    """Write each symbol's distinct locations and geohash cells to ``locations``, and invalid rows to ``quarantine``."""
    spark = locations.sparkSession
    location_counts_df = (
        filter_valid_locations(locations)
        .groupBy("symbol", "geohash")
        .agg(F.count("*").alias("n_rows"))
    )
    with Table(spark, f"{target}/quarantine").publishing(
        get_rejected_locations(locations)
    ):
        return (
            Table(spark, f"{target}/locations")
            .publish(with_geohash_cell(location_counts_df))
            .read()
        )
