"""Forecast documents as stored in the search index: one per bar, location and replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.geo import is_geohash
from barcast.functions.values import finite_or_null
from barcast.operators.latest import keep_latest

INDEX_ORDER = ("indexed_at", "doc_id")
DOCUMENT_KEY = ("symbol", "original_timestamp", "geohash")
DOCUMENT_VALUES = ("close_price", "prediction", "difference")


def as_indexed_documents(documents: DataFrame) -> DataFrame:
    """Cast the timestamps of forecast documents and add an ID hashed from symbol, bar time and location.

    The ID is deterministic, so a correction or rerun overwrites the indexed document instead of duplicating it.
    Batch documents have no processing time, so ``indexed_at`` defaults to their bar time.
    """
    indexed_at_col = (
        "indexed_at" if "indexed_at" in documents.columns else "original_timestamp"
    )
    bar_time = F.col("original_timestamp").cast("timestamp_ntz")
    return documents.withColumns(
        {
            "doc_id": F.xxhash64("symbol", bar_time, "geohash"),
            "original_timestamp": bar_time,
            "indexed_at": F.col(indexed_at_col).cast("timestamp_ntz"),
        }
    )


def get_document_bars(documents: DataFrame) -> DataFrame:
    """Return one row per symbol and bar time from the latest document, with non-finite values set to null."""
    keys = ["symbol", "original_timestamp"]
    values = (finite_or_null(name).alias(name) for name in DOCUMENT_VALUES)
    valid_documents = documents.filter(
        "symbol IS NOT NULL AND original_timestamp IS NOT NULL"
    )
    latest = keep_latest(
        valid_documents.select(*keys, *INDEX_ORDER, *values), keys, INDEX_ORDER
    )
    return latest.select(
        *keys, F.to_date("original_timestamp").alias("bar_date"), *DOCUMENT_VALUES
    )


def get_scored_bars(documents: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_document_bars` with a non-null forecast difference."""
    return get_document_bars(documents).filter("difference IS NOT NULL")


def filter_geolocated_documents(documents: DataFrame) -> DataFrame:
    """Return documents with a valid geohash, including duplicates. A non-finite ``difference`` is set to null."""
    return documents.filter(is_geohash("geohash")).withColumn(
        "difference", finite_or_null("difference")
    )
