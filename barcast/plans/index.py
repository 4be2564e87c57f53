"""Document index maintenance: lag metrics, reconciliation, deduplication and schema conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import format_iso_timestamp, seconds_between
from barcast.functions.columns import any_of
from barcast.functions.geo import is_geohash
from barcast.functions.values import is_nan_or_infinite
from barcast.market import BAR_KEY, LATENESS_MINUTES
from barcast.operators.joins import join_dimension
from barcast.operators.latest import keep_latest
from barcast.sources.documents import (
    DOCUMENT_KEY,
    DOCUMENT_VALUES,
    INDEX_ORDER,
    get_document_bars,
)
from barcast.sources.locations import filter_valid_locations
from barcast.sources.models import filter_usable_models
from barcast.sources.wire import get_deduplicated_wire_bars

# Field names and types in the search index mapping.
INDEX_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
INDEX_FIELD_TYPES = {
    "original_timestamp": "date",
    "close": "double",
    "symbol": "text",
    "prediction": "double",
    "difference": "double",
    "@timestamp": "date",
    "location": "geo_point",
}
INDEXED_DOCUMENTS = ", ".join(
    f"`{name}` {field_type if field_type == 'double' else 'string'}"
    for name, field_type in INDEX_FIELD_TYPES.items()
)
_INDEX_FIELD_NAMES = {
    "close_price": "close",
    "indexed_at": "@timestamp",
    "geohash": "location",
}


def build_index_mapping() -> dict:
    """Build the request body that creates an index for the exported documents."""
    properties = {
        name: (
            {"type": field_type, "format": INDEX_TIME_FORMAT}
            if field_type == "date"
            else {"type": field_type}
        )
        for name, field_type in INDEX_FIELD_TYPES.items()
    }
    return {"mappings": {"properties": properties}}


def to_index_fields(documents: DataFrame) -> DataFrame:
    return documents.withColumnsRenamed(_INDEX_FIELD_NAMES)


def from_index_fields(documents: DataFrame) -> DataFrame:
    return documents.withColumnsRenamed(
        {field: column for column, field in _INDEX_FIELD_NAMES.items()}
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document and the number of copies for each symbol, bar time and location.

    Documents with a null bar time cannot be identified as duplicates, so all of them are kept.
    """
    keyed = documents.withColumn(
        "_alone", F.when(F.isnull("original_timestamp"), F.col("doc_id"))
    )
    latest = keep_latest(
        keyed, [*DOCUMENT_KEY, "_alone"], INDEX_ORDER, n_copies=F.count("*")
    )
    return latest.select(*documents.columns, "n_copies")


def validate_for_export(documents: DataFrame) -> DataFrame:
    """Format timestamps for the index and add a ``rejection`` reason to documents it would reject."""
    rejection = (
        F.when(any_of(map(is_nan_or_infinite, DOCUMENT_VALUES)), "bad_number")
        .when(F.isnotnull("geohash") & ~is_geohash("geohash"), "bad_location")
        .when(F.isnull("original_timestamp"), "no_time")
    )
    iso_timestamps = (
        format_iso_timestamp(name).alias(name)
        for name in ("original_timestamp", "indexed_at")
    )
    return documents.select(
        "doc_id",
        "symbol",
        *iso_timestamps,
        *DOCUMENT_VALUES,
        "geohash",
        rejection.alias("rejection"),
    )


def compute_indexing_lag(
    documents: DataFrame, threshold_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Summarize the lag between bar time and first indexing, per symbol and day.

    The charts filter documents by processing time but plot them by bar time, so a bar that was indexed on
    another day is missing from its own day's chart. ``n_slow`` counts lags of ``threshold_minutes`` or more.
    """
    lag = seconds_between("original_timestamp", "first_indexed")
    bar_date = F.to_date("original_timestamp")
    return (
        documents.filter("original_timestamp IS NOT NULL")
        .groupBy("symbol", "original_timestamp")
        .agg(F.min("indexed_at").alias("first_indexed"))
        .groupBy("symbol", bar_date.alias("bar_date"))
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(lag >= 60 * threshold_minutes).alias("n_slow"),
            F.count_if(F.to_date("first_indexed") != bar_date).alias("n_other_day"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def reconcile_with_topic(
    documents: DataFrame, messages: DataFrame, models: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count topic bars that are missing from the index or indexed with a stale close, per symbol and day.

    The live job drops late bars and late corrections, so this identifies the days worth replaying. A replay cannot
    fix a symbol that lacks a model or a location; its missing and stale bars count as ``n_beyond_repair`` instead.
    """
    indexed_bars = get_document_bars(documents).select(
        "symbol",
        F.col("original_timestamp").alias("bar_time"),
        F.struct("close_price").alias("indexed"),
    )
    replayable_symbols = (
        filter_usable_models(models)
        .select("symbol")
        .intersect(filter_valid_locations(locations).select("symbol"))
    )
    is_missing = F.isnull("indexed")
    is_replayable = F.isnotnull("equipped")
    is_stale = ~is_missing & ~F.col("indexed.close_price").eqNullSafe(
        F.col("close_price")
    )
    return (
        join_dimension(
            get_deduplicated_wire_bars(messages),
            replayable_symbols.withColumn("equipped", F.lit(True)),
            how="left",
        )
        .join(indexed_bars, list(BAR_KEY), "left")
        .groupBy("symbol", F.to_date("bar_time").alias("bar_date"))
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(is_replayable & is_missing).alias("n_missing"),
            F.count_if(is_replayable & is_stale).alias("n_stale"),
            F.count_if(~is_replayable & (is_missing | is_stale)).alias(
                "n_beyond_repair"
            ),
        )
    )
