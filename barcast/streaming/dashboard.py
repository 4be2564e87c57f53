"""Streaming jobs that incrementally update the dashboard tables as documents arrive.

Documents are accepted however late they are, so a watermark could never evict any state. The stored tables
hold the state instead: each micro-batch is aggregated independently and upserted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.folders import StorageFolder
from barcast.functions.clock import floor_time
from barcast.functions.moments import MOMENTS_TYPE, aggregate_moments, merge_moments
from barcast.functions.values import squared
from barcast.jobs.index import write_mapping
from barcast.operators.latest import keep_latest
from barcast.operators.projection import with_geohash_cell
from barcast.plans.charts import aggregate_last_values
from barcast.plans.index import validate_for_export, to_index_fields
from barcast.plans.maps import colour_range
from barcast.sinks.keyed_table import KeyedTable
from barcast.sinks.stream_table import StreamTable
from barcast.sources.documents import INDEX_ORDER, filter_geolocated_documents
from barcast.streaming.runner import run

CHART_MINUTES = (
    "symbol string, minute_start timestamp_ntz, indexed_at timestamp_ntz, doc_id bigint, "
    "last_close double, last_prediction double, n_docs bigint"
)
MAP_SITES = (
    "geohash string, indexed_at timestamp_ntz, doc_id bigint, last_symbol string, last_difference double, "
    f"differences {MOMENTS_TYPE}"
)

_MINUTE_KEY = ("symbol", "minute_start")


def refresh_charts(documents: DataFrame, target: str, live: bool = False) -> DataFrame:
    """Upsert the document count and latest values per symbol and minute into the ``series`` table."""
    run(documents.sparkSession, target, live, series=chart_writer(documents, target))
    return read_current_charts(documents.sparkSession, target)


def chart_writer(documents: DataFrame, target: str) -> DataStreamWriter:
    series = _series_table(documents.sparkSession, target)
    by_minute = documents.filter("original_timestamp IS NOT NULL").select(
        "symbol",
        floor_time("original_timestamp", 1).alias("minute_start"),
        *INDEX_ORDER,
        "close_price",
        "prediction",
    )
    return by_minute.writeStream.foreachBatch(
        lambda batch, batch_id: series.upsert(
            aggregate_last_values(batch, _MINUTE_KEY), batch_id
        )
    )


def read_current_charts(spark: SparkSession, target: str) -> DataFrame:
    """Return the per-minute rows that :func:`refresh_charts` has written so far."""
    series = _series_table(spark, target)
    last_indexed_at = F.col("indexed_at").alias("last_indexed_at")
    return series.current().select(
        *_MINUTE_KEY, "n_docs", "last_close", "last_prediction", last_indexed_at
    )


def refresh_map(documents: DataFrame, target: str, live: bool = False) -> DataFrame:
    """Upsert each site's latest difference, and the moments of all its differences, into the ``sites`` table."""
    run(documents.sparkSession, target, live, sites=map_writer(documents, target))
    return read_current_map(documents.sparkSession, target)


def map_writer(documents: DataFrame, target: str) -> DataStreamWriter:
    sites = _site_table(documents.sparkSession, target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = keep_latest(
            batch,
            ["geohash"],
            INDEX_ORDER,
            differences=aggregate_moments(["last_difference"]),
        )
        sites.upsert(updates, batch_id)

    scored = filter_geolocated_documents(documents).filter("difference IS NOT NULL")
    points = scored.select(
        "geohash",
        *INDEX_ORDER,
        F.col("symbol").alias("last_symbol"),
        F.col("difference").alias("last_difference"),
    )
    return points.writeStream.foreachBatch(process_batch)


def read_current_map(spark: SparkSession, target: str) -> DataFrame:
    """Return the sites that :func:`refresh_map` has written so far, with a colour range derived from their moments."""
    sites = _site_table(spark, target).current()
    moments = F.col("differences")
    n = moments["n"]
    mean = moments["mean"][0]
    variance = moments["covariance"][0][0]

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(n * value), F.sum(n))

    # Two-pass variance: take deviations from the overall mean to avoid catastrophic cancellation.
    colours = sites.withColumn("centre", sites.agg(weighted_mean(mean)).scalar()).agg(
        colour_range(
            low=F.min(moments["low"][0]),
            high=F.max(moments["high"][0]),
            mean=F.any_value("centre"),
            deviation=F.sqrt(weighted_mean(variance + squared(mean - F.col("centre")))),
        )
    )
    return (
        with_geohash_cell(sites)
        .withColumn("colours", colours.scalar())
        .select(
            "geohash",
            "lat",
            "lon",
            n.alias("n_docs"),
            "last_symbol",
            "last_difference",
            "colours.*",
        )
    )


def forward_to_index(
    documents: DataFrame,
    target: str,
    index: str,
    connector: str = "es",
    live: bool = False,
) -> None:
    """Stream documents to a search index using its field names; route those it would reject to ``quarantine``.

    ``connector`` is the Spark sink format for the index. Documents are keyed by ``doc_id``, so replaying a
    micro-batch after a crash is idempotent. Before any are sent, the request body that creates the index with the
    correct field types is written to ``_mapping.json`` in ``target``.
    """
    run(
        documents.sparkSession,
        target,
        live,
        **index_writers(documents, target, index, connector),
    )


def index_writers(
    documents: DataFrame, target: str, index: str, connector: str
) -> dict[str, DataStreamWriter]:
    spark = documents.sparkSession
    write_mapping(StorageFolder(spark, target))
    validated = validate_for_export(documents)
    accepted = to_index_fields(validated.filter("rejection IS NULL").drop("rejection"))
    # Disable index auto-creation because dynamic mapping would infer the location field as text.
    options = {
        "path": index,
        "es.mapping.id": "doc_id",
        "es.index.auto.create": "false",
    }
    quarantine = StreamTable(spark, f"{target}/quarantine", validated.schema)
    return {
        "index": accepted.writeStream.format(connector).options(**options),
        "quarantine": quarantine.writer(validated.filter("rejection IS NOT NULL")),
    }


def _series_table(spark: SparkSession, target: str) -> KeyedTable:
    def merge_rows(rows: DataFrame) -> DataFrame:
        return keep_latest(rows, _MINUTE_KEY, INDEX_ORDER, n_docs=F.sum("n_docs"))

    return KeyedTable(spark, f"{target}/series", CHART_MINUTES, merge_rows)


def _site_table(spark: SparkSession, target: str) -> KeyedTable:
    def merge_rows(rows: DataFrame) -> DataFrame:
        return keep_latest(
            rows,
            ["geohash"],
            INDEX_ORDER,
            differences=merge_moments(F.collect_list("differences")),
        )

    return KeyedTable(spark, f"{target}/sites", MAP_SITES, merge_rows)
