"""Time series of actual and predicted close prices for the dashboard charts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import (
    floor_time,
    time_bucket_index,
    time_bucket_start,
    within,
)
from barcast.functions.values import finite_or_null
from barcast.operators.buckets import fill_gaps
from barcast.operators.joins import join_dimension
from barcast.operators.latest import keep_latest
from barcast.sources.documents import DOCUMENT_VALUES, INDEX_ORDER

_LINE_SOURCE_COLUMNS = {
    "close_line": "last_close",
    "prediction_line": "last_prediction",
}


def aggregate_last_values(
    documents: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Return each bucket's ``n_docs`` and its latest document's close and prediction (null if not finite)."""
    values = documents.select(
        *bucket_keys,
        *INDEX_ORDER,
        finite_or_null("close_price").alias("last_close"),
        finite_or_null("prediction").alias("last_prediction"),
    )
    return keep_latest(values, bucket_keys, INDEX_ORDER, n_docs=F.count("*"))


def build_chart_series(
    documents: DataFrame,
    time_from: datetime | None = None,
    time_to: datetime | None = None,
    bucket_minutes: int = 1,
) -> DataFrame:
    """Build each symbol's chart series from the documents indexed in a time range, interpolating empty buckets."""
    filtered = documents.filter(
        within("indexed_at", time_from, time_to) & F.isnotnull("original_timestamp")
    )
    bucketed = filtered.withColumn(
        "slot", time_bucket_index("original_timestamp", bucket_minutes)
    )
    return _interpolate_buckets(
        bucketed,
        ["symbol"],
        time_bucket_start("slot", bucket_minutes).alias("minute_start"),
    )


def aggregate_latest_bar_values(documents: DataFrame) -> DataFrame:
    """Aggregate newly created documents to a count and the latest bar's values per symbol and minute."""
    minute_keys = ["symbol", "minute_start"]
    bucketed = documents.withColumn(
        "minute_start", floor_time("original_timestamp", 1)
    ).drop("geohash")
    latest = keep_latest(
        bucketed, minute_keys, ["original_timestamp"], n_docs=F.count("*")
    )
    return latest.select(*minute_keys, "n_docs", *DOCUMENT_VALUES)


def in_panel_range(time_column: str) -> Column:
    """Check whether ``time_column`` is within a panel's time range, treating null bounds as unbounded."""
    return F.col(time_column).between(
        F.coalesce("time_from", time_column), F.coalesce("time_to", time_column)
    )


def build_saved_chart_series(panels: DataFrame, documents: DataFrame) -> DataFrame:
    """Build the interpolated series for all saved charts, each with its own search term, time range and bucket width.

    As in full-text search, a term matches any alphanumeric token of a symbol, case-insensitively, so
    "b" matches "BRK-B". Tokenizing the symbols turns the search into an equi-join.
    """
    charts = panels.filter(
        "kind = 'chart' AND symbol_query != '' AND bucket_minutes > 0"
    ).select(
        F.lower("symbol_query").alias("word"),
        "panel_id",
        "time_from",
        "time_to",
        "bucket_minutes",
    )
    tokens = F.array_distinct(
        F.split(F.lower(F.regexp_replace("symbol", r"[^\p{L}\p{Nd}]", " ")), " ")
    )
    tokenized = documents.filter("original_timestamp IS NOT NULL").withColumn(
        "word", F.explode(tokens)
    )
    matched = join_dimension(tokenized, charts, ["word"]).filter(
        in_panel_range("indexed_at")
    )
    bucketed = matched.withColumn(
        "slot", time_bucket_index("original_timestamp", "bucket_minutes")
    )
    bucket_start = time_bucket_start("slot", "bucket_minutes").alias("bucket_start")
    return _interpolate_buckets(
        bucketed, ["panel_id", "bucket_minutes"], bucket_start
    ).drop("bucket_minutes")


def _interpolate_buckets(
    bucketed: DataFrame, keys: Sequence[str], bucket_start: Column
) -> DataFrame:
    """Return every bucket of each series with its document count, last values and interpolated values."""
    aggregated = aggregate_last_values(bucketed, [*keys, "slot"]).drop(*INDEX_ORDER)
    return fill_gaps(aggregated, keys, _LINE_SOURCE_COLUMNS).select(
        *keys,
        bucket_start,
        F.coalesce("n_docs", F.lit(0)).alias("n_docs"),
        *_LINE_SOURCE_COLUMNS.values(),
        *_LINE_SOURCE_COLUMNS,
    )
