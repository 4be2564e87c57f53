"""End-to-end streaming pipeline: shipper, forecasts, index and dashboard, each reading the previous stage's output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.folders import StorageFolder
from barcast.functions.clock import from_instant
from barcast.market import PRICES, DEFAULT_TIMING, Timing
from barcast.operators.latest import keep_latest
from barcast.plans.index import INDEXED_DOCUMENTS, from_index_fields
from barcast.schemas import LIVE_DOCUMENTS
from barcast.sinks.stream_table import StreamTable
from barcast.sources.documents import as_indexed_documents
from barcast.sources.wire import ARRIVAL_ORDER
from barcast.streaming.dashboard import (
    chart_writer,
    read_current_charts,
    index_writers,
    map_writer,
)
from barcast.streaming.event_time import (
    is_heartbeat,
    pair_versions,
    quarantine_writer,
    get_on_time_bars,
)
from barcast.streaming.feed import RELAYED_MESSAGES, relay_writers
from barcast.streaming.forecasts import build_live_documents
from barcast.streaming.runner import for_each_batch, run_chained_queries


def run_live_chain(
    posts: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    target: str,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Run all stages from the shipper's posts to the dashboard concurrently, and return the chart values.

    The stages write their tables to the subfolders ``shipper``, ``forecasts``, ``index`` and ``dashboard``. Bars are
    deduplicated to their latest on-time version, so there is one document per symbol, time and location. The index is
    a folder of JSON Lines files that use the field formats of the index mapping.
    """
    spark = posts.sparkSession
    dashboard_path = f"{target}/dashboard"
    index_path = f"{target}/index"
    messages = StreamTable(spark, f"{target}/shipper/messages", RELAYED_MESSAGES)
    documents = StreamTable(spark, f"{target}/forecasts/documents", LIVE_DOCUMENTS)
    StorageFolder(spark, index_path).make("documents")
    indexed = from_index_fields(
        spark.readStream.json(f"{index_path}/documents", INDEXED_DOCUMENTS)
    )
    # Without a processing time, indexed_at falls back to the bar time, so each minute shows its latest bar.
    dashboard_docs = as_indexed_documents(indexed.drop("indexed_at"))
    stages = {
        "shipper": relay_writers(posts, f"{target}/shipper"),
        "forecasts": {
            "documents": _forecast_writer(
                messages.follow(), models, locations.distinct(), documents, timing
            ),
            "quarantine": quarantine_writer(
                messages.follow(), f"{target}/forecasts", timing
            ),
        },
        "index": index_writers(
            as_indexed_documents(documents.follow()),
            index_path,
            f"{index_path}/documents",
            "json",
        ),
        "dashboard": {
            "series": chart_writer(dashboard_docs, dashboard_path),
            "sites": map_writer(dashboard_docs, dashboard_path),
        },
    }
    writers = {
        f"{stage}_{name}": writer
        for stage, queries in stages.items()
        for name, writer in queries.items()
    }
    run_chained_queries(spark, target, live, **writers)
    charts = read_current_charts(spark, dashboard_path).drop("last_indexed_at")
    return charts.withColumnsRenamed(
        {"last_close": "close_price", "last_prediction": "prediction"}
    )


def _forecast_writer(
    messages: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    documents: StreamTable,
    timing: Timing,
) -> DataStreamWriter:
    # Relayed message IDs are hashes, so use (post_id, record_no) to break ties in arrival time.
    sequenced = messages.withColumn(
        "message_id", F.when(~is_heartbeat(), F.struct("post_id", "record_no"))
    )
    bars = get_on_time_bars(sequenced, timing, [0, timing.bar_minutes])
    deduplicated = keep_latest(
        bars, ["symbol", "event_time", "lead"], ARRIVAL_ORDER
    ).select(
        "symbol",
        from_instant("event_time").alias("bar_time"),
        "lead",
        *PRICES,
        F.lit(1).alias("n_copies"),
    )

    def process_batch(finalized: DataFrame, batch_id: int) -> None:
        documents.append(
            build_live_documents(
                pair_versions(finalized).drop("n_copies"), models, locations
            ),
            batch_id,
        )

    return for_each_batch(deduplicated, process_batch)
