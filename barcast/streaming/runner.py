"""Start, await and stop the queries of a streaming job."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barcast.folders import StorageFolder
from barcast.operators.sizing import core_count
from barcast.scratch import cached
from barcast.session import CODEGEN_CACHE_SETTINGS, configured, is_local
from barcast.sinks.stream_table import StreamTable

TRIGGER_INTERVAL = "5 seconds"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_FILESYSTEM_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)

# All settings here are defaults; values already set on the session take precedence.
STREAM_SETTINGS = {
    **CODEGEN_CACHE_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are cached too briefly for compression to pay off.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Every poll for dropped rows reads all retained progress updates.
    "spark.sql.streaming.numRecentProgressUpdates": "20",
    # Session windows are keyed by symbol alone, so hot keys must be merged within each partition before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# For long-running queries. A query that is restarted for each chunk of a backlog writes full state snapshots instead,
# since every restart would otherwise replay the changelogs of the earlier chunks.
CHANGELOG_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

# For checkpoints on a mounted file system, where the default manager spawns a shell for every rename and
# Hadoop already keeps a checksum of each file.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": _FILESYSTEM_CHECKPOINT_MANAGER,
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 5
_CATCH_UP_INTERVAL = "200 milliseconds"

# A query copies the session config when it starts, so only one job at a time may override it to start queries.
_query_start_lock = Lock()

log = logging.getLogger(__name__)


def run(
    spark: SparkSession, target: str, live: bool, **writers: DataStreamWriter
) -> None:
    """Run named queries concurrently until all terminate, each with its own checkpoint under ``target``.

    Without ``live`` they terminate after processing the input available at startup. If one fails, the
    others are stopped and its error is raised.
    """
    trigger = {"processingTime": TRIGGER_INTERVAL} if live else {"availableNow": True}
    with _running_queries(spark, target, trigger, writers) as queries:
        last_checked_batch_ids = dict.fromkeys(queries, -1)
        while queries:
            for name, query in list(queries.items()):
                if query.awaitTermination(_POLL_SECONDS):
                    del queries[name]
                last_checked_batch_ids[name] = _log_watermark_drops(
                    name, query, after=last_checked_batch_ids[name]
                )


def run_chained_queries(
    spark: SparkSession, target: str, live: bool, **writers: DataStreamWriter
) -> None:
    """Like :func:`run`, for queries listed in dependency order. Without ``live``, they stop once caught up."""
    if live:
        run(spark, target, live, **writers)
        return
    with _running_queries(
        spark, target, {"processingTime": _CATCH_UP_INTERVAL}, writers
    ) as queries:
        for query in queries.values():
            query.processAllAvailable()


def stop(spark: SparkSession, target: str) -> None:
    """Stop the queries of all jobs at or under ``target``, unblocking the calls that started them."""
    for query in spark.streams.active:
        if (query.name or "").startswith(f"{target}/"):
            query.stop()


def run_concurrently[Result](
    spark: SparkSession, target: str, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run live jobs with targets under ``target`` concurrently. When one returns or fails, the others are stopped."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            wait(futures, return_when=FIRST_COMPLETED)
        finally:
            while wait(futures, timeout=0.2).not_done:
                stop(spark, target)
    return [future.result() for future in futures]


@contextmanager
def _running_queries(
    spark: SparkSession,
    target: str,
    trigger: dict,
    writers: dict[str, DataStreamWriter],
) -> Iterator[dict[str, StreamingQuery]]:
    queries: dict[str, StreamingQuery] = {}
    try:
        with (
            _query_start_lock,
            configured(spark, _stream_settings(spark, target, trigger)),
        ):
            for name, writer in writers.items():
                named_writer = writer.queryName(f"{target}/{name}").trigger(**trigger)
                queries[name] = named_writer.start(
                    checkpointLocation=f"{target}/checkpoints/{name}"
                )
        yield queries
    finally:
        for query in queries.values():
            query.stop()


def _log_watermark_drops(name: str, query: StreamingQuery, after: int) -> int:
    """Warn about rows dropped by a watermark since batch id ``after``, and return the last batch id checked.

    Only on-time bars reach a watermark, so rows are dropped only if the source delivers them out of arrival order.
    """
    new_batches = [
        batch
        for batch in query.recentProgress
        if batch.batchId > after and batch.numInputRows
    ]
    for batch in new_batches:
        if n_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in batch.stateOperators
        ):
            log.warning(
                "%s dropped %d rows in batch %d that came out of arrival order",
                name,
                n_dropped,
                batch.batchId,
            )
    return new_batches[-1].batchId if new_batches else after


def _stream_settings(spark: SparkSession, target: str, trigger: dict) -> dict[str, str]:
    defaults = STREAM_SETTINGS | (
        MOUNTED_FOLDER_SETTINGS if StorageFolder(spark, target).is_mounted() else {}
    )
    if "availableNow" not in trigger:
        defaults |= CHANGELOG_SETTINGS
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        # Every shuffle partition has its own state stores, and a single machine gains nothing from 200 of each.
        settings[_PARTITIONS_SETTING] = str(
            min(int(spark.conf.get(_PARTITIONS_SETTING)), core_count(spark))
        )
    return settings


def run_append_job(
    stream_df: DataFrame, target: str, table_name: str, live: bool
) -> DataFrame:
    """Run a single query that appends ``stream_df`` to ``table_name``, and return the table's contents."""
    table = StreamTable(
        stream_df.sparkSession, f"{target}/{table_name}", stream_df.schema
    )
    run(stream_df.sparkSession, target, live, **{table_name: table.writer(stream_df)})
    return table.read()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    count_first: bool = True,
) -> DataStreamWriter:
    """Return a writer that computes and caches each micro-batch, and passes non-empty ones to ``process_batch``.

    State only advances if a batch is fully computed, even when its output was already written before a restart. The
    cached batch is a regular DataFrame, so it can use adaptive query execution, which stateful streams disable.
    Stateless streams can skip that pass with ``count_first=False``; ``process_batch`` then receives empty batches too.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not count_first or batch_df.count():
                with configured(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(handle_batch)
