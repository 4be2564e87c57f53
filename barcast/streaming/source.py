"""Streaming sources over stored tables: watch a directory, and feed rows to a job in chronological order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from barcast.folders import StorageFolder
from barcast.sinks.stream_table import has_batch_folders
from barcast.sinks.table import Table
from barcast.sources.inputs import conform_to_schema, resolve_parquet_schema
from barcast.sources.tables import needs_repartition, repartition_by_id
from barcast.streaming.inbox import Inbox, Preprocessor, get_max_batch_bytes, unchanged
from barcast.streaming.runner import run, run_concurrently


def read_input_stream(
    spark: SparkSession, path: str, name: str, in_any_order: bool = False
) -> DataFrame:
    """Stream the input table ``name`` from a Parquet file or directory, including files that arrive later.

    Each micro-batch reads all new files, since splitting on file boundaries would not preserve row order.
    Jobs that do not depend on order can set ``in_any_order`` to split a backlog into micro-batches of bounded size.
    """
    if Table(spark, path).exists():
        raise ValueError(
            f"{path} is rewritten rather than appended to, so it can be replayed but not watched"
        )
    folder = StorageFolder(spark, path)
    schema = resolve_parquet_schema(folder, name)
    options = {"recursiveFileLookup": has_batch_folders(folder)}
    rate_limit = (
        {"maxBytesPerTrigger": get_max_batch_bytes(spark)} if in_any_order else {}
    )
    parent, _, basename = path.rstrip("/").rpartition("/")
    # The file source requires a directory or a glob, so a single file is passed as a glob.
    source = path if folder.is_folder() else f"{parent or '.'}/{{{basename}}}"
    stream_df = conform_to_schema(
        spark.readStream.schema(schema)
        .options(**options, **rate_limit)
        .parquet(source),
        name,
    )
    return (
        repartition_by_id(stream_df)
        if needs_repartition(spark.read.schema(schema).parquet(path, **options), name)
        else stream_df
    )


def replay[Result](
    archive_df: DataFrame,
    name: str,
    target: str,
    job: Callable[[DataFrame], Result],
    closing_minutes: int = 0,
    batch: Column | None = None,
    prepare: Preprocessor = unchanged,
) -> Result:
    """Run a streaming job over an archive of the input table ``name``, in order, and return its result.

    Micro-batches are staged under the job's ``target``, so a restart reads the same batches on any cluster.
    They are split by size, or by the integer column ``batch``. With ``closing_minutes``, the feed is closed by a
    heartbeat that many minutes after the last row.
    """
    inbox = Inbox(archive_df, name, target, closing_minutes, prepare)
    inbox.stage(archive_df, 0, batch, is_last=batch is None)
    inbox.close()
    return inbox.work_off(job)


def follow[Result](
    source: DataFrame,
    name: str,
    target: str,
    job: Callable[..., Result],
    closing_minutes: int = 0,
    close: bool = False,
    live: bool = False,
    prepare: Preprocessor = unchanged,
) -> Result:
    """Run a streaming job over a stream of the input table ``name`` whose backlog may be out of order.

    The backlog is sorted and processed in micro-batches of bounded size. ``close`` then closes the feed as in
    :func:`replay`. With ``live``, the job is called again with ``live=True`` and keeps running. Whenever the
    source is then idle, heartbeats advance event time with the wall clock, for at most ``closing_minutes``.
    """
    spark = source.sparkSession
    inbox = Inbox(source, name, target, closing_minutes, prepare)
    run(spark, target, False, intake=source.writeStream.foreachBatch(inbox.stage))
    if close:
        inbox.close()
    result = inbox.work_off(job)
    if not live:
        return result
    ingest_writer = source.writeStream.foreachBatch(inbox.pass_on)
    heartbeat_writer = (
        spark.readStream.format("rate")
        .load()
        .writeStream.foreachBatch(lambda *_: inbox.note_silence())
    )
    ingest_job = partial(
        run, spark, target, True, intake=ingest_writer, clock=heartbeat_writer
    )
    return run_concurrently(
        spark, target, partial(job, inbox.stream(), live=True), ingest_job
    )[0]
