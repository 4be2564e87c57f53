"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barcast.folders import StorageFolder
from barcast.operators.sizing import is_large
from barcast.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _get_checkpoint_folder(spark).new_temporary_folder("barcast")


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back, for results that are used more than once."""
    return _materialize_in_folder(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose output is deleted when the ``with`` block exits."""
    with _get_checkpoint_folder(spark).temporary_folder("barcast") as folder:
        yield partial(_materialize_in_folder, folder)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if its input is large, so size statistics are accurate and group counts are cheap."""
    return materialize(rows) if is_large(rows) else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of a ``with`` block. Lost cache blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_folder(spark: SparkSession) -> StorageFolder:
    """The folder that ``spark.checkpoint.dir`` names. Only a session on a single machine may leave the setting out."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.gettempdir()
    return StorageFolder(spark, checkpoint_dir)


def _materialize_in_folder(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/rows-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
