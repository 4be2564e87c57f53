"""Run an operator as a series of materialized steps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barcast.scratch import Materializer, workspace
from barcast.session import configured

_STEP_SETTINGS = {
    # Materialized steps are never recomputed, so their shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each Python operator in a task holds several copies of a batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results to shared storage, where they survive executor loss.

    They are deleted when the ``with`` block exits. Call ``materialize`` inside the block on any result needed afterwards.
    """
    with configured(spark, _STEP_SETTINGS), workspace(spark) as store:
        yield store
