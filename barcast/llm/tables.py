"""Readers for the Parquet corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.sizing import MEBIBYTE, core_count, estimate_size_bytes
from barcast.sources.tables import table_path

# Parquet files split only at row group boundaries, so a table with fewer bytes than this per core leaves cores idle.
_REPARTITION_THRESHOLD_BYTES = 4 * MEBIBYTE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = core_count(spark)
    return (
        docs.repartition(n_cores, "doc_id")
        if estimate_size_bytes(docs) < _REPARTITION_THRESHOLD_BYTES * n_cores
        else docs
    )
