"""Readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.sizing import MEBIBYTE, core_count, estimate_size_bytes
from barcast.schemas import INPUT_TABLES

# Per-core size below which scanning a raw text table leaves cores idle. Parquet files are only
# split at row group boundaries, and a single row group can hold many large bodies.
_REPARTITION_THRESHOLD_BYTES = {
    "wire_messages": 2 * MEBIBYTE,
    "vendor_payloads": 4 * MEBIBYTE,
    "shipper_posts": 4 * MEBIBYTE,
    "history_slices": 4 * MEBIBYTE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of the input table ``name``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, repartitioning if needed so that parsing uses all cores."""
    df = read_table(spark, table_path(data_dir, name), name)
    return repartition_by_id(df) if needs_repartition(df, name) else df


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def needs_repartition(df: DataFrame, name: str) -> bool:
    """Check whether a table is expensive to parse but too small for its scan to use all cores."""
    return name in _REPARTITION_THRESHOLD_BYTES and estimate_size_bytes(
        df
    ) < _REPARTITION_THRESHOLD_BYTES[name] * core_count(df.sparkSession)


def repartition_by_id(df: DataFrame) -> DataFrame:
    """Hash-partition by ID (the first column) into one partition per core."""
    return df.repartition(core_count(df.sparkSession), df.columns[0])
