"""DataFrame size estimates for broadcast, skew and partitioning decisions."""

from pyspark.sql import DataFrame, SparkSession

MEBIBYTE = 1 << 20
MAX_BLOCK_ROWS_SETTING = "spark.barcast.maxBlockRows"

_DEFAULT_MAX_BLOCK_ROWS = 4_000_000
_MIN_BYTES_PER_ROW = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate from file sizes, without running a job. Unknown sizes are treated as huge."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_source_size_bytes(df: DataFrame) -> int:
    """Return the size of the files and caches that ``df`` reads. Unlike the plan estimate, it is not inflated by joins."""
    sources = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def max_block_rows(spark: SparkSession) -> int:
    """Return ``spark.barcast.maxBlockRows``, the maximum number of rows a task should process for one group."""
    return int(spark.conf.get(MAX_BLOCK_ROWS_SETTING, str(_DEFAULT_MAX_BLOCK_ROWS)))


def is_large(df: DataFrame) -> bool:
    """Return False if the whole input fits in a single task, in which case skew detection is unnecessary."""
    return (
        get_source_size_bytes(df) > max_block_rows(df.sparkSession) * _MIN_BYTES_PER_ROW
    )


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or the core count, whichever is greater."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_write_partition_count(
    df: DataFrame, bytes_per_task: int = 64 * MEBIBYTE
) -> int:
    """Return a partition count that uses every core and limits each task to about ``bytes_per_task`` of source data."""
    return max(
        core_count(df.sparkSession), get_source_size_bytes(df) // bytes_per_task + 1
    )
