"""Saved linear models: one row per version of a symbol's model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.clock import to_exchange_time
from barcast.functions.paths import extract_from_file_path
from barcast.functions.values import is_finite
from barcast.market import PRICES
from barcast.operators.latest import keep_latest
from barcast.schemas import MODEL_PARAMS

SAVE_ORDER = ("saved_at", "model_id")

# Schemas of the files that Spark ML writes for a LinearRegressionModel.
_ML_PARAM_TYPES = {
    "labelCol": "string",
    "regParam": "double",
    "elasticNetParam": "double",
    "maxIter": "int",
}
ML_PARAMS = (
    "struct<"
    + ", ".join(f"{name}: {data_type}" for name, data_type in _ML_PARAM_TYPES.items())
    + ">"
)
_ML_METADATA_SCHEMA = (
    f"timestamp bigint, paramMap {ML_PARAMS}, defaultParamMap {ML_PARAMS}"
)
_ML_DATA_SCHEMA = "intercept double, coefficients struct<size: int, indices: array<int>, values: array<double>>"


def is_usable() -> Column:
    """Check that a model has one finite coefficient per price and a finite intercept. Never null."""
    coefficients = (F.get("coefficients", i) for i in range(len(PRICES)))
    return F.size("coefficients").eqNullSafe(len(PRICES)) & is_finite(
        "intercept", *coefficients
    )


def filter_usable_models(models: DataFrame) -> DataFrame:
    return models.filter(is_usable()).select(
        "symbol", *SAVE_ORDER, "coefficients", "intercept"
    )


def get_serving_models(models: DataFrame) -> DataFrame:
    """Return the most recently saved usable model for each symbol."""
    return keep_latest(filter_usable_models(models), ["symbol"], SAVE_ORDER)


def read_ml_models(spark: SparkSession, path: str) -> DataFrame:
    """Read all Spark ML models saved as ``<path>/<SYMBOL>model`` into saved-model rows, in one scan.

    A folder that contains only metadata produces an unusable row with null coefficients.
    """
    symbol = extract_from_file_path(r"([^/]*)model/[a-z]+/[^/]*$").alias("symbol")
    metadata = spark.read.json(f"{path}/*model/metadata", _ML_METADATA_SCHEMA).select(
        "*", symbol
    )
    model_data = spark.read.schema(_ML_DATA_SCHEMA).parquet(
        path, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    params = (
        F.coalesce(f"paramMap.{name}", f"defaultParamMap.{name}")
        for name in _ML_PARAM_TYPES
    )
    return metadata.join(model_data.select("*", symbol), "symbol", "left").select(
        F.xxhash64("symbol", "timestamp").alias("model_id"),
        "symbol",
        to_exchange_time(F.timestamp_millis("timestamp")).alias("saved_at"),
        _to_dense_array(F.col("coefficients")).alias("coefficients"),
        "intercept",
        F.struct(*params).cast(MODEL_PARAMS).alias("params"),
    )


def _to_dense_array(vector: Column) -> Column:
    """Convert a stored ML vector to a dense array. Sparse vectors have ``indices`` and store only non-zero values."""
    values_by_index = F.map_from_arrays(vector["indices"], vector["values"])
    dense_values = F.transform(
        F.sequence(F.lit(0), vector["size"] - 1),
        lambda i: F.coalesce(values_by_index[i], F.lit(0.0)),
    )
    return F.when(vector["indices"].isNull(), vector["values"]).otherwise(dense_values)
