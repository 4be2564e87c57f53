"""Jobs that select the serving model for each symbol and export models in Spark ML format."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.latest import keep_latest
from barcast.plans.models import compare_versions, build_version_history
from barcast.sinks.table import Table
from barcast.sources.models import ML_PARAMS, SAVE_ORDER, is_usable
from barcast.sources.wire import get_deduplicated_wire_bars


def publish_registry(models: DataFrame, target: str) -> DataFrame:
    """Publish all saved model versions to ``versions``, and each symbol's current version to ``serving``.

    Unusable models go to ``quarantine``. Returns the ``versions`` table.
    """
    spark = models.sparkSession
    versions_df = (
        Table(spark, f"{target}/versions").publish(build_version_history(models)).read()
    )
    Table(spark, f"{target}/quarantine").publish(
        versions_df.filter("status = 'unusable'").select(models.columns)
    )
    Table(spark, f"{target}/serving").publish(
        versions_df.filter("status = 'current'").drop("status", "replaced_at")
    )
    return versions_df


def promote_models(models: DataFrame, messages: DataFrame, target: str) -> DataFrame:
    """Evaluate every model version on the topic's bars and publish the best per symbol to ``serving``.

    Returns the ``comparison`` table, which holds the metrics for all versions.
    """
    spark = models.sparkSession
    metrics_df = compare_versions(models, get_deduplicated_wire_bars(messages))
    comparison_df = Table(spark, f"{target}/comparison").publish(metrics_df).read()
    Table(spark, f"{target}/serving").publish(
        comparison_df.filter("promoted").drop("promoted")
    )
    return comparison_df


def export_ml_model(models: DataFrame, symbol: str, target: str) -> None:
    """Export a symbol's current model to ``<SYMBOL>model`` in the format ``LinearRegressionModel.load`` reads."""
    current_df = keep_latest(
        models.filter((F.col("symbol") == symbol) & is_usable()), ["symbol"], SAVE_ORDER
    )
    if current_df.isEmpty():
        raise LookupError(f"{symbol!r} has no usable model")
    metadata_df = current_df.select(
        F.lit("org.apache.spark.ml.regression.LinearRegressionModel").alias("class"),
        F.unix_millis(F.current_timestamp()).alias("timestamp"),
        F.lit(models.sparkSession.version).alias("sparkVersion"),
        F.concat(F.lit("LinearRegression_"), F.hex("model_id")).alias("uid"),
        F.struct("params.*").cast(ML_PARAMS).alias("paramMap"),
        F.struct(F.lit("features").alias("featuresCol")).alias("defaultParamMap"),
    )
    coefficients = array_to_vector(F.col("coefficients")).alias("coefficients")
    model_data_df = current_df.select(
        "intercept", coefficients, F.lit(1.0).alias("scale")
    )
    metadata_df.repartition(1).write.json(f"{target}/{symbol}model/metadata")
    model_data_df.repartition(1).write.parquet(f"{target}/{symbol}model/data")
