"""The model store, written by training and read by serving: one model per symbol, with train and test metrics."""

import logging
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.clock import timestamp_ntz_literal
from barcast.market import EXCHANGE_ZONE
from barcast.schemas import MODEL_PARAMS, SAVED_MODELS
from barcast.sinks.table import Table, column_types
from barcast.sources.models import is_usable

STORED_MODELS = (
    f"{SAVED_MODELS}, n_examples bigint, loss double, converged boolean, "
    "train_rmse double, n_test bigint, test_rmse double, naive_rmse double"
)

_MAX_SYMBOLS_IN_WARNING = 20

log = logging.getLogger(__name__)


def as_saved_models(
    fitted_models: DataFrame, label_col: str, saved_at: Column
) -> DataFrame:
    """Add the saved-model metadata columns to fitted models. The solver is direct, so ``max_iter`` is null."""
    params = F.struct(
        F.lit(label_col), "reg_param", "elastic_net_param", F.lit(None)
    ).cast(MODEL_PARAMS)
    return fitted_models.withColumns(
        {
            "model_id": F.xxhash64("symbol", saved_at),
            "saved_at": saved_at,
            "params": params,
        }
    )


def save_models(fitted_models: DataFrame, path: str, label_col: str) -> DataFrame:
    """Upsert fitted models into the store by symbol and return the newly stored rows.

    A failed fit is also stored, but does not replace the symbol's usable model, which continues to serve.
    """
    saved_at = timestamp_ntz_literal(
        datetime.now(ZoneInfo(EXCHANGE_ZONE)).replace(tzinfo=None)
    )
    models = as_saved_models(fitted_models, label_col, saved_at)
    columns = column_types(STORED_MODELS)
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in columns.items()
        if name not in models.columns
    }
    rows = models.select(
        *(missing_columns.get(name, F.col(name)).alias(name) for name in columns)
    )
    store = Table(fitted_models.sparkSession, path)
    if store.exists():
        store.merge(rows, _merge_models)
    else:
        store.publish(rows)
    return store.read().filter(F.col("saved_at") == saved_at)


def _merge_models(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    fit_status = fresh.select("symbol", is_usable().alias("succeeded"))
    should_retain = F.isnull("succeeded") | (is_usable() & ~F.col("succeeded"))
    return fresh.unionByName(
        stored.join(fit_status, "symbol", "left")
        .filter(should_retain)
        .drop("succeeded")
    )


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return Table(spark, path).read()


def report_unconverged(models: DataFrame) -> DataFrame:
    """Return the symbols of stored models that did not converge, logging a warning with the first few, if any."""
    unconverged = models.filter("NOT converged").select("symbol")
    if sample_symbols := [
        symbol for (symbol,) in unconverged.take(_MAX_SYMBOLS_IN_WARNING)
    ]:
        log.warning(
            "%d models did not converge, among them %s",
            unconverged.count(),
            ", ".join(sample_symbols),
        )
    return unconverged
