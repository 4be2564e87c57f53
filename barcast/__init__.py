"""Price bar forecasting on Spark: ingestion, per-symbol training, live scoring and dashboard feeds."""

__version__ = "0.1.0"
