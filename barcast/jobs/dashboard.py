"""Jobs that build the dashboard's charts and map for a time range. Omit either bound for an open-ended range."""

from datetime import datetime

from pyspark.sql import DataFrame

from barcast.plans.charts import build_chart_series
from barcast.plans.maps import build_shaded_points
from barcast.sinks.table import Table


def publish_charts(
    documents: DataFrame,
    target: str,
    time_from: datetime | None = None,
    time_to: datetime | None = None,
    bucket_minutes: int = 1,
) -> DataFrame:
    """Write the actual and predicted close per symbol and time bucket to ``charts``, filtered by processing time."""
    series = build_chart_series(documents, time_from, time_to, bucket_minutes)
    return Table(documents.sparkSession, f"{target}/charts").publish(series).read()


def publish_map(
    documents: DataFrame,
    target: str,
    time_from: datetime | None = None,
    time_to: datetime | None = None,
) -> DataFrame:
    """Write a shaded map point for each document to ``points``, filtered by bar time."""
    points = build_shaded_points(documents, time_from, time_to)
    return Table(documents.sparkSession, f"{target}/points").publish(points).read()
