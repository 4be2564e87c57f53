"""Jobs that repair, compact and export the document index. Each writes the ``documents`` table."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.folders import StorageFolder
from barcast.functions.geo import is_geohash
from barcast.operators.latest import keep_latest
from barcast.plans.forecasts import build_forecast_documents
from barcast.plans.index import (
    validate_for_export,
    deduplicate_documents,
    from_index_fields,
    build_index_mapping,
    to_index_fields,
)
from barcast.schemas import DOCUMENTS
from barcast.sinks.table import Table
from barcast.sinks.upsert import AUDIT_SCHEMA, upsert
from barcast.sources.documents import DOCUMENT_KEY, INDEX_ORDER
from barcast.sources.locations import filter_valid_locations
from barcast.sources.wire import get_deduplicated_wire_bars

MAPPING_FILE = "_mapping.json"


def replay_into_index(
    documents: DataFrame,
    messages: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    target: str,
) -> DataFrame:
    """Upsert documents for all bars in the topic, including late ones, into a table seeded from ``documents``.

    The upsert key is symbol, bar time and location; existing documents with an incomplete key go to ``set_aside``.
    Returns every document with its ``outcome`` for this run: inserted, replaced or kept.
    """
    spark = documents.sparkSession
    partition_cols = {"bar_date": F.to_date("original_timestamp")}
    documents_table = Table(spark, f"{target}/documents", partition_by="bar_date")
    documents_table.create(f"{DOCUMENTS}, bar_date date, {AUDIT_SCHEMA}")

    has_key = F.isnotnull("original_timestamp") & is_geohash("geohash")
    initial_df = keep_latest(documents.filter(has_key), DOCUMENT_KEY, INDEX_ORDER)
    incoming_df = build_forecast_documents(
        get_deduplicated_wire_bars(messages),
        models,
        filter_valid_locations(locations).distinct(),
    )
    with Table(spark, f"{target}/set_aside").publishing(documents.filter(~has_key)):
        merged_df = upsert(
            documents_table,
            incoming_df.withColumns(partition_cols),
            DOCUMENT_KEY,
            initial_df.withColumns(partition_cols),
        ).drop(*partition_cols)
    return merged_df.replace(["updated", "unchanged"], "replaced", "outcome")


def compact_index(documents: DataFrame, target: str) -> DataFrame:
    """Deduplicate replayed documents and publish the result. Readers see the previous version until it completes."""
    return (
        Table(documents.sparkSession, f"{target}/documents")
        .publish(deduplicate_documents(documents))
        .read()
    )


def export_index(documents: DataFrame, target: str) -> DataFrame:
    """Export the documents that pass index validation as JSON Lines, alongside the index mapping.

    Rejected documents go to ``quarantine``. Returns the union of both outputs, read back from the files.
    """
    spark = documents.sparkSession
    validated_df = validate_for_export(documents)
    accepted_df = to_index_fields(
        validated_df.filter("rejection IS NULL").drop("rejection")
    )

    export_table = Table(spark, f"{target}/documents", file_format="json").create(
        accepted_df.schema
    )
    write_mapping(export_table.folder)
    quarantine_table = Table(spark, f"{target}/quarantine")
    with quarantine_table.publishing(validated_df.filter("rejection IS NOT NULL")):
        export_table.publish(accepted_df)
    return from_index_fields(export_table.read()).unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )


def write_mapping(folder: StorageFolder) -> None:
    """Write the create-index request body to ``folder`` if the file does not already exist."""
    if not folder.has(MAPPING_FILE):
        folder.create_text(MAPPING_FILE, json.dumps(build_index_mapping(), indent=2))
