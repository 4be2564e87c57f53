"""Maintenance queries for the document index."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.index import compact_index, export_index, replay_into_index
from barcast.plans.index import compute_indexing_lag, reconcile_with_topic
from barcast.queries.definitions import (
    sql_forecast,
    sql_is_geohash,
    sql_iso_text,
    with_shared_ctes,
)
from barcast.scratch import create_scratch_folder
from barcast.sources.tables import load, load_all


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full topic, upsert its documents into the index and return the merged result."""
    input_dfs = load_all(
        spark,
        data_dir,
        "forecast_docs",
        "wire_messages",
        "saved_models",
        "symbol_locations",
    )
    return replay_into_index(*input_dfs, create_scratch_folder(spark))


INDEX_UPSERT_SQL = with_shared_ctes(f"""
    WITH existing AS (
        SELECT symbol, original_timestamp, geohash, struct_pack(close_price, prediction, difference) AS held
        FROM forecast_docs WHERE original_timestamp IS NOT NULL AND {sql_is_geohash("geohash")}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY symbol, original_timestamp, geohash ORDER BY indexed_at DESC, doc_id DESC)),
    incoming AS (
        SELECT b.symbol, b.bar_time AS original_timestamp, geohash,
               struct_pack(close_price := b.close_price, prediction := {sql_forecast("a", "m")},
                           difference := {sql_forecast("a", "m")} - b.close_price) AS fresh
        FROM settled_wire_bars b JOIN current_models m USING (symbol)
        JOIN (SELECT DISTINCT * FROM valid_locations) USING (symbol)
        LEFT JOIN settled_wire_bars a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES)
    SELECT symbol, original_timestamp, geohash, unnest(coalesce(fresh, held)),
           CASE WHEN held IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept' ELSE 'replaced' END AS outcome
    FROM existing FULL JOIN incoming USING (symbol, original_timestamp, geohash)
""")


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the index by removing duplicate documents created by replays."""
    return compact_index(
        load(spark, data_dir, "forecast_docs"), create_scratch_folder(spark)
    )


INDEX_COMPACTION_SQL = with_shared_ctes("""
    SELECT *, 1::BIGINT AS n_copies FROM forecast_docs WHERE original_timestamp IS NULL
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY symbol, original_timestamp, geohash)
    FROM forecast_docs WHERE original_timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, original_timestamp, geohash ORDER BY indexed_at DESC, doc_id DESC)
""")


def index_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report indexing lag per symbol and day, and count bars indexed on another day, which miss their day's chart."""
    return compute_indexing_lag(load(spark, data_dir, "forecast_docs"))


INDEX_LAG_REPORT_SQL = with_shared_ctes("""
    WITH bars AS (
        SELECT symbol, original_timestamp::DATE AS bar_date, min(indexed_at)::DATE AS index_date,
               (epoch_us(min(indexed_at)) - epoch_us(original_timestamp)) / 1e6 AS lag
        FROM forecast_docs WHERE original_timestamp IS NOT NULL GROUP BY symbol, original_timestamp)
    SELECT symbol, bar_date, count(*) AS n_bars, count(*) FILTER (lag >= 600) AS n_slow,
           count(*) FILTER (index_date <> bar_date) AS n_other_day,
           avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
    FROM bars GROUP BY ALL
""")


def index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's bars that are missing or stale in the index, per symbol and day."""
    input_dfs = load_all(
        spark,
        data_dir,
        "forecast_docs",
        "wire_messages",
        "saved_models",
        "symbol_locations",
    )
    return reconcile_with_topic(*input_dfs)


INDEX_RECONCILIATION_SQL = with_shared_ctes("""
    WITH compared AS (
        SELECT b.symbol, bar_time, doc_id IS NULL AS missing, d.close_price IS DISTINCT FROM b.close_price AS differs,
               b.symbol IN (SELECT symbol FROM current_models JOIN valid_locations USING (symbol)) AS equipped
        FROM settled_wire_bars b LEFT JOIN document_bars d ON d.symbol = b.symbol AND original_timestamp = bar_time)
    SELECT symbol, bar_time::DATE AS bar_date, count(*) AS n_bars, count(*) FILTER (equipped AND missing) AS n_missing,
           count(*) FILTER (equipped AND differs AND NOT missing) AS n_stale,
           count(*) FILTER (differs AND NOT equipped) AS n_beyond_repair
    FROM compared GROUP BY ALL
""")


def index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid documents in the index format and return every document with its rejection reason, if any."""
    return export_index(
        load(spark, data_dir, "forecast_docs"), create_scratch_folder(spark)
    )


INDEX_EXPORT_SQL = with_shared_ctes(f"""
    SELECT doc_id, symbol, {sql_iso_text("original_timestamp")} AS original_timestamp,
           {sql_iso_text("indexed_at")} AS indexed_at, close_price, prediction, difference, geohash,
           CASE WHEN NOT (isfinite(close_price) AND isfinite(prediction) AND isfinite(difference)) THEN 'bad_number'
                WHEN geohash IS NOT NULL AND NOT {sql_is_geohash("geohash")} THEN 'bad_location'
                WHEN original_timestamp IS NULL THEN 'no_time' END AS rejection
    FROM forecast_docs
""")
