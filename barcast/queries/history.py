"""Queries over downloaded history slices and stored history bars."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.history import assemble_histories, upsert_history
from barcast.plans import history
from barcast.queries.definitions import with_shared_ctes
from barcast.scratch import create_scratch_folder
from barcast.sources.tables import load, load_all


def history_assembly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each symbol's 24 slices into one CSV history with line numbers."""
    return assemble_histories(
        load(spark, data_dir, "history_slices"), create_scratch_folder(spark)
    )


HISTORY_ASSEMBLY_JOB_SQL = with_shared_ctes("""
    SELECT l.symbol, row_number() OVER (PARTITION BY l.symbol ORDER BY slice_no, place) AS line_no, l.slice_name,
           time_text, open_price, high_price, low_price, close_price, volume
    FROM slice_lines l JOIN chosen_slices USING (slice_id)
""")


def history_slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slice coverage per symbol so that an interrupted download can resume."""
    return history.compute_slice_coverage(load(spark, data_dir, "history_slices"))


HISTORY_SLICE_COVERAGE_SQL = with_shared_ctes("""
    WITH wanted AS (
        SELECT symbol, unnest((SELECT list(slice_name) FROM slice_names)) AS slice_name
        FROM (SELECT DISTINCT symbol FROM history_slices)),
    downloads AS (SELECT symbol, slice_name, count(*) AS n FROM history_slices GROUP BY ALL)
    SELECT symbol, slice_name, coalesce(n, 0) AS n_downloads, slice_id, len(data_lines) AS n_lines,
           CASE WHEN n IS NULL THEN 'missing' WHEN slice_id IS NULL THEN 'unreadable'
                WHEN n_lines = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM wanted LEFT JOIN downloads USING (symbol, slice_name) LEFT JOIN chosen_slices USING (symbol, slice_name)
""")


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded slices into the stored history and return the merged result."""
    return upsert_history(
        *load_all(spark, data_dir, "history_bars", "history_slices"),
        create_scratch_folder(spark)
    )


HISTORY_UPSERT_SQL = with_shared_ctes("""
    WITH incoming AS (
        SELECT symbol, bar_time, struct_pack(open_price, high_price, low_price, close_price, volume) AS fresh
        FROM slice_lines WHERE is_bar
        QUALIFY 1 = row_number() OVER (
            PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, slice_id DESC, place DESC)),
    existing AS (
        SELECT symbol, bar_time, struct_pack(open_price, high_price, low_price, close_price, volume) AS held
        FROM settled_stored_bars)
    SELECT symbol, bar_time, unnest(coalesce(fresh, held)),
           CASE WHEN held IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept'
                WHEN fresh IS NOT DISTINCT FROM held THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM existing FULL JOIN incoming USING (symbol, bar_time)
""")


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each symbol's stored history."""
    return history.build_quality_report(load(spark, data_dir, "history_bars"))


HISTORY_QUALITY_REPORT_SQL = with_shared_ctes("""
    WITH flagged AS (
        SELECT *, bar_time IS NOT NULL AND priced AS is_bar, [open_price, high_price, low_price, close_price] AS prices
        FROM history_rows),
    compared AS (
        SELECT *, count(DISTINCT prices) OVER (PARTITION BY symbol, bar_time, is_bar) AS variants FROM flagged)
    SELECT symbol, count(*) AS n_rows, count(*) FILTER (bar_time IS NULL) AS n_bad_time,
           count(*) FILTER (NOT priced) AS n_bad_price, count(*) FILTER (coalesce(volume, -1) < 0) AS n_bad_volume,
           count(*) FILTER (is_bar) AS n_bars,
           count(*) FILTER (is_bar AND (list_min(prices) <= 0 OR high_price < list_max(prices)
                                        OR low_price > list_min(prices))) AS n_impossible,
           n_bars - count(DISTINCT bar_time) FILTER (is_bar) AS n_repeats,
           count(DISTINCT bar_time) FILTER (is_bar AND variants > 1) AS n_conflicts,
           min(bar_time) FILTER (is_bar) AS first_bar, max(bar_time) FILTER (is_bar) AS last_bar
    FROM compared GROUP BY symbol
""")


def history_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history bars whose close deviates over 10% from the mean of adjacent closes and immediately reverts."""
    return history.find_price_spikes(load(spark, data_dir, "history_bars"))


HISTORY_PRICE_SPIKES_SQL = with_shared_ctes("""
    WITH neighbours AS (
        SELECT symbol, bar_time, lag(close_price) OVER series AS previous_close,
               lead(close_price) OVER series AS following_close, (previous_close + following_close) / 2 AS middle
        FROM settled_stored_bars WINDOW series AS (PARTITION BY symbol ORDER BY bar_time))
    SELECT bar_id, symbol, bar_time, previous_close, close_price, following_close,
           (close_price - middle) / middle AS jump
    FROM stored_bars JOIN neighbours USING (symbol, bar_time)
    WHERE middle > 0 AND abs(jump) > 0.1 AND 4 * abs(following_close - previous_close) <= abs(close_price - middle)
""")


def history_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert history timestamps from local wall-clock time to UTC."""
    return history.to_utc(load(spark, data_dir, "history_bars"))


# Hard-codes the US daylight saving rule in effect since 2007: second Sunday of March to first Sunday of November.
HISTORY_TO_UTC_SQL = with_shared_ctes("""
    WITH changes AS (
        SELECT *, make_date(year(bar_time), 3, 14) AS march, make_date(year(bar_time), 11, 7) AS november,
               march - dayofweek(march)::INTEGER + INTERVAL 3 HOURS AS summer_from,
               november - dayofweek(november)::INTEGER + INTERVAL 2 HOURS AS summer_until
        FROM history_rows WHERE bar_time IS NOT NULL)
    SELECT bar_id, symbol, bar_time AS wall_time, epoch(bar_time)::BIGINT AS wall_epoch,
           bar_time + to_hours(if(bar_time >= summer_from AND bar_time < summer_until, 4, 5)) AS utc_time,
           CASE date_trunc('hour', bar_time) + INTERVAL 1 HOUR
               WHEN summer_from THEN 'skipped' WHEN summer_until THEN 'ambiguous' ELSE 'plain' END AS clock_case
    FROM changes
""")


def bar_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history into 15-minute, hourly and daily bars."""
    return history.resample(load(spark, data_dir, "history_bars"))


BAR_RESAMPLE_SQL = with_shared_ctes("""
    SELECT symbol, width_minutes, time_bucket(to_minutes(width_minutes), bar_time) AS bucket_start,
           arg_min(open_price, bar_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
           arg_max(close_price, bar_time) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS n_bars
    FROM (SELECT *, unnest([15, 60, 1440]) AS width_minutes FROM settled_stored_bars) GROUP BY ALL
""")


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps in the history."""
    return history.find_intraday_gaps(load(spark, data_dir, "history_bars"))


BAR_GAPS_SQL = with_shared_ctes("""
    WITH steps AS (
        SELECT symbol, bar_time AS gap_from, lead(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) AS gap_to
        FROM settled_stored_bars)
    SELECT *, (len(range(gap_from, gap_to, INTERVAL 5 MINUTES)) - 1)::INTEGER AS n_missing
    FROM steps WHERE gap_to::DATE = gap_from::DATE AND gap_to > gap_from + INTERVAL 5 MINUTES
""")
