"""Build, validate and transform the stored history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import (
    MINUTES_PER_DAY,
    epoch_seconds,
    floor_time,
    parse_time,
    seconds_between,
)
from barcast.functions.columns import any_of
from barcast.functions.values import is_finite
from barcast.market import (
    BAR_KEY,
    BAR_MINUTES,
    BAR_VALUE_COLUMNS,
    EXCHANGE_ZONE,
    PRICES,
)
from barcast.operators.latest import keep_latest
from barcast.operators.ordered import Following, Series, SumBefore, with_window_measures
from barcast.plans.examples import NEIGHBOUR_LABELS, with_series_measures
from barcast.sources.history import (
    history_bars,
    get_deduplicated_history_bars,
    with_bar_time,
)
from barcast.sources.slices import (
    DOWNLOAD_ORDER,
    SLICE_NAMES,
    is_readable,
    line_count,
    parse_slice_lines,
)


def _select_latest_downloads(slices: DataFrame) -> DataFrame:
    """Return the download count and the latest readable download's id and line count, per symbol and slice name."""
    candidate = F.when(
        is_readable(), F.struct(*DOWNLOAD_ORDER, line_count().alias("n_lines"))
    )
    return (
        slices.select("symbol", "slice_name", candidate.alias("candidate"))
        .groupBy("symbol", "slice_name")
        .agg(F.count("*").alias("n_downloads"), F.max("candidate").alias("chosen"))
        .select(
            "symbol", "slice_name", "n_downloads", "chosen.slice_id", "chosen.n_lines"
        )
    )


def compute_slice_coverage(slices: DataFrame) -> DataFrame:
    """Report the status of each symbol's 24 slices: missing, unreadable, empty or ok."""
    slice_name = F.col("slice_name")
    slice_info = F.col("found")
    download_entry = F.when(
        slice_name.isin(*SLICE_NAMES),
        F.struct(slice_name, F.struct("n_downloads", "slice_id", "n_lines")),
    )
    status = (
        F.when(slice_info.isNull(), "missing")
        .when(slice_info["slice_id"].isNull(), "unreadable")
        .when(slice_info["n_lines"] == 0, "empty")
        .otherwise("ok")
    )
    return (
        _select_latest_downloads(slices)
        .groupBy("symbol")
        .agg(F.map_from_entries(F.collect_list(download_entry)).alias("downloads"))
        .withColumn("slice_name", F.explode(F.lit(list(SLICE_NAMES))))
        .withColumn("found", F.col("downloads")[slice_name])
        .select(
            "symbol",
            slice_name,
            F.coalesce(slice_info["n_downloads"], F.lit(0)).alias("n_downloads"),
            "found.slice_id",
            "found.n_lines",
            status.alias("status"),
        )
    )


def order_slices(slices: DataFrame) -> DataFrame:
    """Number each symbol's history slices newest first, with their ``n_lines`` and ``lines_before`` offset.

    Each window partition holds only the line counts of one symbol's slices (at most 24).
    """
    latest_downloads = _select_latest_downloads(
        slices.filter(F.col("slice_name").isin(*SLICE_NAMES))
    ).filter("slice_id IS NOT NULL")
    ranked = latest_downloads.withColumn(
        "slice_no", F.array_position(F.lit(list(SLICE_NAMES)), F.col("slice_name"))
    )
    return with_window_measures(
        ranked,
        Series(["symbol"], ["slice_no"]),
        {"lines_before": SumBefore("n_lines")},
        bounded=True,
    )


def assemble_history_lines(slices: DataFrame, ordered_slices: DataFrame) -> DataFrame:
    """Parse the slices selected by :func:`order_slices`, numbering lines per symbol regardless of partitioning."""
    lines = parse_slice_lines(
        slices.join(ordered_slices.select("slice_id", "lines_before"), "slice_id")
    )
    return lines.select(
        "symbol",
        (F.col("lines_before") + F.col("place")).alias("line_no"),
        "time_text",
        *BAR_VALUE_COLUMNS,
    )


def get_latest_slice_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate slice bars by symbol and time, keeping the last matching line of the latest download."""
    order_columns = [*DOWNLOAD_ORDER, "place"]
    bars = lines.filter("is_bar").select(*BAR_KEY, *order_columns, *BAR_VALUE_COLUMNS)
    return keep_latest(bars, BAR_KEY, order_columns).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )


def count_invalid_rows(history: DataFrame) -> DataFrame:
    """Count each symbol's rows with an invalid time, and those with a valid time but invalid prices."""
    has_valid_time = F.col("timed")
    has_valid_prices = F.col("priced")
    flagged = history.withColumns(
        {"timed": parse_time("time_text").isNotNull(), "priced": is_finite(*PRICES)}
    )
    return flagged.groupBy("symbol").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_valid_time).alias("n_bad_time"),
        F.count_if(has_valid_time & ~has_valid_prices).alias("n_bad_price"),
    )


def build_quality_report(history: DataFrame) -> DataFrame:
    """Count invalid times, prices and volumes, OHLC violations, duplicates and conflicts per symbol."""
    min_price = F.least(*PRICES)
    max_price = F.greatest(*PRICES)
    has_valid_prices = is_finite(*PRICES)
    has_ohlc_violation = (
        (min_price <= 0)
        | (F.col("high_price") < max_price)
        | (F.col("low_price") > min_price)
    )
    # Rows that are not valid bars are grouped under a null time for their symbol.
    stats_by_time = (
        with_bar_time(history)
        .groupBy("symbol", F.when(has_valid_prices, F.col("bar_time")).alias("time"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("bar_time")).alias("n_bad_time"),
            F.count_if(~has_valid_prices).alias("n_bad_price"),
            F.count_if(F.isnull("volume") | (F.col("volume") < 0)).alias(
                "n_bad_volume"
            ),
            F.count_if(has_ohlc_violation).alias("n_impossible"),
            any_of(F.min(price) < F.max(price) for price in PRICES).alias("conflict"),
        )
    )

    def sum_over_valid_bars(count: Column) -> Column:
        return F.sum(F.when(F.isnotnull("time"), count).otherwise(0))

    return stats_by_time.groupBy("symbol").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_bad_time", "n_bad_price", "n_bad_volume")
        ),
        sum_over_valid_bars(F.col("n_rows")).alias("n_bars"),
        sum_over_valid_bars(F.col("n_impossible")).alias("n_impossible"),
        sum_over_valid_bars(F.col("n_rows") - 1).alias("n_repeats"),
        sum_over_valid_bars(F.col("conflict").cast("int")).alias("n_conflicts"),
        F.min("time").alias("first_bar"),
        F.max("time").alias("last_bar"),
    )


def find_price_spikes(
    history: DataFrame, min_jump: float = 0.1, neighbour_tolerance: float = 0.25
) -> DataFrame:
    """Find bars whose close deviates sharply from both neighbouring closes, which suggests a bad tick.

    ``jump`` is the close's deviation from the midpoint of its neighbours' closes, as a fraction of that midpoint.
    Its magnitude must exceed ``min_jump``, and the neighbours may differ by at most ``neighbour_tolerance`` times
    the absolute deviation. A real move or a stock split leaves them far apart. Least squares is sensitive to
    outliers, so review these bars before training. Neighbours are the last stored bars for the previous and next
    times, so every duplicate of a spike is returned.
    """
    previous_close, following_close = map(F.col, NEIGHBOUR_LABELS)
    midpoint = (previous_close + following_close) / 2
    deviation = F.col("close_price") - midpoint
    bars = history_bars(history).select("bar_id", *BAR_KEY, "close_price")
    neighbours = with_series_measures(
        keep_latest(bars, BAR_KEY, ["bar_id"]), NEIGHBOUR_LABELS
    )
    return (
        bars.join(neighbours.select(*BAR_KEY, *NEIGHBOUR_LABELS), list(BAR_KEY))
        .withColumn("jump", F.when(midpoint > 0, deviation / midpoint))
        .filter(
            (F.abs("jump") > min_jump)
            & (
                F.abs(following_close - previous_close)
                <= neighbour_tolerance * F.abs(deviation)
            )
        )
        .select(
            "bar_id", *BAR_KEY, previous_close, "close_price", following_close, "jump"
        )
    )


def to_utc(history: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Convert local times in ``zone`` to UTC, flagging those that a DST transition skips or makes ambiguous.

    Ambiguous and skipped times use the offset from before the transition.
    """

    def local_to_utc(timestamp: Column) -> Column:
        return F.convert_timezone(F.lit(zone), F.lit("UTC"), timestamp)

    def utc_to_local(timestamp: Column) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)

    local_time = F.col("bar_time")
    utc_time = F.col("utc_time")
    one_day = F.expr("INTERVAL '1' DAY")
    # Convert the same local time using the UTC offset in effect a day later.
    alternate_utc_time = local_to_utc(local_time + one_day) - one_day
    clock_case = (
        F.when(alternate_utc_time == utc_time, "plain")
        .when(utc_to_local(utc_time) != local_time, "skipped")
        .when(utc_to_local(alternate_utc_time) == local_time, "ambiguous")
        .otherwise("plain")
    )
    return (
        with_bar_time(history)
        .filter(local_time.isNotNull())
        .withColumn("utc_time", local_to_utc(local_time))
        .select(
            "bar_id",
            "symbol",
            local_time.alias("wall_time"),
            epoch_seconds(local_time).alias("wall_epoch"),
            utc_time,
            clock_case.alias("clock_case"),
        )
    )


def ohlcv_aggregates(time_column: str) -> list[Column]:
    """Return the aggregate expressions that roll up bars with distinct times into one OHLCV bar."""
    return [
        F.min_by("open_price", time_column).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", time_column).alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    ]


def resample(
    history: DataFrame, widths: Sequence[int] = (15, 60, MINUTES_PER_DAY)
) -> DataFrame:
    """Resample the history to each of the given bar widths, in minutes."""
    return (
        get_deduplicated_history_bars(history)
        .withColumn("width_minutes", F.explode(F.lit(list(widths))))
        .groupBy(
            "symbol",
            "width_minutes",
            floor_time("bar_time", "width_minutes").alias("bucket_start"),
        )
        .agg(*ohlcv_aggregates("bar_time"))
    )


def find_intraday_gaps(history: DataFrame, bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """Find consecutive same-day bars more than one interval apart, and count the bars missing between them."""
    bar_times = (
        history_bars(history)
        .select("symbol", F.col("bar_time").alias("gap_from"))
        .distinct()
    )
    # History times are whole seconds, so each (symbol, day) partition has at most 86,400 rows.
    series_spec = Series(["symbol", "day"], ["gap_from"])
    intervals = with_window_measures(
        bar_times.withColumn("day", F.to_date("gap_from")),
        series_spec,
        {"gap_to": Following("gap_from")},
        bounded=True,
    )
    n_missing = F.ceil(seconds_between("gap_from", "gap_to") / (60 * bar_minutes)) - 1
    return intervals.select(
        "symbol", "gap_from", "gap_to", n_missing.cast("int").alias("n_missing")
    ).filter("n_missing > 0")
