"""Downloaded history slices, each holding 30 days of data for one symbol as CSV text with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import parse_time
from barcast.functions.values import all_not_null, parse_bar_values
from barcast.market import PLAIN_FIELDS, PRICES
from barcast.operators.projection import select_with_pushdown_barrier

# The vendor's names for two years of slices, newest first.
SLICE_NAMES = tuple(
    f"year{year}month{month}" for year in (1, 2) for month in range(1, 13)
)
DOWNLOAD_ORDER = ("fetched_at", "slice_id")


def _header_fields() -> Column:
    return F.split(F.split("body", r"\r?\n", 2)[0], ",")


def _split_lines() -> Column:
    return F.array_remove(
        F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def is_readable() -> Column:
    """Check that a slice's header has a ``time`` field, which vendor error responses lack. Never null."""
    return F.coalesce(F.array_contains(_header_fields(), "time"), F.lit(False))


def line_count() -> Column:
    """Count the non-empty lines after the header of a readable slice."""
    return F.size(_split_lines()).cast("bigint") - 1


def parse_slice_lines(slices: DataFrame) -> DataFrame:
    """Explode readable slices into one row per data line, dropping ``body``.

    ``place`` is the line's 1-based position in its slice. Fields are looked up by header name, and missing or
    invalid ones are null. ``is_bar`` flags lines with a valid time and four valid prices.
    """
    passthrough_columns = [name for name in slices.columns if name != "body"]
    field_indexes = (
        (F.array_position("_header", name).cast("int") - 1).alias(name)
        for name in ("time", *PLAIN_FIELDS)
    )
    lines = (
        slices.filter(is_readable())
        .withColumn("_header", _header_fields())
        .withColumn("_index", F.struct(*field_indexes))
        .select(
            *passthrough_columns,
            "_index",
            F.posexplode(_split_lines()).alias("place", "line"),
        )
        .filter("place > 0")
        .withColumn("_fields", F.split("line", ","))
    )

    def get_field(name: str) -> Column:
        return F.get("_fields", F.col("_index")[name])

    typed_columns = {
        "time_text": F.nullif(get_field("time"), F.lit("")),
        "bar_time": parse_time(get_field("time")),
        **parse_bar_values([get_field(name) for name in PLAIN_FIELDS]),
    }
    parsed_lines = select_with_pushdown_barrier(
        lines, [*passthrough_columns, "place", "line"], typed_columns
    )
    return parsed_lines.withColumn("is_bar", all_not_null("bar_time", *PRICES))


def find_unreadable_slices(slices: DataFrame) -> DataFrame:
    """Return quarantine rows for slices without a valid header."""
    unreadable_slices = slices.filter(~is_readable()).withColumn(
        "place", F.lit(None).cast("int")
    )
    return _to_quarantine_rows(unreadable_slices, F.lit("unreadable"), "body")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return quarantine rows for lines from :func:`parse_slice_lines` that are not valid bars."""
    reason = F.when(F.isnull("bar_time"), "bad_time").otherwise("bad_price")
    return _to_quarantine_rows(lines.filter("NOT is_bar"), reason, "line")


def _to_quarantine_rows(df: DataFrame, reason: Column, content_col: str) -> DataFrame:
    lineage_columns = ("slice_id", "symbol", "slice_name", "place")
    return df.select(
        *lineage_columns, reason.alias("reason"), F.col(content_col).alias("content")
    )
