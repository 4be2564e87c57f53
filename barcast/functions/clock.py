"""Wall-clock time arithmetic.

Bar timestamps are in exchange local time and have no time zone (``timestamp_ntz``). Spark's
``date_trunc``, ``date_format`` and ``unix_timestamp`` convert such values through the session time zone,
which shifts those that fall in a daylight-saving gap. The arithmetic here is independent of that time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName, as_column
from barcast.market import EXCHANGE_ZONE

EPOCH = datetime(1970, 1, 1)
MINUTES_PER_DAY = 24 * 60

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def processing_time() -> Column:
    """Return the current time in the session time zone; constant within a query or micro-batch."""
    return F.current_timestamp().cast("timestamp_ntz")


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats and invalid dates or times."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'``, truncated to milliseconds. ``Z`` is a literal (no UTC conversion)."""
    text = as_column(timestamp).cast("string")
    date_time = F.replace(F.substring_index(text, ".", 1), F.lit(" "), F.lit("T"))
    millis = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 3, "0")
    return F.concat(date_time, F.lit("."), millis, F.lit("Z"))


def add_minutes(timestamp: ColumnOrName, minutes: ColumnOrName | int) -> Column:
    return as_column(timestamp) + F.expr("INTERVAL '1' MINUTE") * as_column(minutes)


def within(
    timestamp: ColumnOrName, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in an inclusive range. ``None`` means unbounded; null timestamps yield false."""
    timestamp = as_column(timestamp)
    in_range = timestamp.isNotNull()
    if start is not None:
        in_range &= timestamp >= timestamp_ntz_literal(start)
    if end is not None:
        in_range &= timestamp <= timestamp_ntz_literal(end)
    return in_range


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00, rounded down."""
    # The cast truncates towards zero, so count from year 1 to floor pre-1970 timestamps too.
    since_year_one = (as_column(timestamp) - timestamp_ntz_literal(datetime.min)).cast(
        "bigint"
    )
    return since_year_one - (EPOCH - datetime.min) // timedelta(seconds=1)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert fractional epoch seconds to ``timestamp_ntz``, rounded to the nearest microsecond."""
    whole_seconds = F.floor(seconds)
    micros = F.rint((as_column(seconds) - whole_seconds) * _MICROS_PER_SECOND).cast(
        "bigint"
    )
    return _from_epoch_micros(whole_seconds * _MICROS_PER_SECOND + micros)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in fractional seconds, negative if ``end`` precedes ``start``."""
    return _decimal_seconds_between(start, end).cast("double")


def time_bucket_index(timestamp: ColumnOrName, minutes: ColumnOrName | int) -> Column:
    """Return a timestamp's bucket index, for buckets of ``minutes`` counted from the epoch."""
    return F.floor(epoch_seconds(timestamp) / (as_column(minutes) * 60.0))


def time_bucket_start(
    bucket_index: ColumnOrName, minutes: ColumnOrName | int
) -> Column:
    return add_minutes(
        timestamp_ntz_literal(EPOCH), as_column(bucket_index) * as_column(minutes)
    )


def floor_time(timestamp: ColumnOrName, minutes: ColumnOrName | int) -> Column:
    """Round a timestamp down to the start of its bucket."""
    return time_bucket_start(time_bucket_index(timestamp, minutes), minutes)


def epoch_days(timestamp: ColumnOrName) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(F.to_date(timestamp))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def hhmm(timestamp: ColumnOrName, step_minutes: int = 1) -> Column:
    """Return the time of day as an integer (400 for 04:00), flooring the minute to a multiple of ``step_minutes``."""
    minute = F.minute(timestamp)
    return 100 * F.hour(timestamp) + (
        minute if step_minutes == 1 else minute - minute % step_minutes
    )


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to an instant by interpreting it as UTC. Watermarks only work on instants."""
    return F.timestamp_seconds(
        _decimal_seconds_between(timestamp_ntz_literal(EPOCH), timestamp)
    )


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of :func:`to_instant`."""
    return _from_epoch_micros(F.unix_micros(instant))


def to_exchange_time(instant: ColumnOrName) -> Column:
    """Convert an actual instant, such as a broker log timestamp, to exchange local time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(EXCHANGE_ZONE), from_instant(instant))


def _from_epoch_micros(micros: Column) -> Column:
    return timestamp_ntz_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def _decimal_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")
