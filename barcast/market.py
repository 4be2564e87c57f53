"""Bar column names and feed conventions shared by all jobs."""

from typing import NamedTuple

PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICES, "volume")
BAR_KEY = ("symbol", "bar_time")

# OHLCV field names in the topic and history files (plain) and in the quote vendor's data (vendor).
PLAIN_FIELDS = ("open", "high", "low", "close", "volume")
VENDOR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

# Columns that hold the OHLCV values as raw strings, before validation.
RAW_VALUE_COLUMNS = tuple(f"{field}_text" for field in PLAIN_FIELDS)

BAR_MINUTES = 5
LATENESS_MINUTES = 10
EXCHANGE_ZONE = "America/New_York"


class Timing(NamedTuple):
    """The bar interval and lateness threshold of a live feed."""

    bar_minutes: int = BAR_MINUTES
    lateness_minutes: int = LATENESS_MINUTES

    def closing_minutes(self, window_minutes: int = 0) -> int:
        """Return the minutes needed after the last message for all windows of the given length to close."""
        return self.lateness_minutes + window_minutes + 1


DEFAULT_TIMING = Timing()
