"""Extract values from input file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_from_file_path(pattern: str) -> Column:
    """Extract the first capture group of ``pattern`` from each row's source file path."""
    # The path is a URI, so escape literal plus signs to stop them from being decoded as spaces.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, pattern, 1)
