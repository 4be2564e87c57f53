"""Helpers for reading the text column and applying vectorized functions to it in batches of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.llm.arrays import flatten_bytes, batch_slices

BATCH_BYTES = 1 << 19

# Per-row overhead added to each text's byte length. It limits the number of short texts in a batch.
_ROW_OVERHEAD_BYTES = 512


def valid_utf8_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def text_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return batch_slices(
        np.diff(flatten_bytes(texts)[1]) + _ROW_OVERHEAD_BYTES, batch_bytes
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on about ``batch_bytes`` of text at a time. The text column must come first."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        slices = text_batch_slices(columns[0], batch_bytes)
        return pa.concat_arrays(
            [
                func(*(column[batch_slice] for column in columns))
                for batch_slice in slices
            ]
        )

    return F.arrow_udf(apply_in_batches, return_type)
