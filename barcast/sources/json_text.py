"""Strict JSON parsing on top of ``from_json``, which on its own accepts some malformed input."""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Tags the content this module inserts into JSON text. Randomized per process to avoid collisions with input data.
_NUMBER_MARKER = f"m{secrets.token_hex(6)}"


def string_fields_ddl(*names: str) -> str:
    """Build the DDL for string-typed struct fields. Spark reads non-string values as re-serialized JSON text."""
    return ", ".join(f"`{name}`: string" for name in names)


def quote_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Rewrite numeric values of ``fields`` as tagged JSON strings to preserve their original formatting.

    Otherwise ``from_json`` would read 0.00050 into a string field as "5.0E-4". Invalid JSON stays invalid.
    Every string read from the result must be passed through :func:`unquote_numbers`.
    """
    field_pattern = (
        rf'("(?:{"|".join(map(re.escape, fields))})"\s*+:\s*+)({_NUMBER_PATTERN})'
    )
    return F.when(
        text.rlike(r'"\s*+:\s*+[-\d]'),
        F.regexp_replace(text, field_pattern, f'$1"{_NUMBER_MARKER}$2"'),
    ).otherwise(text)


def unquote_numbers(value: Column) -> Column:
    """Undo :func:`quote_numbers` for a single tagged number or for JSON text that contains tagged numbers."""
    return F.when(
        value.contains(_NUMBER_MARKER),
        F.regexp_replace(value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"),
    ).otherwise(value)


def with_json(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str, listed: bool = False
) -> DataFrame:
    """Parse ``text`` into the struct column ``output_col``, which is null unless the text is exactly one JSON value.

    ``fields_ddl`` defines the struct's fields. If ``listed`` is true, the text is parsed as an array of such
    structs. A field of the wrong type becomes null without affecting the others.

    ``from_json`` ignores trailing content, so the text is wrapped in an array and followed by a sentinel, which
    is the second element only if the text is exactly one value. ``from_json`` also reports both type mismatches
    and syntax errors as corrupt records. The few rows it flags get a separate syntax check, once inside an array
    and once inside an object: text that escapes one wrapper cannot be valid in the other.
    """
    element_type = f"struct<{fields_ddl}, {_NUMBER_MARKER}: boolean>"
    sentinel = f'{{"{_NUMBER_MARKER}":true}}'
    elements = F.col(f"_json.{_NUMBER_MARKER}")
    parsed_sentinel = F.get(elements, 1)
    if listed:
        element_type = f"array<{element_type}>"
        sentinel = f"[{sentinel}]"
        parsed_sentinel = F.get(parsed_sentinel, 0)

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"text":{prefix}'),
            "_text",
            F.lit(f'{suffix},"{_NUMBER_MARKER}":true}}'),
        )
        return F.from_json(
            wrapped, f"struct<{_NUMBER_MARKER}: boolean>", STRICT_JSON_OPTIONS
        )[_NUMBER_MARKER]

    # Build the envelope as a separate column so it uses codegen; inside ``from_json`` it would be interpreted.
    envelope = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":['), "_text", F.lit(f",{sentinel}]}}")
    )
    envelope_type = f"struct<{_NUMBER_MARKER}: array<{element_type}>, flawed: string>"
    parsed = F.from_json(
        "_envelope",
        envelope_type,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"},
    )
    has_sentinel = (
        F.isnotnull("_envelope")
        & (F.size(elements) == 2)
        & parsed_sentinel[_NUMBER_MARKER]
    )
    has_valid_syntax = is_valid_when_wrapped("[", "]") & is_valid_when_wrapped("", "")
    value = F.when(
        F.when(F.isnull("_json.flawed"), has_sentinel).otherwise(has_valid_syntax),
        F.get(elements, 0),
    )
    envelope_df = df.withColumn("_text", text).withColumn("_envelope", envelope)
    return envelope_df.withColumn("_json", parsed).select(
        *df.columns, value.alias(output_col)
    )
