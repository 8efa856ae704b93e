"""Strict string parsers for numbers, timestamps and lists. Malformed values parse to null.

Spark's casts accept padding, type suffixes and literals such as ``NaN``, so each parser validates the
format first and relies on the cast only for the range check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    lit,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. The value must fit ``data_type``."""
    return when(_matches_fully(text, r"[+-]?\d+"), text.try_cast(data_type))


def parse_real(text: Column) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent as a double."""
    return when(
        _matches_fully(text, r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"),
        text.try_cast("double"),
    )


def parse_exact(text: Column, data_type: DataType) -> Column:
    """Parse a number with no exponent if it converts losslessly to the given integer or decimal type."""
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    fits_scale = _matches_fully(text, rf"[+-]?(?=\.?\d)\d*(?:\.\d{{0,{scale}}}0*)?")
    return when(fits_scale, text.try_cast(DecimalType(38, scale)).try_cast(data_type))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` timestamp. Zero dates from SQL dumps parse to null."""
    well_formed = _matches_fully(
        text, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"
    )
    return when(well_formed, text.try_cast("timestamp_ntz"))


def decode_ids(text: Column) -> Column:
    """Parse comma-separated integers in order, skipping invalid items. Null input returns an empty array."""
    items = split(coalesce(text, lit("")), ",")
    return array_compact(transform(items, lambda item: parse_integer(trim(item))))


def encode_ids(ids: Column) -> Column:
    """Join IDs into a comma-separated string; the inverse of ``decode_ids``."""
    return array_join(ids.cast("array<string>"), ",")
