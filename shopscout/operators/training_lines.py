"""Parsing and validating the lines of the three training files.

A line holds comma-separated fields. Double quotes are stripped, empty fields are skipped, and extra
trailing fields are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from shopscout.functions.features import FEATURE_COUNT
from shopscout.functions.parsing import parse_integer, parse_real
from shopscout.functions.scoring import TOP_REVIEW_SCORE
from shopscout.operators.columns import with_pushdown_barrier

STATUS_OK = "ok"
MAX_RATING = 5
TEST_FRACTION = 0.2
SPLIT_SEED = 42


@dataclass(frozen=True)
class LineFormat:
    """The field parsers, range check and output columns for one kind of training file."""

    kind: str
    fields: dict[str, Callable[[Column], Column]]
    in_range: Callable[[], Column]
    values: Callable[[], dict[str, Column]]


def _passthrough_columns(*fields: str) -> dict[str, Column]:
    return {name: col(name) for name in fields}


_parse_int = partial(parse_integer, data_type="int")
_RAW_FIELDS = {
    "user_id": parse_integer,
    "age": _parse_int,
    "gender": lambda text: text,
    "shop_id": parse_integer,
    "remark_score": parse_real,
    "price_per_man": _parse_int,
    "is_click": _parse_int,
}
_FEATURES = [f"feature_{i}" for i in range(FEATURE_COUNT)]

RATINGS = LineFormat(
    kind="rating",
    fields=dict.fromkeys(["user_id", "shop_id", "rating"], parse_integer),
    in_range=lambda: col("rating").between(0, MAX_RATING),
    values=lambda: {
        **_passthrough_columns("user_id", "shop_id"),
        "rating": col("rating").try_cast("int"),
    },
)
RAW_FEATURES = LineFormat(
    kind="raw_feature",
    fields=_RAW_FIELDS,
    in_range=lambda: col("remark_score").between(0, TOP_REVIEW_SCORE)
    & col("is_click").isin(0, 1),
    values=lambda: _passthrough_columns(*_RAW_FIELDS),
)
ENCODED_FEATURES = LineFormat(
    kind="encoded_feature",
    fields=dict.fromkeys([*_FEATURES, "label"], parse_real),
    in_range=lambda: (least(*_FEATURES) >= 0)
    & (greatest(*_FEATURES) <= 1)
    & col("label").isin(0, 1),
    values=lambda: {"features": array(*_FEATURES), "label": col("label")},
)


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse the lines of one file kind, returning a ``status`` plus the values if valid, or the raw ``line`` if not."""
    raw_values = array_remove(split(replace("line", lit('"')), ","), "")
    split_df = lines.filter(col("file_kind") == line_format.kind).select(
        "line_id", "line", raw_values.alias("pieces")
    )
    fields = line_format.fields
    parsed_df = split_df.withColumns(
        {
            name: parse(get("pieces", i))
            for i, (name, parse) in enumerate(fields.items())
        }
    )
    validated_df = parsed_df.withColumn(
        "status",
        when(col("line").isNull() | (size("pieces") < len(fields)), "short")
        .when(reduce(or_, (isnull(name) for name in fields)), "not_number")
        .when(~line_format.in_range(), "out_of_range")
        .otherwise(STATUS_OK),
    )
    is_valid = col("status") == STATUS_OK
    values = [
        when(is_valid, value).alias(name)
        for name, value in line_format.values().items()
    ]
    parse_result = struct(when(~is_valid, col("line")).alias("line"), "status", *values)
    return with_pushdown_barrier(validated_df, verdict=parse_result).select(
        "line_id", "verdict.*"
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and parsed values of the valid lines."""
    return parsed_df.filter(col("status") == STATUS_OK).drop("line", "status")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection ``reason``."""
    return parsed_df.filter(col("status") != STATUS_OK).select(
        "line_id", "line", col("status").alias("reason")
    )


def with_holdout(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Flag about 20% of rows as ``is_test``. Hashing ``line_id`` keeps the split stable across retries and partitioning."""
    num_buckets = 1_000_000
    bucket = pmod(xxhash64("line_id", lit(seed)), lit(num_buckets))
    return df.withColumn("is_test", bucket < TEST_FRACTION * num_buckets)
