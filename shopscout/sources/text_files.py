"""Readers and writers for text interchange formats. All are line-delimited and splittable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType

from shopscout.functions.parsing import parse_exact, parse_time

# Table dump encodings for null timestamps, other nulls, and field and line delimiters.
ZERO_DATE = "0000-00-00 00:00:00"
DUMP_NULL = r"\N"
DUMP_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

# Spark's default timestamp formats would truncate microseconds.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_quoted(rows: DataFrame, path: str) -> None:
    """Write numeric training data as CSV with double-quoted fields, no header and CRLF line endings."""
    fields = concat_ws(
        '","', *(rows[i].cast("string") for i in range(len(rows.columns)))
    )
    rows.select(concat(lit('"'), fields, lit('"'))).write.text(path, lineSep="\r\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line`` column, without line terminators."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one JSON object per row, omitting null fields."""
    rows.write.options(ignoreNullFields=True, **_JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_json_lines``. A malformed record fails the job."""
    return (
        spark.read.schema(schema).options(mode="FAILFAST", **_JSON_OPTIONS).json(path)
    )


def write_dump(rows: DataFrame, path: str) -> None:
    """Dump a table as tab-separated text with backslash escapes."""
    serialized_fields = [
        _serialize_dump_value(col(field.name), field.dataType) for field in rows.schema
    ]
    rows.select(concat_ws("\t", *serialized_fields)).write.text(path)


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table dump with the given schema, converting zero dates to null.

    A dump is a copy of a database, so a malformed line fails the job rather than loading incorrect data.
    """
    fields = split("line", "\t")
    validated_fields = when(size(fields) == len(schema), fields).otherwise(
        raise_error(f"a line of {path} does not have {len(schema)} fields")
    )
    split_lines = read_lines(spark, path).select(validated_fields.alias("cells"))
    return split_lines.select(
        *(
            _parse_dump_value(col("cells")[i], field.dataType, field.name).alias(
                field.name
            )
            for i, field in enumerate(schema)
        )
    )


def _serialize_dump_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        value = _replace_all(value, {"\\": "\\\\", **DUMP_ESCAPES})
    return coalesce(
        value.cast("string"),
        lit(ZERO_DATE if isinstance(data_type, TimestampNTZType) else DUMP_NULL),
    )


def _parse_dump_value(text: Column, data_type: DataType, name: str) -> Column:
    if isinstance(data_type, StringType):
        unescape_map = {escape: character for character, escape in DUMP_ESCAPES.items()}
        # Split on escaped backslashes first so they cannot form an escape sequence with the next character.
        segments = transform(
            split(text, r"\\\\"), lambda segment: _replace_all(segment, unescape_map)
        )
        return when(~text.contains("\\"), text).when(
            text != DUMP_NULL, array_join(segments, "\\")
        )

    is_timestamp = isinstance(data_type, TimestampNTZType)
    value = parse_time(text) if is_timestamp else parse_exact(text, data_type)
    is_null = text.isin(DUMP_NULL, ZERO_DATE) if is_timestamp else text == DUMP_NULL
    return when(
        ~is_null,
        coalesce(
            value, raise_error(concat(lit(f"unreadable {name} in a dump: "), text))
        ),
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])),
        replacements.items(),
        text,
    )
