"""Required-field validation and text cleanup for submitted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, nullif, when

from shopscout.functions.text import is_blank, hash_password, trimmed

# Required fields by form type.
REQUIRED_FIELDS = {
    "register": ("telphone", "password", "nick_name", "gender"),
    "login": ("telphone", "password"),
    "seller_create": ("name",),
    "category_create": ("name", "icon_url", "sort_weight"),
    "shop_create": (
        "name",
        "price_per_man",
        "latitude",
        "longitude",
        "category_id",
        "start_time",
        "end_time",
        "address",
        "seller_id",
        "icon_url",
    ),
}


def with_bad_fields(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add ``bad_fields``: a comma-separated list of null or blank required columns, or null if there are none."""
    string_cols = _text_columns(df)
    bad_fields = [
        when(is_blank(col(name)) if name in string_cols else isnull(name), name)
        for name in required
    ]
    return df.withColumn("bad_fields", nullif(concat_ws(",", *bad_fields), lit("")))


def trim_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the string columns listed in ``columns``."""
    return df.withColumns(
        {name: trimmed(col(name)) for name in _text_columns(df) if name in columns}
    )


def protect_passwords(posts: DataFrame) -> DataFrame:
    """Replace each plaintext ``password`` with its hash, or with null if it is blank.

    Jobs call this first so that plaintext passwords never reach a shuffle, scratch table or output.
    """
    password = col("password")
    return posts.withColumn(
        "password", when(~is_blank(password), hash_password(password))
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]
