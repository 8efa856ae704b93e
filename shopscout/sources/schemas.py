"""Input table schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
SCORE = DecimalType(2, 1)
DEGREES = DecimalType(10, 6)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Writable columns of the shops table.
SHOP_VALUES = {
    "name": TEXT,
    "remark_score": SCORE,
    "price_per_man": INT,
    "latitude": DEGREES,
    "longitude": DEGREES,
    "category_id": ID,
    "tags": TEXT,
    "start_time": TEXT,
    "end_time": TEXT,
    "address": TEXT,
    "seller_id": ID,
    "icon_url": TEXT,
}

_CELLS = ArrayType(_struct(name=TEXT, value=TEXT))

SCHEMAS = {
    "shops": _struct(id=ID, created_at=TIME, updated_at=TIME, **SHOP_VALUES),
    "sellers": _struct(
        id=ID,
        name=TEXT,
        created_at=TIME,
        updated_at=TIME,
        remark_score=SCORE,
        disabled_flag=INT,
    ),
    "categories": _struct(
        id=ID,
        created_at=TIME,
        updated_at=TIME,
        name=TEXT,
        icon_url=TEXT,
        sort_weight=INT,
    ),
    "members": _struct(
        id=ID,
        created_at=TIME,
        updated_at=TIME,
        telphone=TEXT,
        password=TEXT,
        nick_name=TEXT,
        gender=INT,
        age=INT,
    ),
    "lexicon": _struct(word=TEXT, synonym_group=ID, category_id=ID),
    "shop_requests": _struct(
        request_id=ID,
        requested_at=TIME,
        endpoint=TEXT,
        user_id=ID,
        keyword=TEXT,
        latitude=DEGREES,
        longitude=DEGREES,
        orderby=INT,
        category_id=ID,
        tags=TEXT,
    ),
    "row_changes": _struct(
        seq=ID,
        executed_at=TIME,
        db_name=TEXT,
        table_name=TEXT,
        event_type=TEXT,
        before_columns=_CELLS,
        after_columns=_CELLS,
    ),
    "shop_writes": _struct(
        write_id=ID, submitted_at=TIME, op=TEXT, shop_id=ID, **SHOP_VALUES
    ),
    "form_posts": _struct(
        post_id=ID,
        submitted_at=TIME,
        form=TEXT,
        telphone=TEXT,
        password=TEXT,
        nick_name=TEXT,
        gender=INT,
        seller_id=ID,
        name=TEXT,
        icon_url=TEXT,
        sort_weight=INT,
    ),
    "impressions": _struct(
        impression_id=ID,
        user_id=ID,
        age=INT,
        gender=TEXT,
        shop_id=ID,
        remark_score=DoubleType(),
        price_per_man=INT,
        is_click=INT,
    ),
    "training_lines": _struct(line_id=ID, file_kind=TEXT, line=TEXT),
    "recall_lists": _struct(user_id=ID, shop_ids=TEXT, written_at=TIME),
    "word_classes": _struct(word=TEXT, word_class=TEXT),
    "search_phrases": _struct(phrase_id=ID, phrase=TEXT),
}

# Tables stored in the application database.
DATABASE_TABLES = ("shops", "sellers", "categories", "members")


def default_value(data_type: DataType) -> Column:
    """Return the default for a catalog column: '' for strings, 0 for numeric types, otherwise null."""
    if isinstance(data_type, StringType):
        return lit("")
    return lit(0 if isinstance(data_type, NumericType) else None).cast(data_type)
