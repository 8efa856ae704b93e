"""Helpers for building test rows and writing them to small input tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopscout.sources.schemas import SCHEMAS
from shopscout.sources.tables import table_path

Row = dict[str, Any]

NOON = datetime(2024, 3, 1, 12)


def write_file(path: Path | str, table_name: str, rows: list[Row]) -> None:
    """Write rows to one Parquet file using the table's schema; missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: list[Row]) -> str:
    """Write all input tables to ``data_dir`` and return its path; omitted tables are empty."""
    for name in SCHEMAS:
        write_file(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[Row]:
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def shop(key: int, **values: Any) -> Row:
    """Build a shop row for seller 1 and category 1; ``values`` overrides the defaults."""
    return {
        "id": key,
        "created_at": NOON,
        "updated_at": NOON,
        "name": f"shop {key}",
        "remark_score": Decimal("4.0"),
        "price_per_man": 50,
        "latitude": Decimal(30),
        "longitude": Decimal(120),
        "category_id": 1,
        "tags": "",
        "start_time": "09:00",
        "end_time": "21:00",
        "address": "1 Main Street",
        "seller_id": 1,
        "icon_url": "/shop.png",
    } | values


def make_seller(key: int, **values: Any) -> Row:
    """Build a row for an enabled seller; ``values`` overrides the defaults."""
    return {
        "id": key,
        "name": f"seller {key}",
        "remark_score": Decimal("3.0"),
        "disabled_flag": 0,
    } | values


def make_category(key: int, **values: Any) -> Row:
    """Build a category row; ``values`` overrides the defaults."""
    return {
        "id": key,
        "name": f"category {key}",
        "icon_url": "/category.png",
        "sort_weight": 0,
    } | values


def make_search_request(key: int, keyword: str, **overrides: Any) -> Row:
    """Build a search request located at the default shop coordinates."""
    position = {"latitude": Decimal(30), "longitude": Decimal(120)}
    return {
        "request_id": key,
        "requested_at": NOON,
        "endpoint": "search",
        "keyword": keyword,
        **position,
        **overrides,
    }


def to_change_cells(row: Row) -> list[Row]:
    """Convert a row to the name/value cells used by the change feed."""
    return [
        {"name": name, "value": None if value is None else str(value)}
        for name, value in row.items()
    ]


def make_change_event(seq: int, table_name: str, event_type: str, row: Row) -> Row:
    """Build a CDC event for the catalogue database."""
    return {
        "seq": seq,
        "executed_at": NOON,
        "db_name": "catalog",
        "table_name": table_name,
        "event_type": event_type,
        "before_columns": (
            [] if event_type == "INSERT" else to_change_cells({"id": row["id"]})
        ),
        "after_columns": [] if event_type == "DELETE" else to_change_cells(row),
    }
