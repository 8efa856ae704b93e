"""Input table readers.

Tables are read from ``<data_dir>/<name>.parquet``, a file or a directory. A ``StoredTable`` at
``<data_dir>/<name>`` takes precedence, so one job's output directory can be the next job's input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shopscout.sources.files import join_path
from shopscout.sources.outputs import StoredTable
from shopscout.sources.schemas import SCHEMAS


class Catalog(NamedTuple):
    """The shops table and the two tables it references."""

    shops: DataFrame
    sellers: DataFrame
    categories: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    stored_table = StoredTable(
        spark, join_path(data_dir, name), keys=SCHEMAS[name].names[:1]
    )
    if stored_table.exists():
        df = stored_table.read()
        # Change feed mirrors keep a tombstone for each deleted row.
        return (df.filter("NOT deleted") if "deleted" in df.columns else df).select(
            SCHEMAS[name].names
        )
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read shops, sellers and categories."""
    return Catalog(*(read_table(spark, data_dir, name) for name in Catalog._fields))
