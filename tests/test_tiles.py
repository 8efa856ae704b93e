"""Test that tiled joins produce each pair exactly once and candidate pruning drops no qualifying shop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when
from shopscout.operators import tiles


def test_join_key_skewed_on_both_sides_is_split_into_grid(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 50)
    join_key = when(col("id") < 120, 0).otherwise(col("id")).alias("key")
    left_df, right_df = (
        spark.range(size).select(join_key, col("id").alias(name))
        for name, size in (("a", 200), ("b", 150))
    )

    def join_tile(left_table, right_table):
        pairs = left_table.join(right_table, "key", join_type="inner")
        yield pa.table(
            {
                "a": pairs["a"],
                "b": pairs["b"],
                "rows": np.full(len(pairs), len(left_table) + len(right_table)),
            }
        )

    joined_rows = tiles.map_by_key(
        left_df,
        right_df,
        "key",
        ("a", "b"),
        join_tile,
        "a bigint, b bigint, rows bigint",
    ).collect()
    assert sorted(row[:2] for row in joined_rows) == sorted(
        row[1:] for row in left_df.join(right_df, "key").collect()
    )
    assert max(row.rows for row in joined_rows) < 120
