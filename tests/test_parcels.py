"""Test that rows batched by tile are preserved and shuffle far fewer bytes than individual rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import array, col, lit, struct, when

from shopscout.operators import parcels
from shopscout.operators.tiles import to_schema_ddl, map_tiles
from shopscout.sources.scratch import materialize
from tests.traffic import measure_shuffle


def test_shuffled_rows_are_compressed_losslessly(spark):
    words = when(
        col("id") % 3 > 0,
        array(struct(lit("noodles").alias("word"), lit(0.5).alias("weight"))),
    )
    input_df = spark.range(2**62, 2**62 + 50_000).withColumn("words", words)
    left_df = input_df.withColumn("tile", col("id") % 4)
    mapped_df = map_tiles(
        left_df,
        left_df.filter("tile = 0").limit(5),
        5,
        lambda left_table, _: [left_table],
        to_schema_ddl(input_df),
    )
    result_df, shuffled_bytes = measure_shuffle(spark, lambda: materialize(mapped_df))

    assert sorted(result_df.collect()) == input_df.collect()
    assert shuffled_bytes < 2 * 50_000


def test_rebatching_bounds_bytes_per_batch(monkeypatch):
    monkeypatch.setattr(parcels, "BYTES_AT_ONCE", 1600)
    batches = [pa.record_batch({"id": range(100)})] * 5
    assert [len(batch) for batch in parcels.rebatch_by_size(iter(batches))] == [
        200,
        200,
        100,
    ]
