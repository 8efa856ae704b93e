"""Co-partitioning two tables into tasks of bounded size.

A join would pass every matching pair to the next shuffle. A *tile* is a partition whose task receives both sides
as Arrow tables, so it can pair the rows locally and emit only the results that are needed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from shopscout.functions.constants import lookup_constant
from shopscout.operators.joins import get_shuffle_partitions
from shopscout.operators.parcels import (
    PARCEL_SCHEMA,
    pack,
    rebatch_by_size,
    deserialize_parcels,
)
from shopscout.operators.postings import expand_ranges

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TILE = 125_000
_MIN_ROWS_PER_TILE = 10_000
_BUCKETS_PER_TASK = 64
_MIN_BUCKETS = 8192
_REPLICAS_PER_BATCH = 10_000

TileFunction = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]
TilePartitioner = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def to_schema_ddl(rows: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string, for declaring the output of a task."""
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    num_tiles: int,
    tile_func: TileFunction,
    columns: str,
    partitioner: TilePartitioner = iter,
) -> DataFrame:
    """Apply ``tile_func`` to the left and right rows of each zero-based ``tile``, skipping tiles with no left rows.

    If the left rows have no ``tile`` column yet, ``partitioner`` assigns it.
    """
    schemas = [to_arrow_schema(side.drop("tile").schema) for side in (left, right)]

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pack, rebatch_by_size(batches))

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            table = pa.Table.from_batches(input_batches)
            parcels_by_side = (
                table["parcel"].filter(mask)
                for mask in (table["is_left"], pc.invert(table["is_left"]))
            )
            sides = [
                deserialize_parcels(parcels) if len(parcels) else schema.empty_table()
                for parcels, schema in zip(parcels_by_side, schemas, strict=True)
            ]
            for result in tile_func(*sides) if len(sides[0]) else ():
                yield from result.to_batches(ROWS_PER_TILE)

    left_parcels = left.mapInArrow(
        lambda batches: serialize_batches(partitioner(batches)), PARCEL_SCHEMA
    )
    right_parcels = right.mapInArrow(serialize_batches, PARCEL_SCHEMA)
    combined_df = left_parcels.withColumn("is_left", lit(True)).union(
        right_parcels.withColumn("is_left", lit(False))
    )
    return combined_df.repartitionById(num_tiles, "tile").mapInArrow(
        process_tile, columns
    )


def map_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    tile_func: TileFunction,
    columns: str,
    include_split_count: bool = False,
) -> DataFrame:
    """Apply ``tile_func`` to tiles such that each left/right row pair with the same ``key`` shares exactly one tile.

    A tile normally holds many keys. A skewed key is instead split across a grid of tiles by hashing each side's
    column in ``ids``. Keys are counted per hash bucket to keep the collected counts small. Both sides are read twice.
    ``include_split_count`` adds ``pieces`` to each right row: the number of tiles its key's left rows are split across.

    A left row may have an array of keys, in which case it is replicated once per key. Replication happens after
    the conversion to Arrow, which costs far more per row than copying does.
    """
    spark = left.sparkSession
    is_array_key = isinstance(left.schema[key].dataType, ArrayType)
    num_buckets = max(_BUCKETS_PER_TASK * get_shuffle_partitions(spark), _MIN_BUCKETS)

    def get_bucket(value: Column | str) -> Column:
        return pmod(xxhash64(value), lit(num_buckets))

    exploded_left = left.withColumn(key, explode_outer(key)) if is_array_key else left
    exploded_left, right = (
        side.withColumn("_slot", get_bucket(key)) for side in (exploded_left, right)
    )
    combined_df = exploded_left.selectExpr("_slot", "1 AS lefts", "0 AS rights").union(
        right.selectExpr("_slot", "0", "1")
    )
    bucket_counts = combined_df.groupBy("_slot").agg(
        *(F.sum(name).alias(name) for name in ("lefts", "rights"))
    )
    matched_buckets = sorted(bucket_counts.where("lefts > 0 AND rights > 0").collect())

    rows_per_core = (
        sum(left_count + right_count for _, left_count, right_count in matched_buckets)
        // spark.sparkContext.defaultParallelism
    )
    capacity = min(max(rows_per_core, _MIN_ROWS_PER_TILE), ROWS_PER_TILE)
    first_tiles = [-1] * num_buckets
    heights = [1] * num_buckets
    widths = [1] * num_buckets
    num_tiles = shared_tile = remaining_capacity = 0
    for bucket, left_count, right_count in matched_buckets:
        if max(left_count, right_count) > capacity:
            heights[bucket], widths[bucket] = math.ceil(
                left_count / ROWS_PER_TILE
            ), math.ceil(right_count / ROWS_PER_TILE)
            first_tiles[bucket], num_tiles = (
                num_tiles,
                num_tiles + heights[bucket] * widths[bucket],
            )
            continue
        if remaining_capacity <= 0:
            shared_tile = num_tiles
            remaining_capacity = capacity
            num_tiles = num_tiles + 1
        first_tiles[bucket], remaining_capacity = (
            shared_tile,
            remaining_capacity - left_count - right_count,
        )

    first_tile, height, width = (
        lookup_constant(values, col("_slot"))
        for values in (first_tiles, heights, widths)
    )
    if include_split_count:
        right = right.withColumn("pieces", height)
    row_start = first_tile + pmod(xxhash64(ids[0]), height) * width
    column_start = first_tile + pmod(xxhash64(ids[1]), width)
    tile_ids_by_side = sequence(row_start, row_start + width - 1), sequence(
        column_start, first_tile + height * width - 1, width
    )
    exploded_left, right = (
        side.where(first_tile >= 0).withColumn("tile", explode(tile_ids)).drop("_slot")
        for side, tile_ids in zip((exploded_left, right), tile_ids_by_side, strict=True)
    )
    if not is_array_key:
        return map_tiles(exploded_left, right, max(num_tiles, 1), tile_func, columns)
    matched_left = left.where(
        exists(key, lambda value: lookup_constant(first_tiles, get_bucket(value)) >= 0)
    )
    hashed_left = matched_left.withColumns(
        {"_slots": transform(key, get_bucket), "_hash": xxhash64(ids[0])}
    )
    return map_tiles(
        hashed_left,
        right,
        max(num_tiles, 1),
        tile_func,
        columns,
        _make_grid_partitioner(key, np.array([first_tiles, heights, widths])),
    )


def _make_grid_partitioner(key: str, grids: np.ndarray) -> TilePartitioner:
    """Build a partitioner that replicates a row to one grid row per key. ``grids`` has each bucket's first tile and shape."""

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_indices = pc.list_parent_indices(batch[key]).to_numpy()
            keys = pc.list_flatten(batch[key])
            first_tile, height, width = grids[
                :, pc.list_flatten(batch["_slots"]).to_numpy()
            ]
            row_start = (
                first_tile + batch["_hash"].to_numpy()[parent_indices] % height * width
            )
            key_indices, tile_ids = expand_ranges(
                row_start, np.where(first_tile >= 0, row_start + width, row_start)
            )
            payload = batch.drop_columns([key, "_slots", "_hash"])
            for offset in range(0, len(key_indices), _REPLICAS_PER_BATCH):
                chunk_indices = key_indices[offset : offset + _REPLICAS_PER_BATCH]
                chunk_tile_ids = pa.array(
                    tile_ids[offset : offset + _REPLICAS_PER_BATCH]
                )
                yield payload.take(parent_indices[chunk_indices]).append_column(
                    key, keys.take(chunk_indices)
                ).append_column("tile", chunk_tile_ids)

    return assign_tiles
