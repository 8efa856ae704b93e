"""Size-bounded Bloom filters that prune unmatched rows before a join's shuffle.

There are no false negatives. Exceeding a filter's capacity only increases its false positive rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr

# A filter has about one 64-bit cell per key, within these bounds: 512 KB to 32 MB.
_CELL_COUNT_BOUNDS = (1 << 16, 1 << 22)
# Each key sets three bits in its cell, selected by the 6-bit hash fields at these offsets.
_BIT_SHIFTS = (32, 38, 44)


def build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a filter from one column of 64-bit hashes. The input should be cheap to scan twice."""
    (min_cells, max_cells), df = _CELL_COUNT_BOUNDS, hashes.toDF("hash")
    size = min(max(1 << df.count().bit_length(), min_cells), max_cells)
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bitmasks = (
        df.groupBy(col("hash").bitwiseAND(size - 1).alias("cell"))
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(size, np.int64)
    cells[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(cells)


def find_candidate_indices(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that might be in the filter."""
    cell_bits = cells[hashes & (len(cells) - 1)]
    indices = np.flatnonzero(cell_bits)
    for shift in _BIT_SHIFTS:
        indices = indices[
            cell_bits[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def might_contain(bloom: Broadcast, hash_col: Column) -> Column:
    """Return whether each hash might be in the Bloom filter."""

    @arrow_udf("boolean")
    def probe_filter(hashes: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[find_candidate_indices(bloom.value, hashes.to_numpy())] = True
        return pa.array(is_candidate)

    # Mark the UDF nondeterministic, or Spark would push a semi join below the filter and shuffle every row.
    return probe_filter.asNondeterministic()(hash_col)
