"""Serialize rows into compressed parcels to reduce shuffle size.

Spark's row-based shuffle format compresses poorly. A *parcel* stores a task's rows for one ``tile`` as
Parquet, whose columnar layout keeps similar values together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARCEL_SCHEMA = "tile int, parcel binary"
BYTES_AT_ONCE = 32 << 20


def rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``BYTES_AT_ONCE`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack(rows: pa.Table) -> pa.RecordBatch:
    """Serialize ``rows`` into one ``PARCEL_SCHEMA`` row per distinct ``tile``."""
    sorted_rows = rows.sort_by("tile")
    tiles, offsets, sizes = np.unique(
        sorted_rows["tile"].to_numpy(), return_index=True, return_counts=True
    )
    payload = sorted_rows.drop_columns("tile")
    integer_columns = [
        field.name for field in payload.schema if pa.types.is_integer(field.type)
    ]
    write_options = {
        "use_dictionary": False,
        "use_byte_stream_split": integer_columns,
        "write_statistics": False,
    }
    parcels = []
    for offset, size in zip(offsets, sizes, strict=True):
        stream = pa.BufferOutputStream()
        pq.write_table(
            payload.slice(offset, size), stream, compression="zstd", **write_options
        )
        parcels.append(stream.getvalue().to_pybytes())
    return pa.record_batch(
        [pa.array(tiles, pa.int32()), pa.array(parcels, pa.binary())],
        ["tile", "parcel"],
    )


def deserialize_parcels(parcels: pa.ChunkedArray) -> pa.Table:
    """Deserialize one or more parcels into a single table."""
    files = (pq.ParquetFile(pa.BufferReader(parcel.as_buffer())) for parcel in parcels)
    return pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()
