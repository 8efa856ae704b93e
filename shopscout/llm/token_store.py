"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and multi-document blocks prevent random access. A dictionary
trained on serialised id arrays gives small frames that can still be read individually. A store contains:

- ``dictionary.zstd``: the compression dictionary.
- ``shard-<range>-<number>.tokens``: a header (magic, bytes per id, SHA-256 of the dictionary), then one
  frame of little-endian ids per document. Sorting by shard name and frame offset gives ``doc_id`` order.
- ``index``: a Parquet table of ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``shard``,
  ``offset`` and ``length``. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopscout.functions.constants import lookup_constant
from shopscout.llm.arrays import sizes_to_offsets
from shopscout.llm.batches import Batches, list_column, chunk_bounds, split_batches
from shopscout.llm.blobs import create_file, open_file
from shopscout.llm.corpus import sample_documents, select_text_columns
from shopscout.llm.dictionaries import build_dictionary
from shopscout.llm.token_encoder import TokenEncoder
from shopscout.operators.joins import get_shuffle_partitions
from shopscout.sources.files import exists, qualify_path, join_path
from shopscout.sources.scratch import materialize, scratch_scope

_MAGIC = b"TOKZSTD1"
_HEADER_FORMAT = "<8sB32s"
_DICTIONARY_FILE = "dictionary.zstd"
_COMPRESSION_LEVEL = 3

_ENCODE_BATCH_SIZE = 4 << 20
_DECODE_BATCH_SIZE = 1 << 20
_SHARD_DOCUMENTS = 200_000

_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "range": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_INDEX_SCHEMA = "doc_id bigint, range int, start bigint, n_tokens bigint, shard string, offset bigint, length bigint"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    by_word: bool = False,
    sample_docs: int = 2000,
    sample_bytes: int = 2 << 20,
    dictionary_bytes: int = 64 << 10,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize ``docs`` (doc_id, text), append ``eos_id`` to each and write them to a new store at ``path``.

    The dictionary is trained on at most ``sample_docs`` documents and ``sample_bytes`` of text. See
    ``TokenEncoder`` for ``by_word``. Null or empty text is stored as just ``eos_id``, and long texts are not
    truncated. Every row is stored: null ids sort first, and rows with the same id are ordered by their text
    bytes. Empty input produces a store with an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    uri = qualify_path(spark, path)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = TokenEncoder(definition, by_word)
    id_width = 2 if max(encoder.largest_id(), eos_id) < 1 << 16 else 4
    sample = [
        row.text
        for row in sample_documents(
            docs, docs.select("doc_id"), sample_docs, sample_bytes
        )
    ]
    serialised_sample = list(
        _serialise(encoder, pa.array(sample, pa.binary()), eos_id, id_width)
    )
    dictionary = build_dictionary(
        serialised_sample, dictionary_bytes, _COMPRESSION_LEVEL
    )
    with create_file(uri, _DICTIONARY_FILE) as stream:
        stream.write(dictionary)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, id_width, hashlib.sha256(dictionary).digest()
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast({"definition": definition})

    def encode_frames(batches: Batches) -> Iterator[tuple[int | None, int, bytes]]:
        state = worker_state.value
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        for batch in split_batches(batches, _ENCODE_BATCH_SIZE):
            if "encoder" not in state:
                state["encoder"] = TokenEncoder(state["definition"], by_word)
            serialised = _serialise(state["encoder"], batch["text"], eos_id, id_width)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), serialised, strict=True
            ):
                yield doc_id, len(ids) // id_width, compressor.compress(ids)

    def write_partition(batches: Batches) -> Batches:
        return _write_shards(encode_frames(batches), uri, header, shard_bytes)

    sorted_docs = (
        select_text_columns(docs)
        .drop("variant")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with scratch_scope(spark):
        entries = materialize(sorted_docs.mapInArrow(write_partition, _INDEX_SCHEMA))
        totals = dict(entries.groupBy("range").agg(F.sum("n_tokens")).collect())
        partition_offsets = sizes_to_offsets(
            np.array([totals.get(i, 0) for i in range(max(totals, default=0) + 1)])
        )
        start = col("start") + lookup_constant(partition_offsets.tolist(), col("range"))
        entries.withColumn("start", start).drop("range").write.parquet(
            join_path(path, "index")
        )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's index. Filter or join it to select the documents for ``read_tokens``."""
    return spark.read.parquet(join_path(path, "index"))


def read_tokens(entries: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``token_ids`` for the given index entries, reading only their frames.

    With ``packed``, the ids are returned as little-endian unsigned 32-bit integers in one binary value.
    The job fails if a shard was written with a different dictionary or a frame is corrupt.
    """
    uri = qualify_path(entries.sparkSession, path)

    def read_frames(batches: Batches) -> Batches:
        with open_file(uri, _DICTIONARY_FILE) as stream:
            dictionary = stream.read()
        for batch in batches:
            for start, end in chunk_bounds(
                sizes_to_offsets(batch["n_tokens"].to_numpy()), _DECODE_BATCH_SIZE
            ):
                chunk = batch.slice(start, end - start)
                arrays = list(_read_token_arrays(chunk, uri, dictionary))
                if packed:
                    ids = pa.array(
                        [array.astype("<u4").tobytes() for array in arrays], pa.binary()
                    )
                else:
                    offsets = sizes_to_offsets(np.array(list(map(len, arrays))))
                    ids = list_column(np.concatenate(arrays).astype(np.int32), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": chunk["start"],
                        "token_ids": ids,
                    }
                )

    # Index rows are much smaller than their frames, so without an explicit count Spark would use too few tasks.
    n_partitions = get_shuffle_partitions(entries.sparkSession)
    selected = entries.select(
        "doc_id", "start", "n_tokens", "shard", "offset", "length"
    )
    sorted_entries = selected.repartitionByRange(
        n_partitions, "shard", "offset"
    ).sortWithinPartitions("shard", "offset")
    ids_type = "binary" if packed else "array<int>"
    return sorted_entries.mapInArrow(
        read_frames, f"doc_id bigint, start bigint, token_ids {ids_type}"
    )


def _serialise(
    encoder: TokenEncoder, texts: pa.Array, eos_id: int, id_width: int
) -> Iterator[bytes]:
    ids, offsets = encoder.encode(texts)
    id_bytes = ids.astype(f"<u{id_width}").tobytes()
    eos_bytes = eos_id.to_bytes(id_width, "little")
    bounds = (offsets * id_width).tolist()
    return (
        id_bytes[start:end] + eos_bytes
        for start, end in zip(bounds, bounds[1:], strict=False)
    )


def _write_shards(
    frames: Iterator[tuple[int | None, int, bytes]],
    uri: str,
    header: bytes,
    shard_bytes: int,
) -> Batches:
    """Write one range partition to shards and yield their index entries. A task retry rewrites the same files."""
    partition_id = TaskContext.get().partitionId()
    start = 0
    for shard_idx, first_frame in enumerate(frames):
        name, offset, entries = (
            f"shard-{partition_id:06}-{shard_idx:04}.tokens",
            len(header),
            [],
        )
        with create_file(uri, name) as stream:
            stream.write(header)
            for doc_id, n_tokens, frame in chain([first_frame], frames):
                stream.write(frame)
                entries.append(
                    (doc_id, partition_id, start, n_tokens, name, offset, len(frame))
                )
                start, offset = start + n_tokens, offset + len(frame)
                if offset >= shard_bytes or len(entries) == _SHARD_DOCUMENTS:
                    break
        yield pa.record_batch(
            [list(column) for column in zip(*entries, strict=True)],
            schema=_INDEX_ARROW_SCHEMA,
        )


def _read_token_arrays(
    entries: pa.RecordBatch, uri: str, dictionary: bytes
) -> Iterable[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    locations = zip(
        *(entries[name].to_pylist() for name in ("shard", "offset", "length")),
        strict=True,
    )
    for shard, shard_locations in groupby(locations, key=lambda location: location[0]):
        with open_file(uri, shard, buffer_bytes=64 << 10) as stream:
            magic, id_width, digest = struct.unpack(
                _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
            )
            if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
                raise ValueError(
                    f"{shard} was not written with this store's dictionary"
                )
            for _, offset, length in shard_locations:
                stream.seek(offset)
                yield np.frombuffer(
                    decompressor.decompress(stream.read(length)), f"<u{id_width}"
                )
