"""Read and write WARC 1.1 files with one gzip member per record. Reads recover from corrupt data."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shopscout.llm.batches import Batches, split_batches
from shopscout.llm.blobs import create_file, list_files, open_file
from shopscout.llm.corpus import text_bytes
from shopscout.operators.joins import get_shuffle_partitions
from shopscout.sources.files import exists, qualify_path, resolve_hadoop_path
from shopscout.sources.scratch import materialize

SUFFIX = ".warc.gz"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_CHUNK_BYTES = 8 << 10
_HEADER_BYTES = 1 << 20
_ROWS_PER_BATCH = 5000
# Non-alphanumeric characters allowed in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"

_SEGMENT_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)
_SEGMENT_SCHEMA = "file string, offset bigint, length bigint, sha256 binary, readable boolean, record_id string, target_uri string"


class WarcSegment(NamedTuple):
    """A byte range holding either one compressed record or unreadable data between records."""

    offset: int
    length: int
    sha256: bytes
    readable: bool
    record_id: str | None = None
    target_uri: str | None = None


def write_warc(
    pages: DataFrame, output_dir: str, captured_at: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as resource records to a new directory; return ``file`` and ``records``.

    Each task writes its own files, without a shuffle. Each row becomes one record, with no truncation or
    deduplication. A null body is written as empty, a null or empty URL as ``about:blank``, and invalid URI
    characters are percent-encoded. Empty input produces an empty directory. Other columns are ignored.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    file_system, path = resolve_hadoop_path(spark, output_dir)
    file_system.mkdirs(path)
    uri = qualify_path(spark, output_dir)

    def write_files(batches: Batches) -> Batches:
        rows = (
            row
            for batch in split_batches(batches)
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        members = (encode_record(*row, captured_at) for row in rows)
        for file_index, first_member in enumerate(members):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06}-{file_index:04}{SUFFIX}"
            )
            record_count = 0
            with create_file(uri, file_name) as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    record_count += 1
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    binary_pages = pages.select(
        "page_id", text_bytes("url").alias("url"), text_bytes("html").alias("text")
    )
    return materialize(
        binary_pages.mapInArrow(write_files, "file string, records bigint")
    )


def encode_record(
    page_id: int | None, url: bytes, body: bytes, captured_at: str
) -> bytes:
    """Encode one gzip-compressed record. Its id is derived from its content, so retries write identical bytes."""
    target_uri = quote(url, _URI_SAFE_CHARS) or "about:blank"
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), body), wbits=_GZIP_WBITS
    )


def read_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per ``WarcSegment``, with its ``file``, for every WARC file in ``input_dir``.

    Each byte belongs to exactly one segment. Files are streamed, so neither files nor records need to
    fit in memory. An empty file yields one unreadable, zero-length segment.
    """
    uri = qualify_path(spark, input_dir)
    file_names = pa.table({"file": pa.array(list_files(uri, SUFFIX), pa.string())})

    def scan_files(batches: Batches) -> Batches:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with open_file(uri, name) as stream:
                segments = iter_segments(stream)
                while chunk := list(islice(segments, _ROWS_PER_BATCH)):
                    yield pa.record_batch(
                        [[name] * len(chunk), *map(list, zip(*chunk, strict=True))],
                        schema=_SEGMENT_ARROW_SCHEMA,
                    )

    files = spark.createDataFrame(file_names).repartition(
        max(min(len(file_names), get_shuffle_partitions(spark)), 1)
    )
    return files.mapInArrow(scan_files, _SEGMENT_SCHEMA)


def iter_segments(stream: BinaryIO) -> Iterator[WarcSegment]:
    """Yield a file's segments. After corrupt data, resume at the next gzip member with a valid checksum."""
    file_size, offset = stream.seek(0, 2), 0
    while True:
        segment = _read_record_at(stream, offset) or _read_corrupt_segment_at(
            stream, offset, file_size
        )
        yield segment
        offset += segment.length
        if offset >= file_size:
            return


def _read_record_at(stream: BinaryIO, offset: int) -> WarcSegment | None:
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    digest = hashlib.sha256()
    length = 0
    header_buffer = b""
    while not decompressor.eof:
        compressed = stream.read(_READ_CHUNK_BYTES)
        try:
            content = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed:
            return None
        if len(header_buffer) < _HEADER_BYTES and b"\r\n\r\n" not in header_buffer:
            header_buffer += content
        bytes_consumed = len(compressed) - len(decompressor.unused_data)
        digest.update(compressed[:bytes_consumed])
        length += bytes_consumed
    if not header_buffer.startswith(b"WARC/"):
        return None
    header = header_buffer.partition(b"\r\n\r\n")[0].decode(errors="replace")
    fields = {
        name.lower(): value
        for name, value in re.findall(r"\r\n([\w-]+):[ \t]*([^\r]*)", header)
    }
    return WarcSegment(
        offset,
        length,
        digest.digest(),
        True,
        fields.get("warc-record-id"),
        fields.get("warc-target-uri"),
    )


def _read_corrupt_segment_at(
    stream: BinaryIO, offset: int, file_size: int
) -> WarcSegment:
    digest, position = hashlib.sha256(), offset
    while position < file_size:
        stream.seek(position)
        lookahead = stream.read(_READ_CHUNK_BYTES + len(_GZIP_MAGIC))
        magic_index = lookahead.find(_GZIP_MAGIC, 1)
        skipped = lookahead[: magic_index if magic_index > 0 else _READ_CHUNK_BYTES]
        digest.update(skipped)
        position += len(skipped)
        if magic_index > 0 and _read_record_at(stream, position):
            break
    return WarcSegment(offset, position - offset, digest.digest(), False)
