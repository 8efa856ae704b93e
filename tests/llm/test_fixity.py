"""Tests for WARC files and the Merkle tree fixity audit. All corruption is injected deliberately."""

from __future__ import annotations

import gzip
import io
import random
import shutil

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from shopscout.llm.fixity import (
    RECORD_LEVEL,
    audit_replica,
    build_merkle_tree,
    root_hash,
)
from shopscout.llm.jobs import warc_fixity_audit
from shopscout.llm.warc import encode_record, iter_segments, write_warc
from tests.llm.made_up import random_text, table, with_clashing_columns

DATE = "2024-03-01T00:00:00Z"


def make_pages_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def members(name, count, size=3000):
    rng = random.Random(name)
    return [
        encode_record(i, f"http://{name}/{i}".encode(), rng.randbytes(size), DATE)
        for i in range(count)
    ]


def write_files(directory, **files):
    directory.mkdir()
    for name, records in files.items():
        (directory / f"{name}.warc.gz").write_bytes(b"".join(records))
    return str(directory)


def parse_records(directory):
    """Yield each record's target URI and body, using Content-Length to delimit the body."""
    for path in directory.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            size = int(fields["Content-Length"])
            yield fields["WARC-Target-URI"], remaining[:size].decode()
            remaining = remaining[size + 4 :]


def test_edge_case_pages_round_trip_and_identical_replica_has_same_root_hash(
    spark, tmp_path
):
    long_page = random_text(random.Random(1), 400_000)
    header_like_body = "\r\n\r\nWARC/1.1\r\né"
    rows = [(1, "http://a/", long_page), (2, "http://a/é x\r\nA: b", header_like_body)]
    rows += [(None, None, None), (3, "", ""), (3, "", "")]
    files = write_warc(
        make_pages_df(spark, rows), str(tmp_path / "first"), DATE, file_bytes=1000
    ).collect()
    assert sum(row.records for row in files) == 5
    expected = [("about:blank", "")] * 3 + [
        ("http://a/", long_page),
        ("http://a/%C3%A9%20x%0D%0AA:%20b", header_like_body),
    ]
    assert sorted(parse_records(tmp_path / "first")) == expected

    shutil.copytree(tmp_path / "first", tmp_path / "second")
    primary_tree = build_merkle_tree(
        spark, str(tmp_path / "first"), str(tmp_path / "first tree")
    )
    replica_tree = build_merkle_tree(
        spark, str(tmp_path / "second"), str(tmp_path / "second tree")
    )
    assert root_hash(primary_tree) == root_hash(replica_tree) is not None
    # The audit short-circuits when the root hashes match, so tampered leaf hashes are not detected.
    tampered_tree = replica_tree.withColumn(
        "hash", when(col("level") == RECORD_LEVEL, lit(b"")).otherwise(col("hash"))
    )
    assert audit_replica(primary_tree, tampered_tree).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), str(tmp_path / "first"), DATE)


@settings(deadline=None, database=None)
@given(
    st.integers(0, 2000),
    st.integers(0, 500),
    st.binary(max_size=20) | st.just(b"\x1f\x8b\x08" * 3000),
)
def test_segments_cover_corrupted_file_and_recover_all_intact_records(
    start, num_deleted, inserted
):
    records = members("a", 5, size=100)
    original = b"".join(records)
    corrupted = original[:start] + inserted + original[start + num_deleted :]
    segments = [
        (corrupted[segment.offset :][: segment.length], segment.readable)
        for segment in iter_segments(io.BytesIO(corrupted))
    ]
    assert b"".join(data for data, _ in segments) == corrupted
    assert all((record, True) in segments for record in records if record in corrupted)


def test_audit_locates_every_type_of_corruption(spark, tmp_path):
    intact = members("intact", 60)
    to_corrupt = members("rotten", 90)
    to_shorten = members("short", 3)
    primary_only = members("lost", 1)
    bit_flipped = (
        to_corrupt[50][:900] + bytes([to_corrupt[50][900] ^ 4]) + to_corrupt[50][901:]
    )
    rewritten = gzip.compress(gzip.decompress(to_corrupt[89]).replace(b"2024", b"1999"))
    primary = write_files(
        tmp_path / "primary",
        intact=intact,
        rotten=to_corrupt,
        short=to_shorten,
        lost=primary_only,
    )
    replica = write_files(
        tmp_path / "replica",
        intact=intact,
        rotten=[*to_corrupt[:50], bit_flipped, *to_corrupt[51:89], rewritten],
        short=[to_shorten[0], to_shorten[2]],
        stray=[],
    )

    def get_offset(records, index):
        return sum(map(len, records[:index]))

    findings = warc_fixity_audit(spark, primary, replica).collect()
    assert sorted(
        (row.file.split(".")[0], row.offset, row.side, row.finding, row.target_uri)
        for row in findings
    ) == [
        ("lost", 0, "primary", "sole_copy", "http://lost/0"),
        (
            "rotten",
            get_offset(to_corrupt, 50),
            "primary",
            "sole_copy",
            "http://rotten/50",
        ),
        ("rotten", get_offset(to_corrupt, 50), "replica", "unreadable", None),
        (
            "rotten",
            get_offset(to_corrupt, 89),
            "primary",
            "altered",
            "http://rotten/89",
        ),
        (
            "rotten",
            get_offset(to_corrupt, 89),
            "replica",
            "altered",
            "http://rotten/89",
        ),
        ("short", get_offset(to_shorten, 1), "primary", "sole_copy", "http://short/1"),
        ("short", get_offset(to_shorten, 1), "replica", "moved", "http://short/2"),
        ("short", get_offset(to_shorten, 2), "primary", "moved", "http://short/2"),
        ("stray", 0, "replica", "unreadable", None),
    ]


def test_empty_input_writes_empty_archive_with_no_audit_findings(spark, tmp_path):
    assert (
        write_warc(make_pages_df(spark, []), str(tmp_path / "empty"), DATE).collect()
        == []
    )
    tree = build_merkle_tree(spark, str(tmp_path / "empty"), str(tmp_path / "tree"))
    assert root_hash(tree) is None
    assert audit_replica(tree, tree).collect() == []
