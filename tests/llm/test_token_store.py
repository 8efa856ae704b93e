"""Round-trip tests for the compressed token store."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shopscout.llm import token_encoder
from shopscout.llm.corpus import read_corpus_table
from shopscout.llm.jobs import WORD_TOKENIZER, token_store_round_trip, tokenizer_path
from shopscout.llm.token_store import read_index, read_tokens, write_token_store
from tests.llm.made_up import documents, random_text
from tests.test_lost_executors import losing_shuffle_output

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "It's 42°C… ΟΔΟΣ İ",
    "é ́a b\x1cc\x00",
    "a<|endoftext|> b",
    "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(WORD_TOKENIZER)


def expected_rows(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, start, token_ids
        start += len(token_ids)


def read_back(spark, store_dir):
    rows = read_tokens(read_index(spark, store_dir), store_dir).collect()
    return [tuple(row) for row in sorted(rows, key=lambda row: row.start)]


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_file, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(token_encoder, "_REMEMBERED_BYTES", remembered_bytes)
    tokenizer_json = Tokenizer.from_file(tokenizer_file).to_str()
    rng = random.Random(1)
    word_encoder = token_encoder.TokenEncoder(tokenizer_json, True)
    full_text_encoder = token_encoder.TokenEncoder(tokenizer_json, False)
    for _ in range(10):
        texts = [
            "".join(rng.choices("aB's1 \n\x0b ́.Σ好", k=rng.randrange(30)))
            for _ in range(40)
        ]
        column = pa.array(texts).cast(pa.binary())
        assert all(
            map(
                np.array_equal,
                word_encoder.encode(column),
                full_text_encoder.encode(column),
            )
        )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(WORD_TOKENIZER, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, name, by_word, end_id
):
    rng = random.Random(2)
    rows = [
        (None, "no id"),
        (-5, random_text(rng, 50_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "a"),
        (9, "a"),
        (9, "b"),
    ]
    rows += [(2**40 + i, random_text(rng, 30)) for i in range(60)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(session, rng.sample(rows, len(rows)))
    store_dir = str(tmp_path / "a store")
    write_token_store(
        docs_df,
        store_dir,
        tokenizer_path(name),
        end_id,
        by_word=by_word,
        shard_bytes=500,
    )
    assert read_back(spark, store_dir) == list(
        expected_rows(rows, tokenizer_path(name), end_id)
    )

    locations = [
        (row.shard, row.offset)
        for row in read_index(spark, store_dir).orderBy("start").collect()
    ]
    assert locations == sorted(locations)
    assert len({shard for shard, _ in locations}) > 8


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer_file
):
    store_dir = str(tmp_path / "store")
    write_token_store(documents(spark, []), store_dir, tokenizer_file, 1)
    assert read_back(spark, store_dir) == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, [(1, "a")]), store_dir, tokenizer_file, 1)


def test_short_document_compresses_to_one_small_frame_requiring_matching_dictionary(
    spark, tmp_path, tokenizer_file
):
    rng = random.Random(3)
    rows = [(i, random_text(rng, 25)) for i in range(1500)]
    store_dir = tmp_path / "store"
    write_token_store(
        documents(spark, rows),
        str(store_dir),
        tokenizer_file,
        1,
        by_word=True,
        sample_docs=500,
    )
    entry_df = read_index(spark, str(store_dir)).filter("doc_id = 700")
    location, (_, _, token_ids) = entry_df.first(), next(
        expected_rows([rows[700]], tokenizer_file, 1)
    )
    assert read_tokens(entry_df, str(store_dir)).first().token_ids == token_ids

    shard = (store_dir / location.shard).read_bytes()
    dictionary = (store_dir / "dictionary.zstd").read_bytes()
    assert shard[:41] == b"TOKZSTD1\x02" + hashlib.sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    serialised = decompressor.decompress(
        shard[location.offset : location.offset + location.length]
    )
    assert serialised == np.array(token_ids, "<u2").tobytes()
    assert location.length < 0.85 * len(zstandard.compress(serialised))

    (store_dir / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(
        PythonException, match="not written with this store's dictionary"
    ):
        read_tokens(entry_df, str(store_dir)).collect()


def test_job_reports_stored_tokens_despite_task_retries(
    spark, tiny_dir, tokenizer_file
):
    rows = sorted(
        map(
            tuple,
            read_corpus_table(spark, tiny_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for doc_id, start, token_ids in expected_rows(rows, tokenizer_file, 1)
    ]
    with losing_shuffle_output(spark):
        assert (
            sorted(map(tuple, token_store_round_trip(spark, tiny_dir).collect()))
            == expected
        )
