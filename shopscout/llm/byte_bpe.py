"""Byte-level BPE tokenization using tiktoken and a local rank file.

Long texts are split into chunks at boundaries that no match of the split pattern can cross, so the
token ids match those of the full text while tiktoken only processes one short chunk at a time.
Decoding returns raw bytes, because a slice of token ids may end in the middle of a character.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopscout.llm.batches import (
    Batches,
    list_column,
    flatten_list_column,
    split_batches,
)
from shopscout.llm.corpus import select_text_columns

# The pre-tokenization pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A match ends where whitespace begins, and where punctuation follows a Latin or Han letter or a digit.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-z一-龥])(?=[!-/:-@，。、！？])"
)

_CHUNK_CHARS = 1 << 14


def encode(
    docs: DataFrame, rank_file: str, chunk_chars: int = _CHUNK_CHARS
) -> DataFrame:
    """Tokenize each row of ``docs`` (doc_id, text) into ``doc_id`` and ``token_ids``, without a shuffle.

    Null or empty text yields no tokens, and special tokens are encoded as ordinary text. Invalid UTF-8
    is replaced with U+FFFD. Null ids and duplicate rows are preserved; other columns are ignored.
    """

    def encode_batch(codec: _Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"token_ids": codec.encode(batch["text"], chunk_chars)}

    return _apply_codec(
        select_text_columns(docs).drop("variant"),
        rank_file,
        encode_batch,
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row of ``encoded_df`` (doc_id, token_ids) into ``doc_id`` and ``decoded`` bytes.

    A null list is treated as empty. A list containing a null or unknown token id decodes to null.
    """

    def decode_batch(codec: _Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"decoded": codec.decode(batch["token_ids"])}

    tokens_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("token_ids").try_cast("array<int>")
    )
    return _apply_codec(tokens_df, rank_file, decode_batch, "decoded binary")


def round_trip(
    docs: DataFrame, rank_file: str, chunk_chars: int = _CHUNK_CHARS
) -> DataFrame:
    """Encode and then decode in a single pass, returning ``doc_id``, ``token_ids`` and ``decoded``."""

    def round_trip_batch(codec: _Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        token_ids = codec.encode(batch["text"], chunk_chars)
        return {"token_ids": token_ids, "decoded": codec.decode(token_ids)}

    return _apply_codec(
        select_text_columns(docs).drop("variant"),
        rank_file,
        round_trip_batch,
        "token_ids array<int>, decoded binary",
    )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, rank_data: bytes) -> None:
        pairs = (line.split() for line in rank_data.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.splitting = self._encoding(SPLIT_PATTERN)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array, chunk_chars: int) -> pa.Array:
        ids, offsets = array("i"), [0]
        for text in texts.to_pylist():
            for chunk in split_at_safe_boundaries(
                text.decode(errors="replace"), chunk_chars
            ):
                ids.fromlist(self._ids(chunk))
            offsets.append(len(ids))
        return list_column(np.frombuffer(ids, np.int32), np.array(offsets))

    def _ids(self, chunk: str) -> list[int]:
        try:
            return self.splitting.encode(chunk, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on a very long run of whitespace.
            matches = regex.finditer(SPLIT_PATTERN, chunk)
            return [
                token
                for match in matches
                for token in self.unsplit.encode_ordinary(match[0])
            ]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_column(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        return pa.array(
            [
                self._bytes(ids[start:end])
                for start, end in zip(offsets, offsets[1:], strict=False)
            ],
            pa.binary(),
        )

    def _bytes(self, ids: np.ndarray) -> bytes | None:
        chunks = (
            ids[start : start + _CHUNK_CHARS].tolist()
            for start in range(0, len(ids), _CHUNK_CHARS)
        )
        try:
            return b"".join(map(self.splitting.decode_bytes, chunks))
        except (KeyError, OverflowError):
            return None


def _apply_codec(
    df: DataFrame,
    rank_file: str,
    transform_batch: Callable[[_Codec, pa.RecordBatch], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Broadcast the rank file and apply ``transform_batch`` to each Arrow batch.

    Only the driver needs the file. The broadcast size depends on the vocabulary, not the corpus.
    """
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def run_codec(batches: Batches) -> Batches:
        codec = None
        for batch in batches:
            codec = codec or _Codec(ranks_broadcast.value)
            for sub_batch in (
                split_batches([batch]) if "text" in batch.column_names else [batch]
            ):
                yield pa.record_batch(
                    {"doc_id": sub_batch["doc_id"], **transform_batch(codec, sub_batch)}
                )

    return df.mapInArrow(run_codec, f"doc_id bigint, {schema}")
