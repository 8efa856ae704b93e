"""Encode texts as token ids with a ``tokenizers`` file, caching the ids of each word where that is safe."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopscout.llm.arrays import sizes_to_offsets
from shopscout.llm.batches import list_column, flatten_list_column, to_text_buffer
from shopscout.llm.words import NON_WHITESPACE, split_words

_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 96 << 20


class TokenEncoder:
    """Encodes texts without special tokens, padding or truncation.

    Use ``by_word`` only with tokenizers that drop whitespace and never merge across it. A text's ids are
    then the concatenation of its words' ids, and the encoder caches words until the cache is full.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = by_word
        self.known_words = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with the offsets of each text."""
        if not self.by_word:
            ids = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in _decode_texts(texts)
            ]
            return np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(
                np.array(list(map(len, ids)))
            )
        words = split_words(to_text_buffer(texts), NON_WHITESPACE, lower=False)
        dict_encoded = words.column().dictionary_encode()
        ids, offsets = flatten_list_column(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids.to_numpy(), offsets[words.offsets]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding any cache misses. ``words`` must be distinct."""
        positions = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self.known_words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self.known_ids, *self._encode_words(new_words)])
        if self.known_words.nbytes + new_words.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> list[pa.Array]:
        encoded_chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = _decode_texts(words[start : start + _WORDS_PER_CALL])
            encoding = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk)
            )
            encoded_chunks.append(
                list_column(np.array(encoding.ids, np.int32), sizes_to_offsets(sizes))
            )
        return encoded_chunks


def _decode_texts(texts: pa.Array) -> Sequence[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
