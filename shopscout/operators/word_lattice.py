"""Viterbi word segmentation that tags numerals, measure words and stop words.

Overlapping lexicon words are resolved by choosing the most probable segmentation under a unigram model.
The model is estimated from the input texts, so it reflects the vocabulary of the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    log,
    map_from_arrays,
    posexplode,
    regexp_count,
    row_number,
    when,
)

from shopscout.functions.text import ALPHANUMERIC, HAN, ascii_lower, find_all, trimmed
from shopscout.operators.joins import repartition_for_compute, join_aggregated
from shopscout.operators.lexicon import Lexicon
from shopscout.operators.segmentation import (
    find_candidate_tokens,
    group_overlapping_tokens,
)
from shopscout.sources.scratch import materialize

_TEXT_UNIT_PATTERN = f"{ALPHANUMERIC}+|{HAN}"
_MAX_FUNCTION_WORDS = 10_000


class FunctionWords(NamedTuple):
    """Han numerals, measure words that may follow a number, and stop words."""

    numerals: Sequence[str] = "零一二两三四五六七八九十百千万亿"
    measures: Sequence[str] = (
        "小时 分钟 公里 公斤 个 家 位 人 份 碗 杯 瓶 盘 串 斤 米 元 块 折 号 楼 层 间 期 年 月 日 天 点".split()
    )
    stops: Sequence[str] = (
        "的 了 和 与 及 或 之 在 是 吗 呢 a an and at by for in of on or the to with".split()
    )

    @classmethod
    def listed_in(cls, word_classes: DataFrame) -> FunctionWords:
        """Load words from a manually maintained table, trimming and lowercasing them and dropping invalid tokens."""
        cleaned = word_classes.select(
            "word_class", ascii_lower(trimmed(col("word"))).alias("word")
        ).distinct()
        rows = cleaned.filter(col("word").rlike(rf"\A(?:[a-z]+|{HAN}+)\z")).head(
            _MAX_FUNCTION_WORDS + 1
        )
        if len(rows) > _MAX_FUNCTION_WORDS:
            raise ValueError(
                f"word_classes lists more than {_MAX_FUNCTION_WORDS} function words"
            )
        classes = ("numeral", "measure", "stop")
        return cls(
            *(
                sorted(row.word for row in rows if row.word_class == name)
                for name in classes
            )
        )


def segment_with_viterbi(
    texts: DataFrame, lexicon: Lexicon, function_words: FunctionWords
) -> DataFrame:
    """Segment the ``text`` of each ``key`` into rows of ``pos``, ``token`` and ``kind``.

    ``kind`` is word, number, quantity, stop, latin or, for out-of-vocabulary Han, character.
    """
    token = col("token")
    kind = (
        when(token.isin(*function_words.stops), "stop")
        .when(col("listed"), "word")
        .when(token.rlike(HAN), "character")
        .otherwise("latin")
    )
    tokens = find_candidate_tokens(texts, "key", "text", lexicon).select(
        "key", "start", "end", "token", kind.alias("kind")
    )
    candidates = materialize(
        tokens.union(_find_pattern_tokens(texts, function_words)).distinct()
    )

    known_tokens = candidates.filter(~col("kind").isin("character", "latin"))
    counts = known_tokens.groupBy("token", "kind").agg(count("*").alias("occurrences"))
    # Out-of-vocabulary tokens get a pseudocount below that of any known token.
    cost = log(max(candidates.count(), 1) / coalesce("occurrences", lit(0.5)))
    scored = join_aggregated(candidates, counts, ["token", "kind"], "left").withColumn(
        "cost", cost
    )

    lattices = group_overlapping_tokens(
        repartition_for_compute(scored, "key"), "key", "token", "kind", "cost"
    )
    decoded = lattices.select(
        "key",
        inline(arrays_zip("readings", _is_on_viterbi_path("readings").alias("taken"))),
    )
    position = row_number().over(Window.partitionBy("key").orderBy("readings.start"))
    return decoded.filter("taken").select(
        "key", position.alias("pos"), "readings.token", "readings.kind"
    )


def _find_pattern_tokens(texts: DataFrame, function_words: FunctionWords) -> DataFrame:
    """Match numbers, quantities and multi-character Han stop words, which need not be in the lexicon."""

    def any_of(words: Sequence[str]) -> str:
        return f"(?:{'|'.join(sorted(words, key=len, reverse=True)) or '(?!)'})"

    # A token cannot end inside a run of Latin letters and digits, because the run occupies a single position.
    boundary = "(?!(?<=[a-z0-9])[a-z0-9])"
    number = rf"第?(?:\d++(?:\.\d++)?|{any_of(function_words.numerals)}++)"
    patterns = {
        "number": number + boundary,
        "quantity": number + any_of(function_words.measures) + boundary,
        "stop": any_of(
            [
                word
                for word in function_words.stops
                if len(word) > 1 and not word.isascii()
            ]
        ),
    }
    text = ascii_lower(col("text"))
    matches = array(
        *(
            find_all(text, f"(?=({pattern}|))(?:{_TEXT_UNIT_PATTERN})", 1)
            for pattern in patterns.values()
        )
    )
    matches_by_kind = map_from_arrays(lit(list(patterns)), matches)
    exploded = texts.select("key", explode(matches_by_kind).alias("kind", "tokens"))
    tokens = exploded.select(
        "key", "kind", posexplode("tokens").alias("start", "token")
    ).filter("token != ''")
    end = col("start") + regexp_count("token", lit(f"({_TEXT_UNIT_PATTERN})"))
    return tokens.select("key", "start", end.alias("end"), "token", "kind")


def _is_on_viterbi_path(candidates_col: str) -> Column:
    """Flag the candidate tokens on each lattice's Viterbi path. Cost ties go to the earliest candidate."""

    @arrow_udf("array<boolean>")
    def decode_best_path(starts: pa.Array, ends: pa.Array, costs: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(starts.value_lengths())).tolist()
        start, end, cost = (
            column.flatten().to_numpy().tolist() for column in (starts, ends, costs)
        )
        on_path = np.zeros(len(start), bool)
        for lo, hi in zip(offsets, offsets[1:], strict=False):
            # Map each position to the minimum cost to the end of the lattice and that path's first token index.
            best_suffix = {max(end[lo:hi]): (0.0, None)}
            for i in reversed(range(lo, hi)):
                candidate = (cost[i] + best_suffix[end[i]][0], i)
                best_suffix[start[i]] = min(
                    candidate, best_suffix.get(start[i], candidate)
                )
            i = best_suffix[start[lo]][1]
            while i is not None:
                on_path[i] = True
                i = best_suffix[end[i]][1]
        return pa.ListArray.from_arrays(offsets, on_path)

    return decode_best_path(
        *(f"{candidates_col}.{field}" for field in ("start", "end", "cost"))
    )
