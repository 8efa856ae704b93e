"""Dictionary-based tokenization that joins the substrings of a text with the lexicon.

A run of ASCII letters and digits is one lower-cased token. Runs of Han characters have no word
boundaries, so they are segmented using the lexicon. All other characters are delimiters. Texts are
shuffled once, by their unique ``key`` column, and all later steps reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    flatten,
    inline,
    lag,
    left,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shopscout.functions.text import ALPHANUMERIC, HAN, ascii_lower, find_all
from shopscout.operators.joins import repartition_for_compute
from shopscout.operators.lexicon import Lexicon, out_of_vocabulary_senses

# Start of a block of about 20,000 code points that need no escaping in a regex.
_FIRST_HAN_CODE_POINT = 0x4E00


def find_candidate_tokens(
    df: DataFrame, key: str, text_col: str, lexicon: Lexicon
) -> DataFrame:
    """Return all candidate tokens: Latin words, single Han characters and Han words in the lexicon.

    A candidate spans the positions from ``start`` to ``end`` (exclusive), where a Latin word takes one position.
    ``listed`` indicates whether the ``token`` is in the lexicon, and ``senses`` holds the senses it maps to.
    """
    lengths = lexicon.han_lengths
    # At each position, look ahead up to the maximum word length without leaving the character run.
    lookahead_pattern = (
        f"(?=({ALPHANUMERIC}+|{HAN}{{1,{lengths[-1]}}}))(?:{ALPHANUMERIC}+|{HAN})"
    )
    positions = repartition_for_compute(df, key).select(
        key,
        posexplode(find_all(ascii_lower(col(text_col)), lookahead_pattern, 1)).alias(
            "start", "ahead"
        ),
    )
    is_han = F.ascii("ahead") > 127
    size = col("size")
    substrings = (
        positions.withColumn("size", explode(lit(lengths)))
        .filter((size == 1) | (is_han & (size <= F.length("ahead"))))
        .select(
            key,
            "start",
            (col("start") + size).alias("end"),
            when(is_han, left("ahead", size)).otherwise(col("ahead")).alias("token"),
        )
    )
    words = lexicon.words.select(col("word").alias("token"), "senses")
    return (
        substrings.join(words, "token", "left")
        .withColumn("listed", col("senses").isNotNull())
        .withColumn(
            "senses", coalesce("senses", out_of_vocabulary_senses(col("token")))
        )
        .filter(col("listed") | (col("end") == col("start") + 1))
    )


def select_fine_tokens(candidates: DataFrame, key: str) -> DataFrame:
    """Select the tokens to index: all lexicon words, including overlapping ones, and any token they do not cover."""
    covered_end = F.max(when(col("listed"), col("end")).otherwise(0)).over(
        Window.partitionBy(key).orderBy("start")
    )
    return (
        candidates.withColumn("reach", covered_end)
        .filter(col("listed") | (col("reach") <= col("start")))
        .drop("reach")
    )


def group_overlapping_tokens(
    candidates: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Group overlapping candidate tokens into arrays, ordered by start and then by descending length.

    Every segmentation has a boundary wherever no candidate crosses, so the groups between such boundaries
    can be segmented independently. Most are one word long, but a chain of overlapping words can be
    arbitrarily long. ``is_longest`` flags the first candidate at each position.
    """
    window = Window.partitionBy(key).orderBy("start", desc("end"))
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(coalesce(max_previous_end, lit(0)) <= col("start"), col("start"))
    token = struct(
        "start",
        (-col("end")).alias("longest_first"),
        "end",
        *extra_columns,
        "is_longest",
    )
    is_longest = ~lag("start").over(window).eqNullSafe(col("start"))
    return (
        candidates.withColumns({"opening": group_start, "is_longest": is_longest})
        .withColumn("stretch", F.max("opening").over(window))
        .groupBy(key, "stretch")
        .agg(sort_array(collect_list(token)).alias("readings"))
    )


def mark_coarse_tokens(candidates: DataFrame, key: str, lexicon: Lexicon) -> DataFrame:
    """Return each candidate's ``token`` and ``senses``, plus a copy flagged ``coarse`` for those selected for a query.

    Queries are segmented by forward maximum matching: take the longest lexicon word, or else one character.
    Each position is encoded as a symbol for the length of its longest candidate, and a regex consumes that many
    positions per match. Unlike a fold that copies its accumulator, this is linear in the length of a group.
    """
    symbols = {
        length: chr(_FIRST_HAN_CODE_POINT + i)
        for i, length in enumerate(lexicon.han_lengths)
    }
    symbol_by_length = create_map(
        *(lit(item) for pair in symbols.items() for item in pair)
    )
    longest_tokens = F.filter("readings", lambda token: token["is_longest"])
    encoded_lengths = array_join(
        transform(
            longest_tokens,
            lambda token: symbol_by_length[token["end"] - token["start"]],
        ),
        "",
    )
    matches = find_all(
        encoded_lengths,
        "|".join(f"{symbol}.{{{length - 1}}}" for length, symbol in symbols.items()),
    )
    positions_in_word = flatten(
        transform(matches, lambda word: sequence(lit(1), F.length(word)))
    )
    coarse_tokens = array_compact(
        zip_with(
            longest_tokens,
            positions_in_word,
            lambda token, position: when(position == 1, token),
        )
    )
    tokens_by_granularity = explode(
        create_map(lit(True), coarse_tokens, lit(False), "readings")
    ).alias("coarse", "readings")
    flagged_df = group_overlapping_tokens(candidates, key, "token", "senses").select(
        key, tokens_by_granularity
    )
    return flagged_df.select(key, "coarse", inline("readings")).select(
        key, "token", "senses", "coarse"
    )
