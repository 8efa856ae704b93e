"""The manually curated lexicon, compiled into a lookup table for joins.

Words that belong to exactly the same synonym groups always co-occur after synonym expansion,
in both names and keywords. They are treated as one *sense*, which shrinks the index and
avoids merging identical posting lists at search time. A word without synonyms is its own sense.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    flatten,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shopscout.functions.text import HAN
from shopscout.session import run_concurrently
from shopscout.sources.scratch import materialize

# Prefix for the names of shared senses. It never occurs in a token.
_SHARED_SENSE_PREFIX = "#"


@dataclass(frozen=True)
class Lexicon:
    """A compiled lexicon. ``words`` has one row per ``word``, with its ``sense`` and the ``senses`` it expands to.

    Each entry in ``senses`` has a count of its ``terms``, and ``labels``: the terms that
    map to a category. ``han_lengths`` lists the possible Han token lengths in ascending order.
    """

    words: DataFrame
    han_lengths: list[int]

    @classmethod
    def compile(cls, entries: DataFrame, use_synonyms: bool = True) -> Lexicon:
        """Compile the lexicon table. A word with several categories maps to the lowest category id."""
        words, lengths = run_concurrently(
            entries.sparkSession,
            lambda: materialize(_build_word_senses(entries, use_synonyms)),
            lambda: han_lengths(entries),
        )
        return cls(words, lengths)

    def spell_out(self, df: DataFrame) -> DataFrame:
        """Expand each row into one row per ``term`` of its ``sense``."""
        shared_senses = self.words.filter(
            col("sense").startswith(_SHARED_SENSE_PREFIX)
        ).select("sense", "word")
        expanded = df.join(shared_senses, "sense", "left")
        return expanded.withColumn("term", coalesce("word", "sense")).drop("word")

    def condense(self, postings: DataFrame) -> DataFrame:
        """Replace each ``term`` with its ``sense`` and deduplicate. This is the inverse of ``spell_out``."""
        shared_senses = self.words.filter(
            col("sense").startswith(_SHARED_SENSE_PREFIX)
        ).select(col("word").alias("term"), "sense")
        joined = postings.join(shared_senses, "term", "left")
        return (
            joined.withColumn("sense", coalesce("sense", "term"))
            .drop("term")
            .distinct()
        )


def out_of_vocabulary_senses(token: Column) -> Column:
    """Build the ``senses`` array for an out-of-vocabulary token, containing only the token itself."""
    empty_labels = array().cast("array<struct<term: string, category_id: bigint>>")
    return array(
        struct(
            token.alias("sense"),
            lit(1).cast("bigint").alias("terms"),
            empty_labels.alias("labels"),
        )
    )


def han_lengths(words: DataFrame) -> list[int]:
    """Return the sorted distinct lengths of the Han words, always including 1."""
    han_words = words.filter(col("word").rlike(rf"\A{HAN}+\z"))
    return sorted({1, *han_words.agg(collect_set(length("word"))).first()[0]})


def _build_word_senses(entries: DataFrame, use_synonyms: bool) -> DataFrame:
    group = col("synonym_group") if use_synonyms else lit(None).cast("bigint")
    words = entries.groupBy("word").agg(
        sort_array(collect_set(group)).cast("array<string>").alias("groups"),
        F.min("category_id").alias("category_id"),
    )
    has_group = size("groups") > 0
    sense = when(
        has_group, concat(lit(_SHARED_SENSE_PREFIX), array_join("groups", ","))
    ).otherwise(col("word"))
    label = when(
        col("category_id").isNotNull(), struct(col("word").alias("term"), "category_id")
    )
    memberships = (
        words.filter(has_group | ~col("word").startswith(_SHARED_SENSE_PREFIX))
        .select(
            "word",
            sense.alias("sense"),
            label.alias("label"),
            explode_outer("groups").alias("group"),
        )
        .withColumn(
            "group", coalesce(concat(lit(_SHARED_SENSE_PREFIX), "group"), "word")
        )
    )
    sense_window = Window.partitionBy("group", "sense")
    sense_struct = struct(
        "sense",
        count("*").over(sense_window).alias("terms"),
        sort_array(collect_list("label").over(sense_window)).alias("labels"),
    )
    return (
        memberships.repartition("group")
        .withColumn("described", sense_struct)
        .withColumn(
            "senses", collect_set("described").over(Window.partitionBy("group"))
        )
        .groupBy("word", "sense")
        .agg(array_distinct(flatten(collect_list("senses"))).alias("senses"))
    )
