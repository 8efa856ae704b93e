"""Text analysis of shop names and search keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col, count, explode, flatten, inline

from shopscout.functions.text import fingerprint
from shopscout.operators.lexicon import Lexicon
from shopscout.operators.segmentation import (
    select_fine_tokens,
    mark_coarse_tokens,
    find_candidate_tokens,
)


def name_senses(shops: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the term frequency ``tf`` per ``shop_id`` and name ``sense``, with the name's token count ``doc_len``."""
    names = shops.select(col("id").alias("shop_id"), "name")
    return (
        select_fine_tokens(
            find_candidate_tokens(names, "shop_id", "name", lexicon).withColumn(
                "senses", col("senses.sense")
            ),
            "shop_id",
        )
        .withColumn(
            "doc_len", count("*").over(Window.partitionBy("shop_id")).cast("int")
        )
        .select("shop_id", "doc_len", explode("senses").alias("sense"))
        .groupBy("shop_id", "doc_len", "sense")
        .agg(count("*").cast("int").alias("tf"))
    )


def name_terms(shops: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build the inverted index of names by ``term`` and ``shop_id``, combining literal and synonym occurrences."""
    return lexicon.spell_out(name_senses(shops, lexicon)).select(
        "term", "shop_id", "tf", "doc_len"
    )


def query_terms(keywords: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each query ``term`` per distinct ``keyword``; ``is_synonym`` flags terms added by synonym expansion."""
    keyed_keywords = _with_keyword_key(keywords)
    tokens = mark_coarse_tokens(
        find_candidate_tokens(keyed_keywords, "key", "keyword", lexicon), "key", lexicon
    ).filter("coarse")
    terms = lexicon.spell_out(
        tokens.select("key", "token", explode("senses.sense").alias("sense"))
    )
    flagged_terms = terms.groupBy("key", "term").agg(
        bool_and(col("term") != col("token")).alias("is_synonym")
    )
    return keyed_keywords.join(flagged_terms, "key").drop("key")


def infer_categories(keywords: DataFrame, lexicon: Lexicon) -> DataFrame:
    """For each distinct ``keyword``, return every fine-grained ``term`` that maps to a ``category_id``."""
    keyed_keywords = _with_keyword_key(keywords)
    labels = find_candidate_tokens(keyed_keywords, "key", "keyword", lexicon).select(
        "key", inline(flatten("senses.labels"))
    )
    return keyed_keywords.join(labels.distinct(), "key").drop("key")


def _with_keyword_key(keywords: DataFrame) -> DataFrame:
    """Key each keyword by its fingerprint to avoid copying a long keyword onto every candidate token."""
    return keywords.select(fingerprint("keyword").alias("key"), "keyword")
