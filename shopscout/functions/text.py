"""Text normalization, tokenization and hashing."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    base64,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
)

HAN = r"[\u4e00-\u9fff]"
ALPHANUMERIC = "[A-Za-z0-9]"

# Tags are delimited by ASCII whitespace or the ideographic space (U+3000).
_TAG = r"[^ \t-\r\u3000]+"
_VISIBLE = r"[^\x00-\x20]"


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all matches of ``pattern``, or of one capture group, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters. Nulls are preserved."""
    return regexp_extract(text, f"(?s){_VISIBLE}(?:.*{_VISIBLE})?", 0)


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty after trimming."""
    return text.isNull() | ~text.rlike(_VISIBLE)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_tags(tags: Column) -> Column:
    """Split whitespace-separated tags, keeping duplicates."""
    return find_all(tags, _TAG)


def distinct_tags(tags: Column) -> Column:
    """Split and deduplicate whitespace-separated tags."""
    return array_distinct(split_tags(tags))


def fine_ngrams(text: Column) -> Column:
    """Tokenize for indexing without a dictionary, emitting Latin words and Han unigrams and bigrams."""
    return concat(
        find_all(ascii_lower(text), f"{ALPHANUMERIC}+|{HAN}"), _han_pairs(text)
    )


def coarse_ngrams(text: Column) -> Column:
    """Tokenize for querying without a dictionary. Han unigrams are emitted only for isolated characters."""
    isolated_han = f"(?<!{HAN}){HAN}(?!{HAN})"
    return concat(
        find_all(ascii_lower(text), f"{ALPHANUMERIC}+|{isolated_han}"), _han_pairs(text)
    )


def _han_pairs(text: Column) -> Column:
    return find_all(text, f"(?=({HAN}{{2}}))", 1)


def hash_password(password: Column) -> Column:
    """Return the Base64-encoded MD5 digest of a password, as stored in the member table.

    Unsalted MD5 is weak. It is used because existing members must still be able to sign in.
    """
    return base64(unhex(md5(password)))


def filter_key(category_id: Column, tag: Column) -> Column:
    """Build a join key from the category and tag filters, either of which may be null."""
    return concat_ws(
        "", category_id.cast("string"), concat(lit("#"), tag.cast("string"))
    )


def fingerprint(*cols: Column | str) -> Column:
    """Hash the given columns into a null-safe 16-byte key.

    Equal values get the same key without a join, and the collision risk at 128 bits is negligible.
    """
    fields = [
        (F.col(col) if isinstance(col, str) else col).alias(str(i))
        for i, col in enumerate(cols)
    ]
    return substring(unhex(sha2(to_json(struct(*fields)), 256)), 1, 16)
