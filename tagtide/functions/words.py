"""Model features built from a post's non-tag words and metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.tags import TAG_PREFIX

FULLWIDTH_TAG_PREFIX = "\uff03"

# Present on every post. Like a `metadata_feature`, it has a space so it can't collide with a word.
BIAS_FEATURE = "any post"


def extract_words(text_col: Column | str = "text") -> Column:
    """Extract the distinct lowercase words of a text, excluding tags, mentions and URLs."""
    # A single regex matching whole words would be shorter, but takes five times as long.
    return F.array_distinct(F.filter(F.split(F.lower(text_col), r"\s"), _is_word))


def metadata_feature(name: str, value: Column) -> Column:
    """Build a non-word feature, such as the post's author."""
    return F.concat(F.lit(f"{name} "), F.coalesce(value.cast("string"), F.lit("")))


def _is_word(token: Column) -> Column:
    is_tag = token.contains(TAG_PREFIX) | token.contains(FULLWIDTH_TAG_PREFIX)
    return (token != "") & ~(is_tag | token.startswith("@") | token.contains("://"))
