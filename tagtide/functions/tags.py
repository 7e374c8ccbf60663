"""Tag extraction, tag normalisation and language code checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_PREFIX = "#"

# Matches a token starting with the prefix. Only space and U+0009-U+000D (Java's \s) delimit tokens.
# The prefix precedes the lookbehind because a pattern that starts with a literal scans faster.
TAG_PATTERN = rf"{TAG_PREFIX}(?<!\S{TAG_PREFIX})\S*"

# Matches the prefix and any following letters, combining marks, numbers and underscores.
STEM_PATTERN = rf"^{TAG_PREFIX}[\p{{L}}\p{{M}}\p{{N}}_]*"

# Codes a feed sends when it couldn't detect the language.
UNDETERMINED_LANGS = ("", "und")


def extract_tags(text_col: Column | str = "text") -> Column:
    """Extract an array of tags in order, preserving duplicates, case and punctuation."""
    return F.regexp_extract_all(text_col, F.lit(TAG_PATTERN), 0)


def may_contain_tags(text_col: str = "text") -> Column:
    """Check for the tag prefix, a cheap prefilter that skips the regex for most untagged texts."""
    return F.col(text_col).contains(TAG_PREFIX)


def tag_count(text_col: str = "text") -> Column:
    """Count the tag occurrences in a text."""
    return F.when(may_contain_tags(text_col), F.size(extract_tags(text_col))).otherwise(
        0
    )


def explode_tags_outer(text_col: str = "text") -> Column:
    """Explode to one row per tag, preserving untagged posts as a single row with a null tag."""
    return F.explode_outer(F.when(may_contain_tags(text_col), extract_tags(text_col)))


def has_known_lang(lang_col: str = "lang") -> Column:
    """Check that the language code is not null, empty or undetermined."""
    return F.col(lang_col).isNotNull() & ~F.col(lang_col).isin(*UNDETERMINED_LANGS)


def strip_trailing_punctuation(tag: Column | str) -> Column:
    """Strip trailing punctuation from a tag."""
    return F.regexp_extract(tag, STEM_PATTERN, 0)


def normalise_tag(tag: Column | str) -> Column:
    """Strip trailing punctuation, then normalise the tag to Unicode NFC and lowercase."""

    @F.pandas_udf("string")
    def normalise(stems: pd.Series) -> pd.Series:
        return stems.str.normalize("NFC").str.lower()

    return normalise(strip_trailing_punctuation(tag))
