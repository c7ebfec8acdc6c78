"""Column expressions for splitting text into words and n-grams."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitwatch.functions.arrays import let_binding

# In Spark's regex dialect, this matches a run of anything but ASCII whitespace.
NON_SPACE_PATTERN = r"\S+"
# Non-alphanumeric ASCII characters, for use in a character class, and a pattern for the words they delimit.
# They are listed individually because Java uses a lookup table for single characters but tests ranges one by one.
DELIMITER_CHARS = "".join(
    f"\\x{code:02X}" for code in range(0x80) if not chr(code).isalnum()
)
PLAIN_WORD_PATTERN = f"[^{DELIMITER_CHARS}]+"


def text_or_empty() -> Column:
    """Return the `text` column, with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`. Unlike `lower`, this is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_plain_words(text: Column) -> Column:
    """Split `text` into words on non-alphanumeric ASCII characters, with A-Z lowercased."""
    return find_all_matches(lower_ascii(text), PLAIN_WORD_PATTERN)


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def ngram_text(words: Column, start: Column, length: Column | int) -> Column:
    """Join `length` words with spaces, beginning at the zero-based index `start`."""
    return F.concat_ws(" ", F.slice(words, start + 1, length))


def ngram_hashes(words: Column, length: int) -> Column:
    """Hash the n-gram of `length` words starting at each word, truncated at the end of the array.

    Each hash combines those of the n-gram's two halves, which are computed only once.
    """
    if length == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = length // 2

    def combine_halves(halves: Column) -> Column:
        return F.transform(
            halves, lambda half, index: F.xxhash64(half, F.get(halves, index + step))
        )

    return let_binding(
        words if length == 2 else ngram_hashes(words, length - step), combine_halves
    )
