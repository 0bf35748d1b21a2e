"""Column expressions for cleaning and normalising user-entered text."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# The lookbehind avoids rescanning a long run of inner whitespace once per character.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"

# Maps accented lowercase Latin letters to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null or empty. Never returns null."""
    return coalesce(text, lit("")) == ""


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace, which ``trim`` misses; null if the result is empty."""
    return blank_to_null(regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""))


def normalize_email(email: Column | str) -> Column:
    """Strip and lowercase an email address for storage and comparison."""
    return lower(strip(email))


def first_failed_check(**failure_conditions: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )


def trigrams(text: Column) -> Column:
    """Return the distinct trigrams (three consecutive code points) in the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def plain_words(text: Column | str) -> Column:
    """Normalise text to single-spaced lowercase words without accents, digits or punctuation."""
    unaccented = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    without_marks = regexp_replace(unaccented, r"[\p{M}'’]", "")
    return trim(regexp_replace(without_marks, r"\P{L}++", " "))
