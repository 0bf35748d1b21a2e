"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    nullif,
    replace,
    sequence,
    split,
    transform,
    when,
)

# Words are separated by ASCII whitespace only.
WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

_NULL_ID_SENTINEL = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def with_valid_text(docs_df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in ``text`` with the Unicode replacement character."""
    return docs_df.withColumn("text", make_valid_utf8("text"))


def id_sort_key(id_col: str = "doc_id") -> Column:
    """Cast the ID to a long sort key that determines document precedence, with nulls last."""
    return coalesce(col(id_col).cast("long"), lit(_NULL_ID_SENTINEL))


def id_from_sort_key(key_col: str) -> Column:
    """Convert an ``id_sort_key`` value back to its ID, restoring nulls."""
    return nullif(col(key_col), lit(_NULL_ID_SENTINEL))


def split_on_whitespace(text: Column) -> Column:
    """Split text on each whitespace character, keeping empty tokens.

    Splitting on a single literal character is much faster than splitting on a regex.
    """
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return split(text, " ")


def words(text: Column | str) -> Column:
    """Tokenize text into words, preserving order. Null returns an empty array."""
    return array_remove(split_on_whitespace(null_to_empty(text)), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Without this, an expression referenced inside an array lambda is re-evaluated for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def hex64(value: Column | str) -> Column:
    """Format a long as 16 lowercase hex digits, treating it as unsigned."""
    return lower(lpad(F.hex(value), 16, "0"))
