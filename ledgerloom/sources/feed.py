"""The provider's change feed: pages of added, modified and removed transactions, per link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from ledgerloom.functions.text import first_failed_check, is_blank
from ledgerloom.schemas import FEED_ENTRY

PAGE_KEY = ("item_id", "page_seq")

# A page's array columns, one per operation, in the order they are applied.
OPS = ("added", "modified", "removed")
ENTRY_COUNTS = tuple(f"{op}_count" for op in OPS)

# ``entry_seq`` spans all three arrays of a page, so these columns order the entire feed.
FEED_ORDER = (*PAGE_KEY, "entry_seq")

_REQUIRED_FIELDS = ("account_id", "name", "amount", "date", "pending")


def is_successful() -> Column:
    """True for a page or response without an error. Any entries of a failed one are ignored."""
    return col("error_code").isNull()


def is_removal() -> Column:
    """True for an entry that deletes its transaction."""
    return col("op") == "removed"


def list_size(column_name: str) -> Column:
    """Return the size of a page or response array, or 0 if it is null or the call failed."""
    return coalesce(when(is_successful(), array_size(column_name)), lit(0)).cast("long")


def entry_counts() -> list[Column]:
    """Return the ``<op>_count`` columns for a page. Counts include invalid entries."""
    return [
        list_size(op).alias(name) for op, name in zip(OPS, ENTRY_COUNTS, strict=True)
    ]


def deduplicate_pages(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the page key and given columns, deduplicating pages that landed more than once."""
    return pages.select(*PAGE_KEY, *columns).distinct()


def explode_feed_entries(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode successful pages into one row per entry, retaining ``page_columns``.

    ``op`` is the entry's source array and ``position`` is its 1-based index in that array.
    ``problem`` names the first missing required field, and is null for a valid entry. Duplicate
    pages produce duplicate entries.
    """
    empty_array = F.array().cast(ArrayType(FEED_ENTRY))
    arrays = [
        col("added"),
        col("modified"),
        transform("removed", _removal_to_feed_entry),
    ]
    all_entries = concat(*(coalesce(array, empty_array) for array in arrays))
    exploded = pages.filter(is_successful()).select(
        *PAGE_KEY,
        *page_columns,
        list_size("added").alias("_modified_from"),
        (list_size("added") + list_size("modified")).alias("_removed_from"),
        all_entries.alias("_entries"),
    )
    exploded = exploded.select(
        "*", posexplode_outer("_entries").alias("entry_seq", "_entry")
    )

    index = col("entry_seq")
    added = index < col("_modified_from")
    modified = index < col("_removed_from")
    op_offset = (
        when(added, 0)
        .when(modified, col("_modified_from"))
        .otherwise(col("_removed_from"))
    )
    entries = exploded.filter(index.isNotNull()).select(
        *FEED_ORDER,
        *page_columns,
        when(added, "added")
        .when(modified, "modified")
        .otherwise("removed")
        .alias("op"),
        (index - op_offset + 1).cast("int").alias("position"),
        "_entry.*",
    )
    null_checks = {
        name: ~is_removal() & col(name).isNull() for name in _REQUIRED_FIELDS
    }
    problem = first_failed_check(
        transaction_id=is_blank("transaction_id"), **null_checks
    )
    return entries.withColumn("problem", problem)


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the feed or account entries that passed validation."""
    return entries.filter(col("problem").isNull()).drop("problem")


def invalid(entries: DataFrame) -> DataFrame:
    """Return the distinct feed or account entries to quarantine, with their ``problem``."""
    return entries.filter(col("problem").isNotNull()).distinct()


def _removal_to_feed_entry(removal: Column) -> Column:
    id_fields = {name: removal[name] for name in ("transaction_id", "account_id")}
    return struct(
        *(
            id_fields.get(f.name, lit(None).cast(f.dataType)).alias(f.name)
            for f in FEED_ENTRY
        )
    )
