"""Sync cursors that track each link's read position in the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, nullif, when

from ledgerloom.functions.text import is_blank
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.sources.feed import is_successful
from ledgerloom.sources.ledger import TableChange
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.stored import FILE_COLUMN

_CURSOR_COLUMNS = ("transactions_cursor", "last_page_seq")


def with_cursors(links: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Join links to their sync state; ``from_start`` is true if there is no cursor to resume."""
    return links.join(sync_state, "item_id", "left").withColumn(
        "from_start", _is_initial_sync()
    )


def is_unread() -> Column:
    """Check whether a page is past its link's cursor. Requires the ``with_cursors`` columns."""
    return col("from_start") | (col("page_seq") > col("last_page_seq"))


def unread_pages(
    pages: DataFrame,
    links: DataFrame,
    sync_state: DataFrame,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Return the links' pages that are not fully synced yet, each with its link's ``user_id``.

    A stream cannot be sampled for hot keys, so streaming callers also pass the pages ingested so
    far as ``landed``.
    """
    joined = salted_lookup(
        pages, with_cursors(links, sync_state), ["item_id"], keys_like=landed
    )
    return joined.filter(is_unread()).select(*pages.columns, "user_id")


def get_pages_after_cursor(
    pages: DataFrame, sync_state: DataFrame, landed: DataFrame | None = None
) -> DataFrame:
    """Filter pages like ``unread_pages``, but include pages from unregistered links."""
    joined = salted_lookup(pages, sync_state, ["item_id"], "left", landed)
    return (
        joined.withColumn("from_start", _is_initial_sync())
        .filter(is_unread())
        .select(*pages.columns)
    )


def get_last_closing_pages(pages: DataFrame) -> DataFrame:
    """Return each link's last successful page with ``has_more`` not true, as ``closing_seq``."""
    closing_pages = pages.filter(is_successful() & ~coalesce("has_more", lit(False)))
    return closing_pages.groupBy("item_id").agg(F.max("page_seq").alias("closing_seq"))


def advance(state_with_files: DataFrame, pages: DataFrame) -> TableChange:
    """Build the change that advances the cursors once the unread ``pages`` have been applied.

    The provider's cursor is only safe to resume from once pagination completes, so each link
    advances to its last closing page (successful, with ``has_more`` false or null). It takes the
    latest cursor issued up to that page, or keeps its current one if none was issued. Pages from
    an incomplete run are read again on the next sync.
    """
    successful_pages = pages.filter(is_successful()).select(
        "item_id", "page_seq", "next_cursor"
    )
    issued_at = when(col("next_cursor").isNotNull(), col("page_seq"))
    new_cursors = (
        salted_lookup(successful_pages, get_last_closing_pages(pages), ["item_id"])
        .filter(col("page_seq") <= col("closing_seq"))
        .groupBy("item_id")
        .agg(
            F.max("page_seq").alias("closing_seq"),
            max_by("next_cursor", issued_at).alias("new"),
        )
    )
    return _upsert_cursors(
        new_cursors.join(state_with_files, "item_id", "left").select(
            "item_id",
            coalesce("new", "transactions_cursor").alias("transactions_cursor"),
            col("closing_seq").alias("last_page_seq"),
            FILE_COLUMN,
        )
    )


def clear(state_with_files: DataFrame, links: DataFrame) -> TableChange:
    """Build the change that resets the given links' cursors to the start of their feed."""
    saved_cursors = state_with_files.dropna("all", subset=list(_CURSOR_COLUMNS))
    to_reset = saved_cursors.join(links.select("item_id"), "item_id", "left_semi")
    return _upsert_cursors(
        to_reset.withColumns({name: nullif(name, name) for name in _CURSOR_COLUMNS})
    )


def _upsert_cursors(cursors: DataFrame) -> TableChange:
    """Build a cursor upsert, replacing any existing row in the file named by ``FILE_COLUMN``."""
    cursors = stage(cursors)
    return TableChange(
        cursors.drop(FILE_COLUMN), cursors.select("item_id", FILE_COLUMN).dropna()
    )


def _is_initial_sync() -> Column:
    return is_blank("transactions_cursor") | col("last_page_seq").isNull()
