"""Incrementally sync stored transactions and accounts with the provider's data.

Rows are always published before cursors. A failure in between leaves applied pages marked as
unread, which is safe because applying a page is idempotent.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerloom.functions.dates import time_literal
from ledgerloom.functions.spend import sum_columns
from ledgerloom.operators import cursors
from ledgerloom.operators.changes import (
    Tables,
    merge_accounts,
    merge_transactions,
    unapplied,
)
from ledgerloom.operators.joins import prefilter_by_keys, salted_lookup
from ledgerloom.operators.merge import delete_by_keys
from ledgerloom.operators.ownership import link_owners
from ledgerloom.scope import Users, filter_users
from ledgerloom.sources.feed import (
    ENTRY_COUNTS,
    PAGE_KEY,
    deduplicate_pages,
    entry_counts,
    explode_feed_entries,
)
from ledgerloom.sources.ledger import TableChange, Folder, Ledger, Source, open_ledger
from ledgerloom.sources.parallel import run_in_parallel
from ledgerloom.sources.responses import RESPONSE_KEY
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import is_broadcastable, ensure_known_size
from ledgerloom.sources.stored import FILE_COLUMN, collect_file_paths, filter_by_files


def take_unread(
    ledger: Ledger, links: DataFrame, landed_before: datetime | None = None
) -> DataFrame:
    """Stage and return the links' unread pages so that later steps do not rescan the feed."""
    pages = ledger.located("feed_pages")
    state = ledger["sync_state"]
    if landed_before is not None:
        pages = pages.filter(col("landed_at") < time_literal(landed_before))

    def filter_unread(
        candidates: DataFrame, skew_sample: DataFrame | None
    ) -> DataFrame:
        return cursors.unread_pages(candidates, links, state, skew_sample)

    return stage(_read_with_file_pruning(pages, PAGE_KEY, filter_unread))


def get_unapplied_responses(ledger: Ledger, links: DataFrame) -> DataFrame:
    """Return the links' unapplied account responses, staged unless the result is small."""

    def filter_unapplied(
        candidates: DataFrame, skew_sample: DataFrame | None
    ) -> DataFrame:
        return unapplied(
            salted_lookup(candidates, links, ["item_id"], "left_semi", skew_sample),
            ledger,
        )

    return ensure_known_size(
        _read_with_file_pruning(
            ledger.located("account_responses"), RESPONSE_KEY, filter_unapplied
        )
    )


def apply_pages(ledger: Ledger, pages: DataFrame) -> Ledger:
    """Merge the pages into the transactions and publish the result with any rejected entries."""
    return ledger.publish(
        "sync", **merge_transactions(ledger, explode_feed_entries(pages))
    )


def save_cursors(ledger: Ledger, pages: DataFrame) -> Ledger:
    """Publish cursors advanced past these pages. Call only after their rows are published."""
    advanced = cursors.advance(ledger.located("sync_state"), pages)
    return ledger.publish("cursors", sync_state=advanced)


def sync_pages(ledger: Ledger, pages: DataFrame) -> Ledger:
    """Apply the pages, publishing the transactions first and then the cursors."""
    return save_cursors(apply_pages(ledger, pages), pages)


def clear_cursors(ledger: Ledger, links: DataFrame) -> Ledger:
    """Publish cleared cursors so that the links' next sync starts from the beginning."""
    return ledger.publish(
        "reset", sync_state=cursors.clear(ledger.located("sync_state"), links)
    )


def update_links(
    ledger: Ledger, links: DataFrame, pages: DataFrame, run_name: str
) -> Ledger:
    """Publish the links' refreshed accounts and merged transactions together, then the cursors.

    Each page's entry counts are logged with the rows under ``run_name``, so a restart reports the
    same ``count_received_per_user`` even though its pages are already read. A restart does replay
    the pages of open runs, which must not overwrite later changes made by other links' pages.
    """
    received = deduplicate_pages(
        pages, lit(run_name).alias("run"), "user_id", *entry_counts()
    )
    is_restart = False
    if "received_pages" in ledger:
        received = stage(received.subtract(_get_received_pages(ledger, run_name)))
        is_restart = received.isEmpty()
    merges = (
        partial(_apply_account_responses, ledger, links),
        partial(
            merge_transactions,
            ledger,
            explode_feed_entries(pages),
            across_links=is_restart,
        ),
    )
    accounts, transactions = run_in_parallel(ledger.spark, operator.call, merges)
    synced = ledger.publish(
        "sync", **accounts, **transactions, received_pages=TableChange(received)
    )
    return save_cursors(synced, pages)


def count_received_per_user(ledger: Ledger, run_name: str) -> DataFrame:
    """Count a run's added, modified and removed entries per user, including invalid entries."""
    return (
        _get_received_pages(ledger, run_name)
        .groupBy("user_id")
        .agg(*sum_columns(*ENTRY_COUNTS))
    )


def build_close_runs_edit(
    ledger: Ledger, job_name: str, users: DataFrame
) -> TableChange:
    """Build the ``received_pages`` edit that closes a job's runs for the given users.

    Publishing it with a run's results makes the next call start a new run with zero counts.
    """
    job_pages = ledger.located("received_pages").filter(
        col("run").startswith(f"{job_name} ")
    )
    return delete_by_keys(filter_users(job_pages, users), ["run", "user_id"])


def sync_transactions(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    users: Users = None,
) -> DataFrame:
    """Apply each link's unread pages, save the cursors, and return the updated transactions.

    The last valid entry for a transaction deletes or fully replaces it, regardless of age. Existing
    transactions keep their row ids, and new ones are assigned ids in order of appearance.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    return sync_pages(ledger, take_unread(ledger, link_owners(ledger, users)))[
        "bank_transactions"
    ]


def advance_cursors(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    users: Users = None,
) -> DataFrame:
    """Run only the final sync step: advance each cursor to its link's last closed run.

    This marks pages as read without applying them, so run it against live tables only to finish
    a sync that was interrupted after writing its rows. Returns the updated cursor table.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    links = link_owners(ledger, users)
    pages = cursors.unread_pages(ledger["feed_pages"], links, ledger["sync_state"])
    return save_cursors(ledger, pages)["sync_state"]


def reset_cursors(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    users: Users = None,
) -> DataFrame:
    """Reset the users' cursors to force a full replay; return ``cursors_reset`` per user."""
    ledger = open_ledger(spark, source).writing_to(output_dir)
    links = link_owners(ledger, users)
    clear_cursors(ledger, links)
    return links.groupBy("user_id").agg(count("*").alias("cursors_reset"))


def refresh_accounts(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    users: Users = None,
) -> DataFrame:
    """Upsert account details and balances from provider responses and return the updated table.

    The latest valid entry for an account fully replaces it. Accounts are never deleted.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    tables = _apply_account_responses(ledger, link_owners(ledger, users))
    return ledger.publish("accounts", **tables)["bank_accounts"]


def _get_received_pages(ledger: Ledger, run_name: str) -> DataFrame:
    return ledger["received_pages"].filter(col("run") == run_name)


def _apply_account_responses(ledger: Ledger, links: DataFrame) -> Tables:
    return merge_accounts(ledger, get_unapplied_responses(ledger, links), links)


def _read_with_file_pruning(
    df: DataFrame,
    keys: Sequence[str],
    filter_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
) -> DataFrame:
    """Return the landed rows that ``filter_fn`` selects by key.

    For large inputs, a first pass filters on the keys alone. Entry arrays are then read only from
    files with a selected row, and those of other rows never reach a join. The second pass also
    receives the selected keys, so it can detect skewed links without rescanning the full input.
    """
    selected_keys = None
    if not is_broadcastable(df):
        selected_keys = stage(filter_fn(df.select(*keys, FILE_COLUMN), None))
        df = prefilter_by_keys(
            filter_by_files(df, collect_file_paths(selected_keys)), selected_keys, keys
        )
    return filter_fn(df.drop(FILE_COLUMN), selected_keys)
