"""Simulate how a worst-case sync crash and late-arriving pages affect each link."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit

from ledgerloom import defaults
from ledgerloom.functions.money import round_to_cents
from ledgerloom.functions.spend import sum_columns, fill_null_counts
from ledgerloom.jobs.sync import apply_pages, sync_pages, take_unread
from ledgerloom.operators.cursors import unread_pages
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.ownership import activity_per_account, link_owners
from ledgerloom.plans.connections import item_cursors
from ledgerloom.sources.feed import PAGE_KEY
from ledgerloom.sources.ledger import Folder, Source, open_ledger


def resume_interrupted_sync(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    completed_at: datetime = defaults.RECOVERY_COMPLETED_AT,
    interrupted_at: datetime = defaults.RECOVERY_INTERRUPTED_AT,
) -> DataFrame:
    """Run three syncs, the second without saving cursors, and return each link's final state.

    The first two runs see the pages that landed before their cutoffs, and the third sees all pages.
    Each starts from published state only. ``pages_reread`` counts pages applied twice, which is
    harmless. ``pages_missed`` counts pages that landed behind a saved cursor and need a backfill.
    """
    initial = open_ledger(spark, source).writing_to(output_dir)
    links = link_owners(initial)

    pages_by_run = {
        "waiting": unread_pages(initial["feed_pages"], links, initial["sync_state"])
    }
    runs = {
        "completed": (completed_at, sync_pages),
        "interrupted": (interrupted_at, apply_pages),
        "resumed": (None, sync_pages),
    }
    for run, (cutoff, sync_fn) in runs.items():
        ledger = initial.reopened()
        pages_by_run[run] = take_unread(ledger, links, cutoff)
        ledger = sync_fn(ledger, pages_by_run[run])

    totals = (
        activity_per_account(ledger["bank_transactions"])
        .join(ledger["bank_accounts"], "account_id")
        .groupBy("item_id")
        .agg(*sum_columns("transaction_count", "posted_spend"))
    )
    return (
        item_cursors(spark, ledger)
        .join(_count_page_outcomes(pages_by_run), "item_id", "left")
        .join(totals, "item_id", "left")
        .select(
            "item_id",
            "transactions_cursor",
            "last_page_seq",
            *fill_null_counts("pages_reread", "pages_missed", "transaction_count"),
            round_to_cents("posted_spend").alias("posted_spend"),
        )
    )


def _count_page_outcomes(pages_by_run: dict[str, DataFrame]) -> DataFrame:
    tagged = union_all(
        pages.select(*PAGE_KEY, lit(run).alias("run"))
        for run, pages in pages_by_run.items()
    )
    pages = tagged.groupBy(*PAGE_KEY).agg(
        *(bool_or(col("run") == run).alias(run) for run in pages_by_run)
    )
    was_applied = col("completed") | col("interrupted") | col("resumed")
    return pages.groupBy("item_id").agg(
        count_if(col("interrupted") & col("resumed")).alias("pages_reread"),
        count_if(col("waiting") & ~was_applied).alias("pages_missed"),
    )
