"""Rebuild transaction history and point-in-time ledger state using only the landed feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ledgerloom import defaults
from ledgerloom.functions.dates import time_literal
from ledgerloom.operators.changes import final_changes
from ledgerloom.operators.sequence import (
    following,
    with_running_measures,
    position,
    previous,
)
from ledgerloom.schemas import TRANSACTION_FIELDS, WIDE_MONEY
from ledgerloom.sources.feed import (
    FEED_ORDER,
    PAGE_KEY,
    explode_feed_entries,
    is_removal,
    filter_valid_entries,
)
from ledgerloom.sources.ledger import Folder, Source, open_ledger

_TRACKED_COLUMNS = ("op", "amount", "date", "pending", "merchant_name")


def transaction_history(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Publish and return every version of each transaction in the feed (SCD Type 2).

    A version is valid from its page's fetch time until that of the next version. A removal is
    recorded as a tombstone version with null values.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    entries = filter_valid_entries(
        explode_feed_entries(ledger["feed_pages"], "fetched_at")
    )
    versions = with_running_measures(
        entries.select(
            "transaction_id", *FEED_ORDER, "fetched_at", *_TRACKED_COLUMNS
        ).distinct(),
        ["transaction_id"],
        FEED_ORDER,
        version=position(),
        replaced=previous(struct("amount")),
        valid_to=following(col("fetched_at")),
    )
    history = versions.select(
        "transaction_id",
        col("version").cast("int"),
        *_TRACKED_COLUMNS,
        col("fetched_at").alias("valid_from"),
        "valid_to",
        (col("amount") - col("replaced.amount"))
        .cast(WIDE_MONEY)
        .alias("amount_change"),
    )
    return ledger.publish("history", transaction_history=history)["transaction_history"]


def rebuild_ledger_as_of(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: datetime = defaults.CHECK_WEEK_CUTOFF,
) -> DataFrame:
    """Rebuild transactions from the feed pages that landed before ``as_of``.

    Each row includes the key of its source page. The result is published as ``rebuilt_ledger``;
    the live transactions table is neither read nor modified.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    pages = ledger["feed_pages"].filter(col("landed_at") < time_literal(as_of))
    active_transactions = final_changes(
        filter_valid_entries(explode_feed_entries(pages))
    ).filter(~is_removal())
    rebuilt = active_transactions.select(
        "transaction_id", *PAGE_KEY, *TRANSACTION_FIELDS
    )
    return ledger.publish("rebuild", rebuilt_ledger=rebuilt)["rebuilt_ledger"]
