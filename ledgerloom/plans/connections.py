"""Reports on users' bank links: connection health, sync backlog, outages and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from ledgerloom.functions.spend import sum_columns, fill_null_counts
from ledgerloom.operators.cursors import unread_pages, with_cursors
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ownership import link_owners
from ledgerloom.operators.sequence import following, with_running_measures
from ledgerloom.scope import Users, filter_users
from ledgerloom.sources.feed import (
    ENTRY_COUNTS,
    deduplicate_pages,
    entry_counts,
    list_size,
    is_successful,
)
from ledgerloom.sources.ledger import Ledger, Source, open_ledger
from ledgerloom.sources.responses import link_status


def item_cursors(spark: SparkSession, source: Source, users: Users = None) -> DataFrame:
    """Return each link's owner and cursor, and whether its next sync starts from the beginning."""
    ledger = open_ledger(spark, source)
    return with_cursors(link_owners(ledger, users), ledger["sync_state"])


def user_link_status(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Classify each registered user as ``linked``, or ``no_items`` if they have no links."""
    ledger = open_ledger(spark, source)
    counts = (
        link_owners(ledger, users)
        .groupBy("user_id")
        .agg(count("*").alias("link_count"))
    )
    status = when(col("link_count").isNull(), "no_items").otherwise("linked")
    users_with_counts = filter_users(ledger["app_users"], users).join(
        counts, "user_id", "left"
    )
    return users_with_counts.select(
        "user_id", status.alias("status"), *fill_null_counts("link_count")
    )


def link_health(spark: SparkSession, source: Source, users: Users = None) -> DataFrame:
    """Return each link's status from its latest account response, or ``unchecked`` if none."""
    ledger = open_ledger(spark, source)
    status_struct = struct(
        link_status().alias("status"),
        "error_code",
        when(is_successful(), list_size("accounts")).alias("account_count"),
        col("fetched_at").alias("checked_at"),
    )
    latest_responses = (
        ledger["account_responses"]
        .groupBy("item_id")
        .agg(
            max_by(status_struct, "snapshot_seq").alias("newest"),
            max_by("fetched_at", when(is_successful(), col("snapshot_seq"))).alias(
                "last_ok_at"
            ),
        )
    )
    return (
        link_owners(ledger, users)
        .join(latest_responses, "item_id", "left")
        .select("item_id", "user_id", "newest.*", "last_ok_at")
        .fillna({"status": "unchecked"})
    )


def last_fetches(ledger: Ledger, users: Users = None) -> DataFrame:
    """Summarize each link's latest feed page and account response, per user with a link.

    ``feed_status`` is ``needs_reauth`` if any page requires reauthentication, else ``error`` if any
    failed, else ``ok``. ``accounts_failed`` and ``accounts_fetched`` come from the responses.
    """
    latest_status = max_by(link_status(), "page_seq").alias("page_status")
    latest_pages = ledger["feed_pages"].groupBy("item_id").agg(latest_status)
    feed_status = (
        when(bool_or(col("page_status") == "needs_reauth"), "needs_reauth")
        .when(bool_or(col("page_status") == "error"), "error")
        .otherwise("ok")
    )
    links = link_health(ledger.spark, ledger, users).join(
        latest_pages, "item_id", "left"
    )
    return links.groupBy("user_id").agg(
        count("*").alias("link_count"),
        feed_status.alias("feed_status"),
        bool_or(~is_successful()).alias("accounts_failed"),
        F.sum("account_count").alias("accounts_fetched"),
    )


def health_per_user(links: DataFrame) -> DataFrame:
    """Count each user's total, working and ``needs_reauth`` links from ``link_health`` output."""
    return links.groupBy("user_id").agg(
        count("*").alias("link_count"),
        count_if(col("status") == "ok").alias("working_count"),
        count_if(col("status") == "needs_reauth").alias("reauth_count"),
    )


def user_connection_health(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Report whether ``all``, some (``partial``) or ``none`` of a registered user's links work."""
    ledger = open_ledger(spark, source)
    counts = health_per_user(link_health(spark, ledger, users))
    link_count = col("link_count")
    working_count = col("working_count")
    health = (
        when(working_count == link_count, "all")
        .when(working_count > 0, "partial")
        .otherwise("none")
    )
    return (
        filter_users(ledger["app_users"], users)
        .join(counts, "user_id", "left")
        .select(
            "user_id",
            link_count.isNotNull().alias("has_link"),
            *fill_null_counts("link_count", "working_count", "reauth_count"),
            health.alias("health"),
        )
    )


def sync_counts(spark: SparkSession, source: Source, users: Users = None) -> DataFrame:
    """Count the next sync's entries by change type, for each user with unread pages."""
    ledger = open_ledger(spark, source)
    page_sizes = ledger["feed_pages"].select("item_id", "page_seq", *entry_counts())
    backlog = unread_pages(
        page_sizes, link_owners(ledger, users), ledger["sync_state"]
    ).distinct()
    return backlog.groupBy("user_id").agg(*sum_columns(*ENTRY_COUNTS))


def sync_backlog(spark: SparkSession, source: Source, users: Users = None) -> DataFrame:
    """Return each link's cursor, unread page and entry counts, and oldest unread fetch time."""
    ledger = open_ledger(spark, source)
    entry_count = list_size("added") + list_size("modified") + list_size("removed")
    page_sizes = ledger["feed_pages"].select(
        "item_id", "page_seq", "fetched_at", entry_count.alias("size")
    )
    backlog = (
        unread_pages(page_sizes, link_owners(ledger, users), ledger["sync_state"])
        .distinct()
        .groupBy("item_id")
        .agg(
            count("*").alias("unread_pages"),
            F.sum("size").alias("unread_entries"),
            F.min("fetched_at").alias("oldest_unread"),
        )
    )
    cursors = item_cursors(spark, ledger, users)
    return cursors.join(backlog, "item_id", "left").select(
        *cursors.columns,
        *fill_null_counts("unread_pages", "unread_entries"),
        "oldest_unread",
    )


def connection_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run of consecutive failed pages per link, with its recovery time, if any.

    Failed pages are grouped into outages by the next successful page.
    """
    ledger = open_ledger(spark, source)
    pages = deduplicate_pages(ledger["feed_pages"], "fetched_at", "error_code")
    successful_page = when(is_successful(), struct("page_seq", "fetched_at"))
    outages = (
        with_running_measures(
            pages, ["item_id"], ["page_seq"], recovery=following(successful_page)
        )
        .filter(~is_successful())
        .groupBy("item_id", "recovery")
        .agg(
            F.min("page_seq").alias("first_page_seq"),
            min_by("fetched_at", "page_seq").alias("started_at"),
            count("*").alias("failed_pages"),
            max_by("error_code", "page_seq").alias("last_error"),
        )
    )
    recovered_at = col("recovery.fetched_at")
    return lookup(outages, link_owners(ledger), ["item_id"]).select(
        "item_id",
        "first_page_seq",
        "user_id",
        "started_at",
        "failed_pages",
        "last_error",
        recovered_at.alias("recovered_at"),
        datediff(recovered_at, "started_at").alias("outage_days"),
    )


def coverage_gaps(spark: SparkSession, source: Source, min_days: int = 30) -> DataFrame:
    """Find long gaps in activity after each link's first transaction, as backfill candidates.

    An ``ongoing`` gap extends to the latest date in the whole ledger.
    """
    ledger = open_ledger(spark, source)
    transactions = ledger["bank_transactions"]
    active_dates = (
        transactions.select("account_id", "date")
        .distinct()
        .join(ledger["bank_accounts"].select("account_id", "item_id"), "account_id")
        .select("item_id", "date")
        .distinct()
    )
    next_active_date = lead("date").over(Window.partitionBy("item_id").orderBy("date"))
    gap_end = coalesce(date_sub("resumed", 1), transactions.agg(F.max("date")).scalar())
    gaps = (
        active_dates.withColumn("resumed", next_active_date)
        .withColumn("gap_end", gap_end)
        .withColumn("gap_days", datediff("gap_end", "date"))
        .filter(col("gap_days") >= max(min_days, 1))
    )
    return lookup(gaps, link_owners(ledger), ["item_id"]).select(
        "item_id",
        date_add("date", 1).alias("gap_start"),
        "user_id",
        "gap_end",
        "gap_days",
        col("resumed").isNull().alias("ongoing"),
    )
