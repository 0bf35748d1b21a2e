"""Integrity audits of the landed change feed, and reconciliation against the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    stack,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.functions.dates import month_key, month_start
from ledgerloom.functions.money import round_to_cents
from ledgerloom.functions.spend import is_spend, sum_columns
from ledgerloom.operators.changes import final_changes, spend_adjustments
from ledgerloom.operators.cursors import is_unread, unread_pages, with_cursors
from ledgerloom.operators.graph import find_roots
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.ownership import link_owners, with_owner
from ledgerloom.operators.sequence import with_running_measures, min_before, previous
from ledgerloom.schemas import CENTS, TRANSACTION_FIELDS
from ledgerloom.sources.buckets import repartition_by_bucket
from ledgerloom.sources.feed import (
    PAGE_KEY,
    deduplicate_pages,
    explode_feed_entries,
    is_removal,
    is_successful,
    filter_valid_entries,
)
from ledgerloom.sources.ledger import Source, open_ledger
from ledgerloom.sources.scratch import stage


def reconcile_ledger_with_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Find mismatches between the ledger and consumed pages to identify users needing a backfill.

    A ``finding`` is ``missing``, ``different`` or ``not_removed``. Transactions whose latest entry
    is still unread are skipped, since the next sync will apply it.
    """
    ledger = open_ledger(spark, source)
    cursors = with_cursors(link_owners(ledger), ledger["sync_state"])
    pages = salted_lookup(ledger["feed_pages"], cursors, ["item_id"])
    entries = explode_feed_entries(
        pages.withColumn("unread", is_unread()), "user_id", "unread"
    )
    consumed_changes = final_changes(filter_valid_entries(entries)).filter(
        ~col("unread")
    )

    fields = struct(*TRANSACTION_FIELDS)
    stored_row = col("stored")
    stored = ledger["bank_transactions"].select(
        "transaction_id", fields.alias("stored")
    )
    finding = (
        when(is_removal(), when(stored_row.isNotNull(), "not_removed"))
        .when(stored_row.isNull(), "missing")
        .when(stored_row != fields, "different")
    )
    compared = (
        repartition_by_bucket(consumed_changes)
        .join(stored, "transaction_id", "left")
        .select(
            "transaction_id",
            "user_id",
            *PAGE_KEY,
            finding.alias("finding"),
            col("amount").alias("feed_amount"),
            stored_row["amount"].alias("ledger_amount"),
        )
    )
    return compared.filter(col("finding").isNotNull())


def monthly_spend_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly spend figures that the next sync will restate, with no lookback limit."""
    ledger = open_ledger(spark, source)
    transactions = ledger["bank_transactions"]
    pages = unread_pages(
        ledger["feed_pages"], link_owners(ledger), ledger["sync_state"]
    )
    changes = stage(final_changes(filter_valid_entries(explode_feed_entries(pages))))
    replaced = transactions.join(changes, "transaction_id", "left_semi")

    # Stored rows count toward both old and new totals; signed adjustments only toward the new.
    stored = transactions.filter(is_spend()).select("account_id", "date", "amount")
    old_weight = col("sign").isNull().cast("int")
    new_weight = coalesce("sign", lit(1))
    per_account = (
        union_all([stored, spend_adjustments(replaced, changes)])
        .groupBy("account_id", month_start().alias("month"))
        .agg(
            F.sum(old_weight * col("amount")).alias("old_spend"),
            F.sum(new_weight * col("amount")).alias("new_spend"),
            F.sum(old_weight).alias("old_count"),
            F.sum(new_weight).alias("new_count"),
        )
    )
    monthly = (
        with_owner(per_account, ledger)
        .groupBy("user_id", "month")
        .agg(*sum_columns("old_spend", "new_spend", "old_count", "new_count"))
        .select(
            "user_id",
            month_key("month").alias("month"),
            round_to_cents("old_spend").alias("old_total"),
            round_to_cents("new_spend").alias("new_total"),
            (round_to_cents("new_spend") - round_to_cents("old_spend"))
            .cast(CENTS)
            .alias("spend_change"),
            "old_count",
            "new_count",
        )
    )
    return monthly.filter(
        (col("spend_change") != 0) | (col("old_count") != col("new_count"))
    )


def feed_continuity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate, failed, late and missing pages per link, and flag an incomplete last run.

    A page is late if a later one landed before it. A cursor break is a request with a cursor that
    no earlier page references, which means that the page issuing it never landed.
    """
    envelope_cols = (
        "landed_at",
        "error_code",
        "request_cursor",
        "next_cursor",
        "has_more",
    )
    pages = (
        open_ledger(spark, source)["feed_pages"]
        .groupBy(*PAGE_KEY, *envelope_cols)
        .count()
    )
    pages = with_running_measures(
        pages,
        ["item_id"],
        [desc("page_seq")],
        overtaken_at=min_before(col("landed_at")),
    )
    per_item = pages.groupBy("item_id").agg(
        count("*").alias("page_count"),
        F.sum(col("count") - 1).alias("extra_copies"),
        count("error_code").alias("error_pages"),
        count_if(col("landed_at") > col("overtaken_at")).alias("late_pages"),
        max_by("has_more", when(is_successful(), col("page_seq"))).alias("has_more"),
        F.min("page_seq").alias("first_seq"),
    )
    # Ignore a break on the oldest retained page, whose cursor may predate the retained feed.
    is_initial_break = col("first_unexplained") == col("first_seq")
    return per_item.join(_count_cursor_breaks(pages), "item_id", "left").select(
        "item_id",
        "page_count",
        "extra_copies",
        "error_pages",
        "late_pages",
        zeroifnull(col("unexplained") - is_initial_break.cast("long")).alias(
            "cursor_breaks"
        ),
        coalesce("has_more", lit(False)).alias("open_run"),
    )


def cursor_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each successful page's parent, root, depth and child count in its cursor chain.

    A page's parent is the latest earlier page that issued its request cursor. Multiple roots in
    one link indicate restarts or missing pages; multiple children indicate a repeated run.
    """
    feed = open_ledger(spark, source)["feed_pages"]
    pages = deduplicate_pages(
        feed.filter(is_successful()), "request_cursor", "next_cursor"
    )
    request_cursor = col("request_cursor")
    next_cursor = col("next_cursor")
    issued_cursor = when(
        (next_cursor != "") & ~next_cursor.eqNullSafe(request_cursor), next_cursor
    )
    cursor_refs = _explode_cursor_references(pages, issued_cursor).filter(
        col("requested") | col("cursor").isNotNull()
    )
    issuer_seq = previous(when(~col("requested"), col("page_seq")))
    with_parents = with_running_measures(
        cursor_refs, ["item_id", "cursor"], ["page_seq"], parent=issuer_seq
    )

    forest = (
        with_parents.filter("requested")
        .select(*PAGE_KEY, "parent")
        .toDF("tree", "node", "parent")
    )
    chains = find_roots(forest)
    child_counts = (
        chains.dropna(subset="parent")
        .groupBy("tree", col("parent").alias("node"))
        .count()
    )
    return chains.join(child_counts, ["tree", "node"], "left").select(
        col("tree").alias("item_id"),
        col("node").alias("page_seq"),
        col("parent").alias("parent_seq"),
        col("root").alias("root_seq"),
        "depth",
        zeroifnull("count").alias("child_count"),
    )


def _explode_cursor_references(pages: DataFrame, response_cursor: Column) -> DataFrame:
    """Emit two rows per page: its request cursor (flagged ``requested``) and response cursor."""
    stacked = stack(
        lit(2), lit(True), col("request_cursor"), lit(False), response_cursor
    )
    return pages.select(*PAGE_KEY, stacked.alias("requested", "cursor"))


def _count_cursor_breaks(pages: DataFrame) -> DataFrame:
    """Count the cursors first seen in a request, and find the earliest such page, per link."""
    first_seen = (
        _explode_cursor_references(pages, col("next_cursor"))
        .filter(col("cursor") != "")
        .groupBy("item_id", "cursor")
        .agg(
            F.min("page_seq").alias("mentioned"),
            F.min(when(col("requested"), col("page_seq"))).alias("asked"),
        )
    )
    return (
        first_seen.filter(col("asked") == col("mentioned"))
        .groupBy("item_id")
        .agg(count("*").alias("unexplained"), F.min("asked").alias("first_unexplained"))
    )
