"""Backfill users' ledgers by replaying their feed over the existing rows.

Tables are not truncated first, so rows older than the landed feed are preserved and an interrupted
backfill can be restarted. Its counts then include what the interrupted run received. A run ends
when its results are published; later runs count only their own pages, even with the same run time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from ledgerloom import defaults
from ledgerloom.functions.spend import fill_null_counts
from ledgerloom.jobs.daily import UpdateResult, update_and_export
from ledgerloom.jobs.exports import pivot_by_dataset
from ledgerloom.jobs.sync import clear_cursors, build_close_runs_edit
from ledgerloom.operators.joins import prefilter_by_keys, salted_lookup
from ledgerloom.operators.keyed import last_per_key, union_all
from ledgerloom.operators.merge import remove
from ledgerloom.operators.ownership import (
    account_owners,
    link_owners,
    build_account_prefilter,
    with_account,
)
from ledgerloom.plans.connections import health_per_user, last_fetches, link_health
from ledgerloom.schemas import TRANSACTION_FIELDS
from ledgerloom.scope import Users, filter_users, create_users_df
from ledgerloom.sources.feed import (
    ENTRY_COUNTS,
    FEED_ORDER,
    explode_feed_entries,
    is_removal,
    filter_valid_entries,
)
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.requests import (
    REQUEST_ORDER,
    get_requesting_users,
    get_requests,
)
from ledgerloom.sources.scratch import stage


def backfill_transactions(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
    users: Users = None,
    reset_cursor: bool = True,
) -> DataFrame:
    """Replay the feed, refresh accounts and export for the selected users; return the full ledger.

    With ``reset_cursor`` the entire feed is replayed, otherwise only unprocessed pages. ``users``
    defaults to those who requested a backfill, in which case each user's latest request overrides
    ``reset_cursor`` if it specifies a value. Per-user counts of received entries are published as
    ``backfill_counts``.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    target_users = _select_users(ledger, users, reset_cursor)
    ledger, _, received_counts, _ = _replay_feed(ledger, target_users, run_time)
    counts = target_users.join(received_counts, "user_id", "left").select(
        "user_id", "reset_cursor", *fill_null_counts(*ENTRY_COUNTS)
    )
    return _publish_results(ledger, "backfill", target_users, backfill_counts=counts)[
        "bank_transactions"
    ]


def backfill_report(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
    users: Users = None,
    reset_cursor: bool = True,
) -> DataFrame:
    """Run the same backfill as ``backfill_transactions`` and publish a per-user report.

    ``status`` is ``no_items`` for users without a link, otherwise ``needs_reauth``, ``error`` or
    ``ok`` based on the links' latest pages. The report counts cursors reset, entries received, and
    transactions inserted, deleted or updated. It also includes the keys of the user's two
    snapshots, omitting any that is empty or failed.

    The users' existing transactions are first recorded in ``backfill_baseline`` and retained until
    their report is published, so a restart still counts changes made by the interrupted run.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    target_users = _select_users(ledger, users, reset_cursor)
    ledger, _, received_counts, exports = _replay_feed(
        _save_baseline(ledger, target_users), target_users, run_time
    )

    baseline = ledger["backfill_baseline"]
    diff_counts = _count_differences(
        filter_users(baseline, target_users),
        _hash_user_transactions(ledger, target_users),
    )
    cursors_reset = when(col("reset_cursor"), col("link_count"))
    report = (
        target_users.join(last_fetches(ledger, target_users), "user_id", "left")
        .join(received_counts, "user_id", "left")
        .join(diff_counts, "user_id", "left")
        .join(pivot_by_dataset(exports, "export_key"), "user_id", "left")
        .select(
            "user_id",
            coalesce("feed_status", lit("no_items")).alias("status"),
            zeroifnull(cursors_reset).alias("cursors_reset"),
            *fill_null_counts(*ENTRY_COUNTS, "accounts_fetched"),
            *fill_null_counts("rows_gained", "rows_lost", "rows_changed"),
            col("accounts").alias("accounts_key"),
            col("transactions").alias("transactions_key"),
        )
    )
    remaining_baseline = salted_lookup(baseline, target_users, ["user_id"], "left_anti")
    results = {"backfill_report": report, "backfill_baseline": remaining_baseline}
    return _publish_results(ledger, "backfill", target_users, **results)[
        "backfill_report"
    ]


def reauth_and_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
    users: Users = None,
) -> DataFrame:
    """Check the selected users' links, replay the healthy ones, and report the results per user.

    Users without a healthy link are ``skipped``. All cursors are cleared for the remaining users,
    so a broken link replays automatically once repaired. Their status is ``complete`` if all links
    are healthy, otherwise ``partial``. Links that need reauthentication are published as
    ``links_needing_login``. ``users`` defaults to those who requested a backfill.
    """
    initial_ledger = open_ledger(spark, source).writing_to(output_dir)
    target_users = (
        get_requesting_users(initial_ledger, "backfill")
        if users is None
        else create_users_df(spark, users)
    )
    health = stage(link_health(spark, initial_ledger, target_users))
    healthy_links = health.filter(col("status") == "ok").select("item_id", "user_id")
    eligible_users = healthy_links.select("user_id").distinct()

    reauth_links = health.filter(col("status") == "needs_reauth")
    ledger = initial_ledger.publish("logins", links_needing_login=reauth_links)
    ledger = clear_cursors(ledger, link_owners(ledger, eligible_users))
    ledger, pages, received_counts, _ = update_and_export(
        ledger, "reauth", eligible_users, run_time, healthy_links
    )

    synced_count = col("working_count")
    status = when(synced_count == col("link_count"), "complete").when(
        synced_count > 0, "partial"
    )
    results = (
        target_users.join(
            health_per_user(health).filter(synced_count > 0), "user_id", "left"
        )
        .join(received_counts, "user_id", "left")
        .join(
            _count_restored_per_user(initial_ledger["bank_transactions"], pages),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            status.otherwise("skipped").alias("status"),
            zeroifnull("link_count").alias("cursors_reset"),
            zeroifnull(synced_count).alias("links_synced"),
            *fill_null_counts(*ENTRY_COUNTS, "restored_count"),
        )
    )
    return _publish_results(ledger, "reauth", target_users, backfill_results=results)[
        "backfill_results"
    ]


def _select_users(ledger: Ledger, users: Users, reset_cursor: bool) -> DataFrame:
    """Return each ``user_id`` to backfill with its ``reset_cursor`` flag."""
    if users is not None:
        users_df = create_users_df(ledger.spark, users)
        return stage(users_df.withColumn("reset_cursor", lit(reset_cursor)))
    requests = get_requests(ledger, "backfill", "user_id", "reset_cursor").dropna(
        subset="user_id"
    )
    latest_requests = last_per_key(requests, ["user_id"], REQUEST_ORDER)
    return stage(latest_requests.fillna({"reset_cursor": reset_cursor}))


def _replay_feed(
    ledger: Ledger, target_users: DataFrame, run_time: datetime
) -> UpdateResult:
    ledger = clear_cursors(
        ledger, link_owners(ledger, target_users.filter("reset_cursor"))
    )
    return update_and_export(ledger, "backfill", target_users, run_time)


def _publish_results(
    ledger: Ledger, job: str, target_users: DataFrame, **results: DataFrame
) -> Ledger:
    return ledger.publish(
        "results",
        **results,
        received_pages=build_close_runs_edit(ledger, job, target_users),
    )


def _save_baseline(ledger: Ledger, target_users: DataFrame) -> Ledger:
    """Publish each user's baseline transactions, unless an interrupted run already did.

    A marker row containing only ``user_id`` records that the user has a baseline.
    """
    prior_baselines = []
    users = target_users.select("user_id")
    if "backfill_baseline" in ledger:
        existing = ledger["backfill_baseline"]
        marker_rows = existing.filter(col("transaction_id").isNull())
        prior_baselines = [existing]
        users = stage(remove(users, marker_rows, "user_id"))
    baseline = union_all(
        [_hash_user_transactions(ledger, users), users, *prior_baselines]
    )
    return ledger.publish("baseline", backfill_baseline=baseline)


def _hash_user_transactions(ledger: Ledger, users: DataFrame) -> DataFrame:
    """Return the users' transaction ids, each with a SHA-256 ``digest`` of its field values."""
    owners = stage(account_owners(ledger, users))
    digest = unhex(sha2(to_json(struct(*TRANSACTION_FIELDS)), 256))
    transactions = ledger["bank_transactions"].filter(
        build_account_prefilter(ledger, users)
    )
    candidates = prefilter_by_keys(transactions, owners, ["account_id"])
    user_transactions = with_account(
        candidates.withColumn("digest", digest), ledger, owners
    )
    return user_transactions.select("user_id", "transaction_id", "digest")


def _count_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count inserted, deleted and updated transactions per user by comparing digests."""
    old_digests = before.dropna(subset="transaction_id").withColumnRenamed(
        "digest", "old"
    )
    joined = old_digests.join(after, ["user_id", "transaction_id"], "full")
    return joined.groupBy("user_id").agg(
        count_if(col("old").isNull()).alias("rows_gained"),
        count_if(col("digest").isNull()).alias("rows_lost"),
        count_if(col("old") != col("digest")).alias("rows_changed"),
    )


def _count_restored_per_user(transactions: DataFrame, pages: DataFrame) -> DataFrame:
    """Count, per user, transactions missing from the ledger whose latest entry is not a removal."""
    entries = filter_valid_entries(explode_feed_entries(pages, "user_id"))
    active_transactions = (
        entries.groupBy("user_id", "transaction_id")
        .agg(max_by(is_removal(), struct(*FEED_ORDER)).alias("removed"))
        .filter(~col("removed"))
    )
    restored = remove(active_transactions, transactions, "transaction_id")
    return restored.groupBy("user_id").agg(count("*").alias("restored_count"))
