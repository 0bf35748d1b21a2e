"""Daily sync job and on-demand refresh: update accounts, transactions and cursors, then export.

A failed link does not abort the job. Any data it returned is applied, but its cursor does not
advance. Exports run last, so a failed export does not roll back the sync. The job emits an
``ExportFailed`` warning instead; ``export_manifest`` records the status of each export, and
``retry_failed_exports`` retries the failures.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgerloom import defaults
from ledgerloom.functions.dates import as_utc, time_literal
from ledgerloom.functions.spend import fill_null_counts
from ledgerloom.jobs.exports import export_user_snapshots, pivot_by_dataset
from ledgerloom.jobs.sync import count_received_per_user, take_unread, update_links
from ledgerloom.operators.ownership import link_owners
from ledgerloom.plans.connections import last_fetches
from ledgerloom.plans.dashboard import summarize_users
from ledgerloom.scope import Users, filter_users, create_users_df
from ledgerloom.sources.feed import ENTRY_COUNTS
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.requests import get_requesting_users
from ledgerloom.sources.scratch import stage


class UpdateResult(NamedTuple):
    """The updated ledger, the newly applied ``pages``, and the run's per-user results."""

    ledger: Ledger
    pages: DataFrame
    received: DataFrame
    exports: DataFrame


def daily_sync_job(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
    users: Users = None,
) -> DataFrame:
    """Sync and export all registered users, and return one result row per user.

    ``status`` is ``no_items`` for a user without a link, ``error`` if the latest page or account
    response of any of their links failed, and otherwise ``ok``. The counts cover the records
    received for this run time, including restarts, and the rows each user has to export.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    user_ids = filter_users(ledger["app_users"], users).select("user_id")
    ledger, _, received, exports = update_and_export(
        ledger, "daily", user_ids, run_time
    )

    has_failed = col("accounts_failed") | (col("feed_status") != "ok")
    status = when(has_failed, "error").when(~has_failed, "ok").otherwise("no_items")
    results = (
        pivot_by_dataset(exports, "rows_owned")
        .join(last_fetches(ledger, users), "user_id", "left")
        .join(received, "user_id", "left")
        .select(
            "user_id",
            status.alias("status"),
            *fill_null_counts("accounts_fetched", *ENTRY_COUNTS),
            col("accounts").alias("accounts_exported"),
            col("transactions").alias("transactions_exported"),
        )
    )
    return ledger.publish("results", daily_results=results)["daily_results"]


def daily_export_report(
    spark: SparkSession, source: Source, started_at: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return a daily run's export attempts, including retries, joined with its sync counts.

    ``source`` is the job's output directory, and ``started_at`` is its run time.
    """
    ledger = open_ledger(spark, source)
    attempts = ledger["export_manifest"].filter(
        col("run_time") == time_literal(started_at)
    )
    received = count_received_per_user(ledger, _format_run_name("daily", started_at))
    return attempts.join(received, "user_id", "left").select(
        "user_id",
        "dataset",
        "attempt",
        "status",
        "rows_uploaded",
        "export_key",
        "message",
        *fill_null_counts(*ENTRY_COUNTS),
    )


def refresh_on_demand(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
    users: Users = None,
) -> DataFrame:
    """Sync and export the selected users, and return their updated dashboard summaries.

    ``users`` defaults to everyone who sent a refresh request, registered or not.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    user_ids = (
        get_requesting_users(ledger, "refresh")
        if users is None
        else create_users_df(spark, users)
    )
    user_ids = stage(user_ids)
    return summarize_users(
        update_and_export(ledger, "refresh", user_ids, run_time).ledger,
        user_ids,
        user_ids,
    )


def update_and_export(
    ledger: Ledger,
    job_name: str,
    users: DataFrame,
    run_time: datetime,
    links: DataFrame | None = None,
) -> UpdateResult:
    """Sync the users' links, or only ``links`` if given, and export the users' snapshots.

    Calls with the same ``job_name`` and ``run_time`` are treated as attempts of the same run.
    """
    links = link_owners(ledger, users) if links is None else links
    run_name = _format_run_name(job_name, run_time)
    pages = take_unread(ledger, links)
    ledger, exports = export_user_snapshots(
        update_links(ledger, links, pages, run_name), users, run_time
    )
    return UpdateResult(
        ledger, pages, count_received_per_user(ledger, run_name), exports
    )


def _format_run_name(job_name: str, run_time: datetime) -> str:
    return f"{job_name} {as_utc(run_time):%Y-%m-%d %H:%M:%S}"
