"""Partition the working ledger by month and cluster its rows by account.

Every job that writes to the ledger preserves this layout, so reports filtered by date or to a few
users read only the data they need.
"""

from __future__ import annotations

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    element_at,
    regexp_extract,
    split,
    struct,
)

from ledgerloom.functions.dates import month_key, month_start
from ledgerloom.functions.money import round_to_cents
from ledgerloom.functions.spend import sum_columns, fill_null_counts
from ledgerloom.jobs.sync import sync_pages, take_unread
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.ownership import link_owners, spend_per_user
from ledgerloom.schemas import TRANSACTION_FIELDS
from ledgerloom.sources.layout import MONTH
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.parallel import run_in_parallel
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.stored import FILE_COLUMN, collect_file_paths, filter_by_files

_TABLE = "bank_transactions"
_RELEASE_PATH_PATTERN = f"^(.*/releases/[^/]+)/{_TABLE}/[^/]+/[^/]+$"


def store_by_month(ledger: Ledger, again: bool = False) -> Ledger:
    """Publish transactions partitioned by month and clustered by account, if not already done.

    Set ``again`` to force a full rewrite; ``gather_months`` rewrites only fragmented partitions.
    """
    is_published = _TABLE in ledger.published and _TABLE not in ledger.supplied
    if is_published and ledger.stored(_TABLE).known_folders == (MONTH,) and not again:
        return ledger
    return ledger.publish(
        "months", partition_by=[MONTH], bank_transactions=ledger[_TABLE]
    )


def gather_months(ledger: Ledger) -> Ledger:
    """Recluster fragmented month partitions by account, leaving other partitions untouched.

    Each sync adds files whose account ranges overlap existing files in the partition, which
    degrades data skipping for single-user reads. A partition counts as clustered only if all its
    files come from one release; externally written files may be unsorted. Nothing is published if
    all partitions are clustered. A ledger not yet partitioned by month is partitioned instead.
    """
    if _TABLE in ledger.supplied or ledger.stored(_TABLE).known_folders != (MONTH,):
        return store_by_month(ledger)
    month = element_at(split(FILE_COLUMN, "/"), -2).alias("month")
    release = regexp_extract(FILE_COLUMN, _RELEASE_PATH_PATTERN, 1).alias("release")
    files = stage(
        ledger.located(_TABLE)
        .select(FILE_COLUMN)
        .distinct()
        .select(FILE_COLUMN, month, release)
    )
    is_clustered = (F.min("release") == F.max("release")) & (F.min("release") != "")
    fragmented = (
        files.groupBy("month")
        .agg(is_clustered.alias("in_order"))
        .filter(~col("in_order"))
    )
    return ledger.rewrite(
        _TABLE, collect_file_paths(files.join(fragmented, "month", "left_semi"))
    )


def maintain_monthly_ledger(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    gather: bool = False,
) -> DataFrame:
    """Partition the ledger by month, cluster it by account, sync it, and return monthly statistics.

    The first call sets up the layout. On later calls, ``gather`` reclusters the partitions that
    syncs have added files to. The sync moves a row whose date changed to its new partition, and
    publishes all changed partitions atomically before the cursors.

    For each month with rows before or after the sync, the report gives both row counts, the numbers
    of added, removed and updated transactions, the number of users with spend and their
    ``total_spend``. ``rewritten`` is true if the sync added, replaced or dropped any of its files.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    links = link_owners(ledger)
    apply_layout = gather_months if gather else store_by_month
    steps = partial(apply_layout, ledger), partial(take_unread, ledger, links)
    before, pages = run_in_parallel(spark, operator.call, steps)
    after = sync_pages(before, pages)

    spend = spend_per_user(after, month=month_start()).groupBy("month")
    report = _count_changes_per_month(before, after).join(
        spend.agg(count("*").alias("user_count"), *sum_columns("spend")),
        "month",
        "left",
    )
    return report.select(
        month_key("month").alias("month"),
        *fill_null_counts(
            "rows_before", "rows_gained", "rows_lost", "rows_changed", "rows_after"
        ),
        *fill_null_counts("user_count"),
        round_to_cents("spend").alias("total_spend"),
        "rewritten",
    )


def _count_changes_per_month(before: Ledger, after: Ledger) -> DataFrame:
    """Diff two ledger versions by month, reading only the date column from shared files."""
    old_df, new_df = (
        version.located(_TABLE).withColumn("month", month_start())
        for version in (before, after)
    )
    row_counts = (
        df.groupBy("month", FILE_COLUMN).agg(count("*").alias(name))
        for name, df in (("rows_before", old_df), ("rows_after", new_df))
    )
    count_aggs = sum_columns("rows_before", "rows_after")
    files = stage(union_all(row_counts).groupBy("month", FILE_COLUMN).agg(*count_aggs))
    is_changed = col("rows_before").isNull() | col("rows_after").isNull()

    changed_paths = collect_file_paths(files.filter(is_changed))
    fields = struct(*TRANSACTION_FIELDS)
    old_rows = filter_by_files(old_df, changed_paths).select(
        "month", "transaction_id", fields.alias("old")
    )
    new_rows = filter_by_files(new_df, changed_paths).select(
        "month", "transaction_id", fields.alias("new")
    )
    joined_by_month = old_rows.join(
        new_rows, ["month", "transaction_id"], "full"
    ).groupBy("month")
    changes = joined_by_month.agg(
        count_if(col("old").isNull()).alias("rows_gained"),
        count_if(col("new").isNull()).alias("rows_lost"),
        count_if(col("old") != col("new")).alias("rows_changed"),
    )
    months = files.groupBy("month").agg(
        *count_aggs, bool_or(is_changed).alias("rewritten")
    )
    return months.join(changes, "month", "left")
