"""Export each user's accounts and transactions as timestamped CSV snapshots.

The ``export_manifest`` table records every ``attempt`` per run, user and dataset. Its ``status``
is ``ok`` with the ``location`` of the completed files, ``no_data`` if there are no rows (no
directory is written), or ``error`` with a ``message``. Jobs continue after an error and notify the
caller with an ``ExportFailed`` warning.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when, zeroifnull
from pyspark.sql.types import StructField, StructType

from ledgerloom import defaults
from ledgerloom.functions.dates import time_literal
from ledgerloom.functions.spend import fill_null_counts
from ledgerloom.operators.keyed import last_per_key, union_all
from ledgerloom.operators.ownership import account_owners, build_account_prefilter
from ledgerloom.plans.listings import list_accounts, list_transactions
from ledgerloom.schemas import (
    BANK_ACCOUNTS,
    BANK_TRANSACTIONS,
    TEXT,
    TRANSACTION_FIELDS,
)
from ledgerloom.scope import Users, filter_users
from ledgerloom.sources.ledger import TableChange, Folder, Ledger, Source, open_ledger
from ledgerloom.sources.parallel import run_in_parallel
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.snapshots import (
    ROW_CONFLICT_MESSAGE,
    extend_snapshot,
    read_snapshot,
    snapshot_key,
    user_partition_path,
    write_snapshot,
)

log = logging.getLogger(__name__)

ACCOUNTS_SNAPSHOT = StructType([StructField("user_id", TEXT), *BANK_ACCOUNTS])
TRANSACTIONS_SNAPSHOT = StructType([StructField("user_id", TEXT), *BANK_TRANSACTIONS])

_DATASET_QUERIES = {"accounts": list_accounts, "transactions": list_transactions}
_EXPORT_KEY_COLUMNS = ["user_id", "dataset"]


class ExportFailed(UserWarning):
    """Non-fatal warning that some snapshots were not written. The manifest lists affected users."""


class ExportResult(NamedTuple):
    """The ledger with its updated manifest, and the ``outcomes`` of the current exports."""

    ledger: Ledger
    outcomes: DataFrame


def export_transactions_csv(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    prefix: str = "transactions",
    run_time: datetime = defaults.RUN_TIME,
    users: Users = None,
) -> DataFrame:
    """Export owned transactions to CSV, partitioned by user, and return the rows read back."""
    ledger = open_ledger(spark, source).writing_to(output_dir)
    return _export_and_read(ledger, "transactions", prefix, run_time, users)


def export_accounts_csv(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    prefix: str = "accounts",
    run_time: datetime = defaults.RUN_TIME,
    users: Users = None,
) -> DataFrame:
    """Export owned accounts to CSV, partitioned by user, and return the rows read back."""
    ledger = open_ledger(spark, source).writing_to(output_dir)
    return _export_and_read(ledger, "accounts", prefix, run_time, users)


def export_manifest(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
    users: Users = None,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write both snapshots for registered users and return each export's status and location.

    ``prefixes`` overrides the directory for ``accounts`` or ``transactions``. Error messages are
    recorded in the published manifest.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    result = export_user_snapshots(
        ledger, filter_users(ledger["app_users"], users), run_time, prefixes
    )
    return result.outcomes.select(
        *_EXPORT_KEY_COLUMNS, "status", "rows_uploaded", "export_key", "location"
    )


def retry_failed_exports(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Retry exports whose latest manifest entry is a failure, and return the new attempts.

    No sync is performed: the current tables are exported to snapshots named after ``run_time``.
    Failures resolved by a later run are skipped, and nothing is written if there are no exports
    left to retry.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    if "export_manifest" not in ledger:
        raise FileNotFoundError(f"no export has been recorded in {ledger.output_dir}")
    manifest = ledger["export_manifest"]
    has_failed = col("status") == "error"
    affected_user_attempts = filter_users(
        manifest, manifest.filter(has_failed).select("user_id").distinct()
    )
    failed = stage(
        last_per_key(
            affected_user_attempts, _EXPORT_KEY_COLUMNS, ["run_time", "attempt"]
        ).filter(has_failed)
    )
    pending_retries = {
        dataset: failed.filter(col("dataset") == dataset)
        for dataset in _DATASET_QUERIES
    }
    pending_retries = {
        dataset: users
        for dataset, users in pending_retries.items()
        if not users.isEmpty()
    }
    if not pending_retries:
        return manifest.limit(0)

    def retry_dataset(dataset: str) -> DataFrame:
        users = pending_retries[dataset]
        row_counts = stage(
            _count_rows_per_user(ledger, users).select("user_id", dataset)
        )
        return _attempt_export(ledger, dataset, users, row_counts, run_time, prefixes)

    next_attempts = failed.select(
        *_EXPORT_KEY_COLUMNS, "run_time", (col("attempt") + 1).alias("attempt")
    )
    outcomes = union_all(run_in_parallel(spark, retry_dataset, pending_retries)).join(
        next_attempts, _EXPORT_KEY_COLUMNS
    )
    ledger.publish("export", export_manifest=TableChange(outcomes))
    _warn_on_failures(outcomes)
    return outcomes


def export_user_snapshots(
    ledger: Ledger,
    users: DataFrame,
    run_time: datetime,
    prefixes: Mapping[str, str] | None = None,
) -> ExportResult:
    """Write both snapshots for the users, then record the outcomes in the manifest.

    Failures are recorded and emit a warning. Restarting a completed export adds no new attempt.
    """
    row_counts = stage(_count_rows_per_user(ledger, users))

    def export_dataset(dataset: str) -> DataFrame:
        return _attempt_export(ledger, dataset, users, row_counts, run_time, prefixes)

    run_timestamp = time_literal(run_time)
    outcomes = union_all(
        run_in_parallel(ledger.spark, export_dataset, _DATASET_QUERIES)
    ).withColumn("run_time", run_timestamp)
    if "export_manifest" in ledger:
        previous_attempts = ledger["export_manifest"].filter(
            col("run_time") == run_timestamp
        )
        attempts = TableChange(stage(_number_new_attempts(outcomes, previous_attempts)))
    else:
        attempts = outcomes.withColumn("attempt", lit(1))
    updated_ledger = ledger.publish("export", export_manifest=attempts)
    _warn_on_failures(outcomes)
    return ExportResult(updated_ledger, outcomes)


def pivot_by_dataset(outcomes: DataFrame, column: str) -> DataFrame:
    """Pivot an outcome column into ``accounts`` and ``transactions``, with one row per user."""
    agg_exprs = (
        F.max(when(col("dataset") == name, col(column))).alias(name)
        for name in _DATASET_QUERIES
    )
    return outcomes.groupBy("user_id").agg(*agg_exprs)


def diff_snapshots(
    spark: SparkSession,
    old_path: Folder,
    new_path: Folder,
    schema: StructType = TRANSACTIONS_SNAPSHOT,
) -> DataFrame:
    """Return the transactions ``added``, ``removed`` or ``changed`` per user between two snapshots.

    Row ids are not compared. A transaction that changed owner is removed for one user and added
    for the other.
    """
    old_df, new_df = (
        read_snapshot(spark, str(path), schema).select(
            "user_id", "transaction_id", struct(*TRANSACTION_FIELDS).alias(side)
        )
        for side, path in (("old", old_path), ("new", new_path))
    )
    join_keys = ["user_id", "transaction_id"]
    joined = old_df.fillna("", join_keys).join(
        new_df.fillna("", join_keys), join_keys, "full"
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *join_keys,
        change_type.alias("change"),
        col("old.amount").alias("old_amount"),
        col("new.amount").alias("new_amount"),
        col("old.date").alias("old_date"),
        col("new.date").alias("new_date"),
    )


def _attempt_export(
    ledger: Ledger,
    dataset: str,
    users: DataFrame,
    row_counts: DataFrame,
    attempted_at: datetime,
    prefixes: Mapping[str, str] | None,
) -> DataFrame:
    """Write one dataset's snapshot and return the outcome for each user.

    ``row_counts`` comes from ``_count_rows_per_user`` for the same users.
    """
    export_key = snapshot_key(
        (prefixes or {}).get(dataset, dataset), dataset, attempted_at
    )
    owners = row_counts.select("user_id", col(dataset).alias("rows_owned"))
    has_rows = col("rows_owned") > 0
    try:
        df = _DATASET_QUERIES[dataset](ledger.spark, ledger, users)
        conflicts = extend_snapshot(
            df, owners.filter(has_rows), ledger.output_dir, export_key
        )
        outcomes = owners.join(
            conflicts.withColumn("message", lit(ROW_CONFLICT_MESSAGE)),
            "user_id",
            "left",
        )
    except (Py4JError, PySparkException) as exc:
        log.exception("could not export %s", export_key)
        cause = str(getattr(exc, "java_exception", exc)).strip().partition("\n")[0]
        outcomes = owners.withColumn(
            "message", when(has_rows, cause or type(exc).__name__)
        )
    is_exported = has_rows & col("message").isNull()
    return outcomes.select(
        "user_id",
        lit(dataset).alias("dataset"),
        when(is_exported, "ok")
        .when(has_rows, "error")
        .otherwise("no_data")
        .alias("status"),
        "rows_owned",
        when(is_exported, col("rows_owned")).otherwise(0).alias("rows_uploaded"),
        when(is_exported, export_key).alias("export_key"),
        when(is_exported, user_partition_path(export_key)).alias("location"),
        "message",
        time_literal(attempted_at).alias("attempted_at"),
    )


def _warn_on_failures(outcomes: DataFrame) -> None:
    failures = outcomes.filter(col("message").isNotNull()).groupBy("dataset")
    for dataset, user_count, cause in sorted(
        failures.agg(count("*"), F.min("message")).collect()
    ):
        message = f"the {dataset} export failed for {user_count} user(s): {cause}"
        log.warning(message)
        warnings.warn(message, ExportFailed, stacklevel=2)


def _number_new_attempts(
    outcomes: DataFrame, previous_attempts: DataFrame
) -> DataFrame:
    """Return the run's new, changed or failed outcomes, each with its next attempt number."""
    result = struct("status", "export_key")
    latest_attempts = previous_attempts.groupBy(*_EXPORT_KEY_COLUMNS).agg(
        F.max("attempt").alias("attempts"),
        max_by(result, "attempt").alias("last_result"),
    )
    is_new_attempt = (col("status") == "error") | ~result.eqNullSafe(col("last_result"))
    new_attempts = outcomes.join(latest_attempts, _EXPORT_KEY_COLUMNS, "left").filter(
        is_new_attempt
    )
    return new_attempts.select(
        *outcomes.columns, (zeroifnull("attempts") + 1).alias("attempt")
    )


def _count_rows_per_user(ledger: Ledger, users: DataFrame) -> DataFrame:
    """Count ``accounts`` and ``transactions`` per user, reading only one transaction column."""
    transactions = ledger["bank_transactions"].filter(
        build_account_prefilter(ledger, users)
    )
    counts_per_account = transactions.groupBy("account_id").count()
    accounts = account_owners(ledger, users).join(
        counts_per_account, "account_id", "left"
    )
    row_counts = accounts.groupBy("user_id").agg(
        count("*").alias("accounts"), F.sum("count").alias("transactions")
    )
    return users.join(row_counts, "user_id", "left").select(
        "user_id", *fill_null_counts(*_DATASET_QUERIES)
    )


def _export_and_read(
    ledger: Ledger, dataset: str, prefix: str, run_time: datetime, users: Users
) -> DataFrame:
    df = _DATASET_QUERIES[dataset](ledger.spark, ledger, users)
    export_key = snapshot_key(prefix, dataset, run_time)
    owners = write_snapshot(df, ledger.output_dir, export_key)
    return read_snapshot(
        ledger.spark, f"{ledger.output_dir}/{export_key}", df.schema, owners
    )
