"""The eight reports on a user's dashboard, computed for all users at once.

Output rows are unordered; reports with a display order include a ``position`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc

from ledgerloom.functions.dates import month_key, month_start
from ledgerloom.functions.money import bucket_label, bucket_start, round_to_cents
from ledgerloom.functions.spend import (
    merchant_label,
    merchant_order,
    sum_columns,
    fill_null_counts,
)
from ledgerloom.operators.joins import adaptive_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.ownership import (
    account_owners,
    activity_per_account,
    owned_accounts,
    spend_per_user,
    get_user_transactions,
)
from ledgerloom.operators.sequence import rank_within_groups
from ledgerloom.schemas import ACCOUNT_FIELDS, TRANSACTION_FIELDS
from ledgerloom.scope import ALL_SPEND, Scope, Users, filter_users, positive_or_default
from ledgerloom.sources.ledger import Ledger, Source, open_ledger

TOP_MERCHANTS = 10
RECENT_TRANSACTIONS = 25
BUCKET_SIZE = 10


def spend_totals() -> list[Column]:
    """Return a spend report's ``total_spend`` (rounded ``spend``) and ``transaction_count``."""
    return [round_to_cents("spend").alias("total_spend"), col("transaction_count")]


def dashboard_summary(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Return summary metrics for each registered user, with zeros for users without data.

    The transaction count and latest date cover all rows, including pending rows and refunds.
    """
    ledger = open_ledger(spark, source)
    return summarize_users(ledger, filter_users(ledger["app_users"], users), users)


def summarize_users(
    ledger: Ledger,
    users_df: DataFrame,
    users: Users = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Compute summary metrics for each row of ``users_df``, reading only data for ``users``.

    Pass their precomputed ``activity_per_day`` as ``days`` to avoid scanning transactions.
    """
    accounts = account_owners(ledger, users)
    if days is None:
        per_account = activity_per_account(get_user_transactions(ledger, users))
        activity = accounts.join(per_account, "account_id", "left")
    else:
        activity = union_all([accounts, days.withColumnRenamed("date", "latest_date")])
    per_user = activity.groupBy("user_id").agg(
        count("account_id").alias("account_count"),
        *sum_columns("transaction_count", "posted_spend", "pending_spend"),
        F.max("latest_date").alias("latest_transaction_date"),
    )
    return users_df.join(per_user, "user_id", "left").select(
        "user_id",
        *fill_null_counts("account_count", "transaction_count"),
        round_to_cents("posted_spend").alias("total_posted_spend"),
        round_to_cents("pending_spend").alias("total_pending_spend"),
        "latest_transaction_date",
    )


def spend_by_month(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND
) -> DataFrame:
    """Aggregate spend by user and calendar month, omitting months without spend."""
    monthly = spend_per_user(open_ledger(spark, source), scope, month=month_start())
    return monthly.select("user_id", month_key("month").alias("month"), *spend_totals())


def spend_by_day(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND
) -> DataFrame:
    """Aggregate spend by user and day, omitting days without spend."""
    daily = spend_per_user(open_ledger(spark, source), scope, date=col("date"))
    return daily.select("user_id", "date", *spend_totals())


def spend_from_days(days: DataFrame, period: Column | str = "date") -> DataFrame:
    """Roll up ``activity_per_day`` into total spend by user and date, or a coarser ``period``."""
    totals = (
        days.filter(col("spend_count") > 0)
        .groupBy("user_id", period)
        .agg(
            F.sum("posted_spend").alias("spend"),
            F.sum("spend_count").alias("transaction_count"),
        )
    )
    return totals.select(*totals.columns[:2], *spend_totals())


def spend_by_merchant(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_SPEND,
    limit: int | None = None,
) -> DataFrame:
    """Aggregate spend by user and merchant, ranked by rounded total, payment count, then name.

    Returns all merchants unless a per-user ``limit`` is given. Limits below 1 are clamped to 1.
    """
    merchants = spend_per_user(
        open_ledger(spark, source), scope, merchant=merchant_label()
    )
    totals = merchants.select("user_id", "merchant", *spend_totals())
    return rank_within_groups(
        totals, ["user_id"], merchant_order(), None if limit is None else max(limit, 1)
    )


def top_merchants(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_SPEND,
    limit: int = TOP_MERCHANTS,
) -> DataFrame:
    """Return each user's top merchants by spend. A limit of 0 means 10; a negative one means 1."""
    limit = positive_or_default(limit, TOP_MERCHANTS)
    return rank_top_merchants(spend_by_merchant(spark, source, scope, limit), limit)


def rank_top_merchants(merchants: DataFrame, limit: int = TOP_MERCHANTS) -> DataFrame:
    """Build the top merchants report from ``spend_by_merchant`` output."""
    top = merchants.filter(col("position") <= limit)
    return top.select(
        "user_id", "position", "merchant", "total_spend", "transaction_count"
    )


def spend_by_amount_bucket(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_SPEND,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Build a histogram of each user's spend by payment amount.

    Buckets are half-open: [start, end). A size of 0 means 10; a negative one means 1.
    """
    size = positive_or_default(bucket_size, BUCKET_SIZE)
    ledger = open_ledger(spark, source)
    buckets = spend_per_user(
        ledger, scope, bucket_start=bucket_start(col("amount"), size)
    )
    start = col("bucket_start")
    return buckets.select(
        "user_id",
        start,
        (start + size).alias("bucket_end"),
        bucket_label(start, size).alias("bucket_label"),
        *spend_totals(),
    )


def recent_transactions(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    limit: int = RECENT_TRANSACTIONS,
) -> DataFrame:
    """Return each user's latest transactions of any type, breaking date ties by latest arrival.

    A limit of 0 means 25; a negative one means 1. Only each account's latest rows can qualify,
    so the limit is applied per account before joining to owners.
    """
    ledger = open_ledger(spark, source)
    limit = positive_or_default(limit, RECENT_TRANSACTIONS)
    newest_first = [desc("date"), desc("id"), asc("transaction_id")]
    per_account = rank_within_groups(
        get_user_transactions(ledger, users), ["account_id"], newest_first, limit
    )
    with_owners = adaptive_lookup(
        per_account, account_owners(ledger, users), ["account_id"]
    )
    latest = rank_within_groups(
        with_owners.drop("position"), ["user_id"], newest_first, limit
    )
    return latest.select("user_id", "position", "transaction_id", *TRANSACTION_FIELDS)


def account_balances(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Return each user's accounts and balances, ranked by type, subtype and name."""
    output_cols = [
        "account_id",
        *(name for name in ACCOUNT_FIELDS if name != "item_id"),
    ]
    accounts = owned_accounts(open_ledger(spark, source), users).select(
        "user_id", *output_cols
    )
    sort_cols = ["type", asc_nulls_last("subtype"), "name", "account_id"]
    return rank_within_groups(accounts, ["user_id"], sort_cols).select(
        "user_id", "position", *output_cols
    )
