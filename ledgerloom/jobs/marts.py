"""Build the data marts: dashboard reports, the owned ledger and database status tables."""

from __future__ import annotations

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from ledgerloom import defaults
from ledgerloom.functions.dates import DateLike, date_between, month_key
from ledgerloom.functions.spend import is_spend, merchant_label, sum_columns
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.ownership import (
    activity_per_day,
    owned_accounts,
    with_account,
)
from ledgerloom.plans import dashboard
from ledgerloom.plans.checks import daily_counts
from ledgerloom.schemas import CENTS
from ledgerloom.sources.ledger import Folder, Source, open_ledger
from ledgerloom.sources.parallel import run_in_parallel

# The other reports are derived: three from a shared daily aggregate, one from the merchant ranking.
_STANDALONE_MARTS = (
    dashboard.spend_by_merchant,
    dashboard.spend_by_amount_bucket,
    dashboard.recent_transactions,
    dashboard.account_balances,
)


def build_dashboard_tables(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Publish all eight dashboard reports atomically from a single ledger version.

    Returns control totals for the published tables: row counts and sums per user and report.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    builders = [partial(report, spark, ledger) for report in _STANDALONE_MARTS]
    daily_activity, *report_dfs = run_in_parallel(
        spark, operator.call, [partial(activity_per_day, ledger), *builders]
    )
    tables = {
        report.__name__: df
        for report, df in zip(_STANDALONE_MARTS, report_dfs, strict=True)
    }
    tables |= {
        "top_merchants": dashboard.rank_top_merchants(tables["spend_by_merchant"]),
        "dashboard_summary": dashboard.summarize_users(
            ledger, ledger["app_users"], days=daily_activity
        ),
        "spend_by_month": dashboard.spend_from_days(
            daily_activity, month_key().alias("month")
        ),
        "spend_by_day": dashboard.spend_from_days(daily_activity),
    }
    published = ledger.publish("dashboard", **tables)
    combined_reports = union_all(
        published[name]
        .withColumnRenamed("total_posted_spend", "total_spend")
        .withColumn("report", lit(name))
        for name in tables
    )
    return combined_reports.groupBy("user_id", "report").agg(
        count("*").alias("row_count"),
        F.sum("total_spend").cast(CENTS).alias("total_spend"),
        *sum_columns("transaction_count"),
    )


def publish_owned_ledger(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Publish and return ``owned_ledger``: transactions enriched with owner and merchant.

    The table is denormalized so analysts can query it without joins, and partitioned by ``month``
    to allow partition pruning.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    accounts = owned_accounts(ledger).select("account_id", "user_id", "item_id", "type")
    enriched_df = with_account(ledger["bank_transactions"], ledger, accounts).select(
        "transaction_id",
        "user_id",
        "item_id",
        "account_id",
        col("type").alias("account_type"),
        merchant_label().alias("merchant"),
        month_key().alias("month"),
        "date",
        "amount",
        "pending",
        is_spend().alias("is_spend"),
    )
    # Rebalance to avoid small files and scale each month's task count with its data volume.
    rebalanced_df = enriched_df.hint("rebalance", "month")
    return ledger.publish("owned", partition_by=["month"], owned_ledger=rebalanced_df)[
        "owned_ledger"
    ]


def check_database_status(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    start_date: DateLike = defaults.CHECK_WEEK_START,
    end_date: DateLike = defaults.CHECK_WEEK_END,
) -> DataFrame:
    """Return one row with user, link and transaction totals, plus counts for a date range.

    Supporting details are published as ``user_roster`` and ``range_daily_counts``.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    ledger.publish(
        "census",
        user_roster=ledger["app_users"].select("user_id", "email"),
        range_daily_counts=daily_counts(spark, ledger, start_date, end_date),
    )
    in_range = date_between(start_date, end_date)
    transaction_count = col("transaction_count")
    transaction_stats = daily_counts(spark, ledger, None, None).agg(
        zeroifnull(F.sum(transaction_count)).alias("transaction_count"),
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
        zeroifnull(F.sum(when(in_range, transaction_count))).alias("range_count"),
        count_if(in_range).alias("range_days"),
    )
    return transaction_stats.select(
        ledger["app_users"].agg(count("*")).scalar().alias("user_count"),
        ledger["bank_links"].agg(count("*")).scalar().alias("item_count"),
        "*",
    )
