"""Operational checks for ledger completeness and dashboard correctness.

Row counts are computed over the raw ledger and include pending rows, refunds and orphaned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, zeroifnull

from ledgerloom import defaults
from ledgerloom.functions.dates import DateLike, as_date, date_between
from ledgerloom.functions.money import round_to_cents
from ledgerloom.functions.spend import sum_columns, fill_null_counts
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.ownership import activity_per_account, activity_per_day
from ledgerloom.plans.dashboard import spend_by_day, spend_from_days, top_merchants
from ledgerloom.scope import Scope, Users
from ledgerloom.sources.ledger import Source, open_ledger

RECENT_DAYS = 20
LAST_SPEND_DAYS = 10
CHECKED_MERCHANTS = 5
CENSUS_TABLES = ("app_users", "bank_links", "bank_transactions")


def ledger_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the ledger's ``earliest`` and ``latest`` dates and transaction count."""
    return daily_counts(spark, source, None, None).agg(
        F.min("date").alias("earliest"), F.max("date").alias("latest"), _total_rows()
    )


def daily_counts(
    spark: SparkSession,
    source: Source,
    start_date: DateLike | None = defaults.CHECK_WEEK_START,
    end_date: DateLike | None = defaults.CHECK_WEEK_END,
) -> DataFrame:
    """Count transactions per date in an inclusive range, omitting dates with no rows."""
    transactions = open_ledger(spark, source).transactions(start_date, end_date)
    return transactions.groupBy("date").agg(count("*").alias("transaction_count"))


def recent_daily_counts(
    spark: SparkSession,
    source: Source,
    since: DateLike | None = defaults.CHECK_RECENT_SINCE,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return transaction counts for the most recent dates with data, newest first."""
    return (
        daily_counts(spark, source, since, None)
        .orderBy(desc("date"))
        .limit(recent_days)
    )


def table_census(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``row_count`` of the users, links and transactions tables."""
    ledger = open_ledger(spark, source)
    return union_all(
        ledger[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in CENSUS_TABLES
    )


def check_transaction_coverage(
    spark: SparkSession,
    source: Source,
    start_date: DateLike = defaults.CHECK_WEEK_START,
    end_date: DateLike = defaults.CHECK_WEEK_END,
    since: DateLike | None = defaults.CHECK_RECENT_SINCE,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Report transaction counts to check whether a period is missing from the ledger.

    Each row counts the transactions from ``first_date`` to ``last_date``. Its ``section`` is the
    whole ledger (``overall``), the requested range (``range_total``), a day in that range
    (``range_day``), or one of the most recent days (``recent_day``).
    """
    ledger = open_ledger(spark, source)
    range_counts = daily_counts(spark, ledger, start_date, end_date)
    bounds = (lit(as_date(bound)).cast("date") for bound in (start_date, end_date))

    def build_section(
        name: str, df: DataFrame, first: Column | str, last: Column | str
    ) -> DataFrame:
        selected = df.select(lit(name), first, last, "transaction_count")
        return selected.toDF("section", "first_date", "last_date", "transaction_count")

    recent_counts = recent_daily_counts(spark, ledger, since, recent_days)
    return union_all(
        [
            build_section(
                "overall", ledger_coverage(spark, ledger), "earliest", "latest"
            ),
            build_section("range_day", range_counts, "date", "date"),
            build_section("range_total", range_counts.agg(_total_rows()), *bounds),
            build_section("recent_day", recent_counts, "date", "date"),
        ]
    )


def last_spend_days(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    limit: int = LAST_SPEND_DAYS,
) -> DataFrame:
    """Return each user's most recent days with spend, with ``position`` ascending by date."""
    return _select_latest_days(spend_by_day(spark, source, Scope(users)), limit)


def period_spend_total(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    start_date: DateLike = defaults.CHECK_WEEK_START,
    end_date: DateLike = defaults.CHECK_WEEK_END,
) -> DataFrame:
    """Sum each user's daily dashboard totals, which are already rounded, over the period."""
    scope = Scope(users, start_date=start_date, end_date=end_date)
    return _sum_daily_totals(spend_by_day(spark, source, scope))


def check_dashboard_data(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    start_date: DateLike = defaults.CHECK_WEEK_START,
    end_date: DateLike = defaults.CHECK_WEEK_END,
) -> DataFrame:
    """Return each user's expected dashboard values, for verifying the UI after a deploy.

    The sections are the ``summary``, the ``last_days`` with spend, the ``top_merchants``, and for
    the given period each ``period_day`` and the ``period_total``.
    """
    ledger = open_ledger(spark, source)
    activity = activity_per_day(ledger, users)
    summary = activity.groupBy("user_id").agg(
        F.max("date").alias("date"),
        round_to_cents(F.sum("posted_spend")).alias("total_spend"),
        *sum_columns("transaction_count"),
    )
    merchants = top_merchants(spark, ledger, Scope(users), CHECKED_MERCHANTS)
    daily_spend = spend_from_days(activity)
    period_spend = daily_spend.filter(date_between(start_date, end_date))
    date_rank = row_number().over(Window.partitionBy("user_id").orderBy("date"))

    def build_section(
        name: str, df: DataFrame, position: Column, label: Column
    ) -> DataFrame:
        return df.select(
            "user_id",
            lit(name).alias("section"),
            position.alias("position"),
            label.cast("string").alias("label"),
            "total_spend",
            "transaction_count",
        )

    first_position = lit(1)
    position_col = col("position")
    date_col = col("date")
    return union_all(
        [
            build_section("summary", summary, first_position, date_col),
            build_section(
                "last_days",
                _select_latest_days(daily_spend, LAST_SPEND_DAYS),
                position_col,
                date_col,
            ),
            build_section("top_merchants", merchants, position_col, col("merchant")),
            build_section("period_day", period_spend, date_rank, date_col),
            build_section(
                "period_total",
                _sum_daily_totals(period_spend),
                first_position,
                lit(None),
            ),
        ]
    )


def orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows that reference a missing account, link or user, and their associated spend.

    Returns one row per child table and missing key. Transactions are rolled up by account, then
    link, then user, and each level is anti-joined to its parent table.
    """
    ledger = open_ledger(spark, source)
    metric_cols = ("transaction_count", "posted_spend")

    def roll_up(
        table: str, child_totals: DataFrame, join_key: str, parent_key: str
    ) -> DataFrame:
        joined = ledger[table].join(
            child_totals.select(join_key, *metric_cols), join_key, "left"
        )
        return joined.groupBy(parent_key).agg(
            count("*").alias("count"), *sum_columns(*metric_cols)
        )

    def find_orphans(
        table: str, df: DataFrame, foreign_key: str, parent_table: str
    ) -> DataFrame:
        unmatched = df.join(ledger[parent_table], foreign_key, "left_anti")
        return unmatched.withColumnRenamed(foreign_key, "missing_key").withColumn(
            "table_name", lit(table)
        )

    accounts = activity_per_account(ledger["bank_transactions"])
    accounts = accounts.withColumn("count", col("transaction_count"))
    links = roll_up("bank_accounts", accounts, "account_id", "item_id")
    users = roll_up("bank_links", links, "item_id", "user_id")
    cursors = ledger["sync_state"].select("item_id", lit(1).alias("count"))
    profiles = ledger["user_profiles"].select("user_id", lit(1).alias("count"))
    orphans = union_all(
        [
            find_orphans("bank_transactions", accounts, "account_id", "bank_accounts"),
            find_orphans("bank_accounts", links, "item_id", "bank_links"),
            find_orphans("sync_state", cursors, "item_id", "bank_links"),
            find_orphans("bank_links", users, "user_id", "app_users"),
            find_orphans("user_profiles", profiles, "user_id", "app_users"),
        ]
    )
    return orphans.select(
        "table_name",
        "missing_key",
        col("count").alias("row_count"),
        *fill_null_counts("transaction_count"),
        round_to_cents("posted_spend").alias("posted_spend"),
    )


def _select_latest_days(days: DataFrame, limit: int) -> DataFrame:
    user_window = Window.partitionBy("user_id")
    return (
        days.withColumn("age", row_number().over(user_window.orderBy(desc("date"))))
        .filter(col("age") <= limit)
        .withColumn("position", F.max("age").over(user_window) - col("age") + 1)
        .select("user_id", "position", "date", "total_spend", "transaction_count")
    )


def _sum_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("user_id").agg(
        round_to_cents(F.sum("total_spend")).alias("total_spend"),
        *sum_columns("transaction_count"),
    )


def _total_rows() -> Column:
    return zeroifnull(F.sum("transaction_count")).alias("transaction_count")
