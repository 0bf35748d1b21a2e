"""Listing queries for users, bank links, accounts and transactions, plus ad hoc SQL."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.functions.dates import DateLike
from ledgerloom.operators.ownership import filter_by_owner, owned_accounts, with_owner
from ledgerloom.schemas import (
    APP_USERS,
    BANK_ACCOUNTS,
    BANK_TRANSACTIONS,
    CORE_TABLES,
    USER_PROFILES,
)
from ledgerloom.scope import Users, filter_users
from ledgerloom.sources.ledger import Source, open_ledger

# Pre-aggregate by account to reduce the input to the joins and distinct counts.
LARGE_PAYMENTS_BY_ACCOUNT_TYPE = """
    WITH large_payments AS (
        SELECT account_id, coalesce(iso_currency_code, 'unknown') AS currency,
               sum(amount) AS spend, count(*) AS payments, max(amount) AS largest
        FROM bank_transactions
        WHERE NOT pending AND amount >= :min_amount
        GROUP BY ALL
    )
    SELECT type AS account_type, currency,
           count(DISTINCT user_id) AS user_count,
           count(*) AS account_count,
           CAST(round(sum(spend), 2) AS DECIMAL(28, 2)) AS total_spend,
           sum(payments) AS transaction_count,
           max(largest) AS largest_amount
    FROM large_payments JOIN bank_accounts USING (account_id) JOIN bank_links USING (item_id)
    GROUP BY ALL
"""
LARGE_PAYMENT = 100


def read_transactions(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
) -> DataFrame:
    """Read transactions as stored, optionally filtered by user and inclusive date range.

    If ``users`` is None, transactions with no owner are included. For a ledger stored by month and
    account, months outside the range are pruned, and filtering to a few users skips most data
    from other accounts.
    """
    ledger = open_ledger(spark, source)
    return filter_by_owner(ledger.transactions(start_date, end_date), ledger, users)


def list_transactions(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Return the transactions that have an owner, with the owner's ``user_id``."""
    ledger = open_ledger(spark, source)
    user_transactions = with_owner(ledger["bank_transactions"], ledger, users)
    return user_transactions.select("user_id", *BANK_TRANSACTIONS.names)


def list_accounts(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Return the accounts that have an owner, with the owner's ``user_id``."""
    return owned_accounts(open_ledger(spark, source), users).select(
        "user_id", *BANK_ACCOUNTS.names
    )


def list_items(spark: SparkSession, source: Source, users: Users = None) -> DataFrame:
    """Return the bank links of the given users."""
    links = filter_users(open_ledger(spark, source)["bank_links"], users)
    return links.select("user_id", "item_id", "id")


def list_users(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    emails: Collection[str] | None = None,
) -> DataFrame:
    """Return registered users, optionally filtered by id and exact email."""
    app_users = filter_users(open_ledger(spark, source)["app_users"], users)
    return (
        app_users
        if emails is None
        else app_users.filter(col("email").isin(list(emails)))
    )


def users_with_profiles(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    emails: Collection[str] | None = None,
) -> DataFrame:
    """Left join ``list_users`` to profiles. Profile columns are null for users without one."""
    ledger = open_ledger(spark, source)
    profiles = filter_users(ledger["user_profiles"], users).withColumn(
        "found", lit(True)
    )
    return (
        list_users(spark, ledger, users, emails)
        .join(profiles, "user_id", "left")
        .select(
            *APP_USERS.names,
            col("found").isNotNull().alias("has_profile"),
            *USER_PROFILES.names[1:],
        )
    )


def ledger_sql(
    spark: SparkSession,
    source: Source,
    statement: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register the six core tables as temp views of the same name and run a Spark SQL statement.

    ``parameters`` are bound to ``:name`` markers and never interpolated into the SQL. The
    statement itself runs with the session's privileges. The default statement aggregates posted
    payments of at least ``min_amount`` (default 100) by account type and currency.
    """
    ledger = open_ledger(spark, source)
    for table_name in CORE_TABLES:
        ledger[table_name].createOrReplaceTempView(table_name)
    if statement is None:
        statement = LARGE_PAYMENTS_BY_ACCOUNT_TYPE
        parameters = {"min_amount": LARGE_PAYMENT, **(parameters or {})}
    return spark.sql(statement, args=dict(parameters or {}))
