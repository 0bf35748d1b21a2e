"""Resolve row ownership. Transactions have no ``user_id``, so it is joined in via account and link.

Rows whose account or link is missing have no owner and are dropped. Accounts and links grow with
the number of users, so they are broadcast only while their stored size allows it. When few users
are selected, their account ids are also pushed down to the scan, which then skips most of a ledger
that is sorted by account.
"""

from __future__ import annotations

from collections.abc import Hashable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from ledgerloom.functions.spend import is_spend, sum_columns
from ledgerloom.operators.joins import (
    may_be_among,
    salted_lookup,
    build_pushdown_filter,
    adaptive_lookup,
)
from ledgerloom.scope import ALL_SPEND, Scope, Users, filter_users
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import is_broadcastable, ensure_known_size

_account_filter_cache: WeakKeyDictionary[Ledger, dict[Hashable, Column]] = (
    WeakKeyDictionary()
)


def link_owners(ledger: Ledger, users: Users = None) -> DataFrame:
    """Return ``item_id`` and ``user_id`` for the users' bank links."""
    return filter_users(ledger["bank_links"], users).select("item_id", "user_id")


def owned_accounts(ledger: Ledger, users: Users = None) -> DataFrame:
    """Return the users' accounts, each with its ``user_id``."""
    accounts_df = ledger["bank_accounts"]
    links_df = link_owners(ledger, users)
    return salted_lookup(accounts_df, links_df, ["item_id"], spread_by="account_id")


def account_owners(ledger: Ledger, users: Users = None) -> DataFrame:
    """Return ``account_id`` and ``user_id`` for the users' accounts."""
    return owned_accounts(ledger, users).select("account_id", "user_id")


def build_account_prefilter(ledger: Ledger, users: Users) -> Column:
    """Build an ``account_id`` filter that keeps all the users' rows; it is exact if users are few."""
    if users is None:
        return lit(True)
    cached_filters = _account_filter_cache.setdefault(ledger, {})
    cache_key = users if isinstance(users, DataFrame) else tuple(users)
    if cache_key not in cached_filters:
        cached_filters[cache_key] = build_pushdown_filter(
            owned_accounts(ledger, users), "account_id"
        )
    return cached_filters[cache_key]


def with_account(
    df: DataFrame, ledger: Ledger, accounts_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows derived from the ledger's transactions to a table with one row per account.

    Transaction-level rows, which have an ``id``, are salted to handle account skew. Per-account
    aggregates have few rows per key, so they skip salting and the sampling pass it requires.
    """
    if "id" not in df.columns:
        return adaptive_lookup(df, accounts_df, ["account_id"], how)
    transactions_df = ledger["bank_transactions"]
    return salted_lookup(
        df,
        accounts_df,
        ["account_id"],
        how,
        keys_like=transactions_df,
        spread_by="id",
        unique=True,
    )


def with_owner(df: DataFrame, ledger: Ledger, users: Users = None) -> DataFrame:
    """Add ``user_id`` to rows that have an ``account_id``, keeping only the given users' rows.

    If the users have too many accounts to broadcast but fewer than half of all accounts, a Bloom
    filter drops most other rows before the shuffle.
    """
    prefiltered_df = df.filter(build_account_prefilter(ledger, users))
    owners_df = ensure_known_size(account_owners(ledger, users))
    is_large_selection = users is not None and not is_broadcastable(owners_df)
    if is_large_selection and 2 * owners_df.count() < ledger["bank_accounts"].count():
        prefiltered_df = prefiltered_df.filter(may_be_among(owners_df, ["account_id"]))
    return with_account(prefiltered_df, ledger, owners_df)


def filter_by_owner(df: DataFrame, ledger: Ledger, users: Users) -> DataFrame:
    """Filter transactions to the users' accounts, or return them all if ``users`` is None."""
    if users is None:
        return df
    prefiltered_df = df.filter(build_account_prefilter(ledger, users))
    accounts_df = owned_accounts(ledger, users)
    return with_account(prefiltered_df, ledger, accounts_df, "left_semi").select(
        df.columns
    )


def get_user_transactions(
    ledger: Ledger, users: Users, condition: Column | None = None
) -> DataFrame:
    """Return transactions matching ``condition``, filtered to the accounts of ``users`` if given."""
    transactions_df = ledger["bank_transactions"]
    return filter_by_owner(
        transactions_df if condition is None else transactions_df.filter(condition),
        ledger,
        users,
    )


def get_spend_transactions(ledger: Ledger, scope: Scope) -> DataFrame:
    """Return the transactions that count as spend in a scope, regardless of owner."""
    return ledger.transactions(scope.start_date, scope.end_date).filter(
        scope.spend_condition()
    )


def owned_spend(
    ledger: Ledger, scope: Scope = ALL_SPEND, **group_by: Column
) -> DataFrame:
    """Return additive ``spend`` and ``transaction_count`` with ``user_id`` and ``group_by`` columns.

    If the owner join needs a shuffle, rows are pre-aggregated per account, which shrinks skewed
    accounts most. This is skipped where it would not help: when the join will drop most rows, or
    when grouping by date plus other columns makes the groups nearly unique.
    """
    spend_df = (
        get_spend_transactions(ledger, scope)
        .withColumns(
            {
                **group_by,
                "spend": col("amount"),
                "transaction_count": lit(1).cast("long"),
            }
        )
        .select("id", "account_id", *group_by, "spend", "transaction_count")
    )
    is_high_cardinality = "date" in group_by and len(group_by) > 1
    if (
        scope.users is None
        and not is_high_cardinality
        and not is_broadcastable(ledger["bank_accounts"])
    ):
        spend_df = spend_df.groupBy("account_id", *group_by).agg(
            *sum_columns("spend", "transaction_count")
        )
    return with_owner(spend_df, ledger, scope.users).drop("id")


def spend_per_user(
    ledger: Ledger, scope: Scope = ALL_SPEND, **group_by: Column
) -> DataFrame:
    """Sum unrounded ``spend`` and ``transaction_count`` by user and the ``group_by`` expressions."""
    spend_df = owned_spend(ledger, scope, **group_by)
    return spend_df.groupBy("user_id", *group_by).agg(
        *sum_columns("spend", "transaction_count")
    )


def activity_per_account(transactions_df: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate row counts, the latest date, and unrounded posted and pending spend per account."""
    outgoing_amount = when(col("amount") > 0, col("amount"))
    return transactions_df.groupBy("account_id", *group_by).agg(
        count("*").alias("transaction_count"),
        count_if(is_spend()).alias("spend_count"),
        F.sum(when(~col("pending"), outgoing_amount)).alias("posted_spend"),
        F.sum(when(col("pending"), outgoing_amount)).alias("pending_spend"),
        F.max("date").alias("latest_date"),
    )


def activity_per_day(ledger: Ledger, users: Users = None) -> DataFrame:
    """Aggregate counts and spend per user and ``date``, staged so reports share one ledger scan."""
    per_account_df = activity_per_account(get_user_transactions(ledger, users), "date")
    aggregations = sum_columns(
        "transaction_count", "spend_count", "posted_spend", "pending_spend"
    )
    return stage(
        with_owner(per_account_df, ledger, users)
        .groupBy("user_id", "date")
        .agg(*aggregations)
    )
