"""Reports on cash flow, net worth, goal progress and balance history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from ledgerloom import defaults
from ledgerloom.functions.dates import as_utc, month_key, month_start
from ledgerloom.functions.money import round_to_cents, safe_divide
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.keyed import last_per_key
from ledgerloom.operators.ownership import (
    link_owners,
    owned_accounts,
    get_user_transactions,
    with_owner,
)
from ledgerloom.schemas import CENTS, WIDE_MONEY
from ledgerloom.scope import Users, filter_users
from ledgerloom.sources.ledger import Source, open_ledger
from ledgerloom.sources.responses import RESPONSE_ORDER, account_entries

# Account types whose balance is a liability.
DEBT_TYPES = ("credit", "loan")


def monthly_cash_flow(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Compute posted inflow, outflow, running net and share of income spent per user and month.

    Transfers and refunds are included like any other transaction.
    """
    ledger = open_ledger(spark, source)
    amount = col("amount")
    account_totals = (
        get_user_transactions(ledger, users, ~col("pending"))
        .groupBy("account_id", month_start().alias("month"))
        .agg(
            F.sum(_positive_or_null(-amount)).alias("received"),
            F.sum(_positive_or_null(amount)).alias("paid"),
        )
    )
    monthly_totals = (
        with_owner(account_totals, ledger, users)
        .groupBy("user_id", "month")
        .agg(
            round_to_cents(F.sum("received")).alias("money_in"),
            round_to_cents(F.sum("paid")).alias("money_out"),
        )
        .withColumn("net", (col("money_in") - col("money_out")).cast(CENTS))
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    return monthly_totals.join(ledger["user_profiles"], "user_id", "left").select(
        "user_id",
        month_key("month").alias("month"),
        "money_in",
        "money_out",
        "net",
        F.sum("net").over(cumulative_window).cast(CENTS).alias("running_net"),
        safe_divide(col("money_out"), _positive_or_null(col("monthly_income"))).alias(
            "income_share"
        ),
    )


def net_worth(spark: SparkSession, source: Source, users: Users = None) -> DataFrame:
    """Compute assets, debts and net worth per user and currency, without currency conversion."""
    is_debt = col("type").isin(*DEBT_TYPES)
    assets = _total_balance(~is_debt)
    debts = _total_balance(is_debt)
    currency = coalesce("iso_currency_code", lit("unknown")).alias("currency")
    return (
        owned_accounts(open_ledger(spark, source), users)
        .groupBy("user_id", currency)
        .agg(
            assets.alias("assets"),
            debts.alias("debts"),
            (assets - debts).cast(CENTS).alias("net_worth"),
            count("*").alias("account_count"),
            count_if(col("current_balance").isNull()).alias("missing_balances"),
        )
    )


def goal_progress(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Compute current savings, debt and required daily savings for each profile with a goal."""
    ledger = open_ledger(spark, source)
    balances = (
        owned_accounts(ledger, users)
        .groupBy("user_id")
        .agg(
            _total_balance(col("subtype") == "savings").alias("savings"),
            _total_balance(col("type").isin(*DEBT_TYPES)).alias("owed"),
        )
    )
    profiles = filter_users(ledger["user_profiles"], users)
    goals = profiles.dropna("all", subset=["savings_goal_amount", "debt_payoff_goal"])
    shortfall = col("savings_goal_amount") - round_to_cents("savings")
    savings_left = when(shortfall < 0, 0).otherwise(shortfall).cast(WIDE_MONEY)
    days_left = datediff("savings_goal_date", lit(as_utc(run_time).date()))
    return goals.join(balances, "user_id", "left").select(
        "user_id",
        round_to_cents("savings").alias("saved"),
        round_to_cents("owed").alias("debt"),
        savings_left.alias("savings_left"),
        days_left.alias("days_left"),
        safe_divide(savings_left, _positive_or_null(days_left)).alias("needed_per_day"),
        safe_divide(
            round_to_cents("owed"), _positive_or_null(col("debt_payoff_goal"))
        ).alias("debt_to_goal"),
    )


def daily_balance_history(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Return each account's daily balance from its first observed date to its last.

    Uses the last observation of each day and forward-fills missing days. ``age_days`` is the
    number of days since the balance was observed.
    """
    ledger = open_ledger(spark, source)
    responses = salted_lookup(
        ledger["account_responses"], link_owners(ledger, users), ["item_id"]
    )
    observations = (
        account_entries(responses, "fetched_at", "user_id")
        .filter((col("account_id") != "") & col("current_balance").isNotNull())
        .select(
            "account_id",
            col("fetched_at").cast("date").alias("seen"),
            "user_id",
            col("current_balance").alias("balance"),
            *RESPONSE_ORDER,
        )
    )
    date_window = Window.partitionBy("account_id").orderBy("seen")
    intervals = last_per_key(
        observations, ["account_id", "seen"], RESPONSE_ORDER
    ).withColumns(
        {
            "until": coalesce(date_sub(lead("seen").over(date_window), 1), "seen"),
            "step": col("balance") - lag("balance").over(date_window),
        }
    )
    age_days = datediff("date", "seen")
    return intervals.withColumn("date", explode(sequence("seen", "until"))).select(
        "account_id",
        "date",
        "user_id",
        "balance",
        age_days.alias("age_days"),
        when(age_days == 0, col("step"))
        .otherwise(0)
        .cast(WIDE_MONEY)
        .alias("balance_change"),
    )


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value)


def _total_balance(condition: Column) -> Column:
    return round_to_cents(F.sum(when(condition, col("current_balance"))))
