"""Reports on spend by user-defined category and against monthly budgets.

A category rule maps one merchant to a category, and applies only to the user who owns the rule.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from ledgerloom import defaults
from ledgerloom.functions.dates import DateLike, as_date, month_key, month_start
from ledgerloom.functions.money import round_to_cents, safe_divide
from ledgerloom.functions.spend import (
    merchant_label,
    merchant_order,
    sum_columns,
    fill_null_counts,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.keyed import mode_per_key
from ledgerloom.operators.ownership import owned_spend, spend_per_user
from ledgerloom.operators.sequence import rank_within_groups
from ledgerloom.plans.dashboard import spend_totals
from ledgerloom.schemas import CENTS, WIDE_MONEY
from ledgerloom.scope import ALL_SPEND, Scope, filter_users
from ledgerloom.sources.ledger import Ledger, Source, open_ledger

UNCATEGORIZED = "Uncategorized"


def aggregate_by_category(
    merchant_spend_df: DataFrame, rules_df: DataFrame, *group_by: str
) -> DataFrame:
    """Aggregate unrounded merchant spend by user, category and the ``group_by`` columns."""
    categorized_df = lookup(
        merchant_spend_df, rules_df, ["user_id", "merchant"], "left"
    )
    category = coalesce("category", lit(UNCATEGORIZED)).alias("category")
    return categorized_df.groupBy("user_id", category, *group_by).agg(
        *sum_columns("spend", "transaction_count")
    )


def spend_by_category(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND
) -> DataFrame:
    """Return spend per user and category; merchants without a rule count as ``Uncategorized``."""
    category_spend_df = _category_spend(open_ledger(spark, source), scope)
    return category_spend_df.select("user_id", "category", *spend_totals())


def budget_progress(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_SPEND,
    month: DateLike = defaults.SETTLED_MONTH_START,
) -> DataFrame:
    """Return each budget's spend in a period, the amount remaining and the share of target used.

    The period is the calendar month containing ``month``, unless the scope sets a start or end date.
    """
    if not (scope.start_date or scope.end_date):
        day = as_date(month)
        last_day = day.replace(day=monthrange(day.year, day.month)[1])
        scope = replace(scope, start_date=day.replace(day=1), end_date=last_day)
    ledger = open_ledger(spark, source)
    budgets_df = filter_users(ledger["budgets"], scope.users)
    total_spend = round_to_cents("spend")
    remaining = (col("target") - total_spend).cast(WIDE_MONEY)
    return budgets_df.join(
        _category_spend(ledger, scope), ["user_id", "category"], "left"
    ).select(
        "user_id",
        "category",
        "target",
        total_spend.alias("total_spend"),
        *fill_null_counts("transaction_count"),
        remaining.alias("remaining"),
        safe_divide(total_spend, col("target")).alias("share_used"),
        (remaining < 0).alias("over_budget"),
    )


def budget_overspend_alerts(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND
) -> DataFrame:
    """Return the date on which spend first exceeded the target, per overspent budget and month."""
    ledger = open_ledger(spark, source)
    daily_df = _category_spend(ledger, scope, date=col("date")).withColumn(
        "month", month_start()
    )
    period_keys = ["user_id", "category", "month", "target"]
    running_total = F.sum("spend").over(
        Window.partitionBy(*period_keys).orderBy("date")
    )
    over_budget_df = (
        daily_df.join(ledger["budgets"], ["user_id", "category"])
        .withColumn("so_far", running_total)
        .filter(col("so_far") > col("target"))
    )
    # The running total only increases, so its min is the spend at crossing and its max the monthly total.
    alerts_df = over_budget_df.groupBy(*period_keys).agg(
        F.min("date").alias("crossed_on"),
        round_to_cents(F.min("so_far")).alias("spend_at_crossing"),
        round_to_cents(F.max("so_far")).alias("total_spend"),
    )
    return alerts_df.withColumn("month", month_key("month"))


def category_month_over_month(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND
) -> DataFrame:
    """Return month-over-month spend changes per category, filling gaps between active months with 0."""
    monthly_df = _category_spend(
        open_ledger(spark, source), scope, active=month_start()
    )
    category_window = Window.partitionBy("user_id", "category")
    fill_end_month = add_months(
        lead("active").over(category_window.orderBy("active")), -1
    )
    months = sequence(
        "active", coalesce("before_next", "active"), expr("INTERVAL 1 MONTH")
    )
    filled_df = (
        monthly_df.withColumn("before_next", fill_end_month)
        .withColumn("month", explode(months))
        .withColumn(
            "total_spend",
            round_to_cents(when(col("month") == col("active"), col("spend"))),
        )
    )
    previous_spend = lag("total_spend").over(category_window.orderBy("month"))
    spend_change = (col("total_spend") - previous_spend).cast(CENTS)
    return filled_df.select(
        "user_id",
        "category",
        month_key("month").alias("month"),
        "total_spend",
        spend_change.alias("spend_change"),
        safe_divide(spend_change, previous_spend).alias("change_ratio"),
    )


def uncategorized_merchants(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top merchants by spend that have no category rule, for each user with a budget.

    ``common_category`` is a suggestion: the category other users most often assign to the merchant.
    """
    ledger = open_ledger(spark, source)
    rules_df = ledger["category_rules"]
    budget_users_scope = Scope(users=ledger["budgets"].select("user_id").distinct())
    uncategorized_df = (
        spend_per_user(ledger, budget_users_scope, merchant=merchant_label())
        .join(rules_df, ["user_id", "merchant"], "left_anti")
        .select("user_id", "merchant", *spend_totals())
    )
    top_merchants_df = rank_within_groups(
        uncategorized_df, ["user_id"], merchant_order(), limit
    )
    return lookup(
        top_merchants_df,
        mode_per_key(rules_df, ["merchant"], "category"),
        ["merchant"],
        "left",
    ).select(
        "user_id",
        "position",
        "merchant",
        "total_spend",
        "transaction_count",
        col("category").alias("common_category"),
    )


def _category_spend(ledger: Ledger, scope: Scope, **group_by: Column) -> DataFrame:
    merchant_spend_df = owned_spend(
        ledger, scope, merchant=merchant_label(), **group_by
    )
    return aggregate_by_category(
        merchant_spend_df,
        filter_users(ledger["category_rules"], scope.users),
        *group_by,
    )
