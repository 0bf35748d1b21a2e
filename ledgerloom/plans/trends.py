"""Spend trends: rolling totals, top merchants, recurring payments and outliers.

Transactions are aggregated by day before any window or list is built, so each group holds at most
one row per calendar day regardless of the user's transaction volume.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
    zip_with,
)

from ledgerloom.functions import moments
from ledgerloom.functions.dates import month_key, month_start
from ledgerloom.functions.money import round_to_cents, safe_divide
from ledgerloom.functions.spend import (
    is_spend,
    merchant_label,
    merchant_order,
    sum_columns,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ownership import spend_per_user, with_owner
from ledgerloom.operators.sequence import rank_within_groups
from ledgerloom.schemas import WIDE_MONEY
from ledgerloom.scope import ALL_SPEND, Scope, Users
from ledgerloom.sources.ledger import Source, open_ledger
from ledgerloom.sources.sizes import ensure_known_size


class Cadence(NamedTuple):
    """A billing frequency with its minimum, maximum and expected days between payments."""

    name: str
    shortest: int
    longest: int
    expected: int


CADENCES = (
    Cadence("weekly", 6, 8, 7),
    Cadence("fortnightly", 13, 15, 14),
    Cadence("monthly", 27, 33, 30),
)
MIN_PAYMENTS = 4
REGULAR_SHARE = 0.75
AMOUNT_TOLERANCE_PERCENT = 20


def rolling_spend(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND
) -> DataFrame:
    """Compute each user's daily, trailing 7-day, trailing 30-day and month-to-date spend."""
    daily_spend = spend_per_user(open_ledger(spark, source), scope, date=col("date"))
    date_window = Window.partitionBy("user_id").orderBy(unix_date("date"))
    month_window = Window.partitionBy("user_id", month_start()).orderBy("date")
    return daily_spend.select(
        "user_id",
        "date",
        round_to_cents("spend").alias("day_spend"),
        round_to_cents(F.sum("spend").over(date_window.rangeBetween(-6, 0))).alias(
            "spend_7d"
        ),
        round_to_cents(F.sum("spend").over(date_window.rangeBetween(-29, 0))).alias(
            "spend_30d"
        ),
        round_to_cents(F.sum("spend").over(month_window)).alias("month_to_date"),
    )


def merchant_leaderboard(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND, limit: int = 100
) -> DataFrame:
    """Rank each month's top merchants by spend across users, with their share of monthly spend."""
    ledger = open_ledger(spark, source)
    merchant_totals = (
        spend_per_user(ledger, scope, month=month_start(), merchant=merchant_label())
        .groupBy("month", "merchant")
        .agg(*sum_columns("spend", "transaction_count"), count("*").alias("user_count"))
        .withColumn("total_spend", round_to_cents("spend"))
    )
    monthly_totals = (
        spend_per_user(ledger, scope, month=month_start())
        .groupBy("month")
        .agg(F.sum("spend").alias("month_spend"))
    )
    top_merchants = rank_within_groups(
        merchant_totals, ["month"], merchant_order(), limit
    )
    return top_merchants.join(monthly_totals, "month").select(
        month_key("month").alias("month"),
        "position",
        "merchant",
        "total_spend",
        "transaction_count",
        "user_count",
        safe_divide(col("spend"), col("month_spend")).alias("spend_share"),
    )


def recurring_payments(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND
) -> DataFrame:
    """Detect each user's weekly, fortnightly and monthly bills and estimate the next due date.

    A payment is one day's total spend at a merchant. A bill needs at least four payments, with at
    least 75% of amounts within 20% of the median and 75% of intervals matching one cadence.
    """
    ledger = open_ledger(spark, source)
    payment_series = (
        spend_per_user(ledger, scope, merchant=merchant_label(), date=col("date"))
        .groupBy("user_id", "merchant")
        .agg(
            count("*").alias("payment_count"),
            sort_array(collect_list("date")).alias("dates"),
            sort_array(collect_list(col("spend").cast(WIDE_MONEY))).alias("amounts"),
        )
        .filter(col("payment_count") >= MIN_PAYMENTS)
    )
    gap_count = size("dates") - 1
    series_stats = payment_series.withColumns(
        {
            "typical_amount": get("amounts", shiftright(gap_count, 1)),
            "gaps": zip_with(
                F.slice("dates", 2, gap_count), F.slice("dates", 1, gap_count), datediff
            ),
        }
    )
    median = col("typical_amount")
    amounts_in_tolerance = F.filter(
        "amounts",
        lambda amount: F.abs(amount - median) * 100
        <= median * AMOUNT_TOLERANCE_PERCENT,
    )
    bills = (
        series_stats.filter(
            size(amounts_in_tolerance) >= REGULAR_SHARE * col("payment_count")
        )
        .withColumn(
            "rhythm", coalesce(*(_match_cadence(cadence) for cadence in CADENCES))
        )
        .filter(col("rhythm").isNotNull())
    )
    return bills.select(
        "user_id",
        "merchant",
        "rhythm.cadence",
        "payment_count",
        "typical_amount",
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
        date_add(array_max("dates"), col("rhythm.expected")).alias("next_date"),
    )


def unusual_spend_alerts(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    history_days: int = 90,
    min_history: int = 20,
    deviations: int = 3,
) -> DataFrame:
    """Flag payments more than ``deviations`` standard deviations above the user's trailing mean.

    The baseline covers the previous ``history_days`` days and excludes same-day payments. The
    comparison uses integer arithmetic, so rounding error never flags a payment that is exactly at
    the threshold or equal to a constant history.
    """
    ledger = open_ledger(spark, source)
    spend = ledger["bank_transactions"].filter(is_spend())
    payments = with_owner(spend, ledger, users)
    amount = col("amount")
    daily_stats = payments.groupBy("user_id", "date").agg(
        *moments.moment_sums(amount), F.max(amount).alias("largest")
    )
    date_window = Window.partitionBy("user_id").orderBy(unix_date("date"))

    def sum_over_history(column_name: str) -> Column:
        prior_sum, expired_sum = (
            zeroifnull(
                F.sum(column_name).over(
                    date_window.rangeBetween(Window.unboundedPreceding, -days)
                )
            )
            for days in (1, history_days + 1)
        )
        return (prior_sum - expired_sum).alias(column_name)

    history = daily_stats.select(
        "user_id", "date", "largest", *map(sum_over_history, moments.MOMENT_COLUMNS)
    )
    has_min_history = col("rows") >= max(min_history, 1)
    candidate_days = history.filter(
        has_min_history & moments.may_exceed_mean(col("largest"), deviations)
    )
    candidates = lookup(
        payments, ensure_known_size(candidate_days), ["user_id", "date"]
    )
    is_outlier = moments.may_exceed_mean(amount, deviations) & moments.exceeds_mean(
        amount, deviations
    )
    return candidates.filter(is_outlier).select(
        "transaction_id",
        "user_id",
        "date",
        "amount",
        col("rows").alias("history_count"),
        moments.mean().alias("history_mean"),
        (moments.mean() + deviations * moments.population_stddev()).alias("threshold"),
    )


def _match_cadence(cadence: Cadence) -> Column:
    matching_gaps = F.filter(
        "gaps", lambda gap: gap.between(cadence.shortest, cadence.longest)
    )
    cadence_struct = struct(
        lit(cadence.name).alias("cadence"), lit(cadence.expected).alias("expected")
    )
    return when(size(matching_gaps) >= REGULAR_SHARE * size("gaps"), cadence_struct)
