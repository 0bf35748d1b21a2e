"""Anomaly scoring of payments against each user's spending profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    weekday,
    when,
)

from ledgerloom.functions.spend import is_spend, merchant_label, sum_columns
from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.ownership import get_user_transactions, with_owner
from ledgerloom.scope import Users
from ledgerloom.sources.ledger import Source, open_ledger
from ledgerloom.sources.scratch import stage

PROFILE_DIMENSIONS = ("amount", "merchant", "account", "weekday")

_MOMENTS = ("payments", "level_sum", "level_squares")
# Variance floor for the log amount, so even a fixed subscription tolerates about +/-10%.
_MIN_VARIANCE = 0.01


def transaction_anomaly_scores(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Score each posted payment against its user's spending profile; 0 means not anomalous.

    ``anomaly_score`` is the sum of four components: amount at that merchant, merchant, account and
    weekday. Each is the log-likelihood ratio of a typical payment to this one. ``main_reason``
    names the largest component. Each profile is built from that user's payments only.
    """
    ledger = open_ledger(spark, source)
    payments = get_user_transactions(ledger, users, is_spend()).withColumns(
        {
            "merchant": merchant_label(),
            "weekday": weekday("date"),
            "level": log("amount"),
        }
    )
    account_stats = payments.groupBy("account_id", "merchant", "weekday").agg(
        F.count("*").alias("payments"),
        F.sum("level").alias("level_sum"),
        F.sum(F.pow("level", 2)).alias("level_squares"),
    )
    payment_stats = stage(with_owner(account_stats, ledger, users))

    account_weekdays = payment_stats.select(
        "user_id", "account_id", "weekday"
    ).distinct()
    for dimension, column in (("account", "account_id"), ("weekday", "weekday")):
        rarity_scores = _build_profile(payment_stats, column).select(
            "user_id", column, _rarity_score().alias(f"{dimension}_surprise")
        )
        account_weekdays = lookup(account_weekdays, rarity_scores, ["user_id", column])
    enriched = salted_lookup(payments, account_weekdays, ["account_id", "weekday"])
    enriched = lookup(
        enriched, _build_profile(payment_stats, "merchant"), ["user_id", "merchant"]
    )
    scored = enriched.withColumns(
        {
            "merchant_surprise": _rarity_score(),
            "amount_surprise": _amount_anomaly_score(),
        }
    )

    components = {name: F.round(f"{name}_surprise", 4) for name in PROFILE_DIMENSIONS}
    score = F.round(sum(components.values()), 4)
    reasons = (
        struct(value.alias("size"), lit(name).alias("habit"))
        for name, value in components.items()
    )
    return scored.select(
        "transaction_id",
        "user_id",
        "date",
        "merchant",
        "amount",
        *(value.alias(f"{name}_surprise") for name, value in components.items()),
        score.alias("anomaly_score"),
        when(score > 0, greatest(*reasons)["habit"]).alias("main_reason"),
    )


def _build_profile(payment_stats: DataFrame, group_col: str) -> DataFrame:
    """Aggregate log-amount moments by user and ``group_col``, with user-level stats in ``user``."""
    per_group = payment_stats.groupBy("user_id", group_col).agg(*sum_columns(*_MOMENTS))
    mean_log_count = F.sum(col("payments") * log("payments")) / F.sum("payments")
    per_user = per_group.groupBy("user_id").agg(
        struct(
            *sum_columns(*_MOMENTS), mean_log_count.alias("typical_log_count")
        ).alias("user")
    )
    return salted_lookup(per_group, per_user, ["user_id"], keys_like=payment_stats)


def _rarity_score() -> Column:
    """Return a value's surprisal minus the entropy of the user's distribution, floored at 0."""
    return greatest(col("user.typical_log_count") - log("payments"), lit(0.0))


def _amount_anomaly_score() -> Column:
    """Score the log amount under a leave-one-out Student's t fit with 3 degrees of freedom.

    The user's overall mean and variance act as one pseudo-observation at the merchant, so a
    merchant with a single payment is scored against the user's other spending.
    """
    log_amount = col("level")
    row_moments = (lit(1), log_amount, log_amount * log_amount)
    count, total, sum_sq = (
        col(name) - x for name, x in zip(_MOMENTS, row_moments, strict=True)
    )
    other_count = col("user.payments") - 1
    user_mean = try_divide(col("user.level_sum") - log_amount, other_count)
    user_avg_sq = try_divide(
        col("user.level_squares") - log_amount * log_amount, other_count
    )
    mean = (total + user_mean) / (count + 1)
    variance = greatest(
        (sum_sq + user_avg_sq) / (count + 1) - mean * mean, lit(_MIN_VARIANCE)
    )
    return coalesce(2 * log1p(F.pow(log_amount - mean, 2) / (3 * variance)), lit(0.0))
