"""Match related transactions: duplicate charges, refunds, stale pending payments and transfers.

To avoid joining each row to all of its candidates, candidates are first reduced to the best one
per day and amount. The nearest match is then found by scanning them in sorted order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_first,
    bool_or,
    col,
    collect_list,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from ledgerloom.functions.spend import is_spend, merchant_label
from ledgerloom.operators.joins import (
    lookup,
    salted_lookup,
    adaptive_lookup,
    prefilter_for_join,
)
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.merge import remove
from ledgerloom.operators.ownership import (
    get_user_transactions,
    with_account,
    with_owner,
)
from ledgerloom.operators.pairing import pair_legs
from ledgerloom.operators.sequence import (
    following,
    max_before,
    with_running_measures,
    previous,
)
from ledgerloom.scope import Users
from ledgerloom.sources.ledger import Ledger, Source, open_ledger
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import ensure_known_size

_PAYEE_KEY = ["account_id", "merchant"]
_CHARGE_KEY = [*_PAYEE_KEY, "date", "amount"]
_TRANSACTION_COLUMNS = ["transaction_id", "id", *_CHARGE_KEY]


def duplicate_charges(
    spark: SparkSession, source: Source, users: Users = None
) -> DataFrame:
    """Find likely duplicate charges: spend with the same account, date, merchant and amount.

    The first charge to arrive is treated as the original. Returns one row per duplicate.
    """
    ledger = open_ledger(spark, source)
    charges = _get_transactions_with_merchant(ledger, users, is_spend())
    duplicate_groups = (
        charges.groupBy(*_CHARGE_KEY)
        .agg(
            count("*").alias("group_size"),
            F.min(struct("id", "transaction_id"))["transaction_id"].alias("original"),
        )
        .filter(col("group_size") > 1)
    )
    matches = adaptive_lookup(
        charges, with_owner(duplicate_groups, ledger, users), _CHARGE_KEY
    )
    return matches.filter(col("transaction_id") != col("original")).select(
        "transaction_id",
        col("original").alias("original_transaction_id"),
        "user_id",
        "account_id",
        "date",
        "merchant",
        "amount",
        "group_size",
    )


def refund_matches(
    spark: SparkSession, source: Source, users: Users = None, max_days: int = 60
) -> DataFrame:
    """Match each posted refund to the purchase it most likely reverses.

    A candidate purchase has the same account and merchant, is at most ``max_days`` earlier and is
    at least the refund amount. Exact amounts rank first, then the latest date, then the last to
    arrive. Multiple refunds may match the same purchase; unmatched refunds are dropped.
    """
    ledger = open_ledger(spark, source)
    posted = _get_transactions_with_merchant(ledger, users, ~col("pending"))
    refunds = _select_refunds(posted)
    matches = _match_refunded_purchases(
        refunds, _select_candidate_purchases(posted, refunds), max_days
    )
    return salted_lookup(
        refunds, with_owner(matches, ledger, users), _CHARGE_KEY
    ).select(
        col("transaction_id").alias("refund_id"),
        col("purchase.transaction_id").alias("purchase_id"),
        "user_id",
        "merchant",
        col("amount").alias("refund_amount"),
        col("purchase.amount").alias("purchase_amount"),
        datediff("date", "purchase.date").alias("days_after"),
        (col("purchase.amount") == col("amount")).alias("is_full"),
    )


def refund_pairs(
    posted: DataFrame, excluded_ids: DataFrame, max_days: int
) -> DataFrame:
    """Return ``refund_id``, ``purchase_id`` and ``refund_amount`` using ``refund_matches`` rules.

    Posted transactions whose ``transaction_id`` is in ``excluded_ids`` are ignored.
    """
    transactions = posted.withColumn("merchant", merchant_label()).select(
        *_TRANSACTION_COLUMNS
    )
    refunds = stage(
        remove(_select_refunds(transactions), excluded_ids, "transaction_id")
    )
    purchases = remove(
        _select_candidate_purchases(transactions, refunds),
        excluded_ids,
        "transaction_id",
    )
    matches = _match_refunded_purchases(refunds, purchases, max_days)
    return salted_lookup(refunds, matches, _CHARGE_KEY).select(
        col("transaction_id").alias("refund_id"),
        col("purchase.transaction_id").alias("purchase_id"),
        col("amount").alias("refund_amount"),
    )


def stale_pending_transactions(
    spark: SparkSession,
    source: Source,
    users: Users = None,
    max_days: int = 7,
    tolerance_percent: int = 25,
) -> DataFrame:
    """Find stale pending payments and the posted transaction, if any, that likely replaced each.

    A payment is stale if it is more than ``max_days`` older than its account's latest payment. Its
    replacement has the same account and merchant, follows within ``max_days`` and is closest in
    amount, within a tolerance for tips. Ties are broken by earliest date, then arrival order.
    """
    ledger = open_ledger(spark, source)
    payments = _get_transactions_with_merchant(ledger, users, col("amount") > 0)
    latest_dates = payments.groupBy("account_id").agg(F.max("date").alias("latest"))
    stale = stage(
        with_account(
            payments.filter("pending"), ledger, with_owner(latest_dates, ledger, users)
        )
        .withColumn("age_days", datediff("latest", "date"))
        .filter(col("age_days") > max_days)
    )
    matches = _match_closest_posted(
        stale, payments.filter(~col("pending")), max_days, tolerance_percent
    )
    return salted_lookup(stale, matches, _CHARGE_KEY, "left").select(
        "transaction_id",
        "user_id",
        "merchant",
        "date",
        "amount",
        "age_days",
        col("posted.transaction_id").alias("posted_transaction_id"),
        col("posted.amount").alias("posted_amount"),
    )


def match_internal_transfers(
    spark: SparkSession, source: Source, users: Users = None, max_days: int = 3
) -> DataFrame:
    """Match both legs of transfers between a user's own accounts, which otherwise count as spend.

    A posted outgoing row is paired with an incoming row of the opposite amount on another account,
    at most ``max_days`` later. Rows are paired by smallest date gap, then by arrival order, and
    each row is paired at most once.
    """
    ledger = open_ledger(spark, source)
    posted = ledger["bank_transactions"].filter(~col("pending"))
    return transfer_pairs(with_owner(posted, ledger, users), max_days)


def transfer_pairs(posted: DataFrame, max_days: int) -> DataFrame:
    """Apply the ``match_internal_transfers`` rules to posted transactions with a ``user_id``."""
    legs = posted.filter(col("amount") != 0).select(
        struct("user_id", F.abs("amount").alias("amount")).alias("match_key"),
        col("transaction_id").alias("leg"),
        "id",
        col("account_id").alias("account"),
        unix_date("date").alias("day"),
        (col("amount") > 0).alias("outgoing"),
    )
    return pair_legs(legs, max_days).select(
        col("out_leg").alias("out_transaction_id"),
        col("in_leg").alias("in_transaction_id"),
        "match_key.*",
        date_from_unix_date("day").alias("date"),
        col("gap").alias("gap_days"),
    )


def _get_transactions_with_merchant(
    ledger: Ledger, users: Users, condition: Column
) -> DataFrame:
    transactions = get_user_transactions(ledger, users, condition).withColumn(
        "merchant", merchant_label()
    )
    return transactions.select(*_TRANSACTION_COLUMNS, "pending")


def _select_refunds(posted: DataFrame) -> DataFrame:
    """Select inflows and negate ``amount`` so that it is positive."""
    return posted.filter(col("amount") < 0).withColumn("amount", -col("amount"))


def _select_candidate_purchases(posted: DataFrame, refunds: DataFrame) -> DataFrame:
    """Select outflows that share an account and merchant with a refund."""
    payees = ensure_known_size(refunds.select(*_PAYEE_KEY).distinct())
    purchases = posted.filter(col("amount") > 0)
    prefiltered = prefilter_for_join(purchases, payees, _PAYEE_KEY)
    return salted_lookup(
        prefiltered, payees, _PAYEE_KEY, "left_semi", keys_like=purchases
    )


def _match_refunded_purchases(
    refunds: DataFrame, purchases: DataFrame, max_days: int
) -> DataFrame:
    """Return the best ``purchase``, if any, per refund account, merchant, date and amount."""
    latest_purchase = F.max(struct("date", "id", "transaction_id", "amount")).alias(
        "offer"
    )
    candidates = purchases.groupBy(*_CHARGE_KEY).agg(latest_purchase)
    events = stage(union_all([candidates, refunds.select(*_CHARGE_KEY).distinct()]))
    return (
        union_all(
            [
                _match_exact_amount(events, max_days),
                _match_covering_amount(events, max_days),
            ]
        )
        .groupBy(*_CHARGE_KEY)
        .agg(
            max_by("purchase", col("purchase.amount") == col("amount")).alias(
                "purchase"
            )
        )
    )


def _match_exact_amount(events: DataFrame, max_days: int) -> DataFrame:
    """Match each refund (a row with null ``offer``) to the latest purchase of the same amount."""
    date_window = Window.partitionBy(*_PAYEE_KEY, "amount").orderBy(unix_date("date"))
    latest_purchase = F.max("offer").over(
        date_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn("purchase", latest_purchase)
        .filter(col("offer").isNull() & (datediff("date", "purchase.date") <= max_days))
        .select(*_CHARGE_KEY, "purchase")
    )


def _match_covering_amount(events: DataFrame, max_days: int) -> DataFrame:
    """Match each refund to the latest purchase of an equal or greater amount.

    Finds the purchase date first, then the transaction on that date.
    """
    is_refund = col("offer").isNull()
    daily_stats = events.groupBy(*_PAYEE_KEY, "date").agg(
        F.max("offer.amount").alias("largest"), bool_or(is_refund).alias("has_refund")
    )
    lookback = (
        Window.partitionBy(*_PAYEE_KEY)
        .orderBy(unix_date("date"))
        .rangeBetween(-max_days, 0)
    )
    purchase_day = when(col("largest").isNotNull(), struct("date", "largest"))
    history = daily_stats.withColumn(
        "recent", collect_list(purchase_day).over(lookback)
    )
    eligible_days = F.filter("recent", lambda day: day["largest"] >= col("amount"))
    refund_probes = stage(
        lookup(
            events.filter(is_refund),
            history.filter("has_refund"),
            [*_PAYEE_KEY, "date"],
        )
        .select(*_CHARGE_KEY, array_max(eligible_days)["date"].alias("day"))
        .dropna(subset="day")
    )
    join_keys = [*_PAYEE_KEY, "day"]
    candidates = events.filter(~is_refund).withColumnRenamed("date", "day")
    candidates = lookup(
        candidates, refund_probes.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    sort_order = [desc("amount"), asc_nulls_first("date")]
    matches = with_running_measures(
        union_all([candidates, refund_probes]),
        join_keys,
        sort_order,
        purchase=max_before(col("offer")),
    )
    return matches.filter(is_refund).select(*_CHARGE_KEY, "purchase")


def _match_closest_posted(
    pending: DataFrame, posted: DataFrame, max_days: int, tolerance_percent: int
) -> DataFrame:
    """Match each pending charge to the posted transaction closest in amount, within tolerance.

    Only the nearest amounts below and above are compared for each day within ``max_days``.
    """
    candidate_day = explode(sequence("date", date_add("date", max_days))).alias("day")
    pending_probes = (
        pending.select(*_CHARGE_KEY).distinct().select(*_CHARGE_KEY, candidate_day)
    )
    join_keys = [*_PAYEE_KEY, "day"]
    candidate = col("offer")
    payee_days = stage(pending_probes.select(*join_keys).distinct())
    candidates = (
        salted_lookup(
            posted.withColumnRenamed("date", "day"), payee_days, join_keys, "left_semi"
        )
        .groupBy(*join_keys, "amount")
        .agg(F.min(struct("day", "id", "transaction_id", "amount")).alias("offer"))
    )
    measures = {"below": previous(candidate), "above": following(candidate)}
    neighbours = with_running_measures(
        union_all([candidates, pending_probes]), join_keys, ["amount"], **measures
    )
    amount_diff = F.abs(col("near.amount") - col("amount"))
    return (
        neighbours.filter(candidate.isNull())
        .select(*_CHARGE_KEY, explode(array("below", "above")).alias("near"))
        .filter(amount_diff * 100 <= col("amount") * tolerance_percent)
        .groupBy(*_CHARGE_KEY)
        .agg(F.min(struct(amount_diff, "near"))["near"].alias("posted"))
    )
