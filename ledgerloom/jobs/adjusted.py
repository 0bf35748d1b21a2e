"""Build an adjusted ledger for analysis, in which each real payment is counted once.

The spend reports overstate spending: relinking a bank duplicates its payments, transfers between
a user's own accounts count as spend, and refunds are not netted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.operators.joins import lookup, prefilter_by_keys, sparse_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.merge import remove
from ledgerloom.operators.ownership import owned_accounts, with_account
from ledgerloom.plans.identity import account_groups
from ledgerloom.plans.matching import refund_pairs, transfer_pairs
from ledgerloom.schemas import MONEY
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.scratch import stage

_REQUIRED_COLUMNS = [
    "transaction_id",
    "id",
    "account_id",
    "name",
    "merchant_name",
    "date",
    "amount",
]
_PAYMENT_DEDUP_KEY = ["user_id", "group_id", "date", "amount", "name"]


def publish_adjusted_ledger(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    min_shared: int = 3,
    transfer_days: int = 3,
    refund_days: int = 60,
) -> DataFrame:
    """Publish and return ``adjusted_ledger``: each owned, posted transaction with its ``role``.

    Each row is assigned the first role that applies:

    - ``repeat`` if the user has an older account in the same ``relinked_account_groups`` group
      with a payment of the same date, amount and statement text;
    - ``transfer`` for both legs of a transfer, as in ``match_internal_transfers``;
    - ``refund`` for an inflow matched to a purchase, as in ``refund_matches``;
    - ``spend`` for remaining outflows, and ``other`` for everything else.

    ``matched_id`` identifies a transfer's other leg or a refund's purchase. ``net_spend`` is a
    spend row's amount net of refunds, floored at 0, and is 0 for all other rows.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    posted = stage(_flag_duplicates(ledger, min_shared))
    deduplicated = posted.filter(~col("is_repeat"))
    transfers = stage(
        _unpivot_transfer_pairs(transfer_pairs(deduplicated, transfer_days))
    )
    refunds = stage(refund_pairs(deduplicated, transfers, refund_days))
    matches = union_all([transfers, _unpivot_refund_pairs(refunds)])

    role = (
        when(col("is_repeat"), "repeat")
        .when(col("matched_as").isNotNull(), col("matched_as"))
        .when(col("amount") > 0, "spend")
        .otherwise("other")
    )
    net_amount = greatest(col("amount") - zeroifnull("refunded"), lit(0))
    adjusted = sparse_lookup(posted, matches, ["transaction_id"]).select(
        "transaction_id",
        "user_id",
        "date",
        "amount",
        role.alias("role"),
        "matched_id",
        when(role == "spend", net_amount).otherwise(0).cast(MONEY).alias("net_spend"),
    )
    return ledger.publish("adjusted", adjusted_ledger=adjusted)["adjusted_ledger"]


def _flag_duplicates(ledger: Ledger, min_shared: int) -> DataFrame:
    """Return owned, posted transactions with ``user_id`` and an ``is_repeat`` duplicate flag.

    Only rows from relinked accounts are checked, each against one aggregate per deduplication key.
    """
    posted = (
        ledger["bank_transactions"].filter(~col("pending")).select(_REQUIRED_COLUMNS)
    )
    owners = owned_accounts(ledger).select(
        "account_id", "user_id", col("id").alias("seniority")
    )
    groups = account_groups(ledger, min_shared)
    relinked_accounts = stage(owners.join(groups, "account_id"))

    candidates = with_account(
        prefilter_by_keys(posted, relinked_accounts, ["account_id"]),
        ledger,
        relinked_accounts,
    )
    earliest = candidates.groupBy(_PAYMENT_DEDUP_KEY).agg(
        F.min("seniority").alias("first")
    )
    is_duplicate = col("seniority") > col("first")
    flagged = lookup(candidates, earliest, _PAYMENT_DEDUP_KEY).withColumn(
        "is_repeat", is_duplicate
    )
    non_candidates = with_account(
        posted, ledger, remove(owners, relinked_accounts, "account_id")
    )
    combined = union_all([non_candidates.withColumn("is_repeat", lit(False)), flagged])
    return combined.select(*_REQUIRED_COLUMNS, "user_id", "is_repeat")


def _unpivot_transfer_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per transfer leg, with the opposite leg as ``matched_id``."""
    id_columns = ["out_transaction_id", "in_transaction_id"]
    legs = (
        struct(
            col(id_col).alias("transaction_id"), col(matched_col).alias("matched_id")
        )
        for id_col, matched_col in (id_columns, id_columns[::-1])
    )
    return pairs.select(inline(array(*legs)), lit("transfer").alias("matched_as"))


def _unpivot_refund_pairs(pairs: DataFrame) -> DataFrame:
    """Return refunds with their purchase as ``matched_id``, and ``refunded`` per purchase."""
    refunds = pairs.select(
        col("refund_id").alias("transaction_id"),
        col("purchase_id").alias("matched_id"),
        lit("refund").alias("matched_as"),
    )
    by_purchase = pairs.groupBy(col("purchase_id").alias("transaction_id"))
    return union_all(
        [refunds, by_purchase.agg(F.sum("refund_amount").alias("refunded"))]
    )
