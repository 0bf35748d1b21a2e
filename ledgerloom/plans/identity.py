"""Entity resolution for relinked accounts and merchant name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    xxhash64,
)

from ledgerloom.functions.money import round_to_cents
from ledgerloom.functions.spend import sum_columns, fill_null_counts
from ledgerloom.functions.text import trigrams
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup, salted_lookup, prefilter_for_join
from ledgerloom.operators.overlap import find_overlap_groups
from ledgerloom.operators.ownership import with_account
from ledgerloom.operators.similarity import find_similar_pairs
from ledgerloom.sources.ledger import Ledger, Source, open_ledger
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import ensure_known_size


def relinked_account_groups(
    spark: SparkSession, source: Source, min_shared: int = 3
) -> DataFrame:
    """Group duplicate accounts created by relinking, and report their double-counted payments.

    Accounts from different links match if they have the same type and mask and share at least
    ``min_shared`` posted payments, by date, amount and statement text. Matches are grouped
    transitively. A row is a duplicate if an earlier-stored account in its group has that payment.
    """
    payments = stage(_shared_payments(open_ledger(spark, source)))
    groups = _group_duplicate_accounts(payments, min_shared)
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))

    group_payments = salted_lookup(payments, groups, ["account_id"])
    first_seen = group_payments.groupBy("group_id", "token").agg(
        F.min("id").alias("first_id")
    )
    duplicate_totals = (
        lookup(group_payments, first_seen, ["group_id", "token"])
        .filter(col("id") > col("first_id"))
        .groupBy("account_id")
        .agg(F.sum("rows").alias("repeated_count"), *sum_columns("spend"))
    )
    return (
        lookup(groups, group_sizes, ["group_id"])
        .join(duplicate_totals, "account_id", "left")
        .select(
            "account_id",
            "group_id",
            "group_size",
            *fill_null_counts("repeated_count"),
            round_to_cents("spend").alias("repeated_spend"),
        )
    )


def account_groups(ledger: Ledger, min_shared: int) -> DataFrame:
    """Return only the ``account_id`` and ``group_id`` columns of ``relinked_account_groups``."""
    return _group_duplicate_accounts(stage(_shared_payments(ledger)), min_shared)


def merchant_alias_groups(
    spark: SparkSession, source: Source, max_names: int = 5
) -> DataFrame:
    """Group merchant names that share statement text, using the most frequent name as canonical.

    Text seen with more than ``max_names`` merchants, such as "CARD PAYMENT", is too generic to
    identify a merchant and is excluded from matching.
    """
    with_merchant = open_ledger(spark, source)["bank_transactions"].filter(
        trim("merchant_name") != ""
    )
    pair_counts = stage(with_merchant.groupBy("name", "merchant_name").count())
    linking_texts = (
        pair_counts.groupBy("name")
        .agg(count("*").alias("names"), F.min("merchant_name").alias("first_name"))
        .filter(col("names").between(2, max_names))
    )
    edges = salted_lookup(pair_counts, linking_texts, ["name"]).select(
        "merchant_name", "first_name"
    )
    components = connected_components(edges).withColumnRenamed("node", "merchant_name")
    names = (
        pair_counts.groupBy("merchant_name")
        .agg(F.sum("count").alias("transaction_count"))
        .join(components, "merchant_name", "left")
        .withColumn("component", coalesce("component", "merchant_name"))
    )
    canonical_name = F.min(struct(-col("transaction_count"), "merchant_name"))[
        "merchant_name"
    ]
    groups = names.groupBy("component").agg(
        canonical_name.alias("canonical_name"), count("*").alias("group_size")
    )
    return lookup(names, groups, ["component"]).select(
        "merchant_name", "canonical_name", "group_size", "transaction_count"
    )


def similar_merchant_names(
    spark: SparkSession, source: Source, threshold: float = 0.75
) -> DataFrame:
    """Find near-duplicate merchant name pairs that likely split one merchant in reports.

    ``similarity`` is the Jaccard similarity of the lowercased names' character trigrams. Every
    pair at or above the threshold is returned.
    """
    transactions = open_ledger(spark, source)["bank_transactions"]
    names = transactions.select(col("merchant_name").alias("name")).dropna().distinct()
    return find_similar_pairs(
        names.withColumn("tokens", trigrams(lower("name"))), threshold
    )


def _group_duplicate_accounts(payments: DataFrame, min_shared: int) -> DataFrame:
    account_tokens = payments.select("account_id", "item_id", "token").toDF(
        "member", "family", "token"
    )
    return find_overlap_groups(account_tokens, min_shared).toDF(
        "account_id", "group_id"
    )


def _shared_payments(ledger: Ledger) -> DataFrame:
    """Return posted payments that occur more than once in the ledger, per account with a mask.

    Nearly all payments are unique and are filtered out by an 8-byte hash before any text is
    shuffled. ``token`` is a digest of all fields that must match between duplicate accounts.
    """
    posted = ledger["bank_transactions"].filter(~col("pending"))
    payment_key = concat_ws("|", "date", "amount", "name")
    hashed = posted.withColumn("hash", xxhash64("date", "amount", "name"))
    duplicate_hashes = ensure_known_size(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = prefilter_for_join(hashed, duplicate_hashes, ["hash"])
    per_account = (
        salted_lookup(
            candidates, duplicate_hashes, ["hash"], "left_semi", keys_like=hashed
        )
        .groupBy("account_id", payment_key.alias("payment"))
        .agg(count("*").alias("rows"), F.sum(greatest("amount", lit(0))).alias("spend"))
    )
    accounts_with_mask = (
        ledger["bank_accounts"]
        .select("account_id", "id", "item_id", "type", "mask")
        .dropna()
    )
    token = unhex(sha2(to_json(struct("type", "mask", "payment")), 256))
    return with_account(per_account, ledger, accounts_with_mask).select(
        "account_id", "id", "item_id", token.alias("token"), "rows", "spend"
    )
