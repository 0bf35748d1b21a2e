"""Merchant name inference from transaction descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    replace,
    when,
    xxhash64,
)

from ledgerloom import defaults
from ledgerloom.functions.dates import DateLike, as_date
from ledgerloom.functions.spend import sum_columns
from ledgerloom.functions.text import blank_to_null, is_blank, plain_words
from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.keyed import mode_per_key
from ledgerloom.sources.ledger import Source, open_ledger
from ledgerloom.sources.scratch import stage

# Banks add their own prefixes, drop spaces and truncate merchant names arbitrarily. Features are
# therefore character n-grams of these lengths that start at any word and ignore spaces.
_NGRAM_LENGTHS = (5, 8, 12, 16)


def infer_merchant_names(
    spark: SparkSession,
    source: Source,
    held_out_from: DateLike = defaults.HOLDOUT_START_DATE,
    min_reliability: float = 0.3,
) -> DataFrame:
    """Predict ``inferred_merchant`` for each non-training transaction; null if nothing matches.

    Trains on labelled transactions before ``held_out_from``. Later labelled ones form the ``test``
    split and include ``actual_merchant``; unlabelled ones form the ``missing`` split. A description
    seen in training maps to its most frequent merchant. Others are classified by an n-gram vote,
    weighted by how reliably each n-gram predicts one merchant, which discounts bank boilerplate.
    N-grams with a reliability below ``min_reliability`` are ignored.
    """
    transactions = open_ledger(spark, source)["bank_transactions"]
    is_unlabelled = is_blank("merchant_name")
    is_training = ~is_unlabelled & (col("date") < as_date(held_out_from))
    label_counts = stage(
        transactions.filter(is_training).groupBy("name", "merchant_name").count()
    )
    to_predict = transactions.filter(~is_training)

    exact_matches = mode_per_key(label_counts, ["name"], "merchant_name", col("count"))
    descriptions = stage(
        to_predict.select("name")
        .distinct()
        .join(exact_matches, "name", "left")
        .select(
            "name",
            col("merchant_name").alias("remembered"),
            when(col("merchant_name").isNull(), plain_words("name")).alias("words"),
        )
    )
    unseen_descriptions = descriptions.select("words").dropna().distinct()
    reliable_features = _select_reliable_features(label_counts, min_reliability)
    votes = lookup(
        _with_features(unseen_descriptions, "words"), reliable_features, ["clue"]
    )
    ngram_matches = mode_per_key(votes, ["words"], "merchant_name", col("weight"))
    predictions = salted_lookup(descriptions, ngram_matches, ["words"], "left").select(
        "name", coalesce("remembered", "merchant_name").alias("guess")
    )
    return salted_lookup(to_predict, predictions, ["name"], "left").select(
        "transaction_id",
        when(is_unlabelled, "missing").otherwise("test").alias("split"),
        blank_to_null("merchant_name").alias("actual_merchant"),
        col("guess").alias("inferred_merchant"),
    )


def _select_reliable_features(
    label_counts: DataFrame, min_reliability: float
) -> DataFrame:
    """Return each reliable feature (``clue``) with its predicted merchant and ``weight``.

    The merchant names themselves are also used as training examples.
    """
    merchant_counts = label_counts.groupBy("merchant_name").agg(*sum_columns("count"))
    descriptions = (
        label_counts.unionByName(
            merchant_counts.withColumn("name", col("merchant_name"))
        )
        .groupBy(plain_words("name").alias("words"), "merchant_name")
        .agg(F.sum("count").alias("rows"))
    )
    features = _with_features(descriptions, "merchant_name", "rows")
    reliability = col("votes") / (col("all_votes") + 1)
    weight = F.pow(reliability, 2).cast("decimal(8,5)")
    return (
        mode_per_key(features, ["clue"], "merchant_name", col("rows"))
        .filter(reliability >= min_reliability)
        .select("clue", "merchant_name", weight.alias("weight"))
    )


def _with_features(descriptions: DataFrame, *columns: str) -> DataFrame:
    ngrams = explode(concat(*map(_extract_char_ngrams, _NGRAM_LENGTHS))).alias("run")
    feature_hash = xxhash64(replace("run", lit(" "))).alias("clue")
    return descriptions.select(*columns, ngrams).select(*columns, feature_hash)


def _extract_char_ngrams(letters: int) -> Column:
    return regexp_extract_all(
        "words", lit(rf"(?<!\S)(?=((?:\S ?){{{letters}}}))\S++"), 1
    )
