"""Merchant category classification, trained on user-defined category rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.spend import merchant_label
from ledgerloom.functions.text import plain_words
from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.keyed import mode_per_key
from ledgerloom.sources.ledger import Ledger, Source, open_ledger
from ledgerloom.sources.scratch import stage

HOLDOUT_MODULUS = 5

# Bank statements truncate names, so each word's prefix is also used as a feature.
_STEM_LENGTH = 4
# Smoothing pseudo-count: a feature seen in this many labelled merchants is weighted equally with
# the prior.
_FEATURE_SMOOTHING = 2.0


def suggest_categories(
    spark: SparkSession, source: Source, min_clue_share: float = 0.02
) -> DataFrame:
    """Predict ``suggested_category`` and ``confidence`` for each merchant in rules or transactions.

    A merchant's ``label`` is its most frequent lowercased rule category. A naive Bayes classifier
    is trained on name tokens and the average payment amount. One in five labelled merchants,
    selected by a checksum of the name, is held out as the ``test`` split. A feature contributes to
    a label only if at least ``min_clue_share`` of the merchants with that feature have the label.
    """
    merchants = stage(_build_merchant_features(open_ledger(spark, source)))
    training = merchants.filter(col("split") == "train")
    training_count = training.agg(count("*")).scalar()
    prior = (col("count") / training_count).alias("prior")
    priors = training.groupBy("label").count().select("label", prior)
    fallback = priors.agg(F.max(struct("prior", "label"))).scalar()

    # Descriptions that differ only in digits share a feature set, so deduplicate before scoring.
    merchants = merchants.withColumn("case", xxhash64("clues"))
    features = merchants.dropDuplicates(["case"]).select(
        "case", explode("clues").alias("clue")
    )
    weights = stage(_compute_feature_weights(training, priors, min_clue_share))
    predictions = _predict_labels(lookup(features, weights, ["clue"]))
    return salted_lookup(merchants, predictions, ["case"], "left").select(
        "merchant",
        "split",
        "label",
        coalesce("guess", fallback["label"]).alias("suggested_category"),
        F.round(coalesce("belief", fallback["prior"]), 6).alias("confidence"),
    )


def _build_merchant_features(ledger: Ledger) -> DataFrame:
    """Return each merchant with its ``label``, ``split`` and feature array (``clues``)."""
    rules = ledger["category_rules"].select(
        "merchant", lower("category").alias("label")
    )
    payment_amount = when(col("amount") > 0, col("amount"))
    price_bands = (
        ledger["bank_transactions"]
        .groupBy(merchant_label().alias("merchant"))
        .agg(floor(log2(avg(payment_amount)) * 2).alias("price_band"))
    )
    split = (
        when(col("label").isNull(), "unlabeled")
        .when(crc32(col("merchant").cast("binary")) % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    tokens = concat(
        regexp_extract_all("words", lit(r"\S+"), 0),
        regexp_extract_all("words", lit(rf"(?<!\S)\S{{{_STEM_LENGTH}}}"), 0),
        array(concat_ws("", lit("$"), "price_band")),
    )
    return (
        price_bands.join(mode_per_key(rules, ["merchant"], "label"), "merchant", "full")
        .withColumn("words", plain_words("merchant"))
        .select(
            "merchant",
            split.alias("split"),
            "label",
            array_distinct(tokens).alias("clues"),
        )
    )


def _compute_feature_weights(
    training: DataFrame, priors: DataFrame, min_share: float
) -> DataFrame:
    """Weight each feature-label pair by the log of the factor it applies to the label's prior."""
    counts = (
        training.withColumn("clue", explode("clues")).groupBy("clue", "label").count()
    )
    totals = counts.groupBy("clue").agg(F.sum("count").alias("merchants"))
    frequent_pairs = lookup(counts, totals, ["clue"]).filter(
        col("count") >= min_share * col("merchants")
    )
    # Decimal sums are order-independent, which keeps predictions deterministic.
    weight = log1p(col("count") / (_FEATURE_SMOOTHING * col("prior"))).cast(
        "decimal(8,6)"
    )
    return lookup(frequent_pairs, priors, ["label"]).select(
        "clue", "label", "prior", weight.alias("weight")
    )


def _predict_labels(weighted_features: DataFrame) -> DataFrame:
    """Return the most probable label (``guess``) and its probability (``belief``) per ``case``."""
    scores = weighted_features.groupBy("case", "label", "prior").agg(
        (F.sum("weight") + log("prior")).alias("score")
    )
    per_case = scores.groupBy("case").agg(
        F.max(struct("score", "label")).alias("best"),
        sort_array(collect_list("score")).alias("scores"),
        F.sum("prior").alias("listed_prior"),
    )
    # Labels with no matching feature contribute only their priors to the softmax denominator.
    max_score = col("best.score")
    unmatched_mass = greatest(1 - col("listed_prior"), lit(0.0)) * exp(-max_score)
    total = aggregate(
        "scores", unmatched_mass, lambda acc, score: acc + exp(score - max_score)
    )
    return per_case.select(
        "case", col("best.label").alias("guess"), (1 / total).alias("belief")
    )
