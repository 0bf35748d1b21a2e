"""Toxicity scoring with a classifier trained on confirmed toxic examples and unlabelled text.

Training scans the corpus twice. The first pass computes the document frequency of each word and
prefix in the positive examples, and selects those that are clearly overrepresented in the positives
as features (the model's ``cues``). The second pass reduces each document to its set of selected
features, which is usually empty, and partitions those sets into shards. Each shard fits a
classifier using the non-negative risk from ``pu_learning``, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ledgerloom.llm.batches import (
    iter_chunks,
    map_column,
    lengths_to_offsets,
    counts_to_indices,
)
from ledgerloom.llm.columns import with_valid_text
from ledgerloom.llm.pu_learning import SparseExamples, fit, sigmoid
from ledgerloom.llm.tables import repartition_if_small, read_documents, read_table
from ledgerloom.llm.word_features import extract_word_features
from ledgerloom.sources.scratch import stage

THRESHOLD = 0.7
# Fallback class prior (fraction of toxic documents) when it cannot be estimated from the labels.
ASSUMED_PRIOR = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and thresholds. Unlabelled text is not capped: all of it is used.

    At most ``max_positives`` confirmed documents are sampled as positives, by a hash of their ID.
    Their ``max_features`` most frequent words and prefixes are the candidate features, of which the
    ``max_cues`` most informative are selected. A feature needs a log-likelihood ratio of at least
    ``min_evidence`` against the base rate, and an estimated ``min_toxic_share`` of the documents
    containing it must be toxic. ``shard_size`` is the approximate number of documents plus feature
    occurrences per shard.
    """

    max_positives: int = 20_000
    max_features: int = 1 << 20
    max_cues: int = 1 << 13
    min_evidence: float = 6.0
    min_toxic_share: float = 0.3
    shard_size: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier over the sorted feature hashes in ``cues``.

    A text's log-odds are ``bias`` plus the ``weights`` of the features it contains.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text in an in-memory array."""
        row_indices, feature_indices = _find_feature_occurrences(texts, self.cues)
        return sigmoid(
            np.bincount(row_indices, self.weights[feature_indices], len(texts))
            + self.bias
        ).round(6)


def train_toxicity_model(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model, treating documents whose ``doc_id`` is in ``positive_ids`` as toxic.

    All documents, including duplicate rows, form the unlabelled set. Its toxic fraction is assumed
    to be ``prior`` or the confirmed fraction, whichever is larger. Unknown and null positive IDs
    are ignored. If several texts share an ID, the one that sorts first is the positive example.
    With no positives or no selected features, the model scores every text as 0.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the prior must lie strictly between 0 and 1, got {prior}")
    docs = with_valid_text(docs.select("doc_id", "text"))
    positive_docs = _sample_positives(docs, positive_ids, config.max_positives)
    n_positives = positive_docs.count()
    n_docs = docs.count()
    prior = max(prior, n_positives / (n_docs + 1))

    candidates, positive_freqs = _shared_features(positive_docs, config.max_features)
    doc_freqs = _count_document_frequencies(docs, candidates)
    selected_indices = _select_features(
        positive_freqs, doc_freqs, n_positives / (n_docs + 1), prior, config
    )
    features = candidates[selected_indices]
    if not len(features):
        return ToxicityModel(features, np.zeros(0), -math.inf)

    positives = _as_examples(_count_feature_sets(positive_docs, features, 1).toArrow())

    def fit_shard(feature_sets: pa.Table) -> pa.Table:
        weights = fit(positives, _as_examples(feature_sets), prior, len(features))
        return pa.table({"index": np.arange(len(weights)), "weight": weights})

    shards = math.ceil((n_docs + doc_freqs[selected_indices].sum()) / config.shard_size)
    unlabelled = _count_feature_sets(docs, features, shards).groupBy("shard")
    shard_weights = unlabelled.applyInArrow(
        fit_shard, "index long, weight double"
    ).groupBy("index")
    # Decimal addition is order-independent, which makes the model reproducible across runs.
    mean_weight = (
        avg(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight")
    )
    *weights, bias = (
        shard_weights.agg(mean_weight).toArrow().sort_by("index")["weight"].to_pylist()
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero_indices], np.take(weights, nonzero_indices), bias
    )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train with documents labelled ``toxic`` as positives and the positive rate as the prior.

    Labels of 0 are only used to estimate the prior. Null labels are ignored, and a document with
    several labels takes the maximum. Unless both classes occur, the prior is ``ASSUMED_PRIOR``.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    matched_labels = stage(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    positive_rate = matched_labels.agg(avg(col("toxic").cast("int"))).first()[0]
    prior = ASSUMED_PRIOR if positive_rate in (None, 0, 1) else positive_rate
    return train_toxicity_model(docs, matched_labels.filter("toxic"), prior, config)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and a toxicity ``score`` for each row's full, untruncated ``text``.

    Each feature counts once regardless of position, so long texts do not dilute the score. Null and
    empty texts get the lowest score, and identical texts get identical scores. There is one output
    row per input row, so empty input produces empty output. A ``score`` column in ``keep_cols`` is
    overwritten. No shuffle is required.
    """

    def compute_scores(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.scores(texts))]

    return map_column(
        with_valid_text(docs), "text", compute_scores, "score double", keep_cols
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scored = with_toxicity(
        docs.select(struct("*").alias("row"), "text"), model, ["row"]
    )
    return scored.filter(col("score") < threshold).select("row.*")


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Train a model on the documents that are not held out, then score every document."""
    docs = read_documents(spark, source).withColumn("held_out", is_held_out())
    model = train_from_labels(
        docs.filter(~col("held_out")), read_table(spark, source, "labels")
    )
    scored = with_toxicity(docs, model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _sample_positives(
    docs: DataFrame, positive_ids: DataFrame, limit: int
) -> DataFrame:
    sampled_ids = (
        positive_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    positives_by_id = docs.join(broadcast(sampled_ids), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    return repartition_if_small(
        stage(positives_by_id.agg(F.min("text").alias("text"))), "doc_id"
    )


def _shared_features(
    positive_docs: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features found in multiple positives, and their document frequencies."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _iter_text_chunks(batches):
            features, counts = np.unique(
                extract_word_features(texts)[1], return_counts=True
            )
            yield pa.record_batch({"feature": features, "n": counts})

    partial_counts = (
        positive_docs.select("text")
        .mapInArrow(count_features, "feature long, n long")
        .groupBy("feature")
    )
    shared = partial_counts.agg(F.sum("n").alias("n")).filter(col("n") > 1)
    top_features = (
        shared.orderBy(desc("n"), "feature").limit(limit).toArrow().sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["n"].to_numpy()


def _count_document_frequencies(docs: DataFrame, features: np.ndarray) -> np.ndarray:
    """Count the documents containing each feature. ``features`` must be sorted."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(features), np.int64)
        for texts in _iter_text_chunks(batches):
            np.add.at(counts, _find_feature_occurrences(texts, features)[1], 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"index": nonzero_indices, "n": counts[nonzero_indices]})

    partial_counts = (
        docs.select("text")
        .mapInArrow(count_features, "index long, n long")
        .groupBy("index")
    )
    return (
        partial_counts.agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("index")["n"]
        .to_numpy()
    )


def _select_features(
    positive_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    base_rate: float,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the selected feature indices. ``base_rate`` is the overall fraction of positives."""
    rate = positive_freqs / doc_freqs
    complement = np.maximum(1 - rate, np.finfo(float).tiny)
    llr = doc_freqs * (
        rate * np.log(rate / base_rate)
        + complement * np.log(complement / (1 - base_rate))
    )
    meets_toxic_share = (rate > base_rate) & (
        prior * rate / base_rate >= config.min_toxic_share
    )
    eligible = np.flatnonzero(meets_toxic_share & (llr >= config.min_evidence))
    return np.sort(
        eligible[np.argsort(-llr[eligible], kind="stable")[: config.max_cues]]
    )


def _count_feature_sets(
    docs: DataFrame, features: np.ndarray, shards: int
) -> DataFrame:
    """Return the document ``count`` for each ``shard`` and distinct feature set (``cues``)."""

    def extract_feature_sets(texts: pa.Array) -> list[pa.Array]:
        row_indices, feature_indices = _find_feature_occurrences(texts, features)
        offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(texts))
        ).astype(np.int32)
        features_by_row = feature_indices[
            np.argsort(row_indices, kind="stable")
        ].astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, features_by_row)]

    sharded_docs = docs.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(shards))
    )
    feature_sets = map_column(
        sharded_docs, "text", extract_feature_sets, "cues array<int>", ["shard"]
    )
    return (
        feature_sets.groupBy("shard", "cues")
        .count()
        .withColumn("order", xxhash64("cues"))
    )


def _as_examples(feature_sets: pa.Table) -> SparseExamples:
    feature_sets = feature_sets.sort_by("order")
    row_indices, _ = counts_to_indices(
        pc.list_value_length(feature_sets["cues"]).to_numpy()
    )
    feature_indices = pc.list_flatten(feature_sets["cues"]).to_numpy().astype(np.intp)
    return SparseExamples(
        row_indices, feature_indices, feature_sets["count"].to_numpy()
    )


def _find_feature_occurrences(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, feature index) pairs for matches in the sorted ``vocabulary``."""
    row_indices, features = extract_word_features(texts)
    group_starts = np.flatnonzero(np.diff(features, prepend=features[:1] - 1))
    indices = np.searchsorted(vocabulary, features[group_starts])
    in_vocabulary = (
        np.searchsorted(vocabulary, features[group_starts], "right") > indices
    )
    indices = np.repeat(
        np.where(in_vocabulary, indices, -1),
        np.diff(group_starts, append=len(row_indices)),
    )
    return row_indices[indices >= 0], indices[indices >= 0]


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_chunks(batch["text"])
    )
