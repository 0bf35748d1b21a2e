"""Language identification by kernel ridge regression over a string kernel.

The kernel of two passages is the cosine similarity of their character n-gram sets, for all lengths
up to a limit: a blended spectrum kernel based on presence rather than frequency. It is approximated
with landmark passages (the Nystroem method), and a one-vs-rest regression is fitted per language.
Long texts are scored per passage so that a single foreign line does not skew the prediction.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from ledgerloom.llm.batches import (
    iter_chunks,
    to_flat_bytes,
    map_column,
    lengths_to_offsets,
    counts_to_indices,
)
from ledgerloom.llm.columns import with_valid_text
from ledgerloom.llm.tables import repartition_if_small, read_documents
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.sequence import rank_within_groups
from ledgerloom.sources.scratch import stage

UNDETERMINED = "und"
# At or above this score, the top language has at least as much weight as all others combined.
MIN_SCORE = 0.5
# The regression value is near 1 for a typical text of a language, and near 0 for an unseen script.
MIN_FIT = 0.25

_LETTER_PATTERN = r"\p{L}"
_HASH_MULTIPLIER = 0x9E3779B1
_PASSAGE_BATCH_SIZE = 64
_MIN_LANDMARKS_PER_LANGUAGE = 2


class EmptyModelError(UserWarning):
    """Warning issued when filtering texts with a model that has no trained languages."""


@dataclass(frozen=True)
class SpectrumKernel:
    """N-grams of up to ``longest_gram`` characters, hashed into ``2 ** hash_bits`` features."""

    longest_gram: int = 4
    hash_bits: int = 15
    passage_chars: int = 4096

    def passages(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split texts into passages and yield batches of (row indices, unit n-gram vectors).

        The dot product of two vectors is the kernel. Each text is split into evenly sized passages.
        """
        lowered = pc.utf8_lower(texts.fill_null(""))
        code_points = np.frombuffer(
            to_flat_bytes(lowered)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(lowered).to_numpy().astype(np.int64)
        counts = -(-lengths // self.passage_chars)
        row_idx, passage_idx = counts_to_indices(counts)
        starts = (
            lengths_to_offsets(lengths)[row_idx]
            + passage_idx * lengths[row_idx] // counts[row_idx]
        )
        bounds = np.append(starts, len(code_points))
        for batch_start in range(0, len(row_idx), _PASSAGE_BATCH_SIZE):
            offsets = bounds[batch_start : batch_start + _PASSAGE_BATCH_SIZE + 1]
            vectors = self._presence(
                code_points[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            yield row_idx[batch_start : batch_start + _PASSAGE_BATCH_SIZE], vectors

    def _presence(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        count = len(offsets) - 1
        row_start = np.repeat(
            np.arange(count, dtype=np.uint32) << self.hash_bits, np.diff(offsets)
        )
        # N-grams that cross a passage boundary map to a sentinel cell at the end.
        sentinel = count << self.hash_bits
        present = np.zeros(sentinel + 1, bool)
        hashes = np.full(len(code_points), _HASH_MULTIPLIER, np.uint32)
        for shift in range(min(self.longest_gram, len(code_points))):
            hashes = (
                hashes[: len(code_points) - shift] ^ code_points[shift:]
            ) * _HASH_MULTIPLIER
            cells = row_start[: len(hashes)] | hashes >> (32 - self.hash_bits)
            cells[row_start[: len(hashes)] != row_start[shift:]] = sentinel
            present[cells.astype(np.intp)] = True
        vectors = (
            present[:sentinel].reshape(count, -1).view(np.uint8).astype(np.float32)
        )
        vectors *= np.vecdot(vectors, vectors)[:, None] ** -0.5
        return vectors


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` is the landmark vectors times their coefficients, with one column per language.
    Multiplying by it is equivalent to evaluating the kernel on every landmark, but much cheaper.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the language with the highest regression value per text, and its score and fit."""
        if not self.languages:
            return [pa.repeat(value, len(texts)) for value in (UNDETERMINED, 0.0, 0.0)]
        totals = np.zeros((len(texts), len(self.languages)))
        passage_counts = np.zeros(len(texts))
        for row_idx, vectors in self.kernel.passages(texts):
            np.add.at(totals, row_idx, vectors @ self.weights)
            np.add.at(passage_counts, row_idx, 1)
        clipped = np.maximum(totals, 0)
        score = clipped.max(axis=1) / np.maximum(
            clipped.sum(axis=1), np.finfo(float).tiny
        )
        fit = clipped.max(axis=1) / np.maximum(passage_counts, 1)
        top_language = pa.array(self.languages).take(totals.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        metrics = (
            pc.if_else(has_letter, metric.round(4), 0.0) for metric in (score, fit)
        )
        return [pc.if_else(has_letter, top_language, UNDETERMINED), *metrics]


def train_language_model(
    labelled: DataFrame,
    kernel: SpectrumKernel = SpectrumKernel(),
    examples_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model to rows with ``doc_id``, ``text`` and ``lang`` columns.

    At most ``examples_per_language`` full texts per language are sampled by a hash of their id.
    Rows with no language or no letters are ignored; if none remain, the model is empty. Duplicate
    rows count each time they are sampled. The ``landmarks`` are split evenly across languages, and
    their number is increased if needed to give each language two.
    """
    examples = stage(with_valid_text(_sample_examples(labelled, examples_per_language)))
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    landmarks = max(landmarks, _MIN_LANDMARKS_PER_LANGUAGE * len(languages))
    if not languages:
        return LanguageModel(
            kernel, (), np.zeros((1 << kernel.hash_bits, 0), np.float32)
        )

    max_offset = greatest(length("text") - kernel.passage_chars, lit(0))
    passage = substring(
        "text", pmod(F.hash("text"), max_offset + 1) + 1, kernel.passage_chars
    )
    candidates = examples.filter(col("position") <= landmarks).orderBy(
        "position", "lang"
    )
    landmark_texts = pa.array(
        [row[0] for row in candidates.select(passage).take(landmarks)]
    )
    basis = np.vstack([vectors for _, vectors in kernel.passages(landmark_texts)])

    # In orthonormal coordinates of the landmarks' span, the fit is a plain ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(float))
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    moments = _compute_moments(
        repartition_if_small(examples, "position"), kernel, basis, whitening, languages
    )
    gram, targets = np.hsplit(moments, [len(moments)])
    coefficients = whitening @ np.linalg.solve(
        gram + ridge * np.eye(len(gram)), targets
    )
    return LanguageModel(
        kernel, tuple(languages), basis.T @ coefficients.astype(np.float32)
    )


def predict_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns of every row, plus ``lang_pred``, ``score`` and ``fit``.

    The score, from 0 to 1, compares the predicted language with the other trained languages. The
    fit is its mean regression value over the passages, and is low for text in an unseen language.

    Only ``text`` is used, and it is never truncated. Texts that are null or have no letters get
    ``und`` with both metrics 0, as do all texts if the model is empty. Ties go to the first
    language in code point order. Duplicate rows are preserved, and empty input gives empty output.
    The three output columns overwrite ``keep`` columns of the same name. No shuffle is required.
    """
    fields = "lang_pred string, score double, fit double"
    return map_column(with_valid_text(docs), "text", model.predict, fields, keep)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Keep confidently classified rows with all their columns, setting ``lang`` to the prediction.

    An empty model has no basis for rejecting a text. In that case, every row containing a letter
    is kept as ``und``, and an ``EmptyModelError`` warning is issued if there are any such rows.
    """
    if not model.languages:
        docs_with_letters = docs.filter(col("text").rlike(_LETTER_PATTERN))
        if not docs_with_letters.isEmpty():
            warnings.warn(
                "no text had a language to learn from", EmptyModelError, stacklevel=2
            )
        return docs_with_letters.withColumn("lang", lit(UNDETERMINED))
    scored = predict_languages(
        docs.select(struct("*").alias("row"), "text"), model, ["row"]
    )
    is_confident = (col("score") >= min_score) & (col("fit") >= min_fit)
    confident_docs = scored.filter((col("lang_pred") != UNDETERMINED) & is_confident)
    relabelled = col("row").withField("lang", col("lang_pred"))
    return confident_docs.select(relabelled.alias("row")).select("row.*")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train on the documents outside the holdout set, then predict every document's language."""
    docs = read_documents(spark, source).withColumn("held_out", is_held_out())
    model = train_language_model(docs.filter(~col("held_out")))
    return predict_languages(docs, model, ["doc_id", "held_out"]).drop("fit")


def _sample_examples(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` examples per language, ranked by ``position``.

    Rows are prefiltered so that only about twice that many are shuffled.
    """
    hashed = labelled.select("lang", xxhash64("doc_id").alias("draw"), "text")
    hashed = hashed.filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    with_counts = salted_lookup(hashed, hashed.groupBy("lang").count(), ["lang"])
    candidates = with_counts.filter(pmod("draw", "count") < 2 * limit)
    return rank_within_groups(candidates, ["lang"], ["draw", "text"], limit).select(
        "lang", "position", "text"
    )


def _compute_moments(
    examples: DataFrame,
    kernel: SpectrumKernel,
    basis: np.ndarray,
    whitening: np.ndarray,
    languages: Sequence[str],
) -> np.ndarray:
    """Compute ``[X.T @ X, X.T @ Y]`` for whitened passage features X and one-hot targets Y."""
    packed_basis = np.packbits(basis > 0, axis=1)
    scaled_whitening = basis.max(axis=1)[:, None] * whitening
    shape = (whitening.shape[1], whitening.shape[1] + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            binary_basis = np.unpackbits(packed_basis, axis=1).astype(np.float32)
            total = np.zeros(shape)
            for chunk in iter_chunks(batch["text"]):
                labels = pc.index_in(
                    batch["lang"][chunk], pa.array(languages)
                ).to_numpy()
                for row_idx, vectors in kernel.passages(batch["text"][chunk]):
                    features = vectors @ binary_basis.T @ scaled_whitening
                    targets = np.eye(len(languages))[labels[row_idx]]
                    total += features.T @ np.hstack([features, targets])
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    cells = examples.mapInArrow(
        compute_partial_sums, "cell long, value double"
    ).groupBy("cell")
    sums = cells.agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
    return sums["value"].to_numpy().reshape(shape)
