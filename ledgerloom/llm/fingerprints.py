"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once into a bin, and each bin keeps its minimum hash. Empty bins are filled
from non-empty ones as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing" (2017). Only the low bits of each bin are stored, as in Li and König, "b-Bit Minwise
Hashing" (2010). Fingerprinting and comparison are column functions, so they require no shuffle and
leave existing columns unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    length,
    lit,
    sha2,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from ledgerloom.llm.batches import iter_chunks
from ledgerloom.llm.columns import hex64
from ledgerloom.llm.shingles import avalanche_mix, shingle_hashes

_WORD_BITS = 64
_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """MinHash fingerprints of ``bins * bits`` bits, comparable only under identical settings."""

    bins: int = 256
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.bins * self.bits % _WORD_BITS:
            raise ValueError(
                "bits must be a power of two below 64, and bins must fill whole longs"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Fingerprint the full text, regardless of length, as a packed array of longs.

        Texts with the same shingle set have the same fingerprint. Text shorter than one shingle is
        treated as a single shingle. Null and text with no words produce an all-zero fingerprint.
        """

        @arrow_udf("array<long>")
        def minhash(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.of_chunk(texts[chunk]) for chunk in iter_chunks(texts)]
            )

        return minhash(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        Corrects for the bias from collisions, where different hashes share the same stored bits.
        Two empty texts have a similarity of 1. Returns null if either fingerprint is null.
        """
        lowest_bits = sum(1 << n for n in range(0, _WORD_BITS, self.bits))
        mask = lit(int(np.uint64(lowest_bits).view(np.int64)))

        def add_mismatches(acc: Column, diff: Column) -> Column:
            for step in range(self.bits.bit_length() - 1):
                diff = diff.bitwiseOR(shiftrightunsigned(diff, 1 << step))
            return acc + bit_count(diff.bitwiseAND(mask))

        diffs = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatch_count = aggregate(diffs, lit(0), add_mismatches)
        estimate = 1 - mismatch_count / (self.bins * (1 - 0.5**self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def of_chunk(self, texts: pa.Array) -> pa.ListArray:
        """Compute fingerprints for an in-memory chunk of texts."""
        row_idx, hashes = shingle_hashes(texts, self.shingle_words)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes.ravel(), row_idx * self.bins + self._bin(hashes), hashes
        )
        self._densify(min_hashes)

        # Mix in the bin index so collisions are independent, even for bins with the same donor.
        low_bits = (
            avalanche_mix(min_hashes + np.arange(self.bins, dtype=np.uint64))
            & (1 << self.bits) - 1
        )
        low_bits[min_hashes == _EMPTY_BIN] = 0
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        packed = (
            (low_bits.reshape(-1, len(shifts)) << shifts).sum(axis=1).view(np.int64)
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * (self.bins // len(shifts))
        return pa.ListArray.from_arrays(offsets, packed)

    def _bin(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)

    def _densify(self, min_hashes: np.ndarray) -> None:
        """Fill each empty bin in place from the first non-empty bin in its random probe sequence.

        All texts share the probe sequences, so densified bins have the same match probability as
        originally filled bins.
        """
        is_filled = min_hashes != _EMPTY_BIN
        row_idx, bin_idx = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        seeds = np.arange(1, self.bins + 1, dtype=np.uint64)[:, None] << 32
        attempt_count = 0
        while len(row_idx):
            batch_size = max(
                min(attempt_count, _PROBE_BATCH_SIZE // max(len(row_idx), self.bins)), 1
            )
            attempt_ids = np.arange(
                attempt_count, attempt_count + batch_size, dtype=np.uint64
            )
            probes = self._bin(avalanche_mix(seeds | attempt_ids))[bin_idx]
            donor_idx = probes[
                np.arange(len(row_idx)),
                is_filled[row_idx[:, None], probes].argmax(axis=1),
            ]
            found = is_filled[row_idx, donor_idx]
            min_hashes[row_idx[found], bin_idx[found]] = min_hashes[
                row_idx[found], donor_idx[found]
            ]
            row_idx = row_idx[~found]
            bin_idx = bin_idx[~found]
            attempt_count = attempt_count + batch_size


def as_hex(fingerprint: Column | str) -> Column:
    """Format a packed fingerprint as a lowercase hex string."""
    return array_join(transform(fingerprint, lambda word: hex64(word)), "")


def compare_versions(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Compare each ``text`` with its ``edited`` version, and with ``next_text`` as a control.

    Returns each row's ``doc_id``, text length, edited text digest, hex fingerprints of both
    versions, and the similarity estimates ``near_edited`` and ``near_next``.
    """
    fingerprints_df = docs_df.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        *(
            minhash.fingerprint(name).alias(name)
            for name in ("text", "edited", "next_text")
        ),
    )
    return fingerprints_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex("text").alias("fingerprint"),
        as_hex("edited").alias("edited_fingerprint"),
        minhash.likeness("text", "edited").alias("near_edited"),
        minhash.likeness("text", "next_text").alias("near_next"),
    )
