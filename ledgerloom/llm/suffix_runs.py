"""Runs of consecutive suffixes, and a depth-limited radix sort for finding duplicate substrings.

Only a fixed-length prefix of each suffix, its *window*, is compared. A window's *anchor* is its
minimizer: the substring with the smallest hash. Equal windows have equal anchors, so suffixes can
be partitioned by anchor and sorted independently. Consecutive windows usually share an anchor and
are shuffled as a single *run* that stores their bytes once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.batches import sliding_uint64_view, counts_to_indices
from ledgerloom.llm.shingles import avalanche_mix

# ``place`` is the start position of the first of ``count`` windows; ``anchor`` is an offset from it.
# ``recurs`` marks runs whose later windows have the same anchor at another position.
RUN_HEADER_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("place", "<i8"),
        ("count", "u1"),
        ("anchor", "<u2"),
        ("recurs", "?"),
    ]
)
# Windows that also occur at ``source`` in the same text and inherit its duplicate status.
BACKREF_DTYPE = np.dtype(
    [("doc", "<i8"), ("place", "<i8"), ("count", "u1"), ("source", "<i8")]
)
# The low half of ``place`` holds the byte offset. When ids are not unique, the high half holds a
# hash of the text to distinguish different texts with the same id.
HALF_WORD_BITS = 32

# Runs with fewer occurrences than this in a text are sorted individually, without back-references.
_MIN_BACKREFS = 4
_WINDOWS_PER_BATCH = 1 << 19
_SLAB_BYTES = 1 << 16
_POSITION_BITS = 20
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def group_equal_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    doc_ids: np.ndarray,
    depth: int,
    initial_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort suffixes by ``initial_keys``, then by their first ``depth`` bytes only.

    Each pass splits the current groups by the next most significant digit, using as many bytes as
    fit in 64 bits alongside the group id. Groups confined to a single document are pruned.
    Returns the indices of the remaining suffixes in sorted order, and their group ids.
    """
    digits = sliding_uint64_view(data, ">")
    suffix_idx = np.arange(len(starts))
    group_ids = initial_keys.astype(np.int64)
    offset = 0
    while offset < depth and len(suffix_idx):
        digit_bytes = min(
            depth - offset, 7, (64 - int(group_ids.max()).bit_length()) // 8
        )
        digit = digits[starts[suffix_idx] + offset] >> (64 - 8 * digit_bytes)
        keys = group_ids.view(np.uint64) << (8 * digit_bytes) | digit
        order = np.argsort(keys, kind="stable" if offset else None)
        suffix_idx, keys = suffix_idx[order], keys[order]

        is_group_start = keys[1:] != keys[:-1]
        group_ids = np.append(0, np.cumsum(is_group_start))
        suffix_doc_ids = doc_ids[suffix_idx]
        is_cross_doc = np.zeros(group_ids[-1] + 1, bool)
        is_cross_doc[
            group_ids[1:][~is_group_start & (suffix_doc_ids[1:] != suffix_doc_ids[:-1])]
        ] = True
        active_idx = np.flatnonzero(is_cross_doc[group_ids])
        suffix_idx = suffix_idx[active_idx]
        group_ids = group_ids[active_idx]
        offset = offset + digit_bytes
    return suffix_idx, group_ids


@dataclass(frozen=True)
class RunBatch:
    """A batch of runs, each with a ``RUN_HEADER_DTYPE`` header and a zero-padded row of bytes."""

    heads: np.ndarray
    bodies: np.ndarray

    @staticmethod
    def joined(batches: Sequence[RunBatch]) -> RunBatch:
        headers = np.concatenate([batch.heads for batch in batches])
        return RunBatch(headers, np.concatenate([batch.bodies for batch in batches]))

    def __len__(self) -> int:
        return len(self.heads)

    def take(self, indices: np.ndarray) -> RunBatch:
        return RunBatch(self.heads.take(indices), self.bodies.take(indices, axis=0))

    def starts(self) -> np.ndarray:
        """Return the start offset of each run in the flattened bodies."""
        return np.arange(len(self)) * self.bodies.shape[1]


@dataclass(frozen=True)
class WindowSplitter:
    """Splits texts into runs of ``size``-byte windows and finds duplicate windows."""

    size: int
    anchor_size: int

    @property
    def longest_run(self) -> int:
        return min(
            self.size - self.anchor_size + 1, np.iinfo(RUN_HEADER_DTYPE["count"]).max
        )

    @property
    def body_size(self) -> int:
        return self.size + self.longest_run - 1

    def used(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding body bytes for runs with the given window counts."""
        lengths = counts.astype(np.int32) + (self.size - 1)
        return np.arange(self.body_size, dtype=np.int32) < lengths[:, None]

    def cut(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[RunBatch]:
        """Split the texts delimited by ``offsets`` into runs, one bounded-size chunk at a time."""
        start_limits = np.maximum(offsets[1:] - self.size + 1, offsets[:-1])
        boundaries = np.union1d(offsets, start_limits)
        for base in range(0, len(data) - self.size + 1, _SLAB_BYTES):
            chunk = data[base : base + _SLAB_BYTES + self.size - 1]
            anchors = self._anchors(chunk)
            is_run_start = np.append(
                True, (anchors[1:] ^ anchors[:-1]) > _POSITION_MASK
            )
            is_run_start[
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [base, base + len(is_run_start)])
                    )
                ]
                - base
            ] = True
            starts, counts = _pieces(
                np.flatnonzero(is_run_start), len(is_run_start), self.longest_run
            )
            row_idx = np.searchsorted(offsets, base + starts, "right") - 1
            within_text = base + starts < start_limits[row_idx]
            starts = starts[within_text]
            counts = counts[within_text]
            row_idx = row_idx[within_text]

            headers = np.empty(len(starts), RUN_HEADER_DTYPE)
            headers["doc"], headers["count"] = doc_ids[row_idx], counts
            headers["place"] = positions[row_idx] + base + starts - offsets[row_idx]
            headers["anchor"] = (anchors[starts] & _POSITION_MASK).astype(
                np.int64
            ) - starts
            headers["recurs"] = anchors[starts] != anchors[starts + counts - 1]
            yield RunBatch(headers, self._bodies(chunk, starts, counts))

    def anchor_hashes(self, runs: RunBatch) -> np.ndarray:
        """Hash only the bits used to select anchors, so the result is constant across a run."""
        hashes = _hash_at(
            runs.bodies, runs.starts() + runs.heads["anchor"], self.anchor_size
        )
        return avalanche_mix(hashes >> _POSITION_BITS)

    def routed(
        self, runs: RunBatch, hot_anchors: np.ndarray
    ) -> Iterator[tuple[RunBatch, np.ndarray]]:
        """Yield runs with partition hashes, such that runs sharing a window get the same hash.

        To limit skew, runs with a hot anchor are split into single windows hashed on all their bytes.
        """
        hashes = self.anchor_hashes(runs)
        is_hot = np.isin(hashes, hot_anchors)
        yield runs.take(np.flatnonzero(~is_hot)), hashes[~is_hot]
        hot_idx = np.flatnonzero(is_hot)
        batch_size = len(runs) // self.longest_run + 1
        for start in range(0, len(hot_idx), batch_size):
            windows = self._singles(runs.take(hot_idx[start : start + batch_size]))
            yield windows, avalanche_mix(
                _hash_at(windows.bodies, windows.starts(), self.size)
            )

    def fold(self, runs: RunBatch) -> tuple[RunBatch, np.ndarray]:
        """Remove runs that also occur in an earlier document, as they need no further sorting.

        Returns the remaining runs and the headers of the duplicates.
        """
        doc_ids = runs.heads["doc"].copy()
        counts = runs.heads["count"]
        groups = group_equal_suffixes(
            runs.bodies, runs.starts(), doc_ids, self.body_size, counts
        )
        is_duplicate = _seen_in_earlier_document(*groups, doc_ids)
        return runs.take(np.flatnonzero(~is_duplicate)), runs.heads[is_duplicate]

    def condense(self, runs: RunBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate like ``fold``, and also collapse runs that repeat often within a text.

        Returns the indices of the retained runs, the headers of cross-document duplicates, and a
        ``BACKREF_DTYPE`` record for every other run. Periodic text of any length reduces to a few runs.
        """
        headers = runs.heads
        run_idx = np.arange(len(runs))
        groups = group_equal_suffixes(
            runs.bodies, runs.starts(), run_idx, self.body_size, headers["count"]
        )
        is_duplicate = _seen_in_earlier_document(*groups, headers["doc"])
        candidate_idx, group_ids = (
            values[~is_duplicate[groups[0]]] for values in groups
        )
        candidate_idx = candidate_idx[
            np.lexsort((headers["place"][candidate_idx], group_ids))
        ]
        positions = headers["place"][candidate_idx]
        is_group_start = (np.diff(group_ids, prepend=-1) != 0) | (
            np.diff(positions >> HALF_WORD_BITS, prepend=0) != 0
        )
        group_sizes = np.diff(np.flatnonzero(is_group_start), append=len(candidate_idx))
        is_backref = ~is_group_start & np.repeat(
            group_sizes >= _MIN_BACKREFS, group_sizes
        )

        backrefs = np.empty(is_backref.sum(), BACKREF_DTYPE)
        backrefs[["doc", "place", "count"]] = headers[["doc", "place", "count"]][
            candidate_idx[is_backref]
        ]
        backrefs["source"] = np.repeat(positions[is_group_start], group_sizes)[
            is_backref
        ]
        keep_mask = ~is_duplicate
        keep_mask[candidate_idx[is_backref]] = False
        return run_idx[keep_mask], headers[is_duplicate], backrefs

    def repeats(self, runs: RunBatch) -> np.ndarray:
        """Return headers for exactly the windows that also occur in an earlier document in ``runs``.

        Equal windows have equal anchors, so windows are bucketed by anchor and sorted per bucket.
        """
        runs, duplicate_headers = self.fold(runs)
        runs = runs.take(self._may_repeat(runs))
        num_buckets = int(runs.heads["count"].sum()) // _WINDOWS_PER_BATCH + 1
        bucket_ids = avalanche_mix(self.anchor_hashes(runs)) % num_buckets
        bucket_duplicates = (
            self._sorted_out(runs.take(np.flatnonzero(bucket_ids == i)))
            for i in range(num_buckets)
        )
        return np.concatenate([duplicate_headers, *bucket_duplicates])

    def _sorted_out(self, runs: RunBatch) -> np.ndarray:
        run_idx, window_idx = counts_to_indices(runs.heads["count"])
        doc_ids = runs.heads["doc"][run_idx]
        starts = runs.starts()[run_idx] + window_idx
        groups = group_equal_suffixes(
            runs.bodies, starts, doc_ids, self.size, np.zeros_like(run_idx)
        )
        duplicate_idx = np.flatnonzero(_seen_in_earlier_document(*groups, doc_ids))
        span_starts = np.flatnonzero(
            (np.diff(duplicate_idx, prepend=-2) > 1) | (window_idx[duplicate_idx] == 0)
        )
        headers = runs.heads.take(run_idx[duplicate_idx[span_starts]])
        headers["place"] += window_idx[duplicate_idx[span_starts]]
        headers["count"] = np.diff(span_starts, append=len(duplicate_idx))
        return headers

    def _may_repeat(self, runs: RunBatch) -> np.ndarray:
        """Return the indices of candidate runs, using a shallower sort of two suffixes per run.

        There are no false negatives: every window contains its anchor plus the ``context_size``
        bytes before or after it. If no other document contains either substring, none contains any
        window of the run.
        """
        headers = runs.heads
        hashes = self.anchor_hashes(runs)
        is_candidate = np.isin(hashes, hashes[headers["recurs"]])
        context_size = (self.size - self.anchor_size + 1) // 2
        depth = self.anchor_size + context_size
        last_start = headers["count"].astype(np.int64) - 1 + self.size - depth
        for lookback in (0, context_size):
            start = headers["anchor"].astype(np.int64) - lookback
            in_bounds_idx = np.flatnonzero((start >= 0) & (start <= last_start))
            starts = (runs.starts() + start)[in_bounds_idx]
            initial_keys = hashes[in_bounds_idx] >> 40
            suffix_idx, _ = group_equal_suffixes(
                runs.bodies, starts, headers["doc"][in_bounds_idx], depth, initial_keys
            )
            is_candidate[in_bounds_idx[suffix_idx]] = True
        return np.flatnonzero(is_candidate)

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's anchor, with its hash in the high bits and position in the low bits."""
        count = len(chunk) - self.anchor_size + 1
        aligned = sliding_uint64_view(chunk).copy()
        lanes = [
            aligned[offset : offset + count]
            for offset in _lane_offsets(self.anchor_size)
        ]
        min_hashes = _hash(lanes, self.anchor_size)
        min_hashes &= ~np.uint64(_POSITION_MASK)
        min_hashes |= np.arange(count, dtype=np.uint64)
        num_covered = 1
        num_candidates = self.size - self.anchor_size + 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered = num_covered + step
        return min_hashes

    def _singles(self, runs: RunBatch) -> RunBatch:
        run_idx, window_idx = counts_to_indices(runs.heads["count"])
        windows = sliding_window_view(runs.bodies.ravel(), self.size)[
            runs.starts()[run_idx] + window_idx
        ]
        offsets = np.arange(len(run_idx) + 1) * self.size
        doc_ids = runs.heads["doc"][run_idx]
        positions = runs.heads["place"][run_idx] + window_idx
        return RunBatch.joined(
            list(self.cut(windows.ravel(), offsets, doc_ids, positions))
        )

    def _bodies(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        padded = np.concatenate([data, np.zeros(self.body_size, np.uint8)])
        rows = sliding_window_view(padded, self.body_size)[starts]
        return rows * self.used(counts).view(np.uint8)


def _seen_in_earlier_document(
    suffix_idx: np.ndarray, group_ids: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the suffixes whose group contains a suffix with a smaller document id."""
    is_group_start = np.diff(group_ids, prepend=-1) != 0
    suffix_doc_ids = doc_ids[suffix_idx]
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_group_start))
    is_duplicate = np.zeros(len(doc_ids), bool)
    is_duplicate[suffix_idx] = (
        suffix_doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
    )
    return is_duplicate


def _pieces(
    starts: np.ndarray, end: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of consecutive spans, splitting any over ``max_length``."""
    lengths = np.diff(starts, append=end)
    span_idx, split_idx = counts_to_indices(-(-lengths // max_length))
    offsets = split_idx * max_length
    return starts[span_idx] + offsets, np.minimum(
        lengths[span_idx] - offsets, max_length
    )


def _lane_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), max(length - 8, 0)]


def _hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    lanes = sliding_uint64_view(data)
    return _hash([lanes[starts + offset] for offset in _lane_offsets(length)], length)


def _hash(lanes: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Compute a fast hash of ``length``-byte strings from their eight-byte lanes."""
    hashes = (lanes[0] << 8 * max(8 - length, 0)) * _HASH_MULTIPLIER
    for lane in lanes[1:]:
        hashes ^= hashes >> 32
        hashes += lane
        hashes *= _HASH_MULTIPLIER
    return hashes
