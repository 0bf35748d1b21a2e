"""Vectorized hashing of word shingles for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.batches import sliding_uint64_view, to_flat_bytes, counts_to_indices

SEED = 42

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32
# Inputs of at least this length are rare and faster to hash individually.
_LONG_INPUT_BYTES = 2 * _STRIPE_BYTES
_SPACE = ord(" ")
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and XXH64 hash of every word shingle, including duplicates.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space. A text
    with fewer than ``shingle_words`` words yields one shingle; null or blank text yields none.
    """
    data, offsets = to_flat_bytes(texts)
    data = np.frombuffer(
        np.insert(data, offsets, _SPACE).tobytes().translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = data != _SPACE
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    row_word_offsets = np.searchsorted(word_starts, offsets + np.arange(len(offsets)))

    data = data[1:][in_word[1:] | in_word[:-1]]
    word_bounds = np.append(0, np.flatnonzero(data == _SPACE) + 1)
    word_counts = np.diff(row_word_offsets)
    row_idx, shingle_idx = counts_to_indices(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    first_word_idx = row_word_offsets[row_idx] + shingle_idx
    ends = (
        word_bounds[first_word_idx + np.minimum(word_counts, shingle_words)[row_idx]]
        - 1
    )
    return row_idx, xxh64(data, word_bounds[first_word_idx], ends)


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each byte slice using ``SEED``, vectorized across slices."""
    lanes = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = np.full(len(starts), SEED + _P5, np.uint64)
    striped_idx = np.flatnonzero(lengths >= _STRIPE_BYTES)
    hashes[striped_idx] = _xxh64_single_stripe(lanes, starts[striped_idx])
    hashes += lengths.astype(np.uint64)

    tail_lengths = (lengths & (_STRIPE_BYTES - 1)).astype(np.uint8)
    for offset in (0, 8, 16):
        active_idx = np.flatnonzero(tail_lengths >= offset + 8)
        lane = lanes[ends[active_idx] - (tail_lengths[active_idx] - offset)]
        hashes[active_idx] = (
            _rotate_left(hashes[active_idx] ^ _xxh64_round(0, lane), 27) * _P1 + _P4
        )
    active_idx = np.flatnonzero((tail_lengths & 4) > 0)
    lane = lanes[ends[active_idx] - (tail_lengths[active_idx] & 7)] & 0xFFFFFFFF
    hashes[active_idx] = _rotate_left(hashes[active_idx] ^ (lane * _P1), 23) * _P2 + _P3
    tail_lengths &= 3
    for remaining in (3, 2, 1):
        active_idx = np.flatnonzero(tail_lengths >= remaining)
        lane = data[ends[active_idx] - remaining].astype(np.uint64)
        hashes[active_idx] = _rotate_left(hashes[active_idx] ^ (lane * _P5), 11) * _P1

    hashes = avalanche_mix(hashes)
    for i in np.flatnonzero(lengths >= _LONG_INPUT_BYTES):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], SEED)
    return hashes


def avalanche_mix(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that each output bit depends on every input bit."""
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def _xxh64_single_stripe(lanes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    seeds = (SEED + _P1 + _P2, SEED + _P2, SEED, SEED - _P1)
    accumulators = [
        _xxh64_round(seed % 2**64, lanes[starts + 8 * i])
        for i, seed in enumerate(seeds)
    ]
    hashes = sum(
        _rotate_left(acc, bits)
        for acc, bits in zip(accumulators, (1, 7, 12, 18), strict=True)
    )
    for acc in accumulators:
        hashes = (hashes ^ _xxh64_round(0, acc)) * _P1 + _P4
    return hashes


def _xxh64_round(acc: int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(lane * _P2 + acc, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
