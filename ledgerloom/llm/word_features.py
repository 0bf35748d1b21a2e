"""Extract hashed word and prefix features from text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import CHUNK_BYTES, to_flat_bytes, lengths_to_offsets
from ledgerloom.llm.shingles import avalanche_mix

# Prefix features generalize to a word's inflections and compounds, including unseen ones.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)

_SPACE = ord(" ")
# Pack the feature hash and row index into one 64-bit key so pairs can be deduplicated by sorting.
_ROW_BITS = 16
_ROW_MASK = (1 << _ROW_BITS) - 1


def extract_word_features(
    texts: pa.Array, slice_chars: int = 2 * CHUNK_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, feature hash) pairs for all words and prefixes, sorted by hash.

    A word is a lowercased sequence of Unicode letters and digits. Null texts have no features.
    ``texts`` must be a single chunk of rows; long input is processed in slices of about
    ``slice_chars`` characters.
    """
    lowercased = pc.utf8_lower(texts.fill_null(""))
    data, offsets = to_flat_bytes(lowercased)
    joined_text = np.insert(data, offsets[1:], _SPACE).tobytes().decode()
    row_starts = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    keys, start = np.zeros(0, np.int64), 0
    while start < len(joined_text):
        end = min(start + slice_chars, len(joined_text))
        while joined_text[end - 1].isalnum():
            end += 1
        keys = np.sort(
            np.append(keys, _slab_keys(joined_text[start:end], row_starts - start))
        )
        keys = keys[np.diff(keys, prepend=keys[:1] - 1) != 0]
        start = end
    return keys & _ROW_MASK, keys >> _ROW_BITS


def _slab_keys(text: str, row_starts: np.ndarray) -> np.ndarray:
    """Return packed (feature hash, row index) keys for the words and prefixes in a text slice.

    Each hash is a sum of position-dependent character hashes, so one cumulative sum yields them all.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = np.strings.isalnum(code_points.view("<U1"))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    lengths = ends - starts
    row_indices = np.searchsorted(row_starts, starts, "right") - 1
    word_offsets = lengths_to_offsets(lengths)
    char_positions = np.arange(word_offsets[-1]) - np.repeat(word_offsets[:-1], lengths)
    hash_sums = np.zeros(len(char_positions) + 1, np.int64)
    char_hashes = avalanche_mix(
        char_positions.view(np.uint64) << 32 | code_points[in_word]
    )
    np.cumsum(char_hashes.view(np.int64), out=hash_sums[1:])

    start_sums = hash_sums[word_offsets[:-1]]
    # Invert the bits to distinguish a whole word from an identical prefix.
    keys = [~(hash_sums[word_offsets[1:]] - start_sums) & ~_ROW_MASK | row_indices]
    for length in PREFIX_LENGTHS:
        eligible = np.flatnonzero(lengths >= length)
        keys.append(
            hash_sums[word_offsets[eligible] + length] - start_sums[eligible]
            & ~_ROW_MASK
            | row_indices[eligible]
        )
    return np.concatenate(keys)
