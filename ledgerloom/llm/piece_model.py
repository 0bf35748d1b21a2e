"""An array-backed SentencePiece BPE model for vectorised encoding and decoding of text batches."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.batches import to_flat_bytes, from_flat_bytes, lengths_to_offsets

_SPACE_MARK = "▁"
_SPACE = ord(" ")
_NO_RANK = np.iinfo(np.int32).max
# Other model types, and any normalisation of case, width or whitespace, encode this differently.
_VALIDATION_TEXT = "  Unbelievably  ﬁne\tＡé \U0001d518 tokenisation 1234\n "


class PieceModel:
    """The merge table of a BPE model with byte fallback and no normalisation.

    Other model types are rejected, since they would produce incorrect encodings.
    """

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(processor.get_piece_size()))
        piece_texts = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        self._is_control = np.array(processor.is_control(ids))
        is_special = (
            self._is_control | processor.is_byte(ids) | processor.is_unknown(ids)
        )
        vocab = {
            piece_texts[piece_id]: piece_id
            for piece_id in ids
            if not is_special[piece_id]
        }

        # A sentinel id just past the vocabulary terminates words and marks pairs that do not merge.
        self._stop = len(ids)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        ranks = np.unique(np.negative(processor.get_score(ids)), return_inverse=True)[1]
        self._rank = np.append(ranks, _NO_RANK).astype(np.int32)
        self._index_pieces(vocab)
        self._space_period = self._period_of_spaces(vocab)

        surfaces = [
            (
                processor.decode([piece_id])
                if is_special[piece_id]
                else piece_texts[piece_id]
            ).encode()
            for piece_id in ids
        ]
        for value, byte_id in enumerate(self._byte_ids):
            surfaces[byte_id] = bytes([value])
        self._surfaces = pa.array(surfaces)
        self._opens_word = np.array([piece.startswith(" ") for piece in piece_texts])

        spans_words = any(re.search("[^ ] ", piece) for piece in vocab)
        if spans_words or self.encode(pa.array([_VALIDATION_TEXT])).to_pylist() != [
            processor.encode(_VALIDATION_TEXT)
        ]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running BPE only once per distinct word in the batch."""
        data, offsets = to_flat_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], _SPACE)
        offsets = offsets + lengths_to_offsets(is_non_empty)

        word_offsets = self._word_offsets(data, offsets)
        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        text_offsets = encoded.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, encoded.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._stop:
            raise ValueError(f"ids must lie between 0 and {self._stop - 1}")
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, offsets = to_flat_bytes(self._surfaces.take(ids))

        # Strip the space that encoding prepended from each text's first non-control piece.
        is_control = self._is_control[ids]
        non_control = np.append(np.flatnonzero(~is_control), len(ids))
        first = non_control[np.searchsorted(non_control, row_offsets[:-1])]
        first = first[first < row_offsets[1:]]
        space_prefixed = first[self._opens_word[ids[first]]]
        data = np.delete(data, offsets[space_prefixed])

        # Bytes on either side of a control id do not combine into one character.
        boundaries = np.union1d(row_offsets, np.flatnonzero(is_control))
        segments = from_flat_bytes(
            data, offsets[boundaries] - np.searchsorted(space_prefixed, boundaries)
        )
        data, offsets = to_flat_bytes(_decode_utf8(segments))
        return from_flat_bytes(
            data, offsets[np.searchsorted(boundaries, row_offsets)]
        ).view(pa.string())

    def _index_pieces(self, vocab: dict[str, int]) -> None:
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._letter_ids = np.full(max(char_ids) + 2, self._stop, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(list(merges))
        self._merged = np.array([*merges.values(), self._stop], np.int32)
        adjacent = {pair for piece in vocab for pair in pairwise(piece)}
        if not all(left in vocab and right in vocab for left, right in adjacent):
            raise ValueError("every character of a piece must itself be a piece")
        self._adjacent = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in adjacent]
        )

    def _period_of_spaces(self, vocab: dict[str, int]) -> int | None:
        """Return the interval, if any, at which splitting a run of spaces preserves its encoding.

        If all multi-space pieces have the same rank, a run merges strictly left to right and
        restarts after its longest piece. Without splitting, it would take one round per space.
        """
        runs = [piece for piece in vocab if "  " in piece]
        if (
            any(run.strip(" ") for run in runs)
            or len({self._rank[vocab[r]] for r in runs}) != 1
        ):
            return None
        longest = max(runs, key=len)
        symbols = np.array([vocab[" "]] * len(longest) + [self._stop], np.int32)
        return len(longest) if self._merge(symbols)[0] == vocab[longest] else None

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_space = data == _SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        if self._space_period:
            starts = np.flatnonzero(is_boundary)
            inner_spaces = np.flatnonzero(is_space & ~is_boundary[:-1])
            offset_in_run = (
                inner_spaces - starts[np.searchsorted(starts, inner_spaces) - 1]
            )
            is_boundary[inner_spaces[offset_in_run % self._space_period == 0]] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_flat_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_lead_byte = (data & 0xC0) != 0x80
        char_ids = self._letter_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_unknown = char_ids == self._stop
        symbols = np.where(is_unknown, self._byte_ids[data], char_ids)[
            is_lead_byte | is_unknown
        ]
        offsets = lengths_to_offsets(is_lead_byte | is_unknown)[offsets]

        # Keep words short by also splitting between characters that are never adjacent in a piece.
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._adjacent.get_indexer(_pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        merged = self._merge(
            np.insert(symbols, np.flatnonzero(is_boundary), self._stop).astype(np.int32)
        )
        is_piece = merged != self._stop
        offsets = lengths_to_offsets(is_piece)[
            offsets + np.cumsum(is_boundary)[offsets]
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), merged[is_piece])

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges, returning final pieces at their start positions and sentinels elsewhere.

        Each round merges the lowest-rank pairs in every word, then compacts the arrays by dropping
        consumed symbols and words with no mergeable pairs left.
        """
        pieces = np.full(len(symbols), self._stop, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        pairs = self._merged_id(symbols, np.roll(symbols, -1))
        while len(symbols):
            word_offsets = np.append(0, np.flatnonzero(symbols == self._stop) + 1)
            rank = self._rank[pairs]
            min_rank = np.repeat(
                np.minimum.reduceat(rank, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_rank != _NO_RANK
            pieces[positions[~is_active]] = symbols[~is_active]

            selected = _select_non_overlapping_pairs(
                np.flatnonzero(is_active & (rank == min_rank))
            )
            selected = self._undisturbed(selected, symbols, pairs, word_offsets)
            symbols[selected] = pairs[selected]
            is_active[selected + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            pairs = pairs[active_indices]
            positions = positions[active_indices]
            selected = np.searchsorted(active_indices, selected)
            changed = np.concatenate([selected - 1, selected])
            pairs[changed] = self._merged_id(symbols[changed], symbols[changed + 1])
        return pieces

    def _undisturbed(
        self,
        candidates: np.ndarray,
        symbols: np.ndarray,
        pairs: np.ndarray,
        word_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the candidate merges that sequential left-to-right BPE would also apply.

        A merge may create a pair of equal or lower rank. That pair takes priority, so the word's
        later merges are deferred to another round.
        """
        word_indices = np.searchsorted(word_offsets, candidates, "right")
        non_final = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        positions = candidates[non_final]
        left = np.where(
            candidates[non_final - 1] == positions - 2,
            pairs[positions - 2],
            symbols[positions - 1],
        )
        new_pair_rank = np.minimum(
            self._rank[self._merged_id(left, pairs[positions])],
            self._rank[self._merged_id(pairs[positions], symbols[positions + 2])],
        )
        conflicts = non_final[new_pair_rank <= self._rank[pairs[positions]]]
        last_allowed = np.full(len(word_offsets), len(symbols))
        np.minimum.at(last_allowed, word_indices[conflicts], candidates[conflicts])
        return candidates[candidates <= last_allowed[word_indices]]

    def _merged_id(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(_pair_keys(left, right))]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair in each run of overlapping pairs, starting with the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def _decode_utf8(values: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])
