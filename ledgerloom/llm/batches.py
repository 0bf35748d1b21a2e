"""Convert Arrow text columns to flat NumPy arrays in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text chunk.
CHUNK_BYTES = 1 << 19
_CHUNK_ROWS = 2048


def map_column(
    df: DataFrame,
    column: str,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array]],
    fields_ddl: str,
    keep_columns: Sequence[str],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``keep_columns`` followed by the ``fields_ddl`` fields computed from ``column``.

    This does not shuffle. A computed field replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(fields_ddl)
    passthrough = [
        name for name in keep_columns if name.lower() not in computed_schema.names
    ]
    input_df = df.select(
        *(f"`{name}`" for name in dict.fromkeys([*passthrough, column]))
    )
    schema = StructType(
        [*input_df.schema.fields[: len(passthrough)], *computed_schema.fields]
    )
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunks(batch[column], chunk_size):
                chunk = batch[row_slice]
                yield pa.record_batch(
                    [*chunk.columns[: len(passthrough)], *compute_fn(chunk[column])],
                    names,
                )

    return input_df.mapInArrow(map_batches, schema)


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` text bytes or list items. A larger value gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end_by_size, start + 1), start + _CHUNK_ROWS)
        yield slice(start, end)
        start = end


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, plus a final end offset."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data.ravel(), np.zeros(8, np.uint8)])
    return np.ndarray(data.size + 1, f"{byte_order}u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def counts_to_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand contiguous group sizes into each item's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )
