"""Streaming SHA-256 digests for text that is too large to concatenate in memory."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from ledgerloom.llm.task_files import Rows, map_rows


def streamed_sha256(
    chunks_df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    text_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Compute a hex digest of each of ``text_cols`` and a total of each of ``sum_cols`` per key.

    Chunks are hashed as if joined by ``separator`` in ``order_col`` order. Hashing is sequential,
    so one task processes all chunks for a key. Spark sorts them, spilling to disk if needed, and
    the task holds only a few in memory at a time.
    """

    def hash_partition(rows: Rows) -> Rows:
        for _, group in groupby(rows, itemgetter(*key_cols)):
            result = next(group)
            hashers = {name: sha256(result[name].encode()) for name in text_cols}
            for row in group:
                result |= {name: result[name] + row[name] for name in sum_cols}
                for name, hasher in hashers.items():
                    hasher.update((separator + row[name]).encode())
            yield result | {
                name: hasher.hexdigest() for name, hasher in hashers.items()
            }

    schema = (
        chunks_df.select(*key_cols, *text_cols, *sum_cols).schema.toNullable().toDDL()
    )
    return map_rows(
        chunks_df.repartition(*key_cols).sortWithinPartitions(*key_cols, order_col),
        hash_partition,
        schema,
    )
