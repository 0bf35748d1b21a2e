"""Upserts and deletes on a keyed table, each returning a ``TableChange`` to commit.

Operations that replace or delete rows expect the target table as returned by ``Ledger.located``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from ledgerloom.operators.keyed import first_per_key
from ledgerloom.operators.sequence import with_row_number
from ledgerloom.sources.buckets import repartition_by_bucket
from ledgerloom.sources.ledger import TableChange
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import ensure_known_size, disable_broadcast_if_large
from ledgerloom.sources.stored import FILE_COLUMN, near_keys


def remove(target_df: DataFrame, delete_keys_df: DataFrame, key: str) -> DataFrame:
    """Return target rows whose key is not in ``delete_keys_df``. Unmatched and null keys are no-ops."""
    return target_df.join(delete_keys_df.select(key), key, "left_anti").select(
        *target_df.columns
    )


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> TableChange:
    """Upsert source rows (one per key), overwriting every column of matched rows, even with nulls."""
    upserts_df = ensure_known_size(source_df.select(_data_columns(target_df)))
    return TableChange(upserts_df, delete(target_df, upserts_df, key).removed)


def delete(target_df: DataFrame, delete_keys_df: DataFrame, key: str) -> TableChange:
    """Delete the target rows whose key is in ``delete_keys_df``."""
    matched_df = target_df.select(key, FILE_COLUMN).join(
        ensure_known_size(delete_keys_df.select(key)), key, "left_semi"
    )
    return TableChange(
        target_df.drop(FILE_COLUMN).limit(0), ensure_known_size(matched_df)
    )


def delete_by_keys(deletes_df: DataFrame, keys: Sequence[str]) -> TableChange:
    """Delete the given rows of a table, and any others in their files with the same keys."""
    return TableChange(
        deletes_df.drop(FILE_COLUMN).limit(0),
        stage(deletes_df.select(*keys, FILE_COLUMN).distinct()),
    )


def merge_with_surrogate_ids(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    delete_condition: Column | None = None,
) -> TableChange:
    """Merge one change per key into a table with a sequential surrogate key, ``id``.

    Changes matching ``delete_condition`` delete their row; the rest are upserted. Existing keys
    keep their id. New keys get consecutive ids after the current maximum, in ``order_by`` order.
    No-op changes are dropped, so the merge is idempotent and a replay writes nothing.
    """
    columns = _data_columns(target_df)
    changes_df = ensure_known_size(changes_df)
    if changes_df.isEmpty():
        return TableChange(target_df.select(columns).limit(0))
    # xxhash64 skips nulls, so hash each column's null flag as well.
    hash_columns = [name for name in columns if name != "id"]
    row_hash = xxhash64(*hash_columns, *map(isnull, hash_columns))
    is_upsert = lit(True) if delete_condition is None else ~delete_condition
    has_changed = when(is_upsert, ~row_hash.eqNullSafe(col("_content"))).otherwise(
        isnotnull("id")
    )
    target_hashes_df = near_keys(target_df, changes_df, [key]).select(
        key, "id", FILE_COLUMN, row_hash.alias("_content")
    )

    # Row numbering reads its input twice, so stage it to avoid repeating the join to a large target.
    joined_df = repartition_by_bucket(changes_df).join(
        disable_broadcast_if_large(target_hashes_df), key, "left"
    )
    changed_df = stage(joined_df.filter(has_changed))
    numbered_df = with_row_number(
        changed_df, [(is_upsert & col("id").isNull()).desc(), *order_by]
    )
    upserts_df = numbered_df.filter(is_upsert).withColumn(
        "id", coalesce("id", _next_id(target_df))
    )
    # Most changes are inserts. Updated and deleted keys may be few enough to broadcast, which lets
    # the remaining rows in their files be copied without a shuffle.
    removed_keys_df = ensure_known_size(
        changed_df.dropna(subset="id").select(key, FILE_COLUMN)
    )
    return TableChange(
        repartition_by_bucket(upserts_df.select(columns)), removed_keys_df
    )


def get_new_rows(
    target_df: DataFrame, source_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first source row for each key that is not already in the target."""
    deduplicated_df = repartition_by_bucket(first_per_key(source_df, [key], order_by))
    return remove(deduplicated_df, disable_broadcast_if_large(target_df), key)


def append(
    target_df: DataFrame, inserts_df: DataFrame, order_by: Sequence[str]
) -> TableChange:
    """Append rows whose keys are known to be new, assigning ids if the table has an ``id`` column."""
    if "id" in target_df.columns:
        inserts_df = with_row_number(
            ensure_known_size(inserts_df), order_by
        ).withColumn("id", _next_id(target_df))
    else:
        inserts_df = stage(inserts_df)
    return TableChange(
        repartition_by_bucket(inserts_df.select(_data_columns(target_df)))
    )


def _data_columns(target_df: DataFrame) -> list[str]:
    return [name for name in target_df.columns if name != FILE_COLUMN]


def _next_id(target_df: DataFrame) -> Column:
    max_id = target_df.agg(greatest(F.max("id"), lit(0))).scalar()
    return max_id + col("number")
