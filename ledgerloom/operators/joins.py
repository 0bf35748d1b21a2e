"""Skew-tolerant lookup joins for data where one join key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.sources.sizes import (
    is_broadcastable,
    ensure_known_size,
    disable_broadcast_if_large,
)

# Keys with at least this share of a sample are salted; there can be at most 100 of them.
_HOT_KEY_SHARE = 0.01
_SAMPLE_FRACTION = 0.01
# Maximum Bloom filter size in 64-bit words, and the number of bits each key sets within one word.
_BLOOM_WORDS = 1 << 21
_BLOOM_BITS = 6
# Above this size, the filter grows by one word per _KEYS_PER_WORD keys (0.5% false positives).
_LOW_LOAD_BLOOM_WORDS = 1 << 16
_KEYS_PER_WORD = 4
# Maximum keys per word; above this, the false positive rate would exceed 25%.
_BLOOM_LOAD = 16
# Maximum keys pushed down to a scan. Parquet only skips data by individual key for short IN lists.
_FEW_KEYS = 200
_KEYS_PER_LIST = 10

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    in_memory: bool = False,
) -> DataFrame:
    """Join in a way that lets adaptive query execution (AQE) split skewed partitions.

    AQE splits a partition only if both sides were shuffled for that join and no downstream operator
    relies on its partitioning. This fails when ``table`` was just grouped by the keys, or the
    result is grouped by them next; a hot key then stays in one task. Adding the keys' hash as an
    extra join key avoids both cases, and the hash is cheap to sort on.

    With ``in_memory``, use a shuffle hash join: each task holds its partition of ``table`` in
    memory, and ``rows`` is not sorted.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if any(row_types[key] != table_types[key] for key in keys):
        raise TypeError(
            f"{list(keys)} must have the same types on both sides, to hash alike"
        )
    hash_cols = {"_key_hash": xxhash64(*keys)}
    right = table.withColumns(hash_cols)
    right = (
        right.hint("shuffle_hash") if in_memory else disable_broadcast_if_large(right)
    )
    return (
        rows.withColumns(hash_cols)
        .join(right, [*hash_cols, *keys], how)
        .drop(*hash_cols)
    )


def adaptive_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``table`` to avoid a shuffle if it is small enough; otherwise use ``lookup``."""
    table = _measure_lookup_side(table, keys, how)
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    return lookup(rows, table, keys, how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    spread_by: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join like ``adaptive_lookup``, but salt hot keys. Use when ``rows`` is cheap to sample.

    Hot keys are detected by sampling ``rows``, or the stored table ``keys_like`` that it derives
    from. Their rows are salted across all partitions, and the matching ``table`` rows are
    replicated for each salt. The salt comes from the ``spread_by`` column, or else the input
    partition ID; only the former lets Spark push later filters down through the join.

    A table with ``unique`` keys partitions evenly. If each partition is within the broadcast size
    limit, a shuffle hash join is used to avoid sorting ``rows``.
    """
    table = _measure_lookup_side(table, keys, how)
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    is_hot = xxhash64(*keys).isin(
        _frequent_hashes(rows if keys_like is None else keys_like, keys)
    )
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(
        F.hash(spread_by) if spread_by else spark_partition_id(), lit(num_salts)
    )
    salted_rows = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated_table = table.withColumn("_salt", explode(salt_values))
    in_memory = unique and is_broadcastable(table, parts=num_salts)
    return lookup(salted_rows, replicated_table, [*keys, "_salt"], how, in_memory).drop(
        "_salt"
    )


def sparse_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join like ``adaptive_lookup``, optimised for stored rows that mostly have no match.

    ``rows`` is scanned twice so that rows rejected by a Bloom filter are never shuffled.
    """
    table = ensure_known_size(table)
    if is_broadcastable(table):
        return adaptive_lookup(rows, table, keys, "left")
    may_match = may_be_among(table, keys)
    joined = lookup(rows.filter(may_match), table, keys, "left")
    return joined.unionByName(rows.filter(~may_match), allowMissingColumns=True)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` without a shuffle, allowing false positives.

    Small key sets are broadcast and larger ones use ``may_be_among``, so an exact join must follow.
    """
    if is_broadcastable(keys_df):
        hashes = keys_df.select(xxhash64(*keys).alias("_wanted"))
        return rows.join(
            broadcast(hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
        )
    return rows.filter(may_be_among(keys_df, keys))


def prefilter_for_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most unmatched rows before the shuffle if ``table`` is too large to broadcast."""
    return rows if is_broadcastable(table) else rows.filter(may_be_among(table, keys))


def may_be_among(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Bloom filter predicate matching every key in ``keys_df``, with few false positives.

    A large filter uses two bytes per key, up to 16 MB, so the false positive rate rises beyond
    about ten million keys. If it would filter out too little, a constant true is returned instead.
    """
    count = keys_df.count()
    if count > _BLOOM_LOAD * _BLOOM_WORDS:
        return lit(True)
    size = min(
        2 * count + 1, max(_LOW_LOAD_BLOOM_WORDS, count // _KEYS_PER_WORD), _BLOOM_WORDS
    )
    idx = pmod(xxhash64(*keys), lit(size)).cast("int").alias("id")
    bit_hash = xxhash64(xxhash64(*keys))
    offsets = (
        shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BLOOM_BITS)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    zeros = keys_df.sparkSession.range(size).select("id", lit(0).alias("bits"))
    words = (
        zeros.union(keys_df.select(idx, mask))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = words.agg(sort_array(collect_list(struct("id", "bits")))["bits"]).scalar()
    return bitset[idx].bitwiseAND(mask) == mask


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate matching exactly the keys in ``keys_df``, or all if there are too many.

    Unlike a join, it is pushed down to the Parquet reader, which skips non-matching row groups.
    """
    keys = [row[key] for row in keys_df.select(key).take(_FEW_KEYS + 1)]
    if len(keys) > _FEW_KEYS:
        return lit(True)
    chunks = (keys[n : n + _KEYS_PER_LIST] for n in range(0, len(keys), _KEYS_PER_LIST))
    return reduce(or_, map(col(key).isin, chunks), lit(False))


def _measure_lookup_side(table: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    has_unused_columns = how in ("left_semi", "left_anti") and table.columns != list(
        keys
    )
    return ensure_known_size(table.select(*keys) if has_unused_columns else table)


def _frequent_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    cache = _hot_key_cache.setdefault(rows, {})
    if tuple(keys) not in cache:
        sample = rows.sample(_SAMPLE_FRACTION, seed=0).select(
            xxhash64(*keys).alias("hash")
        )
        cache[tuple(keys)] = sample.freqItems(["hash"], _HOT_KEY_SHARE).first()[0]
    return cache[tuple(keys)]
