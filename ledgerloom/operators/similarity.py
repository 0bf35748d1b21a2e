"""An exact self-join on Jaccard similarity.

With every set's tokens sorted from rare to common, two similar sets must share a token within a
short prefix (prefix filtering: Chaudhuri et al., 2006). When many sets share one token, their
bucket is split by the second shared token, then the third, and so on (Wang et al., "Can We Beat
the Prefix Filtering?", 2012). Candidate pairs are then verified against the full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    xxhash64,
)

from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.sources.scratch import stage

_BUCKET_ROWS = 256
_MAX_SIGNATURE_TOKENS = 3
_ROUNDING_MARGIN = 1e-9
_HASH_BITS = 32


def find_similar_pairs(
    sets_df: DataFrame, threshold: float, max_bucket_rows: int = _BUCKET_ROWS
) -> DataFrame:
    """Return every pair ``name_a`` < ``name_b`` whose ``similarity`` is at least the threshold.

    ``sets_df`` has a unique ``name`` and its distinct ``tokens``; empty sets match nothing. Buckets
    larger than ``max_bucket_rows`` are split by another token, or salted as a last resort.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, got {threshold}"
        )
    indexed_df = stage(
        sets_df.select(monotonically_increasing_id().alias("set_id"), "name", "tokens")
    )
    sorted_sets_df = stage(_sort_tokens_by_frequency(indexed_df))
    candidates_df = _generate_candidate_pairs(
        _build_signature_buckets(sorted_sets_df, threshold, max_bucket_rows),
        threshold,
        max_bucket_rows,
    )
    pairs_df = lookup(
        candidates_df, indexed_df.toDF("left_id", "left", "left_tokens"), ["left_id"]
    )
    pairs_df = lookup(
        pairs_df, indexed_df.toDF("right_id", "right", "right_tokens"), ["right_id"]
    )
    overlap = size(array_intersect("left_tokens", "right_tokens"))
    scored_df = pairs_df.select(
        least("left", "right").alias("name_a"),
        greatest("left", "right").alias("name_b"),
        (overlap / (size("left_tokens") + size("right_tokens") - overlap)).alias(
            "similarity"
        ),
    )
    return scored_df.filter(col("similarity") >= threshold)


def _sort_tokens_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Return each set's ``size``, sorted integer ``tokens`` and 64-bit token bitmap, ``outline``.

    A token is encoded with its frequency in the high bits and its hash in the low bits. Hash
    collisions can only overestimate similarity, which the final verification corrects.
    """
    token_hashes_df = sets_df.select("set_id", explode("tokens").alias("token")).select(
        "set_id", pmod(xxhash64("token"), lit(1 << _HASH_BITS)).alias("hash")
    )
    frequencies_df = salted_lookup(
        token_hashes_df, token_hashes_df.groupBy("hash").count(), ["hash"]
    )
    encoded_token = shiftleft("count", _HASH_BITS).bitwiseOR(col("hash"))
    return frequencies_df.groupBy("set_id").agg(
        count("*").cast("int").alias("size"),
        sort_array(collect_list(encoded_token)).alias("tokens"),
        bit_or(expr("shiftleft(1L, int(hash % 64))")).alias("outline"),
    )


def _build_signature_buckets(
    sorted_sets_df: DataFrame, threshold: float, max_bucket_rows: int
) -> DataFrame:
    """Return a row per set and ``signature``, such that any two similar sets share a signature."""
    min_overlap = ceil(col("size") * threshold - _ROUNDING_MARGIN).cast("int")
    pending_df = sorted_sets_df.withColumns(
        {"signature": lit(0).cast("long"), "used": lit(0)}
    )
    bucket_dfs = []
    for length in range(1, _MAX_SIGNATURE_TOKENS + 1):
        signatures_df = _extend_signatures(
            pending_df, reach=col("size") - min_overlap + length
        )
        buckets_df = stage(
            salted_lookup(
                signatures_df, signatures_df.groupBy("signature").count(), ["signature"]
            )
        )
        is_oversized = col("count") > max_bucket_rows
        if length == _MAX_SIGNATURE_TOKENS or buckets_df.filter(is_oversized).isEmpty():
            bucket_dfs.append(buckets_df)
            break
        bucket_dfs.append(buckets_df.filter(~is_oversized | (min_overlap <= length)))
        tokens_df = sorted_sets_df.select("set_id", "tokens")
        pending_df = stage(buckets_df.filter(is_oversized).join(tokens_df, "set_id"))
    return union_all(bucket_dfs).filter(col("count") > 1)


def _extend_signatures(signatures_df: DataFrame, reach: Column) -> DataFrame:
    """Extend each signature with each of the set's later tokens, up to prefix length ``reach``."""
    next_tokens = F.slice("tokens", col("used") + 1, reach - col("used"))
    return signatures_df.select(
        "*", posexplode(next_tokens).alias("skipped", "token")
    ).select(
        "set_id",
        "size",
        "outline",
        xxhash64("signature", "token").alias("signature"),
        (col("used") + col("skipped") + 1).alias("used"),
    )


def _generate_candidate_pairs(
    buckets_df: DataFrame, threshold: float, max_bucket_rows: int
) -> DataFrame:
    """Return the pairs in each bucket that pass the bitmap filter; few are false positives."""
    num_salts = ceil(col("count") / max_bucket_rows)
    columns = ("signature", "set_id", "size", "outline")
    left_df = buckets_df.select(
        *columns, pmod(xxhash64("set_id"), num_salts).alias("tile")
    )
    right_df = buckets_df.select(
        *columns, explode(sequence(lit(0), num_salts - 1)).alias("tile")
    )

    # Each bit that differs between two bitmaps implies a token that only one of the sets has.
    hamming_distance = bit_count(col("a.outline").bitwiseXOR(col("b.outline")))
    max_distance = (col("a.size") + col("b.size")) * ((1 - threshold) / (1 + threshold))
    joined_df = left_df.alias("a").join(right_df.alias("b"), ["signature", "tile"])
    candidates_df = joined_df.filter(
        (col("a.set_id") < col("b.set_id"))
        & (hamming_distance <= max_distance + _ROUNDING_MARGIN)
    )
    return (
        candidates_df.select("a.set_id", "b.set_id")
        .toDF("left_id", "right_id")
        .distinct()
    )
