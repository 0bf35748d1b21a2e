"""Cluster members by shared tokens without a full self-join on token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.sequence import rank_within_groups
from ledgerloom.sources.scratch import stage

_INITIAL_PIVOTS = 8


def find_overlap_groups(
    member_tokens_df: DataFrame, min_shared: int, initial_pivots: int = _INITIAL_PIVOTS
) -> DataFrame:
    """Return the connected components of overlapping members as ``node`` and ``component``.

    ``member_tokens_df`` has distinct rows of ``member``, ``family`` and ``token``. Two members
    are linked if their families differ and they share at least ``min_shared`` tokens.

    Each iteration compares a token's members with only a few of them, the pivots, whose rows for
    that token are then dropped. A token is pruned once its remaining members are all in one
    component, so a million duplicates of one member cost a few million comparisons. The result is
    exact: each pair is either fully compared or already connected.
    """
    remaining_df = stage(
        _prune_candidates(member_tokens_df, min_shared, _has_multiple_values("family"))
    )
    edges_df = member_tokens_df.select(col("member").alias("pivot"), "member").limit(0)
    pivot_count = initial_pivots
    while True:
        pivots_df = rank_within_groups(remaining_df, ["token"], ["member"], pivot_count)
        non_pivots_df = stage(
            remaining_df.join(pivots_df, ["token", "member"], "left_anti")
        )
        all_compared = non_pivots_df.isEmpty()
        overlaps_df = _count_pivot_overlaps(remaining_df, pivots_df)
        if not all_compared:
            overlaps_df = _add_non_pivot_overlaps(
                stage(overlaps_df), non_pivots_df, min_shared
            )
        new_edges_df = overlaps_df.filter(col("shared") >= min_shared).select(
            "pivot", "member"
        )
        components_df = connected_components(edges_df.union(new_edges_df))
        if all_compared:
            return components_df
        labeled_df = salted_lookup(
            non_pivots_df, components_df.toDF("member", "component"), ["member"], "left"
        )
        is_unresolved = _has_multiple_values("family") & _has_multiple_values(
            coalesce("component", "member")
        )
        remaining_df = stage(
            _prune_candidates(labeled_df, min_shared, is_unresolved).drop("component")
        )
        if remaining_df.isEmpty():
            return components_df
        edges_df = components_df
        pivot_count = 2 * pivot_count


def _has_multiple_values(column: Column | str) -> Column:
    return F.min(column) != F.max(column)


def _prune_candidates(
    member_tokens_df: DataFrame, min_shared: int, token_condition: Column
) -> DataFrame:
    """Keep tokens that can still link members, and members with at least ``min_shared`` of them."""
    tokens_df = (
        member_tokens_df.groupBy("token")
        .agg(token_condition.alias("matters"))
        .filter("matters")
    )
    candidates_df = salted_lookup(member_tokens_df, tokens_df, ["token"], "left_semi")
    members_df = (
        candidates_df.groupBy("member").count().filter(col("count") >= min_shared)
    )
    return salted_lookup(
        candidates_df, members_df, ["member"], "left_semi", keys_like=member_tokens_df
    )


def _count_pivot_overlaps(
    member_tokens_df: DataFrame, pivots_df: DataFrame
) -> DataFrame:
    """Count shared tokens per ``pivot`` < ``member`` pair, over tokens where the first is a pivot."""
    pivot_tokens_df = pivots_df.select(
        "token", col("member").alias("pivot"), col("family").alias("own")
    )
    pairs_df = salted_lookup(member_tokens_df, pivot_tokens_df, ["token"]).filter(
        (col("pivot") < col("member")) & (col("own") != col("family"))
    )
    return pairs_df.groupBy("pivot", "member").agg(count("*").alias("shared"))


def _add_non_pivot_overlaps(
    overlaps_df: DataFrame, non_pivots_df: DataFrame, min_shared: int
) -> DataFrame:
    """For pairs below ``min_shared``, also count shared tokens for which neither was a pivot."""
    member_tokens_df = non_pivots_df.select("member", "token")
    token_counts_df = member_tokens_df.groupBy("member").count()
    below_threshold_df = overlaps_df.filter(col("shared") < min_shared).select(
        "pivot", "member"
    )
    pair_sizes_df = lookup(
        lookup(below_threshold_df, token_counts_df, ["member"]),
        token_counts_df.toDF("pivot", "pivot_count"),
        ["pivot"],
    )

    # Join on the member with fewer tokens first to limit fan-out.
    pivot_is_smaller = col("pivot_count") < col("count")
    ordered_pairs_df = pair_sizes_df.select(
        "pivot",
        "member",
        when(pivot_is_smaller, col("pivot")).otherwise(col("member")).alias("smaller"),
        when(pivot_is_smaller, col("member")).otherwise(col("pivot")).alias("larger"),
    )
    probe_tokens_df = lookup(
        ordered_pairs_df, member_tokens_df.toDF("smaller", "token"), ["smaller"]
    )
    shared_tokens_df = lookup(
        probe_tokens_df,
        member_tokens_df.toDF("larger", "token"),
        ["larger", "token"],
        "left_semi",
    )
    partial_counts_df = overlaps_df.unionByName(
        shared_tokens_df.select("pivot", "member", lit(1).alias("shared"))
    )
    return partial_counts_df.groupBy("pivot", "member").agg(
        F.sum("shared").alias("shared")
    )
