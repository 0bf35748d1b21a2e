"""Greedy pairing of outgoing with incoming legs on different accounts.

Candidates are accepted in order of day gap, then outgoing id, then incoming id. An outgoing leg's
match depends only on legs dated from its own day to the maximum gap after it, so the date range is
split into overlapping blocks that are processed independently. Small blocks are paired in one
step. Oversized blocks are paired with sorts and joins, and are never collected into one task.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline,
    lit,
    pandas_udf,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.operators.joins import lookup, salted_lookup, prefilter_for_join
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.queues import pair_queues
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import ensure_known_size

_BLOCK_DAYS = 16
_MAX_BLOCK_LEGS = 100_000
_BLOCK_KEY = ["match_key", "block"]


def pair_legs(
    legs_df: DataFrame, max_gap: int, max_block_legs: int = _MAX_BLOCK_LEGS
) -> DataFrame:
    """Return the matched pairs as ``match_key``, ``day``, ``gap``, ``out_leg`` and ``in_leg``.

    ``legs_df`` has a unique ``leg``, its ``id``, ``account``, integer ``day`` and ``outgoing``
    flag, and a ``match_key`` that both legs of a pair must share.
    """
    first_block = _block_of(col("day") - max_gap)
    last_block = _block_of(col("day"))
    block_legs_df = legs_df.withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    incoming_blocks_df = ensure_known_size(
        block_legs_df.where(~col("outgoing")).select(*_BLOCK_KEY).distinct()
    )
    prefiltered_df = prefilter_for_join(block_legs_df, incoming_blocks_df, _BLOCK_KEY)
    candidates_df = stage(
        lookup(prefiltered_df, incoming_blocks_df, _BLOCK_KEY, "left_semi")
    )

    oversized_df = (
        candidates_df.groupBy(*_BLOCK_KEY).count().where(col("count") > max_block_legs)
    )
    if oversized_df.isEmpty():
        pairs_df = _pair_small_blocks(candidates_df, max_gap)
    else:
        small_pairs_df = _pair_small_blocks(
            salted_lookup(candidates_df, oversized_df, _BLOCK_KEY, "left_anti"), max_gap
        )
        large_pair_dfs = _pair_large_blocks(
            salted_lookup(candidates_df, oversized_df, _BLOCK_KEY, "left_semi"), max_gap
        )
        pairs_df = union_all([small_pairs_df, *large_pair_dfs])
    deduplicated_df = pairs_df.where(col("block") == _block_of(col("day")))
    return deduplicated_df.select("match_key", "day", "gap", "out_leg", "in_leg")


def _block_of(day: Column) -> Column:
    return floor(day / _BLOCK_DAYS)


def _can_pair() -> Column:
    """Build an aggregate that is true if a group has legs in both directions and multiple accounts."""
    has_both_directions = bool_or("outgoing") & ~bool_and("outgoing")
    return (has_both_directions & (F.min("account") != F.max("account"))).alias(
        "can_pair"
    )


def _pair_small_blocks(legs_df: DataFrame, max_gap: int) -> DataFrame:
    # Nested functions are serialized with the task, so executors don't need this package installed.
    def match_block(leg_keys, accounts, days, outgoing_flags) -> list[dict]:
        outgoing_by_day = defaultdict(list)
        incoming_by_day = defaultdict(deque)
        for leg_key, account, day, is_outgoing in zip(
            leg_keys, accounts, days.tolist(), outgoing_flags, strict=True
        ):
            (outgoing_by_day if is_outgoing else incoming_by_day)[day].append(
                (leg_key, account)
            )
        pairs = {}
        for gap in range(max_gap + 1):
            for day, outgoing_legs in outgoing_by_day.items():
                # Only legs on the outgoing leg's account are skipped, so all skipped legs share an account.
                queue = incoming_by_day[day + gap]
                skipped = deque()
                for leg_key, account in (
                    leg for leg in outgoing_legs if leg[0] not in pairs
                ):
                    candidates = (
                        skipped if skipped and skipped[0][1] != account else queue
                    )
                    while candidates and candidates[0][1] == account:
                        skipped.append(candidates.popleft())
                    if candidates:
                        matched_key = candidates.popleft()[0]
                        pairs[leg_key] = {
                            "day": day,
                            "gap": gap,
                            "out_leg": leg_key,
                            "in_leg": matched_key,
                        }
                queue.extendleft(reversed(skipped))
        return list(pairs.values())

    @pandas_udf("array<struct<day int, gap int, out_leg string, in_leg string>>")
    def match_blocks_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series([match_block(*block) for block in zip(*columns, strict=True)])

    sorted_legs = sort_array(
        collect_list(struct("id", "leg", "account", "day", "outgoing"))
    )
    blocks_df = (
        legs_df.groupBy(*_BLOCK_KEY)
        .agg(sorted_legs.alias("legs"), _can_pair())
        .where("can_pair")
    )
    has_two_legs = size("legs") == 2
    pairs = match_blocks_udf("legs.leg", "legs.account", "legs.day", "legs.outgoing")
    udf_pairs_df = blocks_df.where(~has_two_legs).select(
        *_BLOCK_KEY, pairs.alias("pairs")
    )
    two_leg_pairs_df = _pair_two_leg_blocks(blocks_df.where(has_two_legs), max_gap)
    return two_leg_pairs_df.unionByName(
        udf_pairs_df.select(*_BLOCK_KEY, inline("pairs"))
    )


def _pair_two_leg_blocks(blocks_df: DataFrame, max_gap: int) -> DataFrame:
    """Pair blocks of one outgoing and one incoming leg, the common case, without a Python UDF."""
    out_leg = get(F.filter("legs", lambda leg: leg["outgoing"]), 0)
    in_leg = get(F.filter("legs", lambda leg: ~leg["outgoing"]), 0)
    return blocks_df.select(
        *_BLOCK_KEY,
        out_leg["day"].alias("day"),
        (in_leg["day"] - out_leg["day"]).alias("gap"),
        out_leg["leg"].alias("out_leg"),
        in_leg["leg"].alias("in_leg"),
    ).where(col("gap").between(0, max_gap))


def _pair_large_blocks(legs_df: DataFrame, max_gap: int) -> list[DataFrame]:
    """Pair one gap at a time, matching each day's outgoing legs to incoming legs ``gap`` days later."""
    pair_dfs = []
    unpaired_df = stage(legs_df)
    for gap in range(max_gap + 1):
        outgoing_day = col("day") - when(col("outgoing"), 0).otherwise(gap)
        cell_legs_df = unpaired_df.withColumn(
            "cell", struct(*_BLOCK_KEY, outgoing_day.alias("day"))
        )
        cells_df = stage(
            cell_legs_df.groupBy("cell").agg(_can_pair()).where("can_pair")
        )
        if cells_df.isEmpty():
            continue
        pairs_df = stage(
            pair_queues(salted_lookup(cell_legs_df, cells_df, ["cell"], "left_semi"))
        )
        pair_dfs.append(
            pairs_df.select("cell.*", lit(gap).alias("gap"), "out_leg", "in_leg")
        )
        paired_legs_df = pairs_df.select(
            "cell.block", explode(array("out_leg", "in_leg")).alias("leg")
        )
        unpaired_df = stage(
            unpaired_df.join(paired_legs_df, ["block", "leg"], "left_anti")
        )
    return pair_dfs
