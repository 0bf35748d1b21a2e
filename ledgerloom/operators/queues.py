"""Distributed FIFO matching of two queues of any length, without iterating over them.

Each outgoing leg, in order, matches the first unmatched incoming leg on another account. The
queues are matched rank by rank until both legs of a rank are on the same account. That conflict
starts a *conflict interval*, in which the account's legs are matched, in order, with other
accounts' legs in the opposite queue. The interval ends at the first rank where the account has only
half of the legs since the conflict, which realigns the queues. The end ranks of all conflicts are
computed at once, then pointer doubling selects those that are not inside an earlier interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.sequence import (
    following,
    max_before,
    with_running_measures,
    position,
    previous,
)
from ledgerloom.sources.scratch import stage


def pair_queues(legs_df: DataFrame) -> DataFrame:
    """Match ``out_leg`` to ``in_leg`` per ``cell``, for legs with ``id``, ``account``, ``outgoing``."""
    queues_df = legs_df.select("cell", "outgoing", "id", "leg", "account")
    ranked_df = stage(
        with_running_measures(
            queues_df, ["cell", "outgoing"], ["id", "leg"], rank=position()
        )
    )
    intervals_df = _select_non_overlapping_conflicts(
        stage(_find_conflicts(ranked_df))
    ).select(
        "cell",
        col("start").alias("rank"),
        struct("start", "end", "account").alias("opens"),
    )
    annotated_df = ranked_df.join(intervals_df, ["cell", "rank"], "left")
    annotated_df = with_running_measures(
        annotated_df, ["cell", "outgoing"], ["rank"], opened=previous(col("opens"))
    )

    # Match legs in order within each ``lane``: one aligned rank, or one direction of an interval.
    interval = coalesce("opens", "opened")
    in_interval = col("rank") <= interval["end"]
    is_from_conflict_account = (col("account") == interval["account"]) == col(
        "outgoing"
    )
    lanes_df = annotated_df.withColumns(
        {
            "lane": when(in_interval, interval["start"]).otherwise(col("rank")),
            "direction": when(in_interval, is_from_conflict_account).otherwise(True),
        }
    )
    lane_keys = ["cell", "lane", "direction"]
    numbered_df = with_running_measures(
        lanes_df, [*lane_keys, "outgoing"], ["rank"], turn=position()
    )
    pairs_df = numbered_df.groupBy(*lane_keys, "turn").agg(
        F.max(when(col("outgoing"), col("leg"))).alias("out_leg"),
        F.max(when(~col("outgoing"), col("leg"))).alias("in_leg"),
    )
    return pairs_df.select("cell", "out_leg", "in_leg").dropna()


def _find_conflicts(ranked_df: DataFrame) -> DataFrame:
    """Return each conflict's ``account`` and the ``start`` and ``end`` rank of its candidate interval.

    For each account, ``level`` is the rank minus the running count of its legs. A conflict lowers
    it by one, a rank without the account raises it by one, and an interval ends on returning to
    its starting level. Starts and ends can therefore be matched per level, like balanced brackets.
    """
    keys = ["cell", "account"]
    levels_df = with_running_measures(
        ranked_df.select(*keys, "rank"),
        keys,
        ["rank"],
        step=position(),
        upto=following(col("rank")),
    ).withColumn("level", col("rank") - col("step"))
    levels_df = with_running_measures(
        levels_df, keys, ["step"], peak=max_before(col("level"))
    )

    starts_df = levels_df.filter(col("upto") == col("rank")).select(
        *keys, "level", "step", col("rank").alias("start")
    )
    max_closed_level = least(col("upto") - col("step") - 1, greatest("peak", "level"))
    ends_df = (
        levels_df.filter(max_closed_level > col("level"))
        .select(
            *keys,
            "step",
            explode(sequence(col("level") + 1, max_closed_level)).alias("level"),
        )
        .withColumn("closes", col("level") + col("step"))
    )
    boundaries_df = union_all([starts_df, ends_df])
    matched_df = with_running_measures(
        boundaries_df, [*keys, "level"], ["step"], end=following(col("closes"))
    )
    return matched_df.filter(col("start").isNotNull()).select(*keys, "start", "end")


def _select_non_overlapping_conflicts(conflicts_df: DataFrame) -> DataFrame:
    """Select each cell's first conflict, then the first after its interval ends, and so on."""
    starts_df = conflicts_df.select(
        "cell", col("start").alias("at"), col("start").alias("begins")
    )
    ends_df = conflicts_df.select("cell", col("end").alias("at"), "start")
    sentinels_df = conflicts_df.select(
        "cell", lit(0).alias("at"), lit(0).alias("start")
    ).distinct()
    events_df = union_all([starts_df, ends_df, sentinels_df])
    order_by = ["at", asc_nulls_last("begins")]
    linked_df = with_running_measures(
        events_df, ["cell"], order_by, next=following(col("begins"))
    )
    pointers_df = stage(
        linked_df.filter(col("start").isNotNull()).select(
            "cell", "start", "next", (col("start") == 0).alias("taken")
        )
    )
    while not (
        frontier_df := pointers_df.filter(col("taken") & col("next").isNotNull())
    ).isEmpty():
        reached_df = frontier_df.select(
            "cell", col("next").alias("start"), lit(True).alias("hit")
        )
        successors_df = pointers_df.select(
            "cell", col("start").alias("next"), col("next").alias("further")
        )
        doubled_df = salted_lookup(pointers_df, successors_df, ["cell", "next"], "left")
        pointers_df = stage(
            doubled_df.join(reached_df, ["cell", "start"], "left").select(
                "cell",
                "start",
                col("further").alias("next"),
                coalesce("hit", "taken").alias("taken"),
            )
        )
    return conflicts_df.join(
        pointers_df.filter("taken"), ["cell", "start"], "left_semi"
    )
