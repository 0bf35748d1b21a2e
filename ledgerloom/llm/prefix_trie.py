"""Build a conversation prefix trie and measure the tokens saved by deduplicating shared prefixes.

Nodes are keyed by a 128-bit digest of their turns, so no text is shuffled. Conversations are
sharded by id, so even a prefix shared by all of them causes no skew. Each shard indexes its
distinct digests with a minimal perfect hash, scatters counts into flat arrays, and aggregates them
bottom-up through an array of parent slots. Once-per-node counts are attributed to the node's
smallest member (conversation id), so a node's partial counts can be summed across shards.

Long conversations are split into depth ranges (*bands*) that go to different shards. A band's first
node also appears in the band above, as a *stub* carrying the totals of all the bands below.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    raise_error,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.columns import id_sort_key, id_from_sort_key, null_to_empty
from ledgerloom.llm.digests import streamed_sha256
from ledgerloom.llm.perfect_hash import PerfectHash
from ledgerloom.llm.tables import stage_and_clean_shuffle
from ledgerloom.operators.joins import may_be_among, salted_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.sequence import (
    Measure,
    following,
    with_running_measures,
    position,
)
from ledgerloom.sources.scratch import stage

SHARD_ROWS = 250_000
BAND_DEPTH = 4096

# The 64-bit halves of the digests of a node, its parent and its last turn.
DIGEST_COLUMNS = ["high", "low"]
_PARENT_DIGEST_COLUMNS = ["parent_high", "parent_low"]
_TURN_DIGEST_COLUMNS = ["turn_high", "turn_low"]
_COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, *DIGEST_COLUMNS]
# Ids that differ only in this many low bits are concatenated into the same chunk.
_PIECE_BITS = 12


class Trie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal node's digest.

    Each node has ``DIGEST_COLUMNS``, a ``depth``, its smallest member as ``conv_id``, its parent's
    as ``parent_conv_id``, and member and child counts. ``n_leaves`` and ``saved_tokens`` cover its
    subtree, including the node itself: ``n_leaves`` counts the leaves, and ``saved_tokens`` sums
    ``tokens * (members - 1)`` over the nodes.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_ends_sha256(self) -> DataFrame:
        """Return the nodes with the SHA-256 of the sorted, comma-separated ids ending at each.

        Null ids are excluded. Ids are concatenated in small chunks, so any number may end at a node.
        """
        ids = sort_array(collect_list("conv_id")).cast("array<string>")
        chunks = (
            self.ends.dropna()
            .groupBy(*DIGEST_COLUMNS, shiftright("conv_id", _PIECE_BITS).alias("piece"))
            .agg(array_join(ids, ",").alias("ends_sha256"))
        )
        hashed = streamed_sha256(
            chunks, DIGEST_COLUMNS, "piece", ["ends_sha256"], separator=","
        )
        digest_or_default = coalesce("ends_sha256", sha2(lit(""), 256))
        return self.nodes.join(hashed, DIGEST_COLUMNS, "left").withColumn(
            "ends_sha256", digest_or_default
        )


def turns_to_steps(turns: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to steps for ``build_trie``.

    Each step has a ``conv_id``, a 1-based ``depth``, a digest of its full role and text, and a
    ``tokens`` count that defaults to the text's UTF-8 byte length. Turns are ordered by number
    (nulls first), then by role and text. Duplicate rows count as separate turns. Null roles and
    texts are treated as empty, null tokens as 0, and null ids as one conversation. Other columns
    are not read.
    """
    keys = ["conv_id", "turn"]
    content_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    duplicate_keys = stage(
        turns.select(keys).groupBy(keys).count().filter(col("count") > 1)
    )
    content_hash = sha2(
        concat_ws(":", octet_length(content_cols[0]), *content_cols), 256
    )
    hashed = turns.select(
        col("conv_id").cast("long"),
        "turn",
        # Keep the text as a tie-breaker only for turns whose number may be duplicated.
        when(may_be_among(duplicate_keys, keys), struct(*content_cols)).alias("tie"),
        *(
            xxhash64(lit(name), content_hash).alias(name)
            for name in _TURN_DIGEST_COLUMNS
        ),
        zeroifnull(octet_length("text") if tokens is None else tokens).alias("tokens"),
    )
    with_depth = with_running_measures(
        stage(hashed), ["conv_id"], ["turn", "tie", "tokens"], depth=position()
    )
    return with_depth.select(
        "conv_id", "depth", *_TURN_DIGEST_COLUMNS, col("tokens").cast("long")
    )


def build_trie(
    steps: DataFrame,
    conversations: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
    band_depth: int = BAND_DEPTH,
) -> Trie:
    """Build a trie from ``turns_to_steps`` output. The root (depth 0) contains all conversations.

    ``conversations`` may list additional ids that have no turns and end at the root. Null ids sort
    last. Without any conversations, the trie has no nodes. A digest collision fails the job rather
    than merging distinct prefixes. ``shard_rows`` and ``band_depth`` do not affect the result.
    """
    paths = stage_and_clean_shuffle(_paths(steps, conversations))
    rows = _with_subtree_contributions(paths).withColumn(
        "band", floor(col("depth") / band_depth)
    )
    row_count, max_depth = paths.agg(count("*"), F.max("depth")).first()
    if row_count and max_depth >= band_depth:
        rows = stage_and_clean_shuffle(rows)
        rows = union_all([rows, _build_band_stubs(rows)])

    num_buckets = max(
        math.ceil(row_count / shard_rows),
        steps.sparkSession.sparkContext.defaultParallelism,
    )
    shards = rows.groupBy("band", pmod(xxhash64("member"), lit(num_buckets)))
    schema = ", ".join(f"{name} long" for name in _NODE_COLUMNS)
    partial_nodes = shards.applyInArrow(
        lambda shard: _build_shard_nodes(shard, band_depth), schema
    )
    aggregates = (
        (F.sum if name in _COUNT_COLUMNS else F.min)(name).alias(name)
        for name in _NODE_COLUMNS[:-2]
    )
    ends = paths.filter("ends").select(
        id_from_sort_key("member").alias("conv_id"), *DIGEST_COLUMNS
    )
    ids = {name: id_from_sort_key(name) for name in ("conv_id", "parent_conv_id")}
    return Trie(
        partial_nodes.groupBy(DIGEST_COLUMNS)
        .agg(*aggregates)
        .withColumns(ids)
        .select(_NODE_COLUMNS),
        ends,
    )


def _paths(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per node and ``member``, with ``ends`` marking the member's terminal node.

    A node's digest is the XOR of its turns' digests, each hashed with its depth. Unlike a hash
    chain, this can be computed in parallel across the parts of a conversation.
    """
    depth_hashes = (
        xxhash64(col("depth").cast("long"), name).alias(name)
        for name in _TURN_DIGEST_COLUMNS
    )
    member = id_sort_key("conv_id").alias("member")
    turns = stage_and_clean_shuffle(
        steps.select(member, "depth", *depth_hashes, "tokens")
    )
    ids = turns.filter(col("depth") == 1).select("member")
    if conversations is not None:
        ids = ids.union(conversations.select(member)).distinct()

    def xor(local: Column, carry: Column) -> Column:
        return zeroifnull(local).bitwiseXOR(zeroifnull(carry))

    parent_digest = {
        name: Measure(col(turn), bit_xor, xor)
        for name, turn in zip(_PARENT_DIGEST_COLUMNS, _TURN_DIGEST_COLUMNS)
    }
    with_roots = union_all([turns, ids]).fillna(0)
    with_parents = with_running_measures(
        with_roots, ["member"], ["depth"], next=following(lit(1)), **parent_digest
    )
    node_digest = {
        name: col(a).bitwiseXOR(col(b))
        for name, a, b in zip(
            DIGEST_COLUMNS, _PARENT_DIGEST_COLUMNS, _TURN_DIGEST_COLUMNS
        )
    }
    return with_parents.withColumns({**node_digest, "ends": isnull("next")}).drop(
        "next", "turn_low"
    )


def _with_subtree_contributions(paths: DataFrame) -> DataFrame:
    """Add each node's smallest member (``first``) and each row's contribution to subtree totals.

    The shortest two prefixes with the same digest must differ in their last turn, so comparing
    last turns detects any collision.
    """
    collision_error = raise_error(
        "two different beginnings of conversations have the same digest"
    )
    nodes = paths.groupBy(DIGEST_COLUMNS).agg(
        when(F.min("turn_high") == F.max("turn_high"), F.min("member"))
        .otherwise(collision_error)
        .alias("first"),
        bool_and("ends").alias("is_leaf"),
        count("*").alias("members"),
    )
    shared_nodes = nodes.filter(col("members") > 1).drop("members")
    first_member = coalesce("first", "member")
    is_first = first_member == col("member")
    return salted_lookup(paths, shared_nodes, DIGEST_COLUMNS, "left").select(
        "member",
        col("depth").cast("long"),
        *DIGEST_COLUMNS,
        *_PARENT_DIGEST_COLUMNS,
        first_member.alias("first"),
        (is_first & coalesce("is_leaf", "ends")).cast("long").alias("n_leaves"),
        when(is_first, 0).otherwise(col("tokens")).alias("saved_tokens"),
    )


def _build_band_stubs(rows: DataFrame) -> DataFrame:
    """Copy each band's first row to the band above, with totals for its own and deeper bands."""
    sum_cols = ["n_leaves", "saved_tokens"]
    bands = (
        rows.filter(col("band") > 0)
        .groupBy("member", "band")
        .agg(
            F.min(
                struct("depth", *DIGEST_COLUMNS, *_PARENT_DIGEST_COLUMNS, "first")
            ).alias("top"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    bottom_up_window = Window.partitionBy("member").orderBy(desc("band"))
    running_totals = (
        F.sum(name).over(bottom_up_window).alias(name) for name in sum_cols
    )
    return bands.select(
        "member", (col("band") - 1).alias("band"), "top.*", *running_totals
    )


def _build_shard_nodes(shard: pa.Table, band_depth: int) -> pa.Table:
    """Build the nodes for one shard of a band, with partial counts from its conversations."""
    columns = {name: shard[name].to_numpy() for name in shard.column_names}
    digests, parent_digests = (
        np.column_stack([columns[n] for n in names])
        for names in (DIGEST_COLUMNS, _PARENT_DIGEST_COLUMNS)
    )
    hash_table = PerfectHash(digests)
    slots = hash_table.slots(digests)
    row_by_slot = np.empty(len(hash_table), np.int64)
    row_by_slot[slots] = np.arange(len(slots))

    depth = columns["depth"][row_by_slot]
    first_member = columns["first"][row_by_slot]
    level = depth - columns["band"][0] * band_depth
    parent_slots = np.full(len(hash_table), -1)
    parent_slots[level > 0] = hash_table.slots(parent_digests[row_by_slot[level > 0]])

    counts = {name: np.zeros(len(hash_table), np.int64) for name in _COUNT_COLUMNS}
    owned_slots = slots[columns["first"] == columns["member"]]
    np.add.at(counts["n_convs"], slots, 1)
    np.add.at(
        counts["n_children"], parent_slots[owned_slots[level[owned_slots] > 0]], 1
    )
    deepest_first = np.argsort(-level)
    *lower_levels, _ = np.split(
        deepest_first, np.flatnonzero(np.diff(level[deepest_first])) + 1
    )
    for name in ("n_leaves", "saved_tokens"):
        np.add.at(counts[name], slots, columns[name])
        for nodes in lower_levels:
            np.add.at(counts[name], parent_slots[nodes], counts[name][nodes])

    # Stubs are counted in their own band; only their parent is resolved here.
    is_counted = level < band_depth
    parent_first_member = pa.array(first_member[parent_slots], mask=level == 0)
    masked_counts = (counts[name] * is_counted for name in _COUNT_COLUMNS)
    return pa.table(
        [
            first_member,
            depth,
            parent_first_member,
            *masked_counts,
            *hash_table.digests.T,
        ],
        names=_NODE_COLUMNS,
    )
