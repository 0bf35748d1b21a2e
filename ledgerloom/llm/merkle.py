"""A Merkle manifest of a dataset: one root hash over all rows, and a short inclusion proof per row.

The rows of each group, such as a language, form a tree, and the group roots form a top-level tree.
Trees are split into aligned *blocks* of a few levels, which tasks build in parallel and store in
van Emde Boas order. The roots of one *tier* of blocks are the bottom nodes of the next. Proofs are
propagated down tier by tier, so a task holds one block at a time regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import to_flat_bytes, from_flat_bytes, lengths_to_offsets
from ledgerloom.llm.merkle_blocks import DIGEST_BYTES, Block, as_digests, tree_height
from ledgerloom.llm.tables import stage_and_clean_shuffle
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.sequence import with_row_number
from ledgerloom.sources.scratch import stage

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8
BLOCK_HEIGHT = 4

# Id of the top-level tree over the group roots. Per-group trees are numbered from 0.
_TOP_TREE_ID = -1
_BLOCK_KEY = ["tree", "tier", "block"]
_BLOCK_SCHEMA = (
    "tree long, tier long, block long, blocks long, arity long, height long, width long, "
    "digest binary, nodes binary"
)
_PROOF_TYPE = "array<struct<left string, right string>>"


@dataclass(frozen=True)
class Manifest:
    """The ``leaves``, each with its ``tree`` and ``position``, and the ``blocks`` above them."""

    leaves: DataFrame
    blocks: DataFrame

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Manifest:
        """Load a saved manifest. The source rows are not required."""
        return Manifest(
            *(spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "blocks"))
        )

    def save(self, folder: str) -> None:
        """Write the manifest as two new Parquet tables."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.blocks.write.parquet(f"{folder}/blocks")

    def root(self) -> str | None:
        """Return the hex root digest of the dataset, or None if it is empty."""
        return self._top["root"]

    def with_proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """Add the group's ``subroot``, the ``root`` and a ``proof`` to ``leaves`` (default: all).

        A proof has one step per level from the leaf up, with the hex digests of the ``left`` and
        ``right`` siblings. The three columns overwrite existing columns of the same name.
        """
        block_proofs = self.blocks.filter(col("tier") == self._top["tier"]).select(
            *_BLOCK_KEY,
            lit(None).cast("string").alias("subroot"),
            array().cast(_PROOF_TYPE).alias("proof"),
        )
        for tier in range(self._top["tier"], 0, -1):
            block_proofs = block_proofs.unionByName(
                stage(self._above_children(tier, block_proofs))
            )
        leaf_proofs = self._proved(
            self.leaves if leaves is None else leaves, 0, block_proofs
        )
        return leaf_proofs.withColumn("root", lit(self.root()).cast("string"))

    @cached_property
    def _top(self) -> Row:
        """The ``tier``, ``span`` and ``root`` of the root block."""
        root_block = self.blocks.filter(col("parent").isNull())
        rows = root_block.select(
            "tier", "span", _to_hex("digest").alias("root")
        ).collect()
        return rows[0] if rows else Row(tier=0, span=1, root=None)

    def _above_children(self, tier: int, block_proofs: DataFrame) -> DataFrame:
        """Return the ``subroot`` and ``proof`` of each block whose parent is in this tier."""
        children = self.blocks.filter(col("parent.tier") == tier).select(
            "parent.tree",
            "parent.position",
            struct(*_BLOCK_KEY).alias("child"),
            "digest",
        )
        child_root = when(col("child.tree") != _TOP_TREE_ID, _to_hex("digest"))
        subroot = coalesce("subroot", child_root).alias("subroot")
        return self._proved(children, tier, block_proofs).select(
            "child.*", subroot, "proof"
        )

    def _proved(
        self, nodes: DataFrame, tier: int, block_proofs: DataFrame
    ) -> DataFrame:
        """Add proofs to a tier's bottom nodes from their in-block siblings and ``block_proofs``."""
        blocks = self.blocks.filter(col("tier") == tier).join(block_proofs, _BLOCK_KEY)
        nodes = nodes.drop("subroot", "proof")
        key = ["tree", "block"]
        keyed_nodes = nodes.select(
            "tree", _int_divide("position", self._top["span"]), struct("*")
        )
        cogrouped = (
            keyed_nodes.toDF(*key, "node").groupBy(key).cogroup(blocks.groupBy(key))
        )
        proof_schema = StructType.fromDDL(f"subroot string, proof {_PROOF_TYPE}")
        schema = StructType([*nodes.schema, *proof_schema]).toNullable()
        return cogrouped.applyInArrow(_build_proofs, schema)


def leaf_digest(values: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Return the hex SHA-256 of the values, each as ``<UTF-8 size>:<text>``, or ``-`` if null."""
    texts = (
        (col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    )
    length_prefixed = (concat(octet_length(text), lit(":"), text) for text in texts)
    return sha2(concat(*(coalesce(text, lit("-")) for text in length_prefixed)), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    key: str = "doc_id",
    keep: Sequence[Column | str] = (),
    arity: int = ARITY,
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Hash each row's full ``fields`` once, and build the Merkle trees from those digests only.

    Leaves are sorted by ``key`` within their ``group``, and groups by value, both ascending with
    nulls first and strings compared bytewise. Ties are broken by digest, and duplicate rows each
    get a leaf. Every ``arity`` consecutive nodes are hashed into a parent until one remains, so a
    single leaf is its group's root. Empty input gives an empty manifest. ``block_height`` does not
    affect any digest.

    The manifest's leaves contain the key, the group, the digest as ``leaf``, and the ``keep``
    columns. ``leaf``, ``tree`` and ``position`` overwrite columns of the same name.
    """
    if arity < 2 or block_height < 1:
        raise ValueError(
            "a tree needs an arity of at least 2, and blocks of at least one level"
        )
    hashed = df.select(
        struct(col(group).alias("value")).alias("group"),
        col(key).alias("key"),
        unhex(leaf_digest(fields)).alias("digest"),
        struct(*dict.fromkeys([key, group]), *keep).alias("row"),
    )
    numbered = with_row_number(stage(hashed), ["group", "key", "digest"])
    extents = numbered.groupBy("group").agg(
        F.min("number").alias("first"), count("*").alias("n")
    )
    groups = with_row_number(stage(extents), ["group"]).withColumn(
        "tree", col("number") - 1
    )
    trees = stage(groups.drop("number"))
    leaves = salted_lookup(numbered, trees, ["group"], spread_by="number").withColumn(
        "position", col("number") - col("first")
    )

    tree_count, max_width = trees.agg(count("*"), F.max("n")).first()
    tiers = _build_tiers(leaves, max_width or 0, 0, arity, block_height)
    subroots = union_all(tiers).filter(col("parent.tree") == _TOP_TREE_ID)
    top_leaves = subroots.select(
        "parent.*", "digest", lit(tree_count).cast("long").alias("n")
    )
    tiers += _build_tiers(top_leaves, tree_count, len(tiers), arity, block_height)

    row = col("row").withField("leaf", _to_hex("digest"))
    row = row.withField("tree", col("tree")).withField("position", col("position"))
    return Manifest(leaves.select(row.alias("row")).select("row.*"), union_all(tiers))


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf digest and its proof. Only the original leaf reproduces it."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["left"], node, step["right"]), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the hex SHA-256 of all siblings in a proof, ordered bottom-up and left to right."""
    steps = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(steps, ""), 256)


def verify_copies(docs: DataFrame, copy_col: str) -> DataFrame:
    """Build the documents' manifest and verify the copied text in ``copy_col`` against it.

    Returns each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the
    ``folded_root`` recomputed from the copy, and ``verified``, which is true if the roots match.
    """
    copy_digest = leaf_digest(
        [copy_col if name == "text" else name for name in DOCUMENT_FIELDS]
    )
    leaf_proofs = build_manifest(docs, keep=[copy_digest.alias("copy")]).with_proofs()
    recomputed = leaf_proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest().alias("proof_sha256"),
        folded_root("copy").alias("folded_root"),
    )
    return recomputed.withColumn("verified", col("folded_root") == col("root"))


def _build_tiers(
    nodes: DataFrame, max_width: int, first_tier: int, arity: int, height: int
) -> list[DataFrame]:
    """Build blocks tier by tier from digests with a ``tree``, ``position`` and tree width ``n``.

    A block's ``parent`` locates its root in the next tier or, for a group root, in the top tree.
    """
    span, tiers = arity**height, []
    end_tier = first_tier + max(tree_height(span, max_width), 1)
    for tier in range(first_tier, end_tier):
        leaves = nodes.select(
            "tree", lit(tier).alias("tier"), "position", "n", "digest"
        )
        grouped = leaves.groupBy("tree", _int_divide("position", span))
        blocks = grouped.applyInArrow(
            lambda table: _build_block(table, arity, height), _BLOCK_SCHEMA
        )
        next_tier_parent = _place(col("tree"), tier + 1, col("block"))
        parent = when(col("blocks") > 1, next_tier_parent).when(
            col("tree") != _TOP_TREE_ID, _place(_TOP_TREE_ID, end_tier, col("tree"))
        )
        tiers.append(
            stage_and_clean_shuffle(
                blocks.withColumns({"parent": parent, "span": lit(span)})
            )
        )
        non_root_blocks = tiers[-1].filter(col("blocks") > 1)
        nodes = non_root_blocks.select("parent.*", "digest", col("blocks").alias("n"))
    return tiers


def _place(tree: Column | int, tier: int, position: Column) -> Column:
    fields = {"tree": tree, "tier": tier, "position": position}
    return struct(
        *(lit(value).cast("long").alias(name) for name, value in fields.items())
    )


def _to_hex(col_name: str) -> Column:
    return lower(F.hex(col_name))


def _int_divide(col_name: str, divisor: Column | int) -> Column:
    return call_function("div", col(col_name), lit(divisor))


def _build_block(leaves: pa.Table, arity: int, full_height: int) -> pa.Table:
    """Build one block. Only a tree's last tier, a single block, can be below ``full_height``."""
    leaves = leaves.sort_by("position")
    span = arity**full_height
    first_leaf = leaves.slice(0, 1).to_pylist()[0]
    height = min(tree_height(arity, first_leaf["n"]), full_height)
    block = Block.over(
        as_digests(to_flat_bytes(leaves["digest"].combine_chunks())[0]), arity, height
    )
    row = {
        "tree": first_leaf["tree"],
        "tier": first_leaf["tier"],
        "block": first_leaf["position"] // span,
        "blocks": -(-first_leaf["n"] // span),
        "arity": arity,
        "height": height,
        "width": block.width,
        "digest": block.root,
        "nodes": block.nodes.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _build_proofs(wanted: pa.Table, stored: pa.Table) -> pa.Table:
    """Build proofs for a block's requested bottom nodes: in-block steps, then the block's proof."""
    nodes = pa.Table.from_struct_array(wanted["node"].combine_chunks())
    (row,) = stored.drop_columns("proof").to_pylist()
    block = Block(row["arity"], row["height"], row["width"], as_digests(row["nodes"]))
    siblings, counts = block.siblings(nodes["position"].to_numpy() % row["span"])

    hex_digits = np.frombuffer(siblings.tobytes().hex().encode(), np.uint8)
    sides = from_flat_bytes(
        hex_digits, 2 * DIGEST_BYTES * lengths_to_offsets(counts.ravel())
    ).view(pa.string())
    block_proof = stored["proof"][0].values
    local_steps = pa.StructArray.from_arrays(
        [sides[::2], sides[1::2]], fields=list(block_proof.type)
    )
    local_idx = np.arange(len(local_steps)).reshape(len(nodes), block.height)
    shared_idx = np.tile(
        len(local_steps) + np.arange(len(block_proof)), (len(nodes), 1)
    )
    steps = pa.concat_arrays([local_steps, block_proof]).take(
        np.hstack([local_idx, shared_idx]).ravel()
    )
    offsets = np.arange(len(nodes) + 1, dtype=np.int32) * (
        block.height + len(block_proof)
    )
    subroot = pa.repeat(stored["subroot"][0], len(nodes))
    proof = pa.ListArray.from_arrays(offsets, steps)
    return nodes.append_column("subroot", subroot).append_column("proof", proof)
