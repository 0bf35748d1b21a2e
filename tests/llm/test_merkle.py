"""Test the Merkle manifest against a reference that hashes digests level by level."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit, lower

from ledgerloom.llm import merkle
from ledgerloom.llm.merkle_blocks import Block, node_address, as_digests, node_count
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support.compare import sort_rows, rows


def sha256_hex(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof as (left, right) siblings per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            start = node_index - node_index % arity
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes = [sha256_hex(*nodes[n : n + arity]) for n in range(0, len(nodes), arity)]
        span *= arity
    return nodes[0], proofs


def reference_manifest(docs, arity=merkle.ARITY):
    """Yield each document with its leaf hash, subroot, proof and root."""
    docs_by_lang = defaultdict(list)
    for doc in sorted(
        docs,
        key=lambda row: (row[0] is not None, row[0] or 0, reference_leaf_hash(*row)),
    ):
        docs_by_lang[doc[2] is not None, (doc[2] or "").encode()].append(doc)
    groups = [docs_by_lang[lang] for lang in sorted(docs_by_lang)]
    subtrees = [
        reference_tree([reference_leaf_hash(*doc) for doc in group], arity)
        for group in groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs, strict=True
    ):
        for doc, proof in zip(group, proofs, strict=True):
            yield doc, reference_leaf_hash(*doc), subroot, proof + subroot_proof, root


def reference_verification(docs, get_copy_text):
    for doc, leaf, subroot, proof, root in reference_manifest(docs):
        node = reference_leaf_hash(doc[0], get_copy_text(*doc[:2]), *doc[2:])
        for left, right in proof:
            node = sha256_hex(left, node, right)
        yield doc[0], leaf, subroot, root, sha256_hex(
            *map("".join, proof)
        ), node, node == root


def test_four_level_binary_tree_uses_van_emde_boas_layout():
    assert [
        node_address(2, 4, depth, np.arange(2**depth)).tolist() for depth in range(4)
    ] == [
        [0],
        [1, 2],
        [3, 6, 9, 12],
        [4, 5, 7, 8, 10, 11, 13, 14],
    ]


@pytest.mark.parametrize(("arity", "levels"), [(2, 1), (2, 11), (3, 6), (8, 5)])
def test_every_address_is_used_once(arity, levels):
    addresses = [
        node_address(arity, levels, depth, np.arange(arity**depth))
        for depth in range(levels)
    ]
    assert sorted(np.concatenate(addresses)) == list(range(node_count(arity, levels)))


@pytest.mark.parametrize(
    ("width", "height"), [(1, 0), (8, 1), (9, 2), (65, 3), (4096, 4)]
)
def test_block_root_and_siblings_match_reference(width, height):
    leaves = [sha256_hex(str(n)) for n in range(width)]
    block = Block.over(as_digests(bytes.fromhex("".join(leaves))), 8, height)
    root, proofs = reference_tree(leaves, 8)
    siblings, counts = block.siblings(np.arange(width))
    expected_siblings = [side for proof in proofs for step in proof for side in step]
    assert (block.root.hex(), siblings.tobytes().hex()) == (
        root,
        "".join(expected_siblings),
    )
    assert counts.ravel().tolist() == [len(side) // 64 for side in expected_siblings]


def test_saved_multi_tier_manifest_returns_proofs_for_edge_case_rows(spread_spark, out):
    rng = random.Random(12)
    langs = ["hot"] * 83 + [None] * 9 + [""] * 10 + ["￿", "𝔘", "é", *"aabcdefZ"]
    texts = [*EDGE_CASE_TEXTS, "-", generate_text(1, 100_000)]
    docs = [
        (
            rng.choice([None, 5, n, n, -n]),
            texts.pop() if texts else "x",
            lang,
            None,
            n or None,
        )
        for n, lang in enumerate(langs)
    ]
    docs += [docs[0], docs[20], (None, None, None, None, None)]
    conflicting_cols = {
        name: lit("unrelated") for name in ("group", "key", "digest", "tree", "proof")
    }
    df = spread_spark.createDataFrame(docs, DOCUMENT_SCHEMA).withColumns(
        conflicting_cols
    )
    merkle.build_manifest(
        df, keep=list(conflicting_cols), arity=3, block_height=2
    ).save(out)

    manifest = merkle.Manifest.load(spread_spark, out)
    expected = [
        (doc[0], *rest, "unrelated") for doc, *rest in reference_manifest(docs, arity=3)
    ]
    assert manifest.root() == expected[0][4] and manifest.leaves.count() == len(docs)
    proofs_df = manifest.with_proofs(manifest.leaves.filter("leaf < 'e'"))
    actual = rows(proofs_df, "doc_id", "leaf", "subroot", "proof", "root", "digest")
    assert actual == sort_rows(row for row in expected if row[1] < "e")


@pytest.mark.parametrize("count", [0, 1, 70])
def test_only_unchanged_copies_pass_verification(spark, count):
    docs = [(n, ["same", "Other", None][n % 3], "en", "web", 4) for n in range(count)]
    df = spark.createDataFrame(docs, DOCUMENT_SCHEMA).withColumn("leaf", lower("text"))
    expected = (
        sort_rows(reference_verification(docs, lambda _, text: text and text.lower()))
        if docs
        else []
    )
    assert rows(merkle.verify_copies(df, "leaf")) == expected
    assert [row[-1] for row in expected] == [n % 3 != 1 for n in range(count)]
