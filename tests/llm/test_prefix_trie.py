"""Test the prefix trie against a nested-dictionary reference. All conversations are synthetic."""

import random
from collections import defaultdict
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from ledgerloom.llm.perfect_hash import PerfectHash
from ledgerloom.llm.prefix_trie import DIGEST_COLUMNS, build_trie, turns_to_steps
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, make_turns_df
from tests.support.compare import sort_rows, rows


@dataclass
class Node:
    depth: int = 0
    size: int = 0
    parent: "Node | None" = None
    members: list = field(default_factory=list)
    ends: list = field(default_factory=list)
    children: dict = field(default_factory=dict)
    leaves: int = 0
    saved: int = 0


def in_order(turns):
    """Return each conversation's ``(role, text)`` pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns_by_conv.items()
    }


def reference_trie(conversations):
    nodes = [Node()]
    for conv_id in sorted(conversations, key=lambda key: (key is None, key)):
        path = [nodes[0]]
        for message in conversations[conv_id]:
            if message not in path[-1].children:
                nodes.append(Node(len(path), len(message[1].encode()), path[-1]))
                path[-1].children[message] = nodes[-1]
            path.append(path[-1].children[message])
        for node in path:
            node.members.append(conv_id)
        path[-1].ends += [] if conv_id is None else [str(conv_id)]
    for node in reversed(nodes if conversations else []):
        children, count = node.children.values(), len(node.members)
        node.leaves = sum(child.leaves for child in children) or 1
        node.saved = sum(child.saved for child in children) + (count - 1) * node.size
        position = node.members[0], node.depth, node.parent and node.parent.members[0]
        digest = sha256(",".join(node.ends).encode()).hexdigest()
        yield *position, count, len(children), node.leaves, node.saved, digest


def collect_trie_nodes(trie):
    return rows(trie.with_ends_sha256().drop(*DIGEST_COLUMNS))


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(count):
    digests = np.column_stack([np.arange(count) // 7, -(np.arange(count) % 7)])
    table = PerfectHash(np.concatenate([digests, digests[::2]]))
    assert sorted(table.slots(digests)) == list(range(count)) and len(table) == count
    for unknown_key in range(1, 20):
        with pytest.raises(KeyError):
            table.slots(np.array([[0, unknown_key]]))


def test_small_trie_has_expected_nodes(spark):
    conversations = {
        9: ["hi there", "a"],
        10: ["hi there", "a"],
        4: ["hi there", "b"],
        7: ["hi there"],
    }
    turns = [
        (n, turn, "user", text)
        for n, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    steps = turns_to_steps(
        make_turns_df(spark, turns), tokens=F.size(split("text", " "))
    )
    trie = build_trie(steps, spark.range(3, 5).toDF("conv_id"))
    assert rows(trie.nodes.drop(*DIGEST_COLUMNS)) == [
        (3, 0, None, 5, 1, 2, 7),
        (4, 1, 3, 4, 2, 2, 7),
        (4, 2, 4, 1, 0, 1, 0),
        (9, 2, 4, 2, 0, 1, 1),
    ]
    depths_df = trie.ends.join(trie.nodes.drop("conv_id"), DIGEST_COLUMNS)
    assert rows(depths_df, "conv_id", "depth") == [
        (3, 0),
        (4, 2),
        (7, 1),
        (9, 2),
        (10, 2),
    ]


def test_edge_case_skewed_and_long_conversations_across_shards_and_bands(spread_spark):
    rng = random.Random(11)
    turns = [
        (
            n * 997,
            rng.choice([turn, turn, turn, None, 0]),
            rng.choice("uuuua"),
            rng.choice("xxxxé"),
        )
        for n in range(-40, 160)
        for turn in range(rng.randrange(9))
    ]
    turns += [(n * 1013 + 1, turn, "u", "x") for n in range(100) for turn in range(3)]
    turns += [
        (n, turn, "u", "x")
        for n, length in ((2, 90), (3, 61), (None, 7))
        for turn in range(length)
    ]
    turns += [
        (n, 0, None, text)
        for n in (5, 6)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    ]
    turns += [
        (7, 0, "ab", "c"),
        (8, 0, "a", "bc"),
        (9, 0, None, ""),
        (10, 0, "", None),
        *turns[:9],
    ]
    turns_df = make_turns_df(
        spread_spark, turns, ["depth", "tokens", "tie", "count", "member"]
    )
    trie = build_trie(turns_to_steps(turns_df), shard_rows=100, band_depth=3)
    assert collect_trie_nodes(trie) == sort_rows(reference_trie(in_order(turns)))


def test_empty_input_produces_no_nodes(spark):
    assert (
        collect_trie_nodes(build_trie(turns_to_steps(make_turns_df(spark, [])))) == []
    )
