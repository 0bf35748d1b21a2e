"""Tests for connected components, root finding and overlap groups against brute-force results."""

import random
from itertools import combinations

import pytest

from ledgerloom.operators.graph import find_roots, connected_components
from ledgerloom.operators.overlap import find_overlap_groups
from tests.support.compare import collect_as_dict, sort_rows, rows


def reference_components(edges):
    groups = {}
    for a, b in edges:
        if a != b:
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(700, 800)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)),
        (999, 999),
    ]
    result_df = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    assert collect_as_dict(result_df, "node", "component") == reference_components(
        edges
    )


def test_find_roots_follows_parent_links_across_arrow_batches(spark):
    rng = random.Random(2)
    expected = {}
    for tree, start_id in (("long", 2**60), ("short", -3)):
        nodes = [start_id + 3 * n for n in range(400 if tree == "long" else 10)]
        for index, node in enumerate(nodes):
            if index == 0 or rng.random() < 0.01:
                expected[tree, node] = (None, node, 0)
            else:
                parent = rng.choice(nodes[max(index - 3, 0) : index])
                _, root, depth = expected[tree, parent]
                expected[tree, node] = (parent, root, depth + 1)

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "32")
    links = [(*node, parent) for node, (parent, _, _) in expected.items()]
    result_df = find_roots(
        session.createDataFrame(links, "tree string, node long, parent long")
    )
    assert rows(result_df, "tree", "node", "parent", "root", "depth") == sort_rows(
        (*node, *ancestry) for node, ancestry in expected.items()
    )


@pytest.mark.parametrize("first_pivots", [2, 64])
def test_overlap_groups_are_exact_regardless_of_pivot_count(spark, first_pivots):
    rng = random.Random(3)
    tokens = {member: set(rng.sample(range(40), 6)) for member in range(40)}
    tokens.update({member: {100, 101, 102} for member in range(40, 70)})
    tokens.update({member: {200, 201, 300 + member // 2} for member in range(70, 100)})
    expected = reference_components(
        (a, b)
        for a, b in combinations(tokens, 2)
        if a % 7 != b % 7 and len(tokens[a] & tokens[b]) >= 3
    )
    token_rows = [
        (member, member % 7, token) for member in tokens for token in tokens[member]
    ]
    tokens_df = spark.createDataFrame(token_rows, "member int, family int, token int")
    assert (
        collect_as_dict(
            find_overlap_groups(tokens_df, 3, first_pivots), "node", "component"
        )
        == expected
    )
