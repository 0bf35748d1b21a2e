"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import simhash
from ledgerloom.llm.shingles import xxh64
from ledgerloom.operators.graph import connected_components
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored, make_texts_df
from tests.support.compare import sort_rows, rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Map each key to the smallest key in its connected component for the given Hamming radius."""
    components = {}
    for start in sorted(fingerprints):
        frontier = [] if start in components else [start]
        while frontier:
            components.update(dict.fromkeys(frontier, start))
            frontier_values = {fingerprints[key] for key in frontier}
            frontier = [
                key
                for key, value in fingerprints.items()
                if key not in components
                and any(
                    ((value ^ other) % 2**64).bit_count() <= radius
                    for other in frontier_values
                )
            ]
    return components


def test_xxh64_matches_reference_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 400, dtype=np.uint8)
    starts = np.arange(200)
    expected = [xxhash.xxh64_intdigest(data[n : 2 * n], 42) for n in starts]
    assert xxh64(data, starts, 2 * starts).tolist() == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_near_duplicate_edges_match_all_pairs_components(spark, radius):
    rng = random.Random(radius)
    values = [0, -1]
    for _ in range(150):
        bit_masks = rng.sample(
            [-(2**63), *(1 << bit for bit in range(63))], rng.randint(1, 4)
        )
        values.append(rng.choice(values) ^ sum(bit_masks))
    distinct_df = spark.createDataFrame(
        [(value,) for value in set(values)], "fingerprint long"
    )
    actual = dict(
        rows(
            connected_components(
                simhash.build_near_duplicate_edges(distinct_df, radius)
            )
        )
    )
    expected = reference_components({value: value for value in values}, radius)
    assert {value: actual.get(value, value) for value in values} == expected


def test_sample_components_match_reference(spark, sample):
    fingerprints = {
        n: plain_fingerprint(t)
        for n, t in stored(sample, "documents", "doc_id", "text")
    }
    components = reference_components(fingerprints, 2)
    expected = [(n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints]
    assert rows(simhash.simhash_components(spark, sample)) == sort_rows(expected)


def test_groups_edge_case_rows_and_large_near_duplicate_cluster(spread_spark):
    near_duplicates = [f"{generate_text(1, 600)} {n}" for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        *near_duplicates,
        generate_text(2, 200_000),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_components(fingerprints, 2)
    docs = [
        *enumerate(texts),
        (4, texts[4]),
        (None, texts[4]),
        (None, "only without an id"),
    ]
    docs_df = make_texts_df(
        spread_spark, docs, ["fingerprint", "text_hash", "component_id"]
    )
    groups = rows(
        simhash.find_near_duplicate_groups(docs_df),
        "doc_id",
        "component_id",
        "fingerprint",
    )
    expected = [*components.items(), (4, 4), (None, 4), (None, None)]
    assert [row[:2] for row in groups] == sort_rows(expected)
    assert {n: value % 2**64 for n, _, value in groups if n is not None} == fingerprints
    assert components[2] == 0 and components[len(EDGE_CASE_TEXTS)] == 4
    assert len(set(components.values())) < len(set(fingerprints.values()))


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    docs = [
        (5, first),
        (2, first.upper()),
        (2, first.upper()),
        (2, second),
        (None, third),
        (9, None),
    ]
    deduped_df = simhash.drop_near_duplicates(
        make_texts_df(spark, docs, ["key", "row"])
    )
    assert deduped_df.columns == ["doc_id", "text", "key", "row"]
    assert rows(deduped_df, "doc_id", "text") == sort_rows(docs[2:])


def test_drop_near_duplicates_handles_empty_input(spark):
    assert rows(simhash.drop_near_duplicates(make_texts_df(spark, []))) == []


@pytest.mark.parametrize("shard_links", [60, simhash.EDGES_PER_SHARD])
def test_edge_contraction_preserves_components(spark, shard_links):
    nodes = [n * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for n in range(200)]
    chains = nodes[:170], nodes[170:198], nodes[198:]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    edges_df = spark.createDataFrame(pairs, "fingerprint long, hub long")
    expected = {node: min(chain) for chain in chains for node in chain}

    contracted_df = simhash.contract_edges(edges_df, shard_links)
    assert dict(rows(connected_components(contracted_df))) == expected
    assert (set(rows(contracted_df)) == set(expected.items())) == (
        shard_links > len(pairs)
    )
    assert rows(simhash.contract_edges(edges_df.limit(0), shard_links)) == []
