"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given distance if and only if their Hamming balls of half that radius
intersect. Each distinct fingerprint emits the variants in its half-radius ball, and fingerprints
that share a variant are connected. Fingerprints are deduplicated first, so the number per variant
is bounded by the ball size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import map_column
from ledgerloom.llm.columns import hex64, id_sort_key, null_to_empty
from ledgerloom.llm.shingles import shingle_hashes
from ledgerloom.llm.tables import read_documents
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.keyed import first_per_key
from ledgerloom.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
EDGES_PER_SHARD = 500_000

_FINGERPRINT_BITS = 64


def compute_simhashes(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *extra_cols: Column
) -> DataFrame:
    """Return each row's ``doc_id``, exact-match ``text_hash`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the text's shingle hashes, so ties resolve to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(_majority_bits(*shingle_hashes(texts, shingle_words), len(texts)))
        ]

    hashed_docs = docs.select(
        "doc_id", "text", xxhash64("text").alias("text_hash"), *extra_cols
    )
    return map_column(
        hashed_docs,
        "text",
        compute_fingerprints,
        "fingerprint long",
        hashed_docs.drop("text").columns,
    )


def build_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build ``(fingerprint, hub)`` edges with the same connectivity as all near-duplicate pairs.

    The fingerprints must be distinct. Those that share a variant are connected to a single hub
    rather than pairwise. For an odd ``max_distance``, the hub must lie within the rounded-down half
    radius of the variant, which keeps it within ``max_distance`` of all of them.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = fingerprints.select(
        "fingerprint", explode(lit(_hamming_ball_masks(outer_radius))).alias("flip")
    )
    variants = flip_masks.select(
        col("fingerprint").bitwiseXOR(col("flip")).alias("variant"), "flip"
    )
    fingerprint = col("variant").bitwiseXOR(col("flip"))
    hub = F.min(when(bit_count("flip") <= inner_radius, fingerprint)).over(
        Window.partitionBy("variant")
    )
    candidate_edges = variants.select(
        fingerprint.alias("fingerprint"), hub.alias("hub")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("hub")))
    return candidate_edges.filter(distance.between(1, max_distance)).distinct()


def contract_edges(
    links: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Shorten paths in the graph from ``build_near_duplicate_edges``, preserving connectivity.

    Edges are partitioned by hub into shards of about ``edges_per_shard``; a hub's edge count is
    bounded by the Hamming ball size. Each connected component within a shard is contracted to a
    star, which saves most of the distributed iterations needed for large near-duplicate groups.
    """
    links = stage(links)
    shard = pmod(xxhash64("hub"), lit(links.count() // edges_per_shard + 1))
    return links.groupBy(shard).applyInArrow(
        _contract_to_stars, "fingerprint long, hub long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Compute SimHashes and add ``component_id``, the minimum id in each near-duplicate component.

    The full text is hashed regardless of length. Null and blank texts have fingerprint zero and are
    matched like any other. Each input row produces one output row, including duplicates and rows
    with null ids; a component with only null ids gets a null id. Empty input produces empty output.
    """
    return _with_components(stage(compute_simhashes(docs, shingle_words)), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Line deduplication reduces a near duplicate to its edits, which no longer match anything. To
    handle this, pass the unmodified documents as ``originals``. A row then also gets the fingerprint
    of the original with the same id, provided the original contains all of its lines, and is kept
    only if it ranks first in both groups. Originals without a matching row are ignored.
    """
    if originals is None:
        groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    else:
        groups = _with_components(
            _simhashes_with_originals(docs, originals, shingle_words), max_distance
        )
    key_cols = ["id", "text_hash"]
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    groups = groups.withColumn("id", id_sort_key())
    candidate_keys = (
        groups.filter(has_min_id)
        .groupBy("fingerprint")
        .agg(F.min(struct(*key_cols)).alias("key"))
    )
    retained_keys = candidate_keys.select("key.*").join(
        groups.filter(~has_min_id), key_cols, "left_anti"
    )
    keyed_docs = docs.select(id_sort_key(), xxhash64("text"), struct("*")).toDF(
        *key_cols, "row"
    )
    # The deduplication and the join use the same key, so the texts are shuffled only once.
    return (
        keyed_docs.dropDuplicates(key_cols)
        .join(retained_keys, key_cols, "left_semi")
        .select("row.*")
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, source))
    return groups.select(
        "doc_id", hex64("fingerprint").alias("fingerprint"), "component_id"
    )


def _simhashes_with_originals(
    docs: DataFrame, originals: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute SimHashes, adding a row with the original's fingerprint wherever it differs."""
    lines = array_remove(split(null_to_empty("text"), "\n"), "")
    line_hashes = transform(lines, lambda line: F.hash(line)).alias("lines")
    simhashes = stage(compute_simhashes(docs, shingle_words, line_hashes))
    original_simhashes = first_per_key(
        compute_simhashes(originals, shingle_words, line_hashes),
        ["doc_id"],
        ["text_hash"],
    )
    joined = lookup(
        simhashes,
        original_simhashes.select("doc_id", struct("*").alias("was")),
        ["doc_id"],
    )
    is_line_subset = size(array_except("lines", "was.lines")) == 0
    changed = joined.filter(
        is_line_subset & (col("fingerprint") != col("was.fingerprint"))
    )
    extra_simhashes = stage(changed.select("doc_id", "text_hash", "was.fingerprint"))
    return simhashes.drop("lines").unionByName(extra_simhashes)


def _with_components(simhashes: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = stage(
        simhashes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = contract_edges(build_near_duplicate_edges(fingerprints, max_distance))
    nodes = connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes_with_ids = stage(nodes.join(fingerprints, "fingerprint"))
    min_ids = nodes_with_ids.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    relabelled = lookup(nodes_with_ids, min_ids, ["component"]).select(
        "fingerprint", "least_id"
    )
    labels = fingerprints.join(relabelled, "fingerprint", "left").select(
        "fingerprint", coalesce("least_id", "first_id").alias("component_id")
    )
    return salted_lookup(simhashes, labels, ["fingerprint"]).select(
        *simhashes.columns, "component_id"
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Map each fingerprint to a hub, the minimum fingerprint in its connected component."""
    fingerprints = np.concatenate(
        [links[name].to_numpy() for name in ("fingerprint", "hub")]
    )
    nodes, endpoints = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"fingerprint": nodes, "hub": nodes[parent]})


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for n in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _majority_bits(
    row_idx: np.ndarray, hashes: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute each row's bitwise majority by multiplying per-byte histograms by a bit table."""
    byte_values = np.arange(256, dtype=np.uint8)[:, None]
    bit_table = np.unpackbits(byte_values, axis=1, bitorder="little").astype(float)
    bin_offsets = row_idx * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=num_rows * 256).reshape(num_rows, 256)
        @ bit_table
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    is_majority = (
        2 * np.hstack(bit_counts) > np.bincount(row_idx, minlength=num_rows)[:, None]
    )
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()
