"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    nullif,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.operators.joins import salted_lookup
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import ensure_known_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` (smallest member node).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count or collect a node's
    neighbours. Self-loops are ignored.
    """
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    graph = stage(oriented.where(col("high") != col("low")).distinct())
    while not _is_star_forest(graph):
        graph = stage(_small_star(ensure_known_size(_large_star(graph))))
    members = graph.select(col("high").alias("node"), col("low").alias("component"))
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to a forest given as ``tree``, ``node`` and ``parent``.

    Nodes are integers, unique within a ``tree``; a root's parent is null. Parents tend to be close
    to their children in node order, so paths are first resolved within batches of sorted rows.
    Only the nodes where paths cross a batch boundary then take part in pointer jumping.
    """
    local = stage(_resolve_roots_within_batches(nodes))
    boundary = (
        local.where(~col("settled"))
        .select("tree", col("root").alias("node"))
        .distinct()
    )
    pointers = stage(local.join(boundary, ["tree", "node"], "left_semi"))
    while not pointers.where(~col("settled")).isEmpty():
        pointers = stage(_jump_pointers(pointers, pointers))
    return _jump_pointers(local, pointers).drop("settled")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = salted_lookup(edges, _min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("points_down", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("points_down").alias("leaf"), count("*").alias("n")
    )
    return degrees.where((col("leaf") == 1) & (col("n") > 1)).isEmpty()


def _resolve_roots_within_batches(nodes: DataFrame) -> DataFrame:
    """Set ``root`` to the tree root if ``settled``, else the first ancestor outside the batch."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def resolve_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            node_keys = pd.MultiIndex.from_frame(batch[["tree", "node"]])
            parent_idx = node_keys.get_indexer(
                pd.MultiIndex.from_frame(batch[["tree", "above"]])
            )
            row_idx = np.arange(len(batch))
            ancestor_idx = np.where(parent_idx < 0, row_idx, parent_idx)
            depth = (ancestor_idx != row_idx).astype("int64")
            while (ancestor_idx[ancestor_idx] != ancestor_idx).any():
                depth = depth + depth[ancestor_idx]
                ancestor_idx = ancestor_idx[ancestor_idx]
            exits_batch = parent_idx[ancestor_idx] < 0
            root = batch["above"].to_numpy()[ancestor_idx]
            yield batch.assign(
                root=root, depth=depth + exits_batch, settled=~exits_batch
            )

    # Make each root its own parent, since pandas casts a long column with nulls to float.
    edges = nodes.select("tree", "node", coalesce("parent", "node").alias("above"))
    schema = (
        "tree string, node long, above long, root long, depth long, settled boolean"
    )
    resolved = edges.orderBy("tree", "node").mapInPandas(resolve_roots, schema)
    return resolved.withColumn("parent", nullif("above", "node")).drop("above")


def _jump_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    next_pointers = pointers.select(
        "tree",
        col("node").alias("root"),
        struct("root", "depth", "settled").alias("next"),
    )
    return salted_lookup(nodes, next_pointers, ["tree", "root"], "left").select(
        "tree",
        "node",
        "parent",
        coalesce("next.root", "root").alias("root"),
        (col("depth") + zeroifnull("next.depth")).alias("depth"),
        coalesce("next.settled", "settled").alias("settled"),
    )
