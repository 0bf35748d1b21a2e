"""Test that source mixing meets per-source targets, shuffles blocks well and is deterministic."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, explode, lit, sequence, when

from ledgerloom.llm.mixing import (
    MixSettings,
    cycling_weights,
    mix,
    mix_sources,
    permute_index,
)
from tests.llm.support import uses_python_udf, split_words, stored
from tests.support.compare import sort_rows, rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SMALL_MIX_SETTINGS = MixSettings(block_words=8, shard_blocks=40)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: n % 3 + 1 for n, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of strings and NumPy integers, skipping nulls."""
    state = 42
    for value in (v for v in values if v is not None):
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value, state
        )
    return np.uint64(state).view(np.int64)


def reference_permuted_index(index, size, key):
    for step in np.arange(32, dtype=np.int32):
        partner = (spark_hash(key, step) % size - index) % size
        index = (
            partner
            if spark_hash(key, step, np.int64(max(index, partner))) < 0
            else index
        )
    return index


def reference_sampled_words(docs, block_size):
    """Return each document's ID and sampled word count, sampling each source block by block."""

    def packing_sort_key(doc):
        content_hash = spark_hash(np.int32(doc[1] is None), *doc[1:]).view(np.uint64)
        key = f"{doc[0]} {content_hash:X}".removeprefix("None ")
        return spark_hash(key, np.int32(0)), key

    word_rows_by_source = {}
    for row_index, doc in sorted(
        enumerate(docs), key=lambda item: packing_sort_key(item[1])
    ):
        word_rows_by_source.setdefault(doc[1], []).extend(
            [row_index] * len(split_words(doc[2]))
        )
    targets = reference_targets(
        {name: len(v) for name, v in word_rows_by_source.items()}
    )
    sampled_counts = Counter()
    for stream, source in enumerate(
        sorted(word_rows_by_source, key=lambda name: (name is None, name))
    ):
        word_rows = word_rows_by_source[source]
        epochs, remainder = divmod(int(targets[source] + 0.5), max(len(word_rows), 1))
        key, full_blocks = (
            spark_hash(np.int64(stream), np.int64(epochs), np.int32(0)),
            len(word_rows) // block_size,
        )
        sampled_counts.update(word_rows * epochs)
        for i in range(-(-remainder // block_size)):
            start = block_size * (
                reference_permuted_index(i, full_blocks, key) if i < full_blocks else i
            )
            sampled_counts.update(
                word_rows[start : start + min(block_size, remainder - i * block_size)]
            )
    return [(doc[0], sampled_counts[row_index]) for row_index, doc in enumerate(docs)]


def assert_meets_targets(usage_df, docs):
    sizes, sampled_counts = Counter(), Counter()
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    usage_rows = usage_df.collect()
    assert Counter((r.doc_id, r.size) for r in usage_rows) == Counter(
        (n, len(split_words(t))) for n, _, t in docs
    )
    for row in usage_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = round(row.target) / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= min(np.ceil(epochs), 3) * row.size
        )
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def docs():
    """Return documents whose words encode their document ID and position.

    Two sources are too small for their weights.
    """
    rng = random.Random(0)
    doc_specs = [
        (source, rng.randrange(60)) for source in ["big"] * 150 + ["b", "é", None] * 20
    ]
    doc_specs += [("big", 3000), ("A", 3), ("c", 330)]
    records = [
        (n, s, "\n".join(f"{n}:{k}" for k in range(size)))
        for n, (s, size) in enumerate(doc_specs)
    ]
    return [
        *records,
        records[0],
        (None, "b", "no:0 no:1"),
        (998, "mute", None),
        (999, "b", " "),
    ]


@pytest.fixture(scope="module")
def frame(spread_spark, docs):
    conflicting_cols = dict.fromkeys(["key", "row", "size", "ranges"], lit("unrelated"))
    return spread_spark.createDataFrame(docs, DOCUMENT_SCHEMA).withColumns(
        conflicting_cols
    )


@pytest.fixture(scope="module")
def mixture(frame):
    return mix(frame, cycling_weights(), SMALL_MIX_SETTINGS)


def test_permutations_of_any_size(spark):
    cases_df = spark.range(1, 60).select(
        col("id").alias("size"), explode(lit([0, 1])).alias("key")
    )
    exploded_df = cases_df.withColumn(
        "index", explode(sequence(lit(0), col("size") - 1))
    )
    actual = rows(
        exploded_df.select("*", permute_index(col("index"), col("size"), col("key")))
    )
    assert sorted((s, k, permuted) for s, k, _, permuted in actual) == [
        row[:3] for row in actual
    ]
    assert np.mean([index == permuted for _, _, index, permuted in actual]) < 0.06
    assert len(
        {(size, index, permuted) for size, _, index, permuted in actual}
    ) > 0.95 * len(actual)


def test_meets_targets_with_capped_sources_and_edge_case_rows(mixture, docs):
    assert_meets_targets(mixture.usage(), docs)
    assert rows(mixture.usage(), "doc_id", "taken") == sort_rows(
        reference_sampled_words(docs, SMALL_MIX_SETTINGS.block_words)
    )


def test_sample_meets_targets_without_python_udfs(spark, sample):
    usage_df = mix_sources(spark, sample)
    docs = stored(sample, "documents", "doc_id", "source", "text")
    assert_meets_targets(usage_df, docs)
    assert rows(usage_df, "doc_id", "taken") == sort_rows(
        reference_sampled_words(docs, MixSettings().block_words)
    )
    assert not uses_python_udf(usage_df)


def test_shards_are_full_and_source_counts_have_multinomial_variance(mixture):
    slots = rows(mixture.slots, "shard", "slot", "stream")
    assert [row[:2] for row in slots] == [divmod(n, 40) for n in range(len(slots))]
    ((top_stream, total),) = Counter(row[2] for row in slots).most_common(1)
    counts = np.bincount([shard for shard, _, stream in slots if stream == top_stream])[
        :-1
    ]
    share = total / len(slots)
    assert 0.4 < counts.var() / (40 * share * (1 - share)) < 2.5


def test_word_counts_match_across_blocks_documents_and_usage(mixture, frame):
    blocks = [tokens for (tokens,) in rows(mixture.token_blocks(frame), "tokens")]
    mixed_df = mixture.documents(frame)
    word_counts = Counter(
        word for (text,) in rows(mixed_df, "text") for word in split_words(text)
    )
    assert mixed_df.columns == frame.columns
    assert word_counts == Counter(word for tokens in blocks for word in tokens)
    assert (
        max(map(len, blocks)) == 8
        and np.mean([len(tokens) == 8 for tokens in blocks]) > 0.98
    )
    sampled_counts = Counter()
    for doc_id, count in rows(mixture.usage(), "doc_id", "taken"):
        sampled_counts["no" if doc_id is None else str(doc_id)] += count
    assert +sampled_counts == Counter(
        word.partition(":")[0] for word in word_counts.elements()
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mixture, docs):
    rerun = mix(
        spark.createDataFrame(docs[::-1], DOCUMENT_SCHEMA),
        cycling_weights(),
        SMALL_MIX_SETTINGS,
    )
    assert rows(rerun.slots) == rows(mixture.slots)
    assert rows(rerun.usage()) == rows(mixture.usage())


def test_explicit_source_weights_with_downsampling(spark):
    docs_df = spark.createDataFrame(
        [(n, name, "w " * 100) for n, name in enumerate("abc")], DOCUMENT_SCHEMA
    )
    weight = when(col("source") == "a", 4).when(col("source") == "b", 1)
    usage_df = mix(docs_df, weight, MixSettings(scale=0.5)).usage()
    assert rows(usage_df, "source", "taken") == [("a", 120), ("b", 30), ("c", 0)]


def test_empty_input_returns_empty_mix(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    empty_mix = mix(empty_df, cycling_weights())
    assert rows(empty_mix.usage()) == rows(empty_mix.documents(empty_df)) == []
