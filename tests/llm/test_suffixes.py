"""Test substring deduplication against a reference that indexes every window in a dictionary."""

import random
import re
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import suffixes
from ledgerloom.llm.batches import to_flat_bytes
from ledgerloom.llm.suffix_runs import RunBatch, WindowSplitter, group_equal_suffixes
from ledgerloom.llm.suffixes import (
    SortLayout,
    dedup_substrings,
    remove_repeated_substrings,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored, make_texts_df
from tests.support.compare import sort_rows, rows


def find_duplicate_window_starts(docs, size):
    """For each row, return the offsets of windows also found in a document with a smaller ID."""
    encoded = [(2**63 if n is None else n, (text or "").encode()) for n, text in docs]
    min_doc_ids = {}
    for n, data in sorted(encoded, reverse=True):
        min_doc_ids.update(
            (data[pos : pos + size], n) for pos in range(len(data) - size + 1)
        )
    return [
        [
            pos
            for pos in range(len(data) - size + 1)
            if min_doc_ids[data[pos : pos + size]] < n
        ]
        for n, data in encoded
    ]


def reference_span_removal(docs, size):
    for (doc_id, text), starts in zip(
        docs, find_duplicate_window_starts(docs, size), strict=True
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for pos in starts:
            removal_mask[pos : pos + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, removed in zip(data, removal_mask) if not removed
        )


def build_runs(texts, splitter):
    ids = np.arange(len(texts))
    return RunBatch.joined(
        list(splitter.cut(*to_flat_bytes(pa.array(texts)), ids, 0 * ids))
    )


def test_groups_and_sorts_suffixes_only_up_to_given_depth():
    data = np.frombuffer(b"bananarama bandana", np.uint8)
    starts = np.arange(len(data) - 2)
    members, groups = group_equal_suffixes(data, starts, starts > 10, 3, 0 * starts)
    assert [data[pos : pos + 3].tobytes() for pos in members] == [b"ana"] * 3 + [
        b"ban"
    ] * 2
    assert np.diff(groups).astype(bool).tolist() == [False, False, True, False]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é", max_size=60), max_size=8), st.integers(1, 20), st.data()
)
def test_bucketed_duplicate_windows_match_reference(texts, size, data):
    texts = [*texts, "ab" * 20]
    splitter = WindowSplitter(size, data.draw(st.integers(1, size)))
    runs = build_runs(texts, splitter)
    hot_anchors = splitter.anchor_hashes(runs)[:: data.draw(st.integers(1, 50))]
    parts, hashes = zip(*splitter.routed(runs, hot_anchors))
    runs, bucket_ids = RunBatch.joined(parts), np.concatenate(hashes) % 3
    actual = [
        (header["doc"], header["place"] + offset)
        for bucket_id in np.unique(bucket_ids)
        for header in splitter.repeats(
            runs.take(np.flatnonzero(bucket_ids == bucket_id))
        )
        for offset in range(header["count"])
    ]
    expected = find_duplicate_window_starts(list(enumerate(texts)), size)
    assert sorted(actual) == [
        (n, pos) for n, starts in enumerate(expected) for pos in starts
    ]


def test_hot_anchor_is_distributed_across_buckets():
    splitter = WindowSplitter(50, 16)
    runs = build_runs(
        [f"{n:020d}the same thirty bytes in all..{n:020d}" for n in range(500)],
        splitter,
    )
    anchors, counts = np.unique(splitter.anchor_hashes(runs), return_counts=True)
    assert counts.max() > 150
    hashes = np.concatenate(
        [part for _, part in splitter.routed(runs, anchors[counts > 10])]
    )
    assert np.unique(hashes, return_counts=True)[1].max() <= 10


def run_two_pass_sort(texts, splitter, hot_anchors, batch_runs):
    """Run the two-pass sort tasks locally; return the largest bucket's run count and the spans."""
    partitioner = suffixes._RunPartitioner(splitter, 4, batch_runs, hot_anchors, 0, 1)
    ids = np.arange(len(texts))
    input_batches = (
        pa.record_batch({"doc": [n], "origin": [0], "text": [texts[n]]}) for n in ids
    )
    partitioned = partitioner.onward(
        partitioner.from_texts(input_batches, stride=2), stride=1
    )
    blocks = pa.Table.from_batches(partitioned, suffixes._BLOCK_SCHEMA)
    buckets = [
        blocks.filter(pc.field("bucket") == n) for n in blocks["bucket"].unique()
    ]
    matches = pa.concat_tables(
        suffixes._sort_bucket(bucket, splitter) for bucket in buckets
    )
    spans = []
    for n in ids:
        doc_matches = matches.filter(pc.field("doc") == n)
        arrays = (
            doc_matches[name].drop_null().combine_chunks()
            for name in ("span", "echoes")
        )
        row = [
            [n],
            [texts[n]],
            *(pa.ListArray.from_arrays([0, len(arr)], arr) for arr in arrays),
        ]
        annotated = pa.record_batch(row, names=["doc_id", "text", "spans", "packs"])
        (deduped,) = suffixes._remove_spans([annotated], splitter.size)
        spans.append([tuple(span.values()) for span in deduped["spans"][0].as_py()])
    return (
        max(
            sum(map(len, suffixes._iter_block_runs(bucket, splitter)))
            for bucket in buckets
        ),
        spans,
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.data())
def test_periodic_text_spans_match_reference(data):
    periodic_text = st.builds(
        str.__mul__, st.text("abé", min_size=1, max_size=5), st.integers(1, 60)
    )
    texts = [
        *data.draw(
            st.lists(st.lists(periodic_text, max_size=6).map("".join), max_size=4)
        ),
        "a" * 20,
    ]
    size = data.draw(st.integers(1, 16))
    splitter = WindowSplitter(size, (size + 1) // 2)
    hot_anchors = splitter.anchor_hashes(build_runs(texts, splitter))[
        :: data.draw(st.integers(1, 200))
    ]
    _, spans = run_two_pass_sort(
        texts, splitter, hot_anchors, data.draw(st.sampled_from([20, 10_000]))
    )
    assert spans == [
        row[2] for row in reference_span_removal(list(enumerate(texts)), size)
    ]


@pytest.mark.parametrize("sizes", [[6_000_000] * 4, [60, 20_000_000], [20_000_000, 60]])
def test_long_periodic_texts_keep_bucket_size_and_memory_bounded(sizes):
    texts = ["=" * size for size in sizes]
    bucket_bytes = SortLayout().bucket_bytes
    tracemalloc.start()
    max_bucket_runs, spans = run_two_pass_sort(
        texts, WindowSplitter(50, 16), np.zeros(0, np.uint64), 160_000
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [[], *([(0, size)] for size in sizes[1:])]
    assert max_bucket_runs < 100 and peak_bytes < 8 * bucket_bytes


@pytest.mark.parametrize(
    ("size", "layout"),
    [
        (50, SortLayout()),
        (50, SortLayout(anchor_bytes=5, bucket_bytes=10_000, fan_out=32)),
        (300, SortLayout(bucket_bytes=50_000)),
    ],
)
def test_removes_duplicate_passages_among_edge_case_rows(spread_spark, size, layout):
    rng = random.Random(size)
    passage = generate_text("shared", 150) + " ünïcödé"
    excerpts = [
        passage[rng.randrange(200) :][: rng.choice([49, 50, 51, 400, 900])]
        for _ in range(90)
    ]
    texts = [
        f"{generate_text(n, 9)}#{excerpt}#{generate_text(-n, 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(7, 25_000),
        generate_text(7, 13_000),
        passage[:30],
        passage[30:60],
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    docs += [
        docs[0],
        (docs[0][0], passage),
        (None, passage),
        (None, generate_text("alone", 90)),
    ]
    docs_df = make_texts_df(spread_spark, docs, ["doc", "origin", "spans", "kept"])
    assert rows(remove_repeated_substrings(docs_df, size, layout)) == sort_rows(
        reference_span_removal(docs, size)
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert rows(remove_repeated_substrings(make_texts_df(spark, []))) == []
    short_df = make_texts_df(spark, [(1, "same"), (2, "same"), (3, None)])
    assert rows(remove_repeated_substrings(short_df), "kept") == [
        (b"",),
        (b"same",),
        (b"same",),
    ]


def test_sample_digests_match_reference(spark, sample):
    docs = stored(sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in reference_span_removal(docs, 50)
    ]
    assert rows(dedup_substrings(spark, sample)) == sort_rows(expected)
