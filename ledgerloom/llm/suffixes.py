"""Exact substring deduplication, using a suffix sort limited to the minimum repeat length.

Suffixes are grouped into compressed runs and partitioned into buckets that each fit in one task.
Partitioning takes one pass per digit of the bucket ID, so larger corpora need more passes. Each
bucket is then radix-sorted on the first ``min_bytes`` bytes, and the groups that remain tied are
exactly the repeated windows. Hashes are only used for partitioning; equality always compares bytes.

Runs are deduplicated before the shuffle to prevent bucket skew. A duplicate in a later document is
marked as a repeat immediately. A duplicate within the same text becomes a back-reference, which
inherits the result of the first occurrence in the final step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    length,
    lit,
    octet_length,
    sha2,
    shiftleft,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.batches import (
    iter_chunks,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    counts_to_indices,
)
from ledgerloom.llm.columns import id_sort_key
from ledgerloom.llm.suffix_runs import (
    BACKREF_DTYPE,
    HALF_WORD_BITS,
    RUN_HEADER_DTYPE,
    RunBatch,
    WindowSplitter,
)
from ledgerloom.llm.tables import read_documents, stage_and_clean_shuffle
from ledgerloom.operators.keyed import union_all

MIN_BYTES = 50

# A block with null bodies holds either known repeats or one text's back-references ("echoes").
_BACKREF_FIELDS = {"doc": pa.int64(), "origin": pa.int64(), "echoes": pa.binary()}
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "heads": pa.binary(),
        "bodies": pa.binary(),
        **_BACKREF_FIELDS,
    }
)
_REPEATS_SCHEMA = pa.schema({**_BACKREF_FIELDS, "span": pa.int64()})
_RESULT_FIELDS = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)
_LIST_COLUMNS = ("spans", "packs")
_LOW_HALF_MASK = (1 << HALF_WORD_BITS) - 1
_BUCKETS_PER_TASK = 4
# The sample used to detect hot anchors is sized so that each appears about this many times.
_HOT_ANCHOR_SAMPLE_COUNT = 1000
_MAX_HOT_ANCHORS = 1_000_000


@dataclass(frozen=True)
class SortLayout:
    """Partitioning settings for the suffix sort. None of them affects the result.

    Longer anchors reduce skew on a very large corpus, but produce shorter runs and a larger
    shuffle. Each task holds a few times ``bucket_bytes`` in memory and writes to ``fan_out``
    buckets per pass.
    """

    anchor_bytes: int = 16
    bucket_bytes: int = 16 << 20
    fan_out: int = 1024


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, layout: SortLayout = SortLayout()
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a smaller ID.

    For each row, returns ``doc_id``, the UTF-8 size ``n_bytes``, the maximal removed ``spans`` as
    half-open byte ranges, and the ``kept`` bytes. ``kept`` is binary because a span may end inside
    a character. Repeats are detected on the full input texts, regardless of length, and never
    cross document boundaries.

    Null text is treated as empty. Rows with the same ID, including duplicate rows, are not
    deduplicated against each other. Null IDs sort last. Empty input produces empty output.
    """
    ids_are_unique = (
        docs.groupBy(id_sort_key()).count().where(col("count") > 1).isEmpty()
    )
    variant = lit(0) if ids_are_unique else F.hash("text")
    texts = docs.select(
        col("doc_id").cast("long"),
        id_sort_key().alias("doc"),
        shiftleft(variant.cast("long"), HALF_WORD_BITS).alias("origin"),
        "text",
    )
    repeats = _find_repeated_spans(texts.drop("doc_id"), min_bytes, layout)
    repeats_by_text = repeats.repartition("doc", "origin").groupBy("doc", "origin")
    backref_blocks = collect_list("echoes").alias("packs")
    spans = repeats_by_text.agg(collect_set("span").alias("spans"), backref_blocks)
    texts_with_spans = texts.join(spans.hint("shuffle_hash"), ["doc", "origin"], "left")
    remove_spans = partial(_remove_spans, size=min_bytes)
    return texts_with_spans.select("doc_id", "text", *_LIST_COLUMNS).mapInArrow(
        remove_spans, _RESULT_FIELDS
    )


def dedup_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplication statistics and a SHA-256 of the remaining bytes for each document."""
    return remove_repeated_substrings(read_documents(spark, source)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


@dataclass(frozen=True)
class _RunPartitioner:
    """Partitions the runs of one ``wave`` (a hash-based subset of anchors) into ``buckets``.

    A pass with ``stride`` greater than 1 only routes each run to the correct range of ``stride``
    buckets. Later passes resolve the lower digits of the bucket ID.
    """

    windows: WindowSplitter
    buckets: int
    batch_runs: int
    hot: np.ndarray
    wave: int
    waves: int

    def from_texts(
        self, batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        run_batches = _iter_text_runs(batches, self.windows)
        return self._deal(
            map(self._of_wave, run_batches) if self.waves > 1 else run_batches, stride
        )

    def onward(
        self, batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["bodies"].is_null())
            yield from self._deal(_iter_block_runs(batch, self.windows), stride)

    def _of_wave(self, runs: RunBatch) -> RunBatch:
        wave_ids = (self.windows.anchor_hashes(runs) >> 48) % self.waves
        return runs.take(np.flatnonzero(wave_ids == self.wave))

    def _deal(
        self, run_batches: Iterable[RunBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in _batch_runs(run_batches, self.batch_runs):
            salt = hash(batch.heads[0].item())
            keep_indices, blocks = self._condensed(batch)
            routed = self.windows.routed(batch.take(keep_indices), self.hot)
            for part_index, (runs, hashes) in enumerate(routed):
                if part_index:
                    # Hot anchors are split into single windows, which may be duplicated across runs.
                    keep_indices, blocks = self._condensed(runs)
                    runs = runs.take(keep_indices)
                    hashes = hashes[keep_indices]
                bucket_ids = (hashes % self.buckets).astype(
                    np.int64
                ) // stride * stride + salt % stride
                yield pa.RecordBatch.from_pylist(
                    [*blocks, *self._blocks(runs, bucket_ids)], _BLOCK_SCHEMA
                )

    def _condensed(self, runs: RunBatch) -> tuple[np.ndarray, list[dict]]:
        """Deduplicate runs, returning the indices left to sort and blocks describing the rest.

        The returned blocks can be sent to any bucket.
        """
        keep_indices, duplicates, backrefs = self.windows.condense(runs)
        bucket_id = hash(runs.heads[0].item()) % self.buckets
        blocks = [{"bucket": bucket_id, "heads": _compress_array(duplicates)}]
        backrefs = backrefs.take(np.lexsort((backrefs["place"], backrefs["doc"])))
        docs = backrefs["doc"]
        origins = backrefs["place"] & ~_LOW_HALF_MASK
        text_boundaries = (
            np.flatnonzero((docs[1:] != docs[:-1]) | (origins[1:] != origins[:-1])) + 1
        )
        for text_backrefs in filter(len, np.split(backrefs, text_boundaries)):
            text_key = {
                "doc": text_backrefs["doc"][0],
                "origin": text_backrefs["place"][0] & ~_LOW_HALF_MASK,
            }
            blocks.append(
                {
                    "bucket": bucket_id,
                    **text_key,
                    "echoes": _compress_array(text_backrefs),
                }
            )
        return keep_indices, blocks

    def _blocks(self, runs: RunBatch, bucket_ids: np.ndarray) -> Iterator[dict]:
        order = np.argsort(bucket_ids, kind="stable")
        unique_ids, bucket_starts = np.unique(bucket_ids[order], return_index=True)
        for bucket_id, run_indices in zip(
            unique_ids, np.split(order, bucket_starts[1:])
        ):
            block = runs.take(run_indices)
            body_bytes = block.bodies[self.windows.used(block.heads["count"])]
            yield {
                "bucket": bucket_id,
                "heads": _compress_array(block.heads),
                "bodies": _compress_array(body_bytes),
            }


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, layout: SortLayout
) -> DataFrame:
    """Return rows of ``doc``, ``origin`` and either back-references (``echoes``) or a ``span``.

    A span is packed into one integer, with its start in the high half and its end in the low half.
    """
    if not 0 < min_bytes <= np.iinfo(RUN_HEADER_DTYPE["anchor"]).max:
        raise ValueError("min_bytes must lie between 1 and 65535")
    splitter = WindowSplitter(min_bytes, min(layout.anchor_bytes, (min_bytes + 1) // 2))
    runs_per_bucket = max(
        layout.bucket_bytes // (splitter.body_size + RUN_HEADER_DTYPE.itemsize), 1
    )
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_buckets = math.ceil(
        2 * corpus_bytes / (splitter.longest_run + 1) / runs_per_bucket
    )
    hot_anchors = _find_hot_anchors(texts, splitter, runs_per_bucket)

    # Each pass reshuffles every run. Splitting the anchors into as many sequential waves as there
    # are passes keeps disk usage per byte of text constant, regardless of corpus size.
    n_waves = n_passes = max(math.ceil(math.log(n_buckets, layout.fan_out)), 1)
    partitioners = (
        _RunPartitioner(
            splitter,
            math.ceil(n_buckets / n_waves),
            runs_per_bucket,
            hot_anchors,
            wave,
            n_waves,
        )
        for wave in range(n_waves)
    )
    return union_all(
        stage_and_clean_shuffle(_sort_wave(texts, partitioner, n_passes))
        for partitioner in partitioners
    )


def _sort_wave(
    texts: DataFrame, partitioner: _RunPartitioner, n_passes: int
) -> DataFrame:
    """Partition one wave's runs into buckets and sort each bucket to find repeats.

    Partitioning depends on row order, so each pass sorts its input to keep retries deterministic.
    """
    radix = math.ceil(partitioner.buckets ** (1 / n_passes))
    first_stride, *later_strides = (radix**digit for digit in reversed(range(n_passes)))
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        shuffle_partitions, math.ceil(partitioner.buckets / _BUCKETS_PER_TASK)
    )
    sorted_texts = texts.sortWithinPartitions("doc", "origin")
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    blocks = sorted_texts.mapInArrow(
        partial(partitioner.from_texts, stride=first_stride), schema
    )
    for stride in later_strides:
        shuffled = blocks.repartitionById(n_partitions, "bucket").sortWithinPartitions(
            *_BLOCK_SCHEMA.names
        )
        blocks = shuffled.mapInArrow(partial(partitioner.onward, stride=stride), schema)
    splitter = partitioner.windows
    buckets = blocks.repartitionById(n_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        lambda bucket: _sort_bucket(bucket, splitter),
        from_arrow_schema(_REPEATS_SCHEMA),
    )


def _find_hot_anchors(
    texts: DataFrame, splitter: WindowSplitter, runs_per_bucket: int
) -> np.ndarray:
    """Estimate which anchors would fill a bucket on their own, even after deduplicating runs.

    The estimate only affects load balancing, not correctness.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _batch_runs(_iter_text_runs(batches, splitter), runs_per_bucket):
            bodies = runs.bodies.view(f"V{splitter.body_size}").ravel()
            distinct_runs = runs.take(np.unique(bodies, return_index=True)[1])
            anchors, counts = np.unique(
                splitter.anchor_hashes(distinct_runs), return_counts=True
            )
            yield pa.record_batch({"anchor": anchors.view(np.int64), "runs": counts})

    fraction = min(_HOT_ANCHOR_SAMPLE_COUNT / runs_per_bucket, 1.0)
    partial_counts = texts.sample(fraction, seed=0).mapInArrow(
        count_anchors, "anchor long, runs long"
    )
    totals = partial_counts.groupBy("anchor").agg(F.sum("runs").alias("runs"))
    hot_anchors = totals.where(col("runs") > fraction * runs_per_bucket).orderBy(
        desc("runs")
    )
    return np.array(
        [row.anchor for row in hot_anchors.take(_MAX_HOT_ANCHORS)], np.int64
    ).view(np.uint64)


def _sort_bucket(blocks: pa.Table, splitter: WindowSplitter) -> pa.Table:
    known_repeats = blocks["heads"].filter(blocks["bodies"].is_null()).drop_null()
    repeat_headers = [
        _decompress_array(headers, RUN_HEADER_DTYPE) for headers in known_repeats
    ]
    if blocks["bodies"].null_count < len(blocks):
        repeat_headers.append(
            splitter.repeats(RunBatch.joined(list(_iter_block_runs(blocks, splitter))))
        )
    headers = np.concatenate(repeat_headers)
    headers = headers.take(np.lexsort((headers["place"], headers["doc"])))
    docs, starts = headers["doc"], headers["place"]
    stops = starts + headers["count"]

    # Merge consecutive windows into a single span.
    is_span_start = np.ones(len(headers), bool)
    is_span_start[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != stops[:-1])
    starts = starts[is_span_start]
    ends = stops[np.roll(is_span_start, -1)] + splitter.size - 1
    spans = (starts & _LOW_HALF_MASK) << HALF_WORD_BITS | ends & _LOW_HALF_MASK
    repeats = pa.table(
        {"doc": docs[is_span_start], "origin": starts & ~_LOW_HALF_MASK, "span": spans}
    )
    backrefs = blocks.select(["doc", "origin", "echoes"]).drop_null()
    return pa.concat_tables([repeats, backrefs], promote_options="default").select(
        _REPEATS_SCHEMA.names
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunks(batch["text"])
    ):
        data, offsets = to_flat_bytes(chunk["text"])
        row_indices, starts, ends = _merge_spans(*_collect_spans(chunk, size), offsets)
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets))).astype(
            np.int32
        )
        kept_bytes = from_flat_bytes(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        bounds = [starts - offsets[row_indices], ends - offsets[row_indices]]
        spans = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": kept_bytes,
            }
        )


def _collect_spans(chunk: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's row indices and packed spans, including spans from back-references."""
    n_spans, n_blocks = (
        pc.list_value_length(chunk[name]).fill_null(0).to_numpy()
        for name in _LIST_COLUMNS
    )
    row_indices = [counts_to_indices(n_spans)[0]]
    spans = [chunk["spans"].flatten().to_numpy()]
    for row in np.flatnonzero((n_spans > 0) & (n_blocks > 0)):
        row_spans, backref_blocks = (chunk[name][row].values for name in _LIST_COLUMNS)
        spans.append(
            _resolve_backrefs(
                row_spans.to_numpy(),
                backref_blocks,
                chunk["text"][row].as_buffer().size,
                size,
            )
        )
        row_indices.append(np.full(len(spans[-1]), row))
    return np.concatenate(row_indices), np.concatenate(spans)


def _resolve_backrefs(
    spans: np.ndarray, backref_blocks: pa.Array, text_length: int, size: int
) -> np.ndarray:
    """Return one text's spans after propagating repeats to its back-references, block by block.

    A source may itself have become a back-reference in a later pass, so this iterates to a fixed
    point.
    """
    repeat_mask = np.zeros(text_length + 1, bool)
    previous_count = 0
    for start, end in zip(spans >> HALF_WORD_BITS, spans & _LOW_HALF_MASK, strict=True):
        repeat_mask[start : end - size + 1] = True
    while previous_count < np.count_nonzero(repeat_mask):
        previous_count = np.count_nonzero(repeat_mask)
        for backrefs in (
            _decompress_array(block, BACKREF_DTYPE) for block in backref_blocks
        ):
            targets = backrefs["place"] & _LOW_HALF_MASK
            sources = backrefs["source"] & _LOW_HALF_MASK
            for offset in range(backrefs["count"].max()):
                is_repeat = repeat_mask.take(sources + offset, mode="clip") & (
                    backrefs["count"] > offset
                )
                repeat_mask[targets[is_repeat] + offset] = True
    starts, stops = np.flatnonzero(np.diff(repeat_mask, prepend=False)).reshape(-1, 2).T
    return starts << HALF_WORD_BITS | stops + size - 1


def _merge_spans(
    row_indices: np.ndarray, spans: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans into row indices and chunk-relative starts and ends."""
    starts = offsets[row_indices] + (spans >> HALF_WORD_BITS)
    ends = offsets[row_indices] + (spans & _LOW_HALF_MASK)
    order = np.argsort(starts)
    row_indices = row_indices[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(row_indices), bool)
    is_span_start[1:] = (row_indices[1:] != row_indices[:-1]) | (starts[1:] > ends[:-1])
    return (
        row_indices[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


def _iter_text_runs(
    batches: Iterator[pa.RecordBatch], splitter: WindowSplitter
) -> Iterator[RunBatch]:
    for batch in batches:
        docs = batch["doc"].to_numpy()
        origins = batch["origin"].to_numpy()
        yield from splitter.cut(*to_flat_bytes(batch["text"]), docs, origins)


def _iter_block_runs(
    blocks: pa.RecordBatch | pa.Table, splitter: WindowSplitter
) -> Iterator[RunBatch]:
    for compressed_headers, compressed_bodies in zip(
        blocks["heads"], blocks["bodies"], strict=True
    ):
        if compressed_bodies.is_valid:
            headers = _decompress_array(compressed_headers, RUN_HEADER_DTYPE)
            bodies = np.zeros((len(headers), splitter.body_size), np.uint8)
            bodies[splitter.used(headers["count"])] = _decompress_array(
                compressed_bodies, bodies.dtype
            )
            yield RunBatch(headers, bodies)


def _batch_runs(run_batches: Iterable[RunBatch], size: int) -> Iterator[RunBatch]:
    buffer, count = [], 0
    for runs in run_batches:
        buffer.append(runs)
        count += len(runs)
        if count >= size:
            batch = RunBatch.joined(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield RunBatch.joined(buffer)


def _compress_array(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _decompress_array(value: pa.Scalar, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value.as_buffer()), dtype)
