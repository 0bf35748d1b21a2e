"""Block-level sampling of sources to target mixture weights, using only built-in expressions.

Each source's documents are concatenated in pseudorandom order and split into blocks with a fixed
number of tokens (here, words). Each output shard samples its per-source block counts from a
multinomial distribution. A source's draws follow a new permutation of its blocks in each epoch,
and blocks are then joined to their slots by index. All randomness comes from seeded hashes, so
reruns and task retries are deterministic. No single task holds a whole source or the source list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.columns import NON_WHITESPACE, WHITESPACE, indices, let, words
from ledgerloom.llm.tables import read_documents
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.sequence import (
    Measure,
    with_running_measures,
    with_row_number,
)
from ledgerloom.sources.scratch import stage

_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration: sample ``scale`` times the corpus word count, with at most ``max_epochs``
    epochs per source. Each shard has ``shard_blocks`` slots for blocks of ``block_words`` words.
    """

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """A sampled mix without its text, which ``documents`` and ``token_blocks`` join in by key.

    ``packed`` holds each document's ``start`` offset in its source's word ``stream``. ``slots``
    maps each ``shard`` and ``slot`` to a stream's ``block`` and the words to take (``length``).
    """

    packed: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the words ``taken``."""
        sampled_counts = (
            self._pieces().groupBy("stream", "start").agg(F.sum("words").alias("taken"))
        )
        return self.packed.join(sampled_counts, ["stream", "start"], "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            when(col("size") > 0, zeroifnull("taken")).otherwise(0).alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with all columns, once per epoch that samples them.

        If an epoch samples only some of a document's blocks, the text is trimmed to those words.
        """
        by_doc_epoch = self._pieces().groupBy("key", "stream", "start", "epoch", "size")
        ranges = sort_array(collect_list(struct("skip", "words")))
        sampled_ranges = by_doc_epoch.agg(
            when(F.sum("words") < col("size"), ranges).alias("ranges")
        )
        text = when(col("ranges").isNull(), col("row.text")).otherwise(
            _extract_word_ranges(col("row.text"), col("ranges"))
        )
        rows = _deduplicate_by_key(docs).join(
            sampled_ranges.select("key", "ranges"), "key"
        )
        return rows.withColumn("row", col("row").withField("text", text)).select(
            "row.*"
        )

    def token_blocks(self, docs: DataFrame) -> DataFrame:
        """Return the training data: ``source`` and ``tokens`` for each ``shard`` and ``slot``.

        A block is partial only at the end of its source, or where the source reaches its target.
        """
        segments = collect_list(struct("shard", "slot", "start", "skip", "words"))
        segments_by_doc = self._pieces().groupBy("key").agg(segments.alias("pieces"))

        def attach_tokens(tokens: Column) -> Column:
            return transform(
                "pieces",
                lambda segment: segment.withField(
                    "tokens", _slice_tokens(tokens, segment)
                ),
            )

        rows = _deduplicate_by_key(docs.select("doc_id", "source", "text")).join(
            segments_by_doc, "key"
        )
        token_segments = rows.select(
            "row.source", inline(let(words("row.text"), attach_tokens))
        )
        sorted_segments = sort_array(collect_list(struct("start", "tokens")))
        blocks = token_segments.groupBy("shard", "slot", "source")
        return blocks.agg(flatten(sorted_segments["tokens"]).alias("tokens"))

    def _pieces(self) -> DataFrame:
        """Return one segment per slot and document, with offset ``skip`` and length ``words``."""
        start = col("start")
        end = col("start") + col("size")
        blocks = sequence(
            _whole(start, self.block_words), _whole(end - 1, self.block_words)
        )
        doc_blocks = self.packed.filter(col("size") > 0).withColumn(
            "block", explode(blocks)
        )
        block_start = col("block") * self.block_words
        overlap_start = greatest(start, block_start)
        overlap_end = least(end, block_start + col("length"))
        segments = doc_blocks.join(self.slots, ["stream", "block"]).filter(
            overlap_start < overlap_end
        )
        return segments.withColumns(
            {"skip": overlap_start - start, "words": overlap_end - overlap_start}
        )


def mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixResult:
    """Sample a weighted mix from rows with ``doc_id``, ``source`` and ``text`` columns.

    ``weight`` is an expression over ``source``, ``source_size`` and ``stream``, the zero-based
    source index in code point order. Words are allocated by weight, and any excess over a source's
    ``max_epochs`` cap is redistributed. Each source contributes its target, rounded to whole words.

    Null is a valid source and sorts last. Null or negative weights count as 0. Null and empty texts
    have no words and are never sampled; a long text spans multiple blocks. Each row is a separate
    document, including duplicates and rows with a null id. Empty input produces an empty mix.
    """
    size = F.size(words("text")).cast("long").alias("size")
    doc_sizes = stage(
        docs.select(
            _document_key().alias("key"), "doc_id", struct("source").alias("of"), size
        )
    )
    streams = _compute_stream_quotas(doc_sizes, weight, settings)
    stream_docs = salted_lookup(
        doc_sizes, streams.select("of", "stream", "source_size", "target"), ["of"]
    )
    order = [xxhash64("key", lit(settings.seed)), "key"]
    packed = with_running_measures(
        stream_docs, ["stream"], order, start=_exclusive_prefix_sum("size")
    )
    slots = stage(
        _assign_slots(_sample_shard_counts(streams, settings), streams, settings)
    )
    return MixResult(
        packed.withColumn("source", col("of.source")), slots, settings.block_words
    )


def cycling_weights(weights: Sequence[float] = (1, 2, 3)) -> Column:
    """Assign the weights to sources in round-robin order."""
    return lit(list(weights))[(col("stream") % len(weights)).cast("int")]


def mix_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return the sampled word count per document for a mix with weights 1, 2, 3, 1, ..."""
    return mix(read_documents(spark, source), cycling_weights()).usage()


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any size.
    """

    def permute(modulus: Column, seed: Column) -> Column:
        def swap_or_not(position: Column, round_index: Column) -> Column:
            partner = pmod(
                pmod(xxhash64(seed, round_index), modulus) - position, modulus
            )
            should_swap = xxhash64(seed, round_index, greatest(position, partner)) < 0
            return when(should_swap, partner).otherwise(position)

        return aggregate(indices(lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not)

    return let(size, lambda modulus: let(key, lambda seed: permute(modulus, seed)))


def _compute_stream_quotas(
    doc_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute each source's word ``target``, rounded target (``goal``) and block ``quota``."""
    totals = doc_sizes.groupBy("of").agg(F.sum("size").alias("source_size"))
    indexed_sources = with_row_number(totals, [asc_nulls_last("of.source")]).select(
        "of", "of.source", "source_size", (col("number") - 1).alias("stream")
    )
    weighted = indexed_sources.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    size = col("source_size")
    goal = col("goal")
    block_words = settings.block_words
    limit = size * settings.max_epochs
    target = least(
        col("weight") * _compute_words_per_weight(weighted, limit, settings.scale),
        limit,
    )
    quota = _whole(goal, size) * _ceil_divide(size, block_words) + _ceil_divide(
        goal % size, block_words
    )
    with_targets = weighted.withColumns(
        {"target": target, "goal": F.round(target).cast("long")}
    )
    return stage(with_targets.withColumn("quota", when(size > 0, quota).otherwise(0)))


def _compute_words_per_weight(
    weighted: DataFrame, limit: Column, scale: float
) -> float:
    """Compute words per unit of weight after redistributing the excess from capped sources."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate > limit
        remaining_words = F.sum("source_size") * scale - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_rate = weighted.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _sample_shard_counts(streams: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample each shard's multinomial counts, as rows of ``shard``, ``stream`` and ``count``.

    Each stream owns an integer range as wide as its quota, and each slot samples one integer. The
    ranges are split into roughly as many buckets as streams, which makes the lookup an equi-join.
    """
    active_streams = streams.filter(col("quota") > 0).select(
        "stream", "quota", lit(0).alias("urn")
    )
    total_quota, num_streams = active_streams.agg(
        zeroifnull(F.sum("quota")), count("*")
    ).first()
    bucket_width = max(total_quota // max(num_streams, 1), 1)
    ranges = with_running_measures(
        active_streams, ["urn"], ["stream"], first=_exclusive_prefix_sum("quota")
    )
    range_end = col("first") + col("quota") - 1
    buckets = sequence(
        _whole(col("first"), bucket_width), _whole(range_end, bucket_width)
    )
    bucket_lookup = stage(ranges.withColumn("cell", explode(buckets)))

    spark = streams.sparkSession
    sample = pmod(xxhash64("id", lit(settings.seed)), lit(max(total_quota, 1)))
    draws = spark.range(total_quota).select(
        _whole(col("id"), settings.shard_blocks).alias("shard"),
        sample.alias("ticket"),
        _whole(sample, bucket_width).alias("cell"),
    )
    matched = salted_lookup(draws, bucket_lookup, ["cell"]).filter(
        col("ticket").between(col("first"), range_end)
    )
    return matched.groupBy("shard", "stream").count()


def _assign_slots(
    counts: DataFrame, streams: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per slot, with the ``epoch``, ``block`` and ``length`` of its draw."""
    draws = _assign_draws_to_shards(counts, streams, settings)
    size = col("source_size")
    block_words = settings.block_words
    epoch = _whole(col("draw"), _ceil_divide(size, block_words))
    position = col("draw") % _ceil_divide(size, block_words)
    # A partial final block stays last in every epoch, so a draw's position gives its word offset.
    key = xxhash64("stream", epoch, lit(settings.seed))
    full_blocks = _whole(size, block_words)
    remaining_words = least(size, col("goal") - epoch * size) - position * block_words
    shard_window = Window.partitionBy("shard").orderBy(*_draw_order(settings))
    # Set the partition count explicitly, since these rows are narrow but expensive to permute.
    num_partitions = int(draws.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_slots = draws.repartition(num_partitions, "shard").withColumn(
        "slot", row_number().over(shard_window)
    )
    return with_slots.select(
        "shard",
        (col("slot") - 1).alias("slot"),
        "stream",
        epoch.alias("epoch"),
        when(position < full_blocks, permute_index(position, full_blocks, key))
        .otherwise(position)
        .alias("block"),
        least(remaining_words, lit(block_words)).alias("length"),
    )


def _assign_draws_to_shards(
    counts: DataFrame, streams: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each stream's draws ``0 .. quota - 1`` to shards.

    Sampling leaves some streams over quota and others under, by the same total. Surplus slots are
    reassigned to the draws that have no shard yet, so all shards stay full.
    """
    limits = streams.select("stream", "source_size", "goal", "quota")
    placeholders = streams.select(
        lit(None).alias("shard"), "stream", lit(0).alias("count")
    )
    shard_order = [asc_nulls_last("shard")]
    draw_ranges = with_running_measures(
        counts.unionByName(placeholders),
        ["stream"],
        shard_order,
        first=_exclusive_prefix_sum("count"),
    )
    end = when(col("shard").isNull(), col("quota")).otherwise(
        col("first") + col("count")
    )
    draws = stage(
        salted_lookup(draw_ranges, limits, ["stream"])
        .filter(col("first") < end)
        .select(
            "shard", *limits.columns, explode(sequence("first", end - 1)).alias("draw")
        )
    )
    is_unassigned = col("shard").isNull()
    is_surplus = col("draw") >= col("quota")
    free_slots = with_row_number(draws.filter(is_surplus).select("shard"), ["shard"])
    unassigned = with_row_number(
        draws.filter(is_unassigned).drop("shard"), _draw_order(settings)
    )
    reassigned = unassigned.join(free_slots, "number").drop("number")
    return draws.filter(~is_unassigned & ~is_surplus).unionByName(reassigned)


def _draw_order(settings: MixSettings) -> list[Column | str]:
    return [xxhash64("stream", "draw", lit(settings.seed)), "stream", "draw"]


def _document_key() -> Column:
    """Build a non-null scalar key, so that grouping and joining on it share a shuffle."""
    return concat_ws(" ", "doc_id", F.hex(xxhash64(isnull("source"), "source", "text")))


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        _document_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])


def _extract_word_ranges(text: Column, ranges: Column) -> Column:
    """Extract the words in the given ranges, preserving each word's trailing whitespace."""

    def select_ranges(tokens: Column) -> Column:
        return flatten(
            transform(ranges, lambda segment: _slice_tokens(tokens, segment))
        )

    words_with_spaces = regexp_extract_all(
        text, lit(f"{NON_WHITESPACE}+{WHITESPACE}*"), 0
    )
    return array_join(let(words_with_spaces, select_ranges), "")


def _slice_tokens(tokens: Column, segment: Column) -> Column:
    return F.slice(tokens, segment["skip"] + 1, segment["words"])


def _exclusive_prefix_sum(column: str) -> Measure:
    return Measure(
        col(column), F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def _whole(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, discarding the remainder."""
    return call_function("div", dividend, lit(divisor))


def _ceil_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded up."""
    return _whole(dividend + (divisor - 1), divisor)
