"""Format conversations as training text with a loss mask, and parse that text back into turns.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and text are escaped by
inserting a backslash between ``<`` and ``|``, even if backslashes are already there. This prevents
marker injection, and removing one backslash restores the original exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    isnull,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from ledgerloom.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from ledgerloom.llm.columns import let
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.sequence import with_running_measures, position
from ledgerloom.sources.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 512


def format_chats(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return each conversation's ``formatted`` text and the ``loss_spans`` of its assistant text.

    Each span has a zero-based ``start`` and a ``length`` in code points. A conversation with more
    than ``turns_per_part`` turns is split into ``n_parts`` rows, numbered by ``part``, which
    concatenate to the full text. Individual turns are never split or truncated.

    Turns are sorted by number (nulls last), with ties broken by role and text. Duplicate turns are
    kept. Null roles and text become empty strings, and null IDs are grouped into one conversation.
    Empty input returns no rows. Empty and unmatched records are handled as in ``normalize_turns``.
    """
    turns_df = _assign_parts(normalize_turns(records_df, layouts), turns_per_part)
    sorted_turns = sort_array(collect_list(struct(*_turn_order())))
    parts_df = turns_df.groupBy("conv_id", "part", "n_parts").agg(
        sorted_turns.alias("turns")
    )
    rendered = transform(array(transform("turns", _build_segment)), _assemble_segments)
    return parts_df.select("conv_id", "part", "n_parts", inline(rendered))


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into turns, recovering each original ``role`` and ``text`` exactly."""

    def parse_segment(segment: Column) -> Column:
        content = substring(segment, 1, F.length(segment) - len(TURN_END))
        return let(split(content, "\n", 2), build_turn)

    def build_turn(fields: Column) -> Column:
        role = replace(replace(fields[0], lit("%0A"), lit("\n")), lit("%25"), lit("%"))
        return struct(
            _unescape_markers(role).alias("role"),
            _unescape_markers(fields[1]).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_segment
    )


def masked_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape_markers(
            substring(formatted, span["start"] + 1, span["length"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _turn_order() -> list[Column | str]:
    return [isnull("turn"), "turn", "role", "text"]


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``part`` and ``n_parts`` columns. Only multipart conversations need sorting."""
    keyed_df = turns_df.withColumn("key", struct("conv_id"))
    part_counts_df = keyed_df.groupBy("key").agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    multipart_keys_df = stage(part_counts_df.filter(col("n_parts") > 1))
    single_part_cols = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if multipart_keys_df.isEmpty():
        return turns_df.withColumns(single_part_cols)
    multipart_turns_df = salted_lookup(keyed_df, multipart_keys_df, ["key"])
    numbered_df = with_running_measures(
        multipart_turns_df, ["key"], _turn_order(), at=position()
    )
    multipart_df = numbered_df.withColumn(
        "part", floor((col("at") - 1) / turns_per_part)
    ).drop("at")
    single_part_df = salted_lookup(keyed_df, multipart_keys_df, ["key"], "left_anti")
    return single_part_df.withColumns(single_part_cols).unionByName(multipart_df)


def _build_segment(turn: Column) -> Column:
    # The first newline terminates the role, so percent-encode any newlines inside it.
    role = replace(replace(turn["role"], lit("%"), lit("%25")), lit("\n"), lit("%0A"))
    return struct(
        concat(lit(TURN_START), _escape_markers(role), lit("\n")).alias("head"),
        _escape_markers(turn["text"]).alias("body"),
        (turn["role"] == TRAINED_ROLE).alias("trained"),
    )


def _assemble_segments(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["end"] + F.length(segment["head"])
        length = F.length(segment["body"])
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(segment["trained"], array_append(acc["spans"], span))
        return struct(
            (start + length + len(TURN_END)).alias("end"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    mask = aggregate(
        segments,
        struct(lit(0).alias("end"), empty_spans.alias("spans")),
        accumulate_spans,
    )
    texts = transform(
        segments, lambda seg: concat(seg["head"], seg["body"], lit(TURN_END))
    )
    return struct(
        array_join(texts, "").alias("formatted"), mask["spans"].alias("loss_spans")
    )


def _escape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")
