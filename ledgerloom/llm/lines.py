"""Deduplicate runs of lines by winnowing, using only built-in Spark expressions.

A *window* is the shortest run starting or ending at a line that is long enough to count as a
duplicate. Each window selects its minimum-hash line as a *fingerprint*, so two copies of a long
enough run always share one. Each position is joined to the first occurrence of its fingerprint, and
the match is extended in both directions. Overlapping matched windows cover the whole duplicate run.

Boilerplate is often a single short line in varying contexts, which no such window matches. A line
that appears in many documents is therefore also its own window, and goes through the same join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    nullif,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.columns import id_sort_key, indices, let, null_to_empty
from ledgerloom.llm.tables import read_documents, stage_and_clean_shuffle
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.sources.scratch import stage

MIN_LINES = 3
MIN_CHARS = 100
# Fewer documents could share a short line by chance, such as a heading or a closing brace.
MIN_DOCS = 50

_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    report_as: str | None = "removed_lines",
    min_docs: int | None = MIN_DOCS,
) -> DataFrame:
    """Remove duplicate runs of lines from each ``text``, regardless of its length.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters. A single
    line of any length also qualifies if it appears in at least ``min_docs`` documents (None
    disables this). A run is a duplicate if a copy starts earlier in the same text or appears in a
    document with a smaller id. Lines are trimmed and compared by 64-bit hash. Blank lines are
    ignored when matching and removed with the preceding line. The ``report_as`` column is set to
    the zero-based numbers of the removed lines.

    All rows and columns are preserved, even if a text becomes empty. Null texts stay null, null
    ids sort last, and texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and are not deduplicated against each other. Empty input gives empty
    output.
    """
    positions = stage(_fingerprint_lines(docs, min_lines, min_chars))
    line_numbers = _find_repeated_windows(positions, min_docs).select(
        "position.document", explode(sequence("first_line", "last_line")).alias("line")
    )
    deletions = stage_and_clean_shuffle(
        line_numbers.groupBy("document").agg(
            sort_array(collect_set("line")).alias("lines")
        )
    )
    keyed_docs = docs.select(
        _document_key().alias("document"), struct("*").alias("row")
    )
    # Deletions grow with the corpus, so they are never broadcast. A hash join avoids sorting texts.
    joined = keyed_docs.join(deletions.hint("shuffle_hash"), "document", "left")
    text = when(col("lines").isNull(), col("row.text")).otherwise(
        _remove_lines(col("row.text"), col("lines"))
    )
    row = col("row").withField("text", text)
    if report_as:
        row = row.withField(report_as, coalesce("lines", array()))
    return joined.select(row.alias("row")).select("row.*")


def dedup_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate runs of lines from every document and report how many lines were removed."""
    cleaned = remove_repeated_lines(
        read_documents(spark, source).select("doc_id", "text")
    )
    removed_count = size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned.select("doc_id", removed_count, "removed_lines", "text")


def _document_key() -> Column:
    return struct(id_sort_key().alias("id"), xxhash64("text").alias("text_hash"))


def _fingerprint_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each non-blank line's hash, neighbouring hashes and the windows it fingerprints."""

    def build_records(lines: Column, windows: Column) -> Column:
        def build_record(line: Column, idx: Column) -> Column:
            start = greatest(idx - (min_lines - 1), lit(0))
            candidates = flatten(F.slice(windows, start + 1, 2 * min_lines - 1))
            matching = array_distinct(
                F.filter(candidates, lambda window: window["least"] == idx)
            )
            return struct(
                line["hash"].alias("fingerprint"),
                idx.alias("at"),
                line["number"].alias("number"),
                line["through"].alias("through"),
                reverse(F.slice(lines, start + 1, idx - start)["hash"]).alias("before"),
                F.slice(lines, idx + 2, min_lines - 1)["hash"].alias("after"),
                transform(
                    matching, lambda window: _window_extent(lines, window, idx)
                ).alias("windows"),
            )

        return transform(lines, build_record)

    def winnow(lines: Column) -> Column:
        return let(
            _build_windows(lines, min_lines, min_chars),
            lambda windows: build_records(lines, windows),
        )

    records = let(let(split(null_to_empty("text"), "\n"), _hash_lines), winnow)
    exploded = docs.select(_document_key().alias("document"), "text").select(
        "document", inline(records)
    )
    return exploded.withColumn("position", struct("document", "at")).drop(
        "document", "at"
    )


def _hash_lines(all_lines: Column) -> Column:
    """Hash the non-blank lines. ``through`` extends each over the blank lines that follow it."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    def attach_trailing_blanks(lines: Column) -> Column:
        def get_end_line(idx: Column) -> Column:
            return coalesce(get(lines, idx + 1)["number"], size(all_lines)) - 1

        return transform(
            lines, lambda line, idx: line.withField("through", get_end_line(idx))
        )

    trimmed = transform(all_lines, lambda line: btrim(line, lit(_TRIM_CHARS)))
    return let(
        F.filter(transform(trimmed, hash_line), lambda line: line["chars"] > 0),
        attach_trailing_blanks,
    )


def _build_windows(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Build the windows that start and end at each line, where the text is long enough."""

    def extend_run(acc: Column, line: Column) -> Column:
        extended = array(acc[0] + 1, acc[1] + line["chars"])
        return when(acc[1] < min_chars, extended).otherwise(acc)

    def get_valid_length(acc: Column) -> Column:
        return when((acc[0] == min_lines) | (acc[1] >= min_chars), acc[0])

    def build_window(start: Column, length: Column) -> Column:
        hashes = F.slice(lines, start + 1, length)["hash"]
        min_hash_idx = start + array_position(hashes, array_min(hashes)) - 1
        end = start + length - 1
        return struct(
            start.alias("start"), end.alias("end"), min_hash_idx.alias("least")
        )

    def build_window_pair(idx: Column) -> Column:
        start = greatest(idx - (min_lines - 1), lit(0))
        forward_lines = F.slice(lines, idx + 1, min_lines)
        backward_lines = reverse(F.slice(lines, start + 1, idx - start + 1))
        forward_length = aggregate(
            forward_lines, lit([0, 0]), extend_run, get_valid_length
        )
        backward_length = aggregate(
            backward_lines, lit([0, 0]), extend_run, get_valid_length
        )
        return array(
            let(forward_length, lambda length: build_window(idx, length)),
            let(backward_length, lambda length: build_window(idx - length + 1, length)),
        )

    return transform(indices(size(lines)), build_window_pair)


def _window_extent(lines: Column, window: Column, idx: Column) -> Column:
    return struct(
        (idx - window["start"]).alias("back"),
        (window["end"] - idx).alias("ahead"),
        lines[window["start"]]["number"].alias("first_line"),
        lines[window["end"]]["through"].alias("last_line"),
    )


def _find_repeated_windows(positions: DataFrame, min_docs: int | None) -> DataFrame:
    """Find windows that duplicate an earlier one. Each position is paired with at most one other.

    A common line may first occur in a different context. Windows that do not match that first
    occurrence are therefore matched against each other, using a hash of the full window.
    """
    repeats = _get_later_occurrences(positions, "fingerprint", "before", "after")
    single_line_window = struct(
        lit(0).alias("back"),
        lit(0).alias("ahead"),
        col("number").alias("first_line"),
        col("through").alias("last_line"),
    )
    extra_windows = when(col("n") >= min_docs, array(single_line_window)).otherwise(
        array()
    )
    exploded = repeats.select(
        "*", posexplode(concat("windows", extra_windows)).alias("index", "window")
    )
    window_hash = _context_hash("before", "after")
    windows = stage_and_clean_shuffle(
        exploded.select("*", "window.*").select(
            "position",
            "first_line",
            "last_line",
            nullif(window_hash, _context_hash("first.before", "first.after")).alias(
                "unmatched"
            ),
            when(col("index") == size("windows"), col("fingerprint")).alias(
                "lone_line"
            ),
            (col("position.document") != col("first.position.document")).alias(
                "elsewhere"
            ),
        )
    )
    matched = windows.filter(col("unmatched").isNull() & col("lone_line").isNull())
    fallback_matches = _get_later_occurrences(
        windows.dropna(subset="unmatched"), "unmatched"
    )
    return union_all(
        [
            matched,
            fallback_matches,
            _find_boilerplate(windows.dropna(subset="lone_line"), min_docs),
        ]
    )


def _find_boilerplate(candidates: DataFrame, min_docs: int | None) -> DataFrame:
    """Keep later occurrences of lines that appear in at least ``min_docs`` distinct documents."""
    other_doc_count = count_distinct(when(col("elsewhere"), col("position.document")))
    doc_counts = candidates.groupBy("lone_line").agg(
        (other_doc_count + 1).alias("documents")
    )
    frequent_lines = doc_counts.filter(col("documents") >= min_docs)
    return salted_lookup(candidates, frequent_lines, ["lone_line"], "left_semi")


def _context_hash(before_col: str, after_col: str) -> Column:
    """Hash a fingerprint together with the neighbouring line hashes inside its window."""
    return xxhash64(
        "back",
        F.slice(before_col, 1, col("back")),
        "fingerprint",
        F.slice(after_col, 1, col("ahead")),
    )


def _get_later_occurrences(df: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    """Return all but the first occurrence of each key.

    Adds the key's row count as ``n``, and its first position and ``extra_cols`` as ``first``.
    """
    first = F.min(struct("position", *extra_cols)).alias("first")
    groups = df.groupBy(key).agg(first, count("*").alias("n"))
    joined = salted_lookup(df, groups.filter(col("n") > 1), [key])
    return joined.filter(col("position") > col("first.position"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(indices(size(lines)), line_numbers), lambda n: lines[n]
        )

    return array_join(let(split(text, "\n"), filter_lines), "\n")
