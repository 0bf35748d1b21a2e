"""Document quality filtering with fixed base rules and a learned decision list, without UDFs.

Statistics cover the full text regardless of length. Null text is treated as empty and fails the
base rules. Rows are evaluated independently: duplicate rows and null ids are preserved, and empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.columns import (
    NON_WHITESPACE,
    WHITESPACE,
    indices,
    let,
    null_to_empty,
    split_on_whitespace,
)
from ledgerloom.llm.decision_list import Rule, first_match, learn_rules
from ledgerloom.llm.tables import read_documents, read_table
from ledgerloom.sources.scratch import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_EXAMPLES = 20_000

# Character classes to count. None overlaps the plain-text pattern, which matches most of the text.
_CHAR_CLASSES = {
    "n_symbols": r"#*$%\&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}
_PLAIN_TEXT_PATTERN = rf"[a-z{WHITESPACE}]+"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts used by the quality rules.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in any repeated n-gram of ``REPEAT_WINDOW`` words, including its first occurrence.
    """
    return docs.select("doc_id", _statistics_generator(col("text")))


def features() -> dict[str, Column]:
    """Return the rule features as expressions over the output of ``compute_text_statistics``."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": col("n_words").cast("double"),
    }


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but are labelled ``quality`` 0.

    Training uses at most ``max_examples`` labelled rows, sampled by a hash of their id. Null labels
    are ignored, and a document with multiple labels contributes one example per label.
    """
    valid_labels = labels.select("doc_id", (col("quality") == 0).alias("bad")).dropna()
    sample_hash = xxhash64("doc_id")
    sampled_labels = valid_labels.filter(
        pmod(sample_hash, lit(max(valid_labels.count(), 1))) < 2 * max_examples
    )
    feature_cols = features()
    examples = (
        statistics.filter(~_fails_base_rules())
        .join(sampled_labels, "doc_id")
        .select(
            sample_hash.alias("draw"),
            "bad",
            array(*feature_cols.values()).alias("values"),
        )
        .orderBy("draw", "bad", "values")
        .take(max_examples)
    )
    feature_matrix = np.array([row["values"] for row in examples]).reshape(
        -1, len(feature_cols)
    )
    is_low_quality = np.array([row["bad"] for row in examples], bool)
    return learn_rules(
        dict(zip(feature_cols, feature_matrix.T, strict=True)), is_low_quality
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags, and the first matching rule as ``rejected_by``."""
    base_failed = _fails_base_rules()
    matched_rule = when(~base_failed, first_match(rules, features()))
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rejected_by": matched_rule,
    }
    return statistics.withColumns(result_cols)


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, with all columns, in a single pass without a shuffle."""
    docs_with_stats = docs.select(
        struct("*").alias("row"), _statistics_generator(col("text"))
    )
    return apply_quality_rules(docs_with_stats, rules).filter("kept").select("row.*")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Learn rules from the ``labels`` table and return each document's statistics and result."""
    statistics = stage(compute_text_statistics(read_documents(spark, source)))
    rules = learn_quality_rules(statistics, read_table(spark, source, "labels"))
    return apply_quality_rules(statistics, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def _fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _statistics_generator(nullable_text: Column) -> Column:
    """Return the counts as a single-row generator so downstream filters do not recompute them."""
    text = null_to_empty(nullable_text)
    parsed_text = struct(
        split_on_whitespace(text).alias("stretches"),
        F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE)).alias(
            "lines"
        ),
        regexp_replace(text, _PLAIN_TEXT_PATTERN, "").alias("marks"),
    )

    def build_counts(parsed: Column, words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(text) - (size(parsed["stretches"]) - 1),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(parsed["lines"]),
            "n_dup_lines": size(parsed["lines"])
            - size(array_distinct(parsed["lines"])),
        }
        for name, char_class in _CHAR_CLASSES.items():
            counts[name] = length(
                regexp_replace(parsed["marks"], f"[^{char_class}]+", "")
            )
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def build_statistics(parsed: Column) -> Column:
        return let(
            array_remove(parsed["stretches"], ""),
            lambda words: build_counts(parsed, words),
        )

    return inline(transform(array(parsed_text), build_statistics))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, skipping exact comparison if hashes are unique (most texts)."""
    ngram_size = lit(REPEAT_WINDOW)
    starts = indices(size(words) - ngram_size + 1)

    def ngram_at(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start + 1, ngram_size))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                [get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = transform(
            repeat_starts, lambda start, i: start - get(repeat_starts, i - 1)
        )
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, ngram_size)
        )

    hashes = transform(starts, lambda start: xxhash64(ngram_at(start)))
    ngrams = transform(
        starts,
        lambda start: struct(ngram_at(start).alias("words"), start.alias("start")),
    )
    exact_count = let(let(sort_array(ngrams), find_repeat_starts), count_covered_words)
    return when(size(array_distinct(hashes)) == size(starts), 0).otherwise(exact_count)
