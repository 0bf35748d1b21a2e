"""Test text statistics against a Python reference, and learned rules on held-out rows."""

from collections import Counter
from unicodedata import category

import numpy as np
from pyspark.sql.functions import col

from ledgerloom.llm import quality
from ledgerloom.llm.decision_list import Condition, Rule, learn_rules
from ledgerloom.llm.tables import read_documents, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_udf,
    split_words,
    stored,
    make_texts_df,
)
from tests.support.compare import collect_as_dict, sort_rows, rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_statistics_for_edge_case_texts_and_base_thresholds(spark):
    def make_number_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    repeated = f"{make_number_text(0, 9)} x {make_number_text(0, 9)}"
    texts = [
        make_number_text(0, 19),
        make_number_text(0, 20),
        f"{repeated} {make_number_text(9, 49)}",
        f"{repeated} {make_number_text(9, 50)}",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "#a* $%\n&|<>\n \n \n#a* $%",
        f"{generate_text(1, 100_000)} {generate_text(1, 50)}",
    ]
    docs = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    stats_df = quality.compute_text_statistics(
        make_texts_df(spark, docs, ["n_words", "kept"])
    )
    actual = rows(quality.apply_quality_rules(stats_df, []), "doc_id", *BASE_COLUMNS)
    assert actual == sort_rows((n, *reference_counts(text)) for n, text in docs)
    assert [reference_counts(text)[-1] for text in texts[:4]] == [
        True,
        False,
        True,
        False,
    ]


def test_sample_statistics_match_reference_without_python_udfs(spark, sample):
    expected = [
        (n, *reference_counts(text))
        for n, text in stored(sample, "documents", "doc_id", "text")
    ]
    assert rows(
        quality.quality_verdicts(spark, sample), "doc_id", *BASE_COLUMNS
    ) == sort_rows(expected)
    assert not uses_python_udf(
        quality.compute_text_statistics(read_documents(spark, sample))
    )


def reference_features(text):
    words, chars, symbols, duplicate_lines, repeated, _ = reference_counts(text)
    lines = sum(bool(split_words(line)) for line in text.split("\n"))
    categories = [category(character) for character in text]
    ratios = {
        "symbol_share": (symbols, chars),
        "capital_share": (categories.count("Lu"), chars),
        "digit_share": (categories.count("Nd"), chars),
        "punctuation_share": (sum(code[0] == "P" for code in categories), chars),
        "duplicate_line_share": (duplicate_lines, lines),
        "repeated_word_share": (repeated, words),
        "distinct_word_share": (len(set(split_words(text))), words),
        "mean_word_length": (chars, words),
        "words_per_line": (words, lines),
        "n_words": (words, 1),
    }
    return {name: count / max(total, 1) for name, (count, total) in ratios.items()}


def test_sample_verdicts_match_reference_rule_evaluation(spark, sample):
    stats_df = quality.compute_text_statistics(read_documents(spark, sample))
    rules = quality.learn_quality_rules(stats_df, read_table(spark, sample, "labels"))
    expected = {
        n: not reference_counts(text)[-1]
        and not any(rule.holds(reference_features(text)) for rule in rules)
        for n, text in stored(sample, "documents", "doc_id", "text")
    }
    assert (
        rules
        and collect_as_dict(quality.quality_verdicts(spark, sample), "doc_id", "kept")
        == expected
    )


def test_rules_generalize_to_held_out_labels(spark, sample):
    stats_df = quality.compute_text_statistics(read_documents(spark, sample))
    labels_df = read_table(spark, sample, "labels")
    is_held_out = col("doc_id") % 3 == 0
    rules = quality.learn_quality_rules(stats_df, labels_df.filter(~is_held_out))
    verdicts_df = quality.apply_quality_rules(stats_df, rules).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    outcomes = Counter(rows(verdicts_df.filter(~col("base_failed")), "quality", "kept"))
    assert outcomes[1, False] == 0 and outcomes[0, False] > 3 * outcomes[0, True]


def test_learn_rules_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    assert [{cond.feature for cond in rule.conditions} for rule in rules[:2]] == [
        {"a"},
        {"b", "c"},
    ]
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


def test_random_or_single_class_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    features = {"a": rng.random(900), "constant": np.ones(900)}
    for labels in (rng.random(900) < 0.2, np.zeros(900, bool), np.ones(900, bool)):
        assert learn_rules(features, labels) == []


def test_rejected_by_reports_first_matching_rule(spark):
    uppercase_rule = Rule(
        (Condition("capital_share", True, 0.5), Condition("n_words", False, 35.0))
    )
    rules = [uppercase_rule, Rule((Condition("capital_share", True, 0.1),))]
    docs = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30).upper()),
        (3, generate_text(3, 40).upper()),
        (4, "SHORT"),
    ]
    docs_df = make_texts_df(spark, docs, ["row", "kept", "n_words"])
    verdicts_df = quality.apply_quality_rules(
        quality.compute_text_statistics(docs_df), rules
    )
    assert collect_as_dict(verdicts_df, "doc_id", "rejected_by") == {
        1: None,
        2: "capital_share > 0.5 AND n_words <= 35.0",
        3: "capital_share > 0.1",
        4: None,
    }
    assert rows(quality.filter_by_quality(docs_df, rules)) == rows(
        docs_df.filter("doc_id = 1")
    )


def test_null_labels_and_empty_tables_produce_no_rules(spark):
    labels_df = spark.createDataFrame(
        [(1, None), (None, 0)], "doc_id long, quality int"
    )
    for docs in ([], [(1, generate_text(1, 30))]):
        stats_df = quality.compute_text_statistics(make_texts_df(spark, docs))
        assert quality.learn_quality_rules(stats_df, labels_df) == []
        assert rows(quality.apply_quality_rules(stats_df, []), "kept") == [
            (True,)
        ] * len(docs)
