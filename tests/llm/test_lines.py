"""Test line deduplication against a brute-force reference that tracks every run of lines."""

import random
from collections import Counter

import pytest

from ledgerloom.llm.lines import (
    MIN_CHARS,
    MIN_DOCS,
    MIN_LINES,
    dedup_lines,
    remove_repeated_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_udf,
    stored,
    make_texts_df,
)
from tests.support.compare import collect_as_dict, sort_rows, rows


def reference_line_removal(
    docs, min_lines=MIN_LINES, min_chars=MIN_CHARS, min_docs=MIN_DOCS
):
    """Yield each document's ID, remaining text and removed line numbers."""
    doc_freq = Counter()
    for _, text in docs:
        doc_freq.update({line.strip(" \t\v\f\r") for line in (text or "").split("\n")})
    boilerplate = {
        (line,) for line, n in doc_freq.items() if min_docs and n >= min_docs
    }
    seen = set()
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        stripped = [(n, line.strip(" \t\v\f\r")) for n, line in enumerate(lines)]
        stripped = [entry for entry in stripped if entry[1]]
        removed, line_numbers = set(), [*(n for n, _ in stripped), len(lines)]
        for start in range(len(stripped)):
            for end in range(start + 1, min(start + 2 * min_lines, len(stripped)) + 1):
                run = tuple(line for _, line in stripped[start:end])
                long_enough = len(run) >= min_lines or sum(map(len, run)) >= min_chars
                if run in seen and (long_enough or run in boilerplate):
                    removed.update(range(line_numbers[start], line_numbers[end]))
                seen.add(run)
        remaining_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, text and remaining_text, sorted(removed)


@pytest.mark.parametrize(
    ("min_docs", "third"),
    [(None, "a\nb\nother"), (MIN_DOCS, "a\nb\nother"), (3, "a\nother"), (2, "other")],
)
def test_removes_duplicate_runs_and_keeps_short_repeats_below_min_docs(
    spark, min_docs, third
):
    passage = generate_text(1, 60)
    docs = [
        (1, f"a\nb\nc\nd\n{passage}\nend"),
        (2, "own\n  b\n\nc\r\nd\nmore"),
        (3, "a\nb\nother"),
        (4, f"first\n{passage}\nend\nlast"),
        (5, "x\ny\nz\nx\ny\nz"),
        (6, "refrain\nverse\nrefrain"),
    ]
    cleaned_df = remove_repeated_lines(make_texts_df(spark, docs), min_docs=min_docs)
    assert collect_as_dict(cleaned_df, "doc_id", "text") == {
        **dict(docs),
        2: "own\nmore",
        3: third,
        4: "first\nlast",
        5: "x\ny\nz",
    }


def test_winnowing_distinguishes_duplicate_runs_from_reordered_lines(spark):
    # Synthetic code snippets. No line appears in enough documents to count as boilerplate.
    docs = [
        (1, "int f() {\nif (a) {\ng();\n}\n}"),
        (2, "int h() {\ng();\nif (a) {\n}\n}"),
        (3, "int k() {\nif (a) {\ng();\n}\nreturn 0;\n}"),
        *((n, f"footer\nbody {n}\nfooter") for n in range(4, 3 + MIN_DOCS)),
    ]
    cleaned_df = remove_repeated_lines(make_texts_df(spark, docs))
    assert collect_as_dict(cleaned_df, "doc_id", "text") == dict(docs) | {
        3: "int k() {\nreturn 0;\n}"
    }


def test_keeps_short_boilerplate_line_only_in_first_document(spread_spark):
    # Synthetic pages with a shared footer.
    docs = [(n, f"above {n}\nShare this page\nbelow {n}") for n in range(MIN_DOCS)]
    cleaned_df = remove_repeated_lines(make_texts_df(spread_spark, docs))
    expected_rest = [(n, f"above {n}\nbelow {n}", [1]) for n in range(1, MIN_DOCS)]
    assert rows(cleaned_df) == sort_rows([(*docs[0], []), *expected_rest])


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 100), (3, 100), (5, 12)])
@pytest.mark.parametrize("min_docs", [None, 2, MIN_DOCS])
def test_common_lines_in_random_contexts_match_reference(
    spread_spark, min_lines, min_chars, min_docs
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        "a ",
        "b",
        "c",
        "d",
        "eeeee",
        "ffffffff",
        "g" * 60,
        "h" * 100,
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(120)]
    docs = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "\n".join(map(str, [*range(20_000), *range(9)]))]
        )
    )
    df = make_texts_df(spread_spark, docs)
    cleaned_df = remove_repeated_lines(df, min_lines, min_chars, min_docs=min_docs)
    assert rows(cleaned_df) == sort_rows(
        reference_line_removal(docs, min_lines, min_chars, min_docs)
    )


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    run, other_run = "a\nb\nc", "d\ne\nf"
    docs = [
        (None, run),
        (7, run),
        (7, run),
        (8, run),
        (8, run),
        (8, other_run),
        (9, None),
    ]
    conflicting_cols = ["document", "row", "lines", "removed_lines"]
    cleaned_df = remove_repeated_lines(make_texts_df(spark, docs, conflicting_cols))
    assert cleaned_df.columns == ["doc_id", "text", *conflicting_cols]
    expected = [
        (None, ""),
        (7, run),
        (7, run),
        (8, ""),
        (8, ""),
        (8, other_run),
        (9, None),
    ]
    assert rows(cleaned_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(make_texts_df(spark, []))) == []


def test_sample_matches_reference_without_python_udfs(spark, sample):
    cleaned_df = dedup_lines(spark, sample)
    expected = reference_line_removal(stored(sample, "documents", "doc_id", "text"))
    assert rows(cleaned_df, "doc_id", "text", "removed_lines") == sort_rows(expected)
    assert not uses_python_udf(cleaned_df)
