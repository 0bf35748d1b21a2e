"""Test language identification accuracy on held-out documents and handling of edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import language
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    stored,
    make_texts_df,
)
from tests.support.compare import rows

# Synthetic languages, one of them in a non-Latin script.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tu"),
    "bb": ("sch", "ung", "ei", "ver", "ka"),
    "cc": ("да", "нет", "ок", "жи", "вё"),
}


def said(lang, seed, num_words=60):
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled():
    examples = [
        (n, said(lang, n), lang) for n, lang in enumerate([*SYLLABLES, "aa", "aa"] * 30)
    ]
    return [
        *examples,
        examples[0],
        (None, said("bb", 1), "bb"),
        (900, None, "zz"),
        (901, "12", "zz"),
        (902, "x", None),
    ]


@pytest.fixture(scope="module")
def model(spread_spark, labelled):
    df = spread_spark.createDataFrame(labelled, "doc_id long, text string, lang string")
    return language.train_language_model(df, examples_per_language=25, landmarks=30)


def test_vector_dot_products_match_ngram_set_kernel():
    texts = ["Abcabc dé", "abd DÉ 𝔘", "a"]
    ngram_sets = [
        {t.lower()[n : n + k] for k in (1, 2, 3) for n in range(len(t) - k + 1)}
        for t in texts
    ]
    kernel = language.SpectrumKernel(longest_gram=3, hash_bits=20)
    ((_, vectors),) = kernel.passages(pa.array(texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngram_sets] for b in ngram_sets
    ]
    assert vectors @ vectors.T == pytest.approx(np.array(expected), abs=1e-6)


def test_predictions_match_dense_solve_when_all_examples_are_landmarks(spark):
    examples = [(n, said(lang, n, 20), lang) for n, lang in enumerate([*SYLLABLES] * 8)]
    queries = [said(lang, -n, n) for lang in SYLLABLES for n in (2, 30)]
    df = spark.createDataFrame(examples, "doc_id long, text string, lang string")
    fitted_model = language.train_language_model(
        df, language.SpectrumKernel(3, 19), ridge=0.1
    )

    def compute_kernel(texts):
        query_ngrams, train_ngrams = (
            [
                {t[n : n + k] for k in (1, 2, 3) for n in range(len(t) - k + 1)}
                for t in batch
            ]
            for batch in (texts, [text for _, text, _ in examples])
        )
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in query_ngrams
            ]
        )

    targets = [[lang == name for name in SYLLABLES] for *_, lang in examples]
    gram_matrix = compute_kernel([text for _, text, _ in examples]) + 0.1 * np.eye(
        len(examples)
    )
    class_scores = np.maximum(
        compute_kernel(queries) @ np.linalg.solve(gram_matrix, targets), 0
    )
    predicted, score, fit = (
        column.to_pylist() for column in fitted_model.predict(pa.array(queries))
    )
    assert predicted == [[*SYLLABLES][n] for n in class_scores.argmax(axis=1)]
    assert fit == pytest.approx(class_scores.max(axis=1), abs=1e-3)
    assert score == pytest.approx(
        class_scores.max(axis=1) / class_scores.sum(axis=1), abs=1e-3
    )


def test_ties_resolve_to_first_language():
    uniform_model = language.LanguageModel(
        language.SpectrumKernel(1, 4), ("aa", "bb"), np.ones((16, 2))
    )
    assert [column[0].as_py() for column in uniform_model.predict(pa.array(["x"]))] == [
        "aa",
        0.5,
        1,
    ]


def test_supports_more_languages_than_requested_landmarks(spark):
    scripts = {
        f"l{n:03d}": [chr(0x4E00 + 4 * n + k) for k in range(4)] for n in range(300)
    }
    examples = [
        (n, generate_text(n, 30, letters), name)
        for n, (name, letters) in enumerate(scripts.items())
    ]
    df = spark.createDataFrame(examples, "doc_id long, text string, lang string")
    queries = pa.array(
        [generate_text("asked", 30, letters) for letters in scripts.values()]
    )
    assert language.train_language_model(df).predict(queries)[0].to_pylist() == list(
        scripts
    )


def test_accuracy_on_held_out_documents(spark, sample):
    labels = dict(stored(sample, "documents", "doc_id", "lang"))
    predictions = rows(language.identify_languages(spark, sample))
    is_correct = [
        predicted == labels[n] for n, held_out, predicted, _ in predictions if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
    )
    assert np.mean(is_correct) > 0.97 and all(0 <= row[-1] <= 1 for row in predictions)


def test_held_out_labels_do_not_affect_predictions(spark, labelled, tmp_path):
    docs_df = spark.createDataFrame(
        [(*row, "web", 0) for row in labelled], DOCUMENT_SCHEMA
    )
    held_out_df = docs_df.filter(language.is_held_out())
    relabelled_df = docs_df.filter(~language.is_held_out()).union(
        held_out_df.replace("aa", "xx", "lang")
    )
    for name, df in {"true": docs_df, "false": relabelled_df}.items():
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    original_predictions, relabelled_predictions = (
        rows(language.identify_languages(spark, f"{tmp_path}/{n}"))
        for n in ("true", "false")
    )
    assert original_predictions == relabelled_predictions


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = f"{said('aa', 1, 5_000)} {said('cc', 2, 150_000)}"
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "12 + 34 ..."),
        (21, long_text),
        (None, said("bb", -1, 6)),
    ]
    df = make_texts_df(spark, docs, ["score", "lang_pred"])
    predictions_df = language.predict_languages(df, model, keep=["doc_id", "score"])
    predictions = {n: (lang, score) for n, lang, score, _ in rows(predictions_df)}
    assert model.languages == tuple(SYLLABLES)
    assert {n for n, result in predictions.items() if result == ("und", 0)} == {
        0,
        1,
        2,
        20,
    }
    assert (predictions[21][0], predictions[None][0]) == ("cc", "bb") and predictions[
        3
    ][0] in SYLLABLES


def test_filter_keeps_only_confident_predictions(spark, model):
    multilingual_text = " ".join(said(lang, 5, 3000) for lang in SYLLABLES)
    docs = [
        (1, said("aa", -1)),
        (1, said("aa", -1)),
        (2, said("cc", -2)),
        (3, "404"),
        (4, None),
        (5, multilingual_text),
        (6, generate_text(6, 60, "山川天地人口")),
        (7, generate_text(7, 60, ("سل", "ام", "كت", "اب"))),
    ]
    filtered_df = language.filter_by_language(
        make_texts_df(spark, docs, ["lang", "row", "score"]), model, 0.5
    )
    assert filtered_df.columns == ["doc_id", "text", "lang", "row", "score"]
    assert rows(filtered_df, "doc_id", "lang") == [(1, "aa"), (1, "aa"), (2, "cc")]


def test_predicts_undetermined_without_training_examples(spark, model):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    empty_model = language.train_language_model(empty_df)
    predictions_df = language.predict_languages(
        make_texts_df(spark, [(1, "text")]), empty_model
    )
    assert rows(predictions_df) == [(1, "und", 0, 0)]
    assert rows(language.filter_by_language(empty_df, model)) == []
