"""Test that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerloom.llm.language import EmptyModelError
from ledgerloom.llm.pieces import load_model
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.tables import read_documents
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import get_checkpoint_dir, stage
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
)
from tests.support.compare import collect_as_dict, rows


def test_every_stage_takes_effect_on_edge_case_documents(spark, tmp_path):
    passage = generate_text("passage", 60)
    texts = {n: generate_text(n, 100) for n in range(40)}
    texts |= {
        40: f"{generate_text(40, 50)}\n{passage}",
        41: f"{passage}\n{generate_text(41, 50)}",
    }
    texts |= {
        42: texts[0].upper(),
        43: "1234 5678",
        44: generate_text(44, 30_000),
        None: generate_text(45, 50),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 50))
    docs = [
        (n, text, "aa" if n else None, None if n == 1 else "web", None)
        for n, text in texts.items()
    ]
    df = spark.createDataFrame([*docs, docs[2]], DOCUMENT_SCHEMA)
    conflicting_cols = (
        f"'unrelated' AS {name}"
        for name in ("row", "key", "score", "removed_lines", "ids")
    )
    df.selectExpr("*", *conflicting_cols).write.parquet(f"{tmp_path}/documents.parquet")

    results = [read_documents(spark, str(tmp_path))]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(stage(run_stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    lang_filtered, line_deduped, doc_deduped, mixed = (
        rows(result, "doc_id", "text") for result in results[1:-1]
    )

    assert set(texts) - set(dict(lang_filtered)) == {43, 50, 51, 52, 57}
    assert dict(line_deduped) == dict(lang_filtered) | {41: generate_text(41, 50)}
    assert Counter(line_deduped) - Counter(doc_deduped) == {
        (2, texts[2]): 1,
        (42, texts[42]): 1,
    }
    assert Counter(mixed)[1, texts[1]] == 3
    assert sum(len(split_words(t)) for _, t in mixed) == sum(
        len(split_words(t)) for _, t in doc_deduped
    )
    assert all(
        n_chars == len(text) for n_chars, text in rows(results[-2], "n_chars", "text")
    )
    doc_ids, token_ids = zip(*rows(results[-1], "doc_id", "ids"))
    assert Counter(
        zip(doc_ids, load_model().decode(pa.array(token_ids)).to_pylist())
    ) == Counter(mixed)


def write_documents(spark, folder, texts, lang="aa"):
    docs_df = spark.createDataFrame(
        [(*doc, lang, "web", 0) for doc in texts.items()], DOCUMENT_SCHEMA
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    return docs_df


def test_drops_near_duplicate_and_keeps_at_most_two_corpus_checkpoints(
    spark, tmp_path, monkeypatch
):
    lines = [generate_text(n, 20) for n in range(300)]
    edited = [*lines[:150], f"{lines[150]} kalo", *lines[151:]]
    docs_df = write_documents(
        spark,
        tmp_path,
        {1: "\n".join(lines), 2: "\n".join(edited), 3: generate_text(-3.5, 50)},
    )
    assert collect_as_dict(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == {1: 1, 2: 1, 3: 3}

    def list_checkpoints():
        return set(Location(spark, get_checkpoint_dir(spark)).glob("corpus-*"))

    def count_and_read(*args):
        checkpoint_counts.append(len(list_checkpoints() - existing_checkpoints))
        return read_documents(*args)

    checkpoint_counts = []
    existing_checkpoints = list_checkpoints()
    monkeypatch.setattr(corpus_pipeline, "read_documents", count_and_read)
    assert set(rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == {
        (1,),
        (3,),
    }
    assert max(checkpoint_counts) == 2


def test_dedup_uses_original_texts_only_for_rows_derived_from_them(spark, tmp_path):
    original_text = f"{generate_text(1, 40)}\n{generate_text(2, 40)}"
    write_documents(spark, tmp_path / "all", dict.fromkeys([1, 2, 3, 4], original_text))
    input_df = write_documents(
        spark,
        tmp_path / "kept",
        {2: generate_text(1, 40), 3: generate_text(2, 40), 4: generate_text(3, 40)},
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, input_df, str(tmp_path / "all")
    )
    assert rows(deduped_df, "doc_id") == [(2,), (4,)]


def test_language_stage_without_labels_warns_and_keeps_alphabetic_text(spark, tmp_path):
    docs_df = write_documents(
        spark, tmp_path, {1: generate_text(1, 40), 2: "12 34", 3: None}, lang=None
    )
    with pytest.warns(EmptyModelError):
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, docs_df, str(tmp_path)
        )
    assert rows(filtered_df, "doc_id", "lang") == [(1, "und")]


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
