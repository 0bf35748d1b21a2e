"""Test that encoding and decoding match the SentencePiece library."""

import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm import pieces
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored, make_texts_df
from tests.support.compare import sort_rows, rows

property_settings = settings(max_examples=200, deadline=None, database=None)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


# Small alphabets produce many tied and overlapping merge candidates.
@property_settings
@given(
    st.lists(st.one_of(st.text(), *map(st.text, ["ab ", "=-. ", " ▁\r\n;", "thein"])))
)
def test_encode_matches_sentencepiece(library, model, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


# Covers unknown, control, space and word tokens, plus bytes that may or may not form valid UTF-8.
@property_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 132, 153, 162, 229, 243, 259, 264, 28705])
        )
    )
)
def test_decode_matches_sentencepiece(library, model, id_lists):
    texts = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert texts.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_very_long_words_and_runs_of_spaces(library, model):
    texts = [
        "a" * 300_001,
        " " * 300_001 + "a",
        "=-" * 100_000,
        generate_text(1, 50_000).replace(" ", ""),
    ]
    texts += [
        " " * count + suffix for count in range(70) for suffix in ("", "the", "\n")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_rejects_out_of_vocabulary_ids(model):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model.decode(pa.array([[32000]]))


def test_edge_case_rows_round_trip(spark, library, model):
    docs = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    encoded_df = pieces.encode(
        make_texts_df(spark, docs, ["ids"]), model, keep=["doc_id", "ids"]
    )
    decoded_df = pieces.decode(encoded_df, model, keep=encoded_df.columns)
    assert rows(decoded_df) == sort_rows(
        (n, library.encode(t or ""), t or "") for n, t in docs
    )


def test_invalid_bytes_become_replacement_characters(spark, model):
    # Deliberately malformed: 0xFF is not valid UTF-8.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(unhex('61FF62')) AS text"
    )
    assert rows(pieces.round_trip(malformed_df, model), "decoded") == [("a\ufffdb",)]


def test_null_lists_and_null_ids_decode_to_empty_strings(spark, model):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 264])], "doc_id long, ids array<long>"
    )
    assert rows(pieces.decode(ids_df, model)) == [(1, ""), (2, "a")]


def test_empty_input_returns_no_rows(spark, model):
    assert rows(pieces.round_trip(make_texts_df(spark, []), model)) == []


def test_sample_digests_match_sentencepiece(spark, sample, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        parts = (",".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in parts),
        )

    expected = [
        build_expected_row(*row)
        for row in stored(sample, "documents", "doc_id", "text")
    ]
    assert rows(pieces.tokenize_documents(spark, sample)) == sort_rows(expected)
