"""SentencePiece encoding and decoding of DataFrames using vectorised BPE merges.

Results match the sentencepiece library without BOS/EOS ids or sampling. Rows are processed
independently with no shuffle, so duplicate rows and null ids are preserved, and empty input
produces empty output. ``keep`` lists the pass-through columns; an output column overwrites a
pass-through column of the same name. Invalid UTF-8 becomes replacement characters.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, concat_ws, sha2, size

from ledgerloom.llm.batches import map_column
from ledgerloom.llm.columns import with_valid_text
from ledgerloom.llm.piece_model import PieceModel
from ledgerloom.llm.tables import read_documents

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger chunks have a higher share of duplicate words, which are only encoded once.
_CHUNK_BYTES = 1 << 21


@cache
def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default from ``TOKENIZER_DIR``. Executors do not need the file."""
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def encode(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each ``text`` as ``ids`` without truncation. Null and empty texts produce no ids."""
    return _map_texts(docs, lambda texts: [model.encode(texts)], "ids array<int>", keep)


def decode(
    df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Null lists are treated as empty and null ids are skipped. An out-of-vocabulary id fails the job.
    """
    compacted = df.withColumn("ids", array_compact("ids"))
    return map_column(
        compacted, "ids", lambda ids: [model.decode(ids)], "decoded string", keep
    )


def round_trip(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and then decode in a single pass, returning both ``ids`` and ``decoded``."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return [ids, model.decode(ids)]

    return _map_texts(docs, encode_and_decode, "ids array<int>, decoded string", keep)


def round_trip_digests() -> list[Column]:
    """Return columns for a ``round_trip`` row's token count and its id and decoded text digests."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def tokenize_documents(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for comparing runs."""
    tokenized = round_trip(read_documents(spark, source), load_model(model_path))
    return tokenized.select("doc_id", *round_trip_digests())


def _map_texts(
    docs: DataFrame, batch_fn: Callable, schema: str, keep: Sequence[str]
) -> DataFrame:
    return map_column(
        with_valid_text(docs), "text", batch_fn, schema, keep, _CHUNK_BYTES
    )
