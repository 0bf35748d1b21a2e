"""Digests of parsed conversations, for round-trip validation of chat formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from ledgerloom.llm.chat import masked_text, parse_turns
from ledgerloom.llm.digests import streamed_sha256

_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def compute_chat_digests(parts_df: DataFrame) -> DataFrame:
    """Compute sizes and digests of the turns and loss text of each ``format_chats`` conversation.

    Each turn is serialized as its role and text, each followed by a newline. Multipart
    conversations are hashed incrementally, so their full text is never materialized.
    """
    serialized_turns = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    texts_df = parts_df.withColumns(
        {
            "turns": parse_turns("formatted"),
            "loss": masked_text("formatted", "loss_spans"),
        }
    ).select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        array_join(serialized_turns, "").alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        col("loss").alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    single_part_df = texts_df.filter(col("n_parts") == 1).drop("part", "n_parts")
    multipart_df = texts_df.filter(col("n_parts") > 1)
    streamed_df = streamed_sha256(
        multipart_df, ["conv_id"], "part", _DIGEST_COLUMNS, _SUM_COLUMNS
    )
    return single_part_df.withColumns(
        {name: sha2(name, 256) for name in _DIGEST_COLUMNS}
    ).unionByName(streamed_df)
