"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a session, the previous stage's output, and the table directory. All stages except
the last preserve the input schema. The first stage drops null and empty texts; a stage run on its
own handles edge cases as documented by its operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerloom.llm import language, lines, mixing, pieces, simhash
from ledgerloom.llm.tables import freeing_shuffles, read_documents
from ledgerloom.sources.files import OwnedDirectory
from ledgerloom.sources.scratch import get_checkpoint_dir, temporary_staging


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents without a confident prediction.

    The model is trained on the labelled documents in ``sf_dir``.
    """
    training_docs = read_documents(spark, sf_dir).filter(~language.is_held_out())
    return language.filter_by_language(
        docs, language.train_language_model(training_docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate sequences of lines, keeping the first occurrence."""
    return _with_char_count(lines.remove_repeated_lines(docs, report_as=None))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of similar SimHash fingerprints.

    Line deduplication has already removed the lines that near-duplicates share, so documents are
    compared on both their current text and their original text in ``sf_dir``.
    """
    return simhash.drop_near_duplicates(docs, originals=read_documents(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents so each source has its target share of words."""
    return _with_char_count(mixing.mix(docs, mixing.cycling_weights()).documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    metadata_columns = ["doc_id", "lang", "source"]
    encoded = pieces.round_trip(docs, pieces.load_model(), keep=metadata_columns)
    return encoded.select(*metadata_columns, *pieces.round_trip_digests(), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, checkpointing to Parquet between stages.

    Each checkpoint is deleted from the shared directory once the next has been written.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, transform in STAGES[:-1]:
        stage_dir = OwnedDirectory(spark, get_checkpoint_dir(spark), f"corpus-{name}")
        stage_dir.remove_at_exit()
        with temporary_staging(spark):
            stage_output = transform(spark, docs, sf_dir)
            with freeing_shuffles(spark):
                stage_output.write.parquet(f"{stage_dir}/documents.parquet")
        if previous_dir:
            previous_dir.remove()
        docs = read_documents(spark, str(stage_dir))
        previous_dir = stage_dir
    return STAGES[-1][1](spark, docs, sf_dir)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
