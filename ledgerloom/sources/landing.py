"""Read the raw provider responses that the fetcher lands as JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when

from ledgerloom.schemas import TABLES
from ledgerloom.sources.ledger import Folder
from ledgerloom.sources.scratch import stage


class ParsedRecords(NamedTuple):
    """Typed rows, plus the source ``file`` and raw ``line`` of each malformed record."""

    rows: DataFrame
    unreadable: DataFrame


def read_json_lines(
    spark: SparkSession, table: str, paths: Sequence[Folder]
) -> ParsedRecords:
    """Read JSON Lines files from the given directories using the table's fixed schema.

    A line is malformed if it is not a JSON object, has a value of the wrong type, or is missing a
    required field. Malformed lines are returned in ``unreadable`` and never fail the read. Blank
    lines are skipped.
    """
    schema = TABLES[table]
    lines = spark.read.text([str(path) for path in paths], recursiveFileLookup=True)
    options = {"columnNameOfCorruptRecord": "_malformed"}
    parsed = lines.filter(col("value").rlike(r"\S")).select(
        col("_metadata.file_path").alias("file"),
        col("value").alias("line"),
        from_json(
            "value", schema.toNullable().add("_malformed", "string"), options
        ).alias("row"),
    )
    is_invalid = col("row._malformed").isNotNull()
    for field in schema:
        if not field.nullable:
            is_invalid |= col(f"row.{field.name}").isNull()
    staged = stage(
        parsed.select("file", when(is_invalid, col("line")).alias("line"), "row.*")
    )
    return ParsedRecords(
        rows=staged.filter(col("line").isNull()).select(*schema.names),
        unreadable=staged.filter(col("line").isNotNull()).select("file", "line"),
    )
