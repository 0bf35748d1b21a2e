"""Bucket a large ledger and its log by transaction id to avoid shuffling them during merges.

Daily changes to a large ledger are too big to broadcast, and joining them would shuffle every
stored row. With bucketing, only the changes are shuffled. Set ``spark.ledgerloom.buckets`` to
enable it. Spark stores bucketing metadata in the catalog, so reads and writes temporarily register
the directory as an external table; dropping that table does not delete any data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from posixpath import commonprefix, dirname
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom.sources.files import IGNORE_INVALID_PARTITION_PATHS, Location, literally

BUCKETS_CONFIG_KEY = "spark.ledgerloom.buckets"
BUCKETED_TABLES = ("bank_transactions", "applied_feed_entries")

_BUCKET_KEY = "transaction_id"
_MARKER_FILE = "_BUCKETS"


def get_configured_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count configured for ledger writes, or 0 if bucketing is disabled."""
    return int(spark.conf.get(BUCKETS_CONFIG_KEY, "0"))


def get_stored_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the bucket count a table was written with, or 0 if it is not bucketed."""
    marker = Location(spark, path) / _MARKER_FILE
    return int(marker.read_text()) if marker.exists() else 0


def repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition transactions to match the ledger's bucketing before a join or write.

    Otherwise Spark may shuffle the ledger side of the join, and each task writes to every bucket.
    Returns ``df`` unchanged if bucketing is disabled or it has no bucket key column.
    """
    num_buckets = get_configured_bucket_count(df.sparkSession)
    return (
        df.repartition(num_buckets, _BUCKET_KEY)
        if num_buckets and _BUCKET_KEY in df.columns
        else df
    )


def bucketed_join_condition(
    left_keys: Sequence[str], right_keys: Sequence[str]
) -> list[Column]:
    """Build join key equality conditions that avoid shuffling a bucketed table.

    Spark would shuffle a bucketed table for an equi-join on its bucket key plus other columns.
    If the bucket key comes first, the remaining keys are therefore compared with single-value
    range predicates, which Spark evaluates after matching on the bucket key.
    """
    key_pairs = [
        (col(left), col(right))
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    num_equi_keys = 1 if left_keys[0] == _BUCKET_KEY else len(key_pairs)
    return [a == b for a, b in key_pairs[:num_equi_keys]] + [
        a.between(b, b) for a, b in key_pairs[num_equi_keys:]
    ]


def write_bucketed(
    df: DataFrame,
    path: str,
    num_buckets: int,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
) -> None:
    """Write a table bucketed within each partition, sorting each file by ``sort_cols``."""
    spark = df.sparkSession
    writer = df.write.bucketBy(num_buckets, _BUCKET_KEY).sortBy(
        *(sort_cols or [_BUCKET_KEY])
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", partitionBy=list(partition_cols), path=path
        )
    (Location(spark, path) / _MARKER_FILE).create(str(num_buckets))


def read_bucketed(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    num_buckets: int,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Read paths written by ``write_bucketed`` as a single table with bucketing metadata.

    A catalog table has only one location, so a glob pattern is used to match all of the paths.
    """
    base_dir = dirname(commonprefix(paths))
    alternatives = ",".join(literally(path[len(base_dir) + 1 :]) for path in paths)
    path_glob = f"{literally(base_dir)}/{{{alternatives}}}".replace(
        "\\", "\\\\"
    ).replace("'", "\\'")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    # A table created with this setting discovers partitions by file listing, like a plain read.
    ddl_session = spark.newSession()
    ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    with _temporary_table_name(spark) as table_name:
        ddl_session.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" OPTIONS ({IGNORE_INVALID_PARTITION_PATHS} 'true') {partition_clause}"
            f" CLUSTERED BY ({_BUCKET_KEY}) INTO {num_buckets} BUCKETS LOCATION '{path_glob}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"`{spark.catalog.currentDatabase()}`.ledgerloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
