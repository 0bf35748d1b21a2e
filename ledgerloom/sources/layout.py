"""Physical table layout: partitioning, bucketing and sort order.

Reports perform best when the ledger is partitioned by month and sorted by account. Date filters
then prune partitions, and filters on a few accounts let Parquet skip most of each file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import month_key
from ledgerloom.sources.buckets import (
    BUCKETED_TABLES,
    get_configured_bucket_count,
    write_bucketed,
)
from ledgerloom.sources.files import Location

# Partition column derived from ``date`` as ``YYYY-MM``, so tables do not need to include it.
MONTH = "month"

_PARTITION_COLUMNS_FILE = "_FOLDERS"
# The row id is the last sort key so that even one account and date can be split across files.
_SORT_COLUMNS = {"bank_transactions": ("account_id", "date", "id")}


@dataclass(frozen=True)
class Layout:
    """Partition columns (``folders``), bucket count (``buckets``) and sort columns (``order``)."""

    folders: tuple[str, ...] = ()
    buckets: int = 0
    order: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory, shuffling only if it is both partitioned and sorted.

        The global sort gives each file its own range of sort keys, and spreads a skewed month or
        account across tasks in proportion to its size.
        """
        if MONTH in self.folders and MONTH not in df.columns:
            df = df.withColumn(MONTH, month_key())
        if self.buckets:
            write_bucketed(df, path, self.buckets, self.folders, self.order)
        else:
            sort = df.orderBy if self.folders else df.sortWithinPartitions
            sorted_df = sort(*self.folders, *self.order) if self.order else df
            sorted_df.write.parquet(path, partitionBy=list(self.folders))
        if self.folders:
            # An empty table has no partition directories to infer the next version's layout from.
            (Location(df.sparkSession, path) / _PARTITION_COLUMNS_FILE).create(
                "\n".join(self.folders)
            )


def get_table_layout(
    spark: SparkSession, table: str, partition_by: Sequence[str] = ()
) -> Layout:
    """Return the layout this session uses to write a table with the given partition columns."""
    num_buckets = get_configured_bucket_count(spark) if table in BUCKETED_TABLES else 0
    return Layout(tuple(partition_by), num_buckets, _SORT_COLUMNS.get(table, ()))


def read_partition_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the partition columns recorded by ``Layout.write``, or an empty tuple if none were."""
    metadata_file = Location(spark, path) / _PARTITION_COLUMNS_FILE
    return (
        tuple(metadata_file.read_text().split("\n")) if metadata_file.exists() else ()
    )
