"""Helpers for reading corpus tables and staging the results of large shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.scratch import stage

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by ``partition_key`` if the input files are too few and small to use all cores."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    table_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if (
        table_bytes < parallelism * max_partition_bytes
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism, partition_key)
    return df


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage the DataFrame and delete the shuffle files used to compute it."""
    with freeing_shuffles(df.sparkSession):
        return stage(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write within the context.

    Otherwise shuffle files accumulate on executor disks until a later garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
