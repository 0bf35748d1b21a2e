"""Read one version of a table, optionally pruned to specific months or files.

Files are pruned with filters on Spark's file metadata, which are applied during listing. As a
result, file names are only collected for the files that an update replaces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Sequence
from functools import cached_property
from itertools import chain
from urllib.parse import unquote
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, from_json, lit, substring_index
from pyspark.sql.types import StructField, StructType

from ledgerloom.functions.dates import DateLike, as_date, date_between
from ledgerloom.operators.joins import prefilter_by_keys
from ledgerloom.schemas import TEXT
from ledgerloom.sources.buckets import (
    repartition_by_bucket,
    read_bucketed,
    get_stored_bucket_count,
)
from ledgerloom.sources.files import IGNORE_INVALID_PARTITION_PATHS, Location, literally
from ledgerloom.sources.layout import MONTH, read_partition_columns
from ledgerloom.sources.releases import RetainedFiles, read_retained_files
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import is_broadcastable, disable_broadcast_if_large

FILE_COLUMN = "_file"


class StoredTable:
    """A table version: the files under ``path`` and its retained paths, excluding replaced files.

    If ``schema`` is given, the table has exactly those columns, regardless of its partitioning.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self._spark = spark
        self._path = str(Location(spark, path))
        self._parts = {self._path: [], **read_retained_files(spark, self._path)}
        self._written_folders = read_partition_columns(spark, self._path)
        self.buckets = get_stored_bucket_count(spark, self._path)

        self._listed = self._list(list(self._parts), schema)
        self._columns = schema.names if schema else self._listed.columns
        self._scan = self._but_for(
            self._listed, list(chain.from_iterable(self._parts.values()))
        )
        needs_projection = self._scan.columns != self._columns
        self.rows = self._scan.select(self._columns) if needs_projection else self._scan

    @cached_property
    def folders(self) -> tuple[str, ...]:
        """The partition column names, outermost first."""
        return self._written_folders or tuple(self._first_folders)

    @cached_property
    def known_folders(self) -> tuple[str, ...]:
        """The partition columns derivable from a row: its own columns and the month of its date."""

        def is_month_partition(name: str) -> bool:
            month_match = re.fullmatch("[0-9]{4}-[0-9]{2}", self._first_folders[name])
            return name == MONTH and "date" in self._columns and bool(month_match)

        return self._written_folders or tuple(
            name
            for name in self.folders
            if name in self._columns or is_month_partition(name)
        )

    def located(self) -> DataFrame:
        """Return the rows with their source file path in ``FILE_COLUMN``."""
        return self._scan.select(
            *self._columns, col("_metadata.file_path").alias(FILE_COLUMN)
        )

    def between(self, start: DateLike | None, end: DateLike | None) -> DataFrame:
        """Return the rows in the inclusive date range, pruning month partitions outside it."""
        predicate = date_between(start, end)
        if MONTH in self._scan.columns and MONTH in self.known_folders:
            if start:
                predicate &= col(MONTH) >= as_date(start).isoformat()[:7]
            if end:
                predicate &= col(MONTH) <= as_date(end).isoformat()[:7]
        return self._scan.filter(predicate).select(self._columns)

    def without(self, files: Iterable[str]) -> RetainedFiles:
        """Return what the next version retains after replacing ``files``, minus emptied paths."""
        replaced = {base_path: list(names) for base_path, names in self._parts.items()}
        for file in files:
            base_path, *segments = file.rsplit("/", 1 + len(self.folders))
            is_base_path = unquote(file) in replaced
            replaced[unquote(file if is_base_path else base_path)].append(
                "/".join(segments)
            )
        return {
            base_path: sorted(names)
            for base_path, names in replaced.items()
            if names == self._parts[base_path] or self._has_rows(base_path, names)
        }

    @cached_property
    def _listed_files(self) -> Sequence[str]:
        """Spark's input file list, left in the JVM: only its length and first entry are read."""
        return self._listed._jdf.inputFiles()

    @cached_property
    def _first_folders(self) -> dict[str, str]:
        """Partition columns and values parsed from one file path of an externally written table."""
        files = self._listed_files if len(self._parts) == 1 else []
        if not len(files):
            return {}
        relative_path = str(Location(self._spark, unquote(files[0]))).removeprefix(
            self._path
        )
        return dict(
            folder.split("=", 1)
            for folder in relative_path.split("/")[:-1]
            if "=" in folder
        )

    def _has_rows(self, base_path: str, replaced: Collection[str]) -> bool:
        """Check whether ``base_path`` still has rows after excluding the replaced files.

        A write may leave one empty file, so data is only read when exactly one file remains.
        """
        if len(self._parts) == 1:
            df, files = self._listed, self._listed_files
        else:
            df = self._spark.read.schema(self._listed.schema).parquet(
                literally(base_path)
            )
            files = df._jdf.inputFiles()
        num_remaining = len(files) - len(replaced)
        return num_remaining > 1 or (
            num_remaining == 1 and not self._but_for(df, replaced).isEmpty()
        )

    def _but_for(self, df: DataFrame, replaced: Collection[str]) -> DataFrame:
        """Exclude replaced files, matching on relative path so that the table can be relocated."""
        if not replaced:
            return df
        relative_path = substring_index(
            "_metadata.file_path", "/", -1 - len(self.folders)
        )
        return df.filter(~_isin_large_list(relative_path, replaced))

    def _list(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        if schema and MONTH in self._written_folders and MONTH not in schema.names:
            schema = StructType([*schema, StructField(MONTH, TEXT)])
        if schema and self.buckets:
            return read_bucketed(
                self._spark, paths, schema, self.buckets, self._written_folders
            )
        reader = self._spark.read.option(IGNORE_INVALID_PARTITION_PATHS, len(paths) > 1)
        return (reader.schema(schema) if schema else reader).parquet(
            *map(literally, paths)
        )


def collect_file_paths(df: DataFrame) -> list[str]:
    """Collect the distinct source file paths in ``FILE_COLUMN``."""
    return [row[FILE_COLUMN] for row in df.select(FILE_COLUMN).distinct().collect()]


def filter_by_files(df: DataFrame, files: Collection[str]) -> DataFrame:
    """Keep the rows whose ``FILE_COLUMN`` is in ``files``. Other files are not opened."""
    return (
        df.filter(_isin_large_list(col(FILE_COLUMN), files)) if files else df.limit(0)
    )


def near_keys(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``df``, which must include ``FILE_COLUMN``, to the keys in ``lookup_df``.

    All matches are kept along with a few false positives, so an exact join must follow.

    For a large table, only the key columns are fully scanned, to find the matching files. Those
    files are then filtered by just the matched keys, which are far fewer when most keys are new.
    """
    if not is_broadcastable(df):
        candidates = prefilter_by_keys(df.select(*keys, FILE_COLUMN), lookup_df, keys)
        lookup_keys = disable_broadcast_if_large(
            repartition_by_bucket(lookup_df.select(*keys))
        )
        lookup_df = stage(candidates.join(lookup_keys, list(keys), "left_semi"))
        df = filter_by_files(df, collect_file_paths(lookup_df))
    return prefilter_by_keys(df, lookup_df, keys)


def _isin_large_list(column: Column, values: Collection[str]) -> Column:
    """Like ``isin``, but use one hash table literal to keep planning fast for many strings."""
    buckets = [[] for _ in values]
    for value in values:
        buckets[crc32(value.encode()) % len(buckets)].append(value)
    hash_table = from_json(lit(json.dumps(buckets)), "array<array<string>>")
    return array_contains(
        hash_table[(F.crc32(column) % len(buckets)).cast("int")], column
    )
