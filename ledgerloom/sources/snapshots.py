"""Lossless CSV snapshots: UTF-8 with a header, partitioned by user.

CSV cannot distinguish empty strings from nulls, so both read back as null. Other values round-trip.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    struct,
    to_csv,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.dates import as_utc
from ledgerloom.functions.text import blank_to_null
from ledgerloom.operators.joins import adaptive_lookup
from ledgerloom.sources import mounted
from ledgerloom.sources.files import Location, literally
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import is_broadcastable

ROW_CONFLICT_MESSAGE = (
    "the user's folder holds other rows; export under another run time"
)
# Read partitions directly for up to this many users; above that, scan and filter the snapshot.
FEW_USERS = 500
# On a mounted disk, listing and reading move to the executors above this many directories or files.
_FEW_ENTRIES = 500

# Use standard CSV. Spark's defaults would escape with backslashes and trim values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    # Multiline CSV files are not splittable (one task reads each), so cap their size.
    "maxRecordsPerFile": "1000000",
    # Let each task commit its own partitions. By default the driver moves them all at job commit to
    # hide partial output, but the completion manifest already identifies finished partitions.
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    # Stop Hadoop from writing a hidden checksum file next to each exported file on a mounted disk.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PARTITION_COLUMN = "user"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPLETION_DIR = "_complete"
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%SZ"
_SNAPSHOT_NAME_PATTERN = re.compile(
    r"(?P<dataset>.+)_(?P<stamp>[0-9]{8}T[0-9]{6}Z)\.csv"
)
# Table directories to skip: they may sit next to the snapshots and contain many files.
_TABLE_DIR_PATTERN = re.compile(r"releases|streams|.*\.parquet")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = Lock()


class Snapshot(NamedTuple):
    """A snapshot's relative path, with the dataset and export time parsed from its name."""

    export_key: str
    dataset: str
    exported_at: datetime


def snapshot_key(prefix: str, dataset: str, run_time: datetime) -> str:
    """A snapshot's place below the output folder: ``prefix/dataset_20260601T130000Z.csv``."""
    name = f"{dataset}_{as_utc(run_time):{_TIMESTAMP_FORMAT}}.csv"
    return "/".join(part for part in (prefix.strip("/"), name) if part)


def find_snapshots(folder: Location, datasets: Collection[str]) -> Iterator[Snapshot]:
    """Recursively find snapshots of the given datasets under ``folder``, with any prefix."""
    for path in folder.glob("*"):
        name = path.rpartition("/")[2]
        if name_match := _SNAPSHOT_NAME_PATTERN.fullmatch(name):
            if name_match["dataset"] in datasets:
                yield Snapshot(
                    name,
                    name_match["dataset"],
                    datetime.strptime(name_match["stamp"], _TIMESTAMP_FORMAT),
                )
        elif not _TABLE_DIR_PATTERN.fullmatch(name) and not (folder / name).is_file():
            for snapshot in find_snapshots(folder / name, datasets):
                yield snapshot._replace(export_key=f"{name}/{snapshot.export_key}")


def list_completion_files(snapshot: Location) -> list[str]:
    """Return relative paths of the Parquet manifests that list each completed ``user_id``."""
    manifest_paths = snapshot.glob(f"{_COMPLETION_DIR}/*.parquet")
    return [path.removeprefix(f"{snapshot}/") for path in manifest_paths]


def user_partition_path(key: Column | str) -> Column:
    """Return the partition path for each row's ``user_id`` in the snapshot ``key``."""
    return concat(lit(key), lit(f"/{_PARTITION_COLUMN}="), _encode_user_id())


def write_snapshot(rows: DataFrame, folder: str, key: str) -> DataFrame | None:
    """Like ``extend_snapshot``, but fail before writing if any partition has conflicting rows.

    Returns the user IDs in ``rows`` if the snapshot already existed, as it may contain other users.
    """
    target = Location(rows.sparkSession, folder) / key
    if not target.exists():
        _write_and_mark_complete(rows, None, target)
        return None
    input_users = stage(rows.select("user_id").distinct())
    rows, pending_users, conflicting_users = _plan_pending_writes(
        rows, input_users, target
    )
    if not conflicting_users.isEmpty():
        raise FileExistsError(f"{target}: {ROW_CONFLICT_MESSAGE}")
    _write_and_mark_complete(rows, pending_users, target)
    return input_users


def extend_snapshot(
    rows: DataFrame, users: DataFrame, folder: str, key: str
) -> DataFrame:
    """Write the rows for ``users`` to their partitions, then record the users in ``_complete``.

    Existing files are never modified or moved, and completed partitions are never appended to.
    Partitions that already have their rows are skipped, and those left by an interrupted run get
    the missing rows. Returns the users with conflicting rows; nothing is written for them.
    """
    target = Location(rows.sparkSession, folder) / key
    users = users.select("user_id")
    conflicting_users = users.limit(0)
    if target.exists():
        rows, users, conflicting_users = _plan_pending_writes(rows, users, target)
    _write_and_mark_complete(rows, users, target)
    return conflicting_users


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType, users: DataFrame | None = None
) -> DataFrame:
    """Read a snapshot with its original schema, optionally filtered to distinct ``users``.

    For a small number of users, other users' partitions are not even listed.
    """
    if users is None:
        return read_folders(spark, [path], schema)
    partition_dirs = [
        row[0] for row in users.select(user_partition_path(path)).take(FEW_USERS + 1)
    ]
    if len(partition_dirs) <= FEW_USERS:
        return read_folders(
            spark, [d for d in partition_dirs if Location(spark, d).exists()], schema
        )
    join_key = {"_owner": coalesce("user_id", lit(""))}
    rows = read_folders(spark, [path], schema).withColumns(join_key)
    matched_rows = adaptive_lookup(
        rows, users.withColumns(join_key), list(join_key), "left_semi"
    )
    return matched_rows.select(schema.names)


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_column: str | None = None,
    label: Callable[[Column], Column] = lambda location: location,
) -> DataFrame:
    """Read snapshots or user partitions of one dataset into a single DataFrame.

    If ``file_column`` is set, add that column with each row's ``file_location``, optionally
    transformed by ``label``.
    """

    def build_file_columns(location: Column) -> dict[str, Column]:
        return {file_column: label(location)} if file_column else {}

    files = _list_mounted_files_if_many(spark, paths)
    if files is not None:
        return mounted.read_csv_files(
            files, schema, build_file_columns(concat(lit("file:"), "path"))
        )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    with _listing_lock, _limit_listing_parallelism(spark):
        rows = reader.csv(
            list(map(literally, paths)), multiLine=True, recursiveFileLookup=True
        )
    return rows.withColumns(build_file_columns(file_location()))


def file_location() -> Column:
    """Return each row's source file path, URL-decoded to match the ``Location`` format."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def _list_mounted_files_if_many(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame | None:
    """List files under ``paths`` if there are many, all uncompressed and on a mounted disk."""
    folders = [Location(spark, path).mounted_path() for path in paths]
    if not all(folder and Path(folder).is_dir() for folder in folders):
        return None
    if not mounted.exceeds_entry_count(folders, _FEW_ENTRIES):
        return None
    files = mounted.list_files(spark, folders)
    return files if files.filter(~col("path").endswith(".csv")).isEmpty() else None


def _plan_pending_writes(
    rows: DataFrame, users: DataFrame, target: Location
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows left to write, the users to mark complete, and the users with conflicts."""
    existing = read_snapshot(rows.sparkSession, str(target), rows.schema, users)
    existing = stage(existing.fillna({"user_id": ""}))
    missing = stage(_blank_strings_to_null(rows).exceptAll(existing))
    unexpected = existing.exceptAll(_blank_strings_to_null(rows))
    completed_users = _read_completed_users(target, users)
    completed_with_new_rows = completed_users.intersect(
        missing.select("user_id").distinct()
    )
    conflicting_users = stage(
        unexpected.select("user_id").union(completed_with_new_rows).distinct()
    )
    pending_rows = adaptive_lookup(
        missing, conflicting_users, ["user_id"], "left_anti"
    ).select(rows.columns)
    return (
        pending_rows,
        users.subtract(conflicting_users).subtract(completed_users),
        conflicting_users,
    )


def _write_and_mark_complete(
    rows: DataFrame, users: DataFrame | None, target: Location
) -> None:
    """Write the rows, then mark ``users`` (or every user in ``rows``, if None) as complete."""
    if root := target.mounted_path():
        target.make_folder()
        written_users = _write_mounted(rows, root)
    else:
        partitioned = _by_user(rows).withColumn(_PARTITION_COLUMN, _encode_user_id())
        writer = partitioned.write.partitionBy(_PARTITION_COLUMN).options(
            **_CSV_OPTIONS, **_WRITE_OPTIONS
        )
        writer.csv(str(target), mode="append")
        written_users = rows.select("user_id").distinct()
    (written_users if users is None else users).write.parquet(
        str(target / _COMPLETION_DIR), mode="append"
    )


def _by_user(rows: DataFrame) -> DataFrame:
    if is_broadcastable(rows):
        # A small input can still produce many files, which Spark would write in a single task.
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "user_id"
        )
    # Rebalancing gives most users one file and splits skewed users across many tasks.
    return rows.hint("rebalance", "user_id")


def _write_mounted(rows: DataFrame, root: str) -> DataFrame:
    """Write the same layout and bytes as Spark's writer, and return the distinct user IDs."""
    partition_dir = concat(
        lit(f"{_PARTITION_COLUMN}="), coalesce(_encode_user_id(), lit(_NULL_PARTITION))
    )
    header_expr = to_csv(struct(*map(lit, rows.columns)), _CSV_OPTIONS)
    header = rows.sparkSession.sql("VALUES (0)").select(header_expr).first()[0]
    # Serialize first: a CSV line takes fewer bytes to shuffle and sort than separate columns.
    line = to_csv(struct(*rows.columns), _CSV_OPTIONS)
    lines = _by_user(rows.select("user_id", line.alias("line")))
    partitioned = lines.withColumn("folder", partition_dir)
    written = mounted.write_lines(
        partitioned, root, header, int(_WRITE_OPTIONS["maxRecordsPerFile"])
    )
    Path(root, "_SUCCESS").touch()
    return written.select("user_id")


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core instead of one per user partition."""
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def _encode_user_id() -> Column:
    """Encode ``user_id`` with filesystem-safe characters that Spark will not escape again."""
    encoded = replace(url_encode("user_id"), lit("*"), lit("%2A"))
    escaped = replace(encoded, lit("%"), lit("~"))
    return when(col("user_id") == "", "~").otherwise(escaped)


def _read_completed_users(target: Location, users: DataFrame) -> DataFrame:
    manifest_paths = [f"{target}/{name}" for name in list_completion_files(target)]
    if not manifest_paths:
        return users.limit(0)
    return users.sparkSession.read.schema(users.schema).parquet(
        *map(literally, manifest_paths)
    )


def _blank_strings_to_null(rows: DataFrame) -> DataFrame:
    string_columns = [
        name for name, dtype in rows.dtypes if dtype == "string" and name != "user_id"
    ]
    return rows.withColumns({name: blank_to_null(name) for name in string_columns})
