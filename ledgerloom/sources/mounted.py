"""Write, list and read many small CSV files on a mounted file system directly from Spark tasks.

On such file systems, Hadoop spawns a ``chmod`` process for each new file and directory unless its
native library is installed. Spark's reader also holds every file status in one process and launches
a task for every few files. With one directory per user, this overhead far exceeds the cost of
processing the rows.

Task code is defined in nested functions so that executors do not need this package installed.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import chain, groupby, islice, repeat, zip_longest
from operator import itemgetter
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.functions.text import blank_to_null
from ledgerloom.sources.scratch import stage

Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 2_000
# Target input size per task, and the estimated cost of opening a file, measured in bytes read.
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 4 << 10
# Maximum total size of files parsed together. Larger files are streamed, never fully loaded.
_BUNDLE_BYTES = 8 << 20
_MAX_FIELD_SIZE = 2**31 - 1


def write_lines(
    lines: DataFrame, root: str, header: str, lines_per_file: int
) -> DataFrame:
    """Write each ``line`` to new files in its ``folder`` under ``root``, with a header per file.

    Files become visible only when complete. A retried task reuses the same file names, so it does
    not duplicate lines. Returns the distinct values of the columns other than ``line``.

    Creating a directory locks its parent, so creating them in the root would serialize tasks
    regardless of core count. Each task instead creates them in its own hidden staging directory and
    moves them into place.
    """
    run_id = uuid4().hex
    header_bytes = f"{header}\n".encode()
    key_schema = lines.drop("line").schema

    def iter_chunks(batches: Batches) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
        """Yield ``((folder, file_index), buffer)`` for each file's contiguous lines in a batch."""
        current_folder, lines_written = None, 0
        for batch in filter(len, batches):
            values = batch["line"].cast(pa.large_binary())
            runs = pc.run_end_encode(batch["folder"])
            _, offsets, data = values.buffers()
            offsets = memoryview(offsets).cast("q")[values.offset :]
            row = 0
            for folder, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
            ):
                if folder != current_folder:
                    current_folder, lines_written = folder, 0
                while row < end:
                    file_index, lines_in_file = divmod(lines_written, lines_per_file)
                    count = min(end - row, lines_per_file - lines_in_file)
                    yield (folder, file_index), data[
                        offsets[row] : offsets[row + count]
                    ]
                    row = row + count
                    lines_written = lines_written + count

    def commit_file(staging_dir: str, target_dir: str, file_name: str) -> None:
        """Move the staging directory into place, or only its file if the target already exists."""
        if not os.path.lexists(target_dir):
            # Another task writing to the same directory may create it first.
            with suppress(OSError):
                os.rename(staging_dir, target_dir)
                return
        os.makedirs(target_dir, exist_ok=True)
        os.replace(f"{staging_dir}/{file_name}", f"{target_dir}/{file_name}")
        os.rmdir(staging_dir)

    def write_partition(batches: Batches) -> Batches:
        task, key_batches = TaskContext.get(), []

        def track_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
            groups = pa.table(batch).group_by(key_schema.names, use_threads=False)
            key_batches.extend(groups.aggregate([]).to_batches())
            return batch

        os.makedirs(root, exist_ok=True)
        with TemporaryDirectory(prefix=".drafts-", dir=root) as temp_dir:
            staging_dir = f"{temp_dir}/next"
            for (folder, file_index), group in groupby(
                iter_chunks(map(track_keys, batches)), itemgetter(0)
            ):
                file_name = (
                    f"part-{task.partitionId():05d}-{run_id}.c{file_index:03d}.csv"
                )
                os.mkdir(staging_dir)
                with open(f"{staging_dir}/{file_name}", "wb") as file:
                    file.write(header_bytes)
                    file.writelines(chunk for _, chunk in group)
                commit_file(staging_dir, f"{root}/{folder}", file_name)
        yield from key_batches

    # Spark sorts on an eight-byte key prefix, which distinguishes hashes far better than names.
    # Storing the hash in a column avoids recomputing it when comparing lines of the same folder.
    hashed_df = lines.withColumn("_hash", xxhash64("folder"))
    sorted_df = hashed_df.sortWithinPartitions("_hash", "folder").drop("_hash")
    terminated_df = sorted_df.withColumn("line", concat("line", lit("\n")))
    return stage(terminated_df.mapInArrow(write_partition, key_schema)).distinct()


def exceeds_entry_count(folders: Sequence[str], limit: int) -> bool:
    """Return whether the directories hold over ``limit`` entries in total, stopping early if so."""
    for folder in folders:
        with os.scandir(folder) as entries:
            limit -= sum(1 for _ in islice(entries, limit + 1))
        if limit < 0:
            return True
    return False


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Eagerly list the ``path`` and ``size`` of all non-hidden files under the directories."""

    def list_children(folder: str) -> Iterator[str]:
        with os.scandir(folder) as entries:
            yield from (
                entry.path for entry in entries if not entry.name.startswith(("_", "."))
            )

    def walk(path: str) -> Iterable[str]:
        return (
            chain.from_iterable(map(walk, list_children(path)))
            if os.path.isdir(path)
            else [path]
        )

    def expand_paths(batches: Batches, expand: Callable) -> Iterator[list[str]]:
        paths = (
            p
            for batch in batches
            for path in batch[0].to_pylist()
            for p in expand(path)
        )
        return iter(lambda: list(islice(paths, _BATCH_ROWS)), [])

    def list_top_level(batches: Batches) -> Batches:
        for paths in expand_paths(batches, list_children):
            yield pa.record_batch({"path": paths})

    def list_leaf_files(batches: Batches) -> Batches:
        for paths in expand_paths(batches, walk):
            yield pa.record_batch(
                {"path": paths, "size": list(map(os.path.getsize, paths))}
            )

    top_level = spark.createDataFrame(pa.table({"path": folders})).mapInArrow(
        list_top_level, "path string"
    )
    repartitioned = top_level.repartition(spark.sparkContext.defaultParallelism, "path")
    return stage(repartitioned.mapInArrow(list_leaf_files, "path string, size long"))


def read_csv_files(
    files: DataFrame, schema: StructType, labels: Mapping[str, Column]
) -> DataFrame:
    """Read the listed files as standard CSV with a header row.

    Fields that are empty, missing or cannot be cast to their column's type become null. ``labels``
    are string columns evaluated once per row of ``files`` and added to each record of that file.
    """
    spark = files.sparkSession
    names = schema.names
    sentinel = uuid4().hex

    def parse_bundle(bundle: pa.RecordBatch) -> pa.Table | None:
        """Parse small files joined by sentinel records, or return None if any is malformed."""
        separator = f"\n{sentinel}{',' * (len(names) - 1)}\n".encode()
        data = separator.join(
            [b"", *(Path(p).read_bytes() for p in bundle[0].to_pylist()), b""]
        )
        # Arrow may miss a quote or line break shortly after a NUL byte.
        if b"\0" in data:
            return None
        try:
            table = arrow_csv.read_csv(
                pa.BufferReader(data),
                arrow_csv.ReadOptions(
                    column_names=names, block_size=len(data), use_threads=False
                ),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(
                    column_types=dict.fromkeys(names, pa.string())
                ),
            )
        except pa.ArrowInvalid:
            return None
        is_sentinel = pc.equal(table[0], sentinel).to_numpy()
        if is_sentinel.sum() != len(bundle) + 1:
            return None
        # The record after a sentinel is the next file's header.
        is_data = ~(is_sentinel | np.roll(is_sentinel, 1))
        file_indices = is_sentinel.cumsum()[is_data] - 1
        columns = [
            *table.filter(is_data).columns,
            *(c.take(file_indices) for c in bundle.columns[2:]),
        ]
        return pa.table(columns, string_schema.names)

    def stream_files(bundle: pa.RecordBatch) -> Batches:
        """Stream files of any size, tolerating records with missing or extra fields."""

        def iter_records() -> Iterator[tuple[int, list[str]]]:
            for i, path in enumerate(bundle[0].to_pylist()):
                with open(path, encoding="utf-8", errors="replace", newline="") as file:
                    yield from zip(
                        repeat(i), islice(filter(None, csv.reader(file)), 1, None)
                    )

        csv.field_size_limit(_MAX_FIELD_SIZE)
        records = iter_records()
        while chunk := list(islice(records, _BATCH_ROWS)):
            file_indices, rows = map(list, zip(*chunk, strict=True))
            column_values, nulls = zip_longest(*rows), [None] * len(rows)
            arrays = [pa.array(next(column_values, nulls), pa.string()) for _ in names]
            columns = [*arrays, *(c.take(file_indices) for c in bundle.columns[2:])]
            yield pa.record_batch(columns, string_schema.names)

    def iter_bundles(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int]]:
        start, total_bytes = 0, 0
        for i, size in enumerate(batch[1].to_pylist()):
            if total_bytes and total_bytes + size > _BUNDLE_BYTES:
                yield batch[start:i], total_bytes
                start, total_bytes = i, 0
            total_bytes += size
        if len(batch):
            yield batch[start:], total_bytes

    def read_partition(batches: Batches) -> Batches:
        for bundle, size in chain.from_iterable(map(iter_bundles, batches)):
            table = parse_bundle(bundle) if size <= _BUNDLE_BYTES else None
            yield from stream_files(bundle) if table is None else table.to_batches()

    total_cost_bytes = (
        files.agg(F.sum(col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        total_cost_bytes // (parallelism * _BYTES_PER_TASK) + 1
    )
    labeled = files.select(
        "path", "size", *(c.alias(f"_{name}") for name, c in labels.items())
    )
    # Round-trip through an RDD to drop size statistics. Otherwise Spark would estimate the records'
    # size from the much smaller file listing and broadcast them in a join.
    repartitioned = spark.createDataFrame(
        labeled.repartition(num_partitions).rdd, labeled.schema
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*names, *labels)]
    )
    raw_df = repartitioned.mapInArrow(read_partition, string_schema)
    typed_columns = (
        blank_to_null(f.name).try_cast(f.dataType).alias(f.name) for f in schema
    )
    return raw_df.select(*typed_columns, *labels)
