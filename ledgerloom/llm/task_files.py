"""Files that tasks write and read in a shared folder, and the rows that they pass on about them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from sys import getsizeof
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[dict]

_ROWS_PER_BATCH = 256
_BATCH_BYTES = 4 << 20


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, on any file system that Arrow can reach."""
    system, path = _resolve_uri(uri)
    system.create_dir(path.rpartition("/")[0])
    return system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for range reads."""
    system, path = _resolve_uri(uri)
    return system.open_input_file(path)


def map_rows(rows: DataFrame, work: Callable[[Rows], Rows], fields: str) -> DataFrame:
    """Stream each partition through ``work`` as dictionaries, holding a few megabytes at a time."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            b[n : n + _ROWS_PER_BATCH]
            for b in batches
            for n in range(0, len(b), _ROWS_PER_BATCH)
        )
        held, size = [], 0
        for result in work(row for part in parts for row in part.to_pylist()):
            held.append(result)
            size += sum(map(getsizeof, result.values()))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return rows.mapInArrow(run, fields)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Hadoop leaves special characters in its URIs unescaped, and has its own name for S3."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
