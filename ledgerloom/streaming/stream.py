"""Shared streaming infrastructure: landing directory input and idempotent micro-batch output."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.schemas import TABLES
from ledgerloom.sources.files import Location
from ledgerloom.sources.ledger import Folder, Ledger
from ledgerloom.sources.releases import list_releases, publish_release
from ledgerloom.sources.scratch import stage, temporary_staging

MAX_PARTS = 16
_COMPACTED_SUFFIX = ".whole"
# By default Spark ignores a file that is moved in with a modification time over a week old.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingConfig:
    """The landing directory for Parquet files, and the maximum number of files per batch.

    If ``folder`` is not set, the source's own input table is read as the stream.
    """

    folder: Folder | None = None
    files_per_batch: int = 1000


DEFAULT_LANDING = LandingConfig()


class IncrementalTable(NamedTuple):
    """A table to which each batch appends a part.

    ``fold`` merges any number of parts into one, e.g. by summing or keeping the latest row per key.
    """

    schema: StructType | str
    fold: Callable[[DataFrame], DataFrame]


def once_each(parts: DataFrame) -> DataFrame:
    """Deduplicate rows. Used as the ``fold`` for tables that may record a row more than once."""
    return parts.distinct()


def get_stream_dir(output_dir: Folder, name: str) -> str:
    """Return the directory that holds a stream's checkpoint and tables."""
    return f"{output_dir}/streams/{name}"


class Stream:
    """Manages one stream's input, checkpoint and tables.

    ``arriving`` is the streaming input, and ``landed`` is a batch read of the files present now.
    Both are read with the input table's fixed schema.
    """

    def __init__(
        self, ledger: Ledger, name: str, input_table: str, landing: LandingConfig
    ) -> None:
        self._ledger = ledger
        self._spark = ledger.spark
        self._root = get_stream_dir(ledger.output_dir, name)
        self._releases = list_releases(self._spark, self._root)
        self.tables: dict[str, IncrementalTable] = {}

        schema = TABLES[input_table]
        path = str(landing.folder or ledger.path(input_table))
        self.landed = self._spark.read.schema(schema).parquet(path)
        if Location(self._spark, path).is_file():
            # A streaming source needs a directory or a glob; this glob matches only the file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=landing.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        self.arriving = reader.schema(schema).parquet(path)

    def as_at_start(self, *table_names: str) -> Ledger:
        """Return the ledger with these tables pinned to their versions at the first run."""
        manifest = Location(self._spark, self._root) / "start.json"
        if not manifest.exists():
            temp_file = Location(self._spark, f"{manifest}.{uuid4().hex}")
            temp_file.create(
                json.dumps({name: self._ledger.path(name) for name in table_names})
            )
            temp_file.move_to(manifest)
        return self._ledger.at(json.loads(manifest.read_text()))

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], Mapping[str, DataFrame]],
        after_batch: Callable[[], None] | None = None,
    ) -> None:
        """Process all available input. ``process_batch`` turns each batch into new table parts."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_staging(self._spark):
                # Materialize even a replayed batch, or Spark will not commit its state. Read it
                # back in the caller's session, which unlike the stream's handles skew adaptively.
                staged = stage(batch, self._spark)
                self.once(f"batch-{batch_id}", lambda: process_batch(staged, batch_id))
            if after_batch:
                after_batch()

        writer = stream_df.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
        writer.option(
            "checkpointLocation", f"{self._root}/checkpoint"
        ).start().awaitTermination()

    def once(self, label: str, step: Callable[[], Mapping[str, DataFrame]]) -> None:
        """Run ``step`` and publish its parts atomically, unless ``label`` is already published."""
        if any(release.label == label for release in self._releases):
            return
        with temporary_staging(self._spark):
            parts = {}
            for name, part in step().items():
                parts[name] = part.to(self._schema(name))
                # Periodically write a compacted copy of the table as well, to keep reads fast.
                if len(self._paths(name)) >= MAX_PARTS:
                    compacted = self.tables[name].fold(
                        self.parts(name).union(parts[name])
                    )
                    parts[name + _COMPACTED_SUFFIX] = compacted.to(self._schema(name))
            self._releases.append(
                publish_release(self._spark, self._root, label, parts)
            )

    def drain(self, step: Callable[[], Mapping[str, DataFrame] | None]) -> None:
        """Run ``step`` to consume queued rows. Any tables it returns overwrite the existing ones.

        After an interruption the step sees the same rows again, so it must be idempotent.
        """
        with temporary_staging(self._spark):
            if remaining := step():
                compacted = {
                    name + _COMPACTED_SUFFIX: df.to(self._schema(name))
                    for name, df in remaining.items()
                }
                self._releases.append(
                    publish_release(self._spark, self._root, "drained", compacted)
                )

    def parts(self, name: str) -> DataFrame:
        """Read a table's unmerged parts, so that callers can filter them before ``fold``."""
        schema = self._schema(name)
        paths = self._paths(name)
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last published batch."""
        return self.tables[name].fold(self.parts(name))

    def _schema(self, name: str) -> StructType:
        schema = self.tables[name].schema
        return (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    def _paths(self, name: str) -> Sequence[str]:
        paths = []
        for release in self._releases:
            if name + _COMPACTED_SUFFIX in release.paths:
                paths = [release.paths[name + _COMPACTED_SUFFIX]]
            elif name in release.paths:
                paths.append(release.paths[name])
        return paths
