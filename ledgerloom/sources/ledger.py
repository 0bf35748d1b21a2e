"""A consistent snapshot of all tables, exposed as lazy DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerloom.functions.dates import DateLike, date_between
from ledgerloom.operators.joins import prefilter_by_keys
from ledgerloom.schemas import LOGS, TABLES
from ledgerloom.sources.buckets import repartition_by_bucket, bucketed_join_condition
from ledgerloom.sources.files import Location, OwnedDirectory
from ledgerloom.sources.layout import get_table_layout
from ledgerloom.sources.parallel import run_in_parallel
from ledgerloom.sources.releases import (
    TableVersion,
    get_latest_table_paths,
    publish_release,
)
from ledgerloom.sources.scratch import get_checkpoint_dir, stage
from ledgerloom.sources.sizes import ensure_known_size
from ledgerloom.sources.stored import (
    FILE_COLUMN,
    StoredTable,
    collect_file_paths,
    filter_by_files,
)

log = logging.getLogger(__name__)

Folder = str | PathLike

QUARANTINE_PREFIX = "rejected_"


class TableChange(NamedTuple):
    """A row-level change to a table. Publishing it rewrites only files that contain removed rows.

    ``removed`` holds the key and ``FILE_COLUMN`` of each existing row to delete or replace.
    """

    added: DataFrame
    removed: DataFrame | None = None

    def applied_to(self, target: DataFrame) -> DataFrame:
        """Return ``target`` with the removed rows deleted and the added rows appended."""
        if self.removed is not None:
            keys = self.removed.drop(FILE_COLUMN).columns
            deletes = self.removed.select(
                *(col(key).alias(f"_gone_{key}") for key in keys)
            )
            target = target.join(
                deletes, bucketed_join_condition(keys, deletes.columns), "left_anti"
            )
        return target.select(self.added.columns).unionByName(self.added)


@dataclass(frozen=True, eq=False)
class Ledger:
    """A snapshot of tables, accessed by name: ``ledger["bank_transactions"]``.

    A table is read from ``<data_dir>/<name>.parquet`` until a job publishes a newer version.
    Versions are pinned when the ledger is opened, so all reads from one ``Ledger`` are consistent
    regardless of concurrent publishes.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None
    published: Mapping[str, str] = field(default_factory=dict)
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)
    # Schemas of the versions this ledger published, by path. An empty version may have no files.
    _written: Mapping[str, StructType] = field(default_factory=dict)
    _opened: dict[str, StoredTable] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.supplied[name] if name in self.supplied else self.stored(name).rows

    def __contains__(self, name: str) -> bool:
        return name in self.supplied or self._is_stored(name)

    def path(self, name: str) -> str:
        """Return the storage path of this version of a table."""
        return self.published.get(name, f"{self.data_dir}/{name}.parquet")

    def stored(self, name: str) -> StoredTable:
        """Return this version's ``StoredTable``, cached so its files are listed only once."""
        if name not in self._opened:
            path = self.path(name)
            schema = TABLES.get(name) or LOGS.get(name) or self._written.get(path)
            self._opened.setdefault(name, StoredTable(self.spark, path, schema))
        return self._opened[name]

    def located(self, name: str) -> DataFrame:
        """Return a table with each row's source file in ``FILE_COLUMN`` (empty if supplied)."""
        if name in self.supplied:
            return self[name].withColumn(FILE_COLUMN, lit(""))
        return self.stored(name).located()

    def transactions(
        self, start: DateLike | None = None, end: DateLike | None = None
    ) -> DataFrame:
        """Return transactions within optional, inclusive date bounds, pruning month partitions."""
        if "bank_transactions" in self.supplied:
            return self["bank_transactions"].filter(date_between(start, end))
        return self.stored("bank_transactions").between(start, end)

    def using(self, **overrides: DataFrame) -> Ledger:
        """Return a copy of this ledger with tables overridden by the given DataFrames."""
        return replace(self, supplied={**self.supplied, **overrides})

    def at(self, paths: Mapping[str, str]) -> Ledger:
        """Return a copy of this ledger with tables pinned to the given version paths."""
        changed = {name for name, path in paths.items() if path != self.path(name)}
        return replace(
            self,
            published={**self.published, **paths},
            supplied={
                name: self.supplied[name] for name in self.supplied.keys() - changed
            },
            _opened={
                name: self._opened[name] for name in self._opened.keys() - changed
            },
        )

    def writing_to(self, output_dir: Folder | None) -> Ledger:
        """Return a writable ledger that includes the versions published to the output directory.

        If no output directory is given or already set, the job is a trial run. It writes to a
        temporary directory under the checkpoint directory, deleted when the application exits.
        """
        root = output_dir or self.output_dir
        if root is None:
            root = OwnedDirectory(
                self.spark, get_checkpoint_dir(self.spark), "ledgerloom-output"
            )
            root.remove_at_exit()
            log.info("no output folder given; this is a trial run in %s", root)
        return replace(self, output_dir=str(root)).at(
            get_latest_table_paths(self.spark, str(root))
        )

    def reopened(self) -> Ledger:
        """Return this ledger refreshed with the latest versions in its output directory."""
        return self.writing_to(self.output_dir)

    def publish(
        self,
        label: str,
        partition_by: Sequence[str] | None = None,
        **tables: DataFrame | TableChange,
    ) -> Ledger:
        """Atomically publish new versions of the tables and return the updated ledger.

        A DataFrame replaces its table, and a ``TableChange`` updates or creates it. Quarantine
        tables are append-only: only rows not already present are added. Unless ``partition_by`` is
        given, core ledger tables and tables updated by a ``TableChange`` keep their partitioning.
        """

        def plan_version(name: str) -> TableVersion | None:
            return self._next_version(name, tables[name], partition_by)

        planned = zip(
            tables, run_in_parallel(self.spark, plan_version, tables), strict=True
        )
        return self._release(
            label, {name: version for name, version in planned if version}
        )

    def compact(self, *names: str) -> Ledger:
        """Rewrite tables in full so they no longer reference files from earlier releases."""
        versions = {
            name: self._whole(name, self[name], self._folders(name)) for name in names
        }
        return self._release("compaction", versions)

    def rewrite(self, name: str, files: Collection[str]) -> Ledger:
        """Compact the given files into a new table version without opening any other files.

        Falls back to a full compaction if this session would write the table in a different layout.
        """
        if not files:
            return self
        table = self.stored(name)
        layout = get_table_layout(self.spark, name, self._folders(name))
        if (table.folders, table.buckets) != (layout.folders, layout.buckets):
            return self.compact(name)
        version = self._whole(
            name,
            filter_by_files(table.located(), files).drop(FILE_COLUMN),
            layout.folders,
        )
        return self._release(
            "compaction", {name: version._replace(kept=table.without(files))}
        )

    def _release(self, label: str, versions: Mapping[str, TableVersion]) -> Ledger:
        if self.output_dir is None:
            raise ValueError("this ledger is read-only; call writing_to() first")
        if not versions:
            return self
        release = publish_release(
            self.spark, self.output_dir, label, versions, self.published
        )
        log.info("published %s", ", ".join(release.paths.values()))
        schemas = {
            release.paths[name]: version.rows.schema
            for name, version in versions.items()
        }
        return replace(self, _written={**self._written, **schemas}).at(release.paths)

    def _next_version(
        self,
        name: str,
        change: DataFrame | TableChange,
        partition_by: Sequence[str] | None,
    ) -> TableVersion | None:
        """Plan the rows to write and the files to retain, or return None if nothing changes."""
        if (
            isinstance(change, DataFrame)
            and name.startswith(QUARANTINE_PREFIX)
            and name in self
        ):
            incoming = ensure_known_size(change.select(self[name].columns))
            existing = prefilter_by_keys(self[name], incoming, incoming.columns)
            change = TableChange(stage(incoming.subtract(existing)))
        if partition_by is None:
            partition_by = (
                self._folders(name)
                if name in TABLES or isinstance(change, TableChange)
                else ()
            )
        if isinstance(change, DataFrame):
            return self._whole(name, change, partition_by)
        if name not in self:
            return self._whole(name, change.added, partition_by)
        if name in self.supplied:
            return self._whole(name, change.applied_to(self[name]), partition_by)

        affected_files = (
            [] if change.removed is None else collect_file_paths(change.removed)
        )
        if not affected_files and change.added.isEmpty():
            return None
        table = self.stored(name)
        layout = get_table_layout(self.spark, name, partition_by)
        if (table.folders, table.buckets) != (layout.folders, layout.buckets):
            return self._whole(name, change.applied_to(table.rows), partition_by)
        rewritten = change.applied_to(filter_by_files(table.located(), affected_files))
        return TableVersion(rewritten, layout, table.without(affected_files))

    def _whole(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> TableVersion:
        layout = get_table_layout(self.spark, name, partition_by)
        return TableVersion(repartition_by_bucket(df) if layout.buckets else df, layout)

    def _folders(self, name: str) -> tuple[str, ...]:
        return self.stored(name).known_folders if self._is_stored(name) else ()

    def _is_stored(self, name: str) -> bool:
        is_known = name in self.published or name in self._opened
        return is_known or Location(self.spark, self.path(name)).exists()


# The input to every report and job: a directory of tables or an already open ledger.
Source = Folder | Ledger


def open_ledger(spark: SparkSession, source: Source) -> Ledger:
    """Open the latest snapshot of a directory's tables, including versions published to it."""
    if isinstance(source, Ledger):
        return source
    return Ledger(
        spark, str(source), published=get_latest_table_paths(spark, str(source))
    )
