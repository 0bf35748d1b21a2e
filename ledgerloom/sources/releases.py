"""Immutable releases of Parquet tables, committed atomically.

Plain Parquet cannot be updated in place, and overwriting a table that is being read destroys it.
Each write therefore goes to a new numbered directory, ``releases/00000007-sync/<table>``, and a
commit marker is written last. A crash leaves only an uncommitted directory, which readers ignore.
To limit write amplification, a table's directory may include a manifest of the earlier versions it
still references, each with the names of its replaced files. A root directory supports one writer
at a time. This module never deletes a release.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import Location
from ledgerloom.sources.layout import Layout
from ledgerloom.sources.parallel import run_in_parallel

_COMMIT_MARKER = "_PUBLISHED"
_KEPT_FILES = "_KEPT_FILES"
_REPLACED_PREFIX = "- "

# Maps each earlier version's path to the relative names of its files that have been replaced.
RetainedFiles = Mapping[str, list[str]]


class ConflictError(RuntimeError):
    """Another job published a table after this job read it but before this job committed."""


class TableVersion(NamedTuple):
    """A table's next version: the rows to write, their layout, and the files to retain."""

    rows: DataFrame
    layout: Layout = Layout()
    kept: RetainedFiles | None = None


class Release(NamedTuple):
    """The label of the job that wrote a release, and the path of each table in it."""

    label: str
    paths: dict[str, str]


def list_releases(spark: SparkSession, root: str) -> list[Release]:
    """Return the committed releases under ``root``, oldest first."""
    paths_by_release: dict[str, dict[str, str]] = defaultdict(dict)
    for path in Location(spark, root).glob("releases/[0-9]*-*/*"):
        _, release_name, name = path.rsplit("/", 2)
        paths_by_release[release_name][name] = path
    return [
        Release(release_name.partition("-")[2], paths)
        for release_name, paths in paths_by_release.items()
        if paths.pop(_COMMIT_MARKER, None)
    ]


def get_latest_table_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the path of each table's latest published version under ``root``."""
    releases = list_releases(spark, root)
    return {name: path for release in releases for name, path in release.paths.items()}


def read_retained_files(spark: SparkSession, path: str) -> RetainedFiles:
    """Read a table's manifest of referenced earlier versions and their replaced files."""
    manifest = Location(spark, path) / _KEPT_FILES
    root = path.rsplit("/", 3)[0]
    retained = {}
    replaced = []
    for line in manifest.read_text().split("\n") if manifest.exists() else ():
        if line.startswith(_REPLACED_PREFIX):
            replaced.append(line.removeprefix(_REPLACED_PREFIX))
        else:
            replaced = retained[root + line if line[0] == "/" else line] = []
    return retained


def publish_release(
    spark: SparkSession,
    root: str,
    label: str,
    tables: Mapping[str, DataFrame | TableVersion],
    base_paths: Mapping[str, str] | None = None,
) -> Release:
    """Write the tables as the next release; if any write fails, none of them is published.

    ``base_paths`` holds the versions the writer read, for optimistic concurrency control. Raises
    ``ConflictError`` if a table being written has a newer version, which would otherwise be lost.
    """
    root = str(Location(spark, root))
    releases_dir = Location(spark, root) / "releases"
    release_ids = [
        int(path.rsplit("/", 1)[1].partition("-")[0])
        for path in releases_dir.glob("[0-9]*-*")
    ]
    target_dir = releases_dir / f"{max(release_ids, default=0) + 1:08d}-{label}"
    paths = {name: str(target_dir / name) for name in tables}

    def write_table(name: str) -> None:
        table = tables[name]
        df, layout, retained = (
            TableVersion(table) if isinstance(table, DataFrame) else table
        )
        layout.write(df, paths[name])
        if retained:
            (target_dir / name / _KEPT_FILES).create(_format_manifest(retained, root))

    run_in_parallel(spark, write_table, tables)
    if base_paths is not None:
        latest = get_latest_table_paths(spark, root)
        conflicts = [
            name
            for name in tables
            if latest.get(name) not in (None, base_paths.get(name))
        ]
        if conflicts:
            raise ConflictError(
                f"another job has published {conflicts}; run this one again"
            )
    (target_dir / _COMMIT_MARKER).create()
    return Release(label, paths)


def _format_manifest(retained: RetainedFiles, root: str) -> str:
    """Serialize the manifest, storing paths under ``root`` as relative so the root can be moved."""
    lines = []
    for path, replaced in retained.items():
        lines.append(path.removeprefix(root) if path.startswith(f"{root}/") else path)
        lines += (_REPLACED_PREFIX + name for name in replaced)
    return "\n".join(lines)
