"""Stage intermediate tables in the cluster's shared checkpoint directory.

Staging truncates lineage and survives executor loss. Unlike a row-based checkpoint, a staged table
is columnar and has size statistics, so Spark can prune columns and choose a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import OwnedDirectory

_scoped_staging_dir: ContextVar[OwnedDirectory | None] = ContextVar(
    "staging_folder", default=None
)
_application_staging_dirs: dict[str, OwnedDirectory] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def stage(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Eagerly materialize ``df`` to a Parquet staging table and return a DataFrame that reads it.

    The table is deleted when the application or the enclosing ``temporary_staging`` block exits.
    It is read with the DataFrame's own session unless ``read_session`` is given.
    """
    spark = read_session or df.sparkSession
    path = f"{_scoped_staging_dir.get() or _get_application_staging_dir(spark)}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit, so they do not accumulate in long runs."""
    staging_dir = OwnedDirectory(spark, get_checkpoint_dir(spark), "ledgerloom-staged")
    token = _scoped_staging_dir.set(staging_dir)
    try:
        yield
    finally:
        _scoped_staging_dir.reset(token)
        staging_dir.remove()


def _get_application_staging_dir(spark: SparkSession) -> OwnedDirectory:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_staging_dirs:
        staging_dir = OwnedDirectory(
            spark, get_checkpoint_dir(spark), "ledgerloom-staged"
        )
        staging_dir.remove_at_exit()
        _application_staging_dirs[app_id] = staging_dir
    return _application_staging_dirs[app_id]
