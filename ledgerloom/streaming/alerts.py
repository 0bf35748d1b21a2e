"""Alerts stored as an event log, so that each is sent once and can be withdrawn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ledgerloom.operators.keyed import last_per_key
from ledgerloom.sources.ledger import Folder
from ledgerloom.sources.releases import list_releases
from ledgerloom.streaming.stream import get_stream_dir


def diff_alerts(
    active_alerts: DataFrame,
    triggered_alerts: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Diff active and triggered alerts into ``raised``, ``updated`` and ``withdrawn`` events."""
    details = struct(*(name for name in triggered_alerts.columns if name not in keys))
    old, new = col("was"), col("now")
    joined = active_alerts.select(*keys, details.alias("was")).join(
        triggered_alerts.select(*keys, details.alias("now")), list(keys), "full"
    )
    event = (
        when(old.isNull(), "raised")
        .when(new.isNull(), "withdrawn")
        .otherwise("updated")
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .withColumn("alert", coalesce(new, old))
        .select(
            *keys,
            "alert.*",
            event.alias("event"),
            lit(batch_id).cast("long").alias("batch"),
        )
    )


def get_active_alerts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest event for each alert, excluding withdrawn alerts."""
    return last_per_key(events, keys, ["batch"]).filter(col("event") != "withdrawn")


def read_alert_log(spark: SparkSession, output_dir: Folder, stream: str) -> DataFrame:
    """Read every ``event`` of ``budget_alerts`` or ``connection_alerts``, with its ``batch``.

    A notifier that tracks its last processed batch can deliver each event exactly once.
    """
    releases = list_releases(spark, get_stream_dir(output_dir, stream))
    if not releases:
        raise FileNotFoundError(
            f"stream {stream!r} has published nothing to {output_dir}"
        )
    return spark.read.parquet(*(release.paths["alerts"] for release in releases))
