"""Streaming link monitoring: feed activity metrics, and connection failure and recovery alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.functions.spend import sum_columns
from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.keyed import last_per_key
from ledgerloom.operators.ownership import link_owners
from ledgerloom.operators.sequence import with_running_measures, previous
from ledgerloom.sources.feed import ENTRY_COUNTS, PAGE_KEY, entry_counts, is_successful
from ledgerloom.sources.ledger import Folder, Source, open_ledger
from ledgerloom.sources.responses import RESPONSE_KEY, link_status
from ledgerloom.streaming.alerts import diff_alerts, get_active_alerts
from ledgerloom.streaming.stream import (
    DEFAULT_LANDING,
    LandingConfig,
    Stream,
    IncrementalTable,
    once_each,
)

_ACTIVITY_COLUMNS = ("page_count", "error_pages", *ENTRY_COUNTS)
_STATUS_SCHEMA = "item_id string, snapshot_seq long, fetched_at timestamp_ntz, status string, error_code string"
_ALERT_COLUMNS = (
    *RESPONSE_KEY,
    "user_id",
    "fetched_at",
    "previous_status",
    "status",
    "error_code",
)


def stream_feed_activity(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    landing: LandingConfig = DEFAULT_LANDING,
) -> DataFrame:
    """Count pages, failed pages and entries of each type, per user and fetch date.

    Duplicate pages can arrive arbitrarily late and must not be double-counted, so Spark's state
    store keeps the key of every page seen.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    stream = Stream(ledger, "feed_activity", "feed_pages", landing)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "date").agg(*sum_columns(*_ACTIVITY_COLUMNS))

    def process_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        link_counts = batch.groupBy("item_id", "date").agg(
            *sum_columns(*_ACTIVITY_COLUMNS)
        )
        return {"counts": sum_counts(link_counts.join(link_owners(ledger), "item_id"))}

    counts_ddl = ", ".join(f"{name} long" for name in _ACTIVITY_COLUMNS)
    stream.tables = {
        "counts": IncrementalTable(
            f"user_id string, date date, {counts_ddl}", sum_counts
        )
    }
    pages = stream.arriving.select(
        *PAGE_KEY,
        col("fetched_at").cast("date").alias("date"),
        lit(1).alias("page_count"),
        (~is_successful()).cast("int").alias("error_pages"),
        *entry_counts(),
    )
    stream.run(pages.dropDuplicates(PAGE_KEY), process_batch)
    return stream.read("counts")


def stream_connection_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    landing: LandingConfig = DEFAULT_LANDING,
) -> DataFrame:
    """Return each account response whose status differs from its link's previous response.

    A link's initial status is ``ok``. A late response is inserted in sequence order, and may raise
    or withdraw alerts on both sides of it; ``read_alert_log`` returns those events.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    stream = Stream(ledger, "connection_alerts", "account_responses", landing)
    stream.tables = {
        "statuses": IncrementalTable(_STATUS_SCHEMA, once_each),
        "alerts": IncrementalTable(
            f"{_STATUS_SCHEMA}, user_id string, previous_status string, event string, batch long",
            lambda events: get_active_alerts(events, RESPONSE_KEY),
        ),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        # Re-evaluate each link only from its earliest new response, with the prior one as baseline.
        affected_links = batch.groupBy("item_id").agg(
            F.min("snapshot_seq").alias("since")
        )
        all_statuses = stream.parts("statuses").unionByName(batch)
        statuses, events = (
            salted_lookup(df, affected_links, ["item_id"])
            for df in (all_statuses, stream.parts("alerts"))
        )
        is_affected = col("snapshot_seq") >= col("since")
        baseline = last_per_key(
            statuses.filter(~is_affected), ["item_id"], ["snapshot_seq"]
        )
        history = with_running_measures(
            baseline.unionByName(statuses.filter(is_affected).distinct()),
            ["item_id"],
            ["snapshot_seq"],
            previous_status=previous(col("status")),
        ).fillna({"previous_status": "ok"})
        transitions = history.filter(
            is_affected & (col("status") != col("previous_status"))
        )
        triggered_alerts = lookup(
            transitions.drop("since"), link_owners(ledger), ["item_id"]
        )
        active_alerts = get_active_alerts(events.filter(is_affected), RESPONSE_KEY)
        return {
            "statuses": batch,
            "alerts": diff_alerts(
                active_alerts, triggered_alerts, RESPONSE_KEY, batch_id
            ),
        }

    statuses = stream.arriving.select(
        *RESPONSE_KEY, "fetched_at", link_status().alias("status"), "error_code"
    )
    stream.run(statuses, process_batch)
    return stream.read("alerts").select(*_ALERT_COLUMNS)
