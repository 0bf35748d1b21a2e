"""Monthly spend and budget alerts, updated incrementally from the feed.

A stream is initialized with the stored ledger's totals. Each batch then adds new transaction
versions and retracts the versions they replace. So that retractions match what was added, owners,
rules and budgets are pinned at the first run; use a new output directory to refresh them.
For a large ledger, a batch scans the key columns and reads full rows only from affected files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledgerloom.functions.dates import month_key, month_start
from ledgerloom.functions.spend import merchant_label, sum_columns
from ledgerloom.operators.changes import final_changes, spend_adjustments
from ledgerloom.operators.cursors import unread_pages
from ledgerloom.operators.ownership import link_owners, owned_spend, with_owner
from ledgerloom.plans.budgets import aggregate_by_category
from ledgerloom.plans.dashboard import spend_totals
from ledgerloom.schemas import TRANSACTION_FIELDS
from ledgerloom.sources.buckets import repartition_by_bucket
from ledgerloom.sources.feed import (
    FEED_ORDER,
    explode_feed_entries,
    filter_valid_entries,
)
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import ensure_known_size
from ledgerloom.sources.stored import near_keys
from ledgerloom.streaming.alerts import diff_alerts, get_active_alerts
from ledgerloom.streaming.stream import (
    DEFAULT_LANDING,
    LandingConfig,
    Stream,
    IncrementalTable,
)

_PINNED_TABLES = ("bank_transactions", "sync_state", "bank_accounts", "bank_links")
_MEASURES_SCHEMA = "spend decimal(38,4), transaction_count long"
_BUDGET_MONTH_KEY = ["user_id", "category", "month"]
_BEFORE_FIRST_BATCH = -1


def stream_monthly_spend(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    landing: LandingConfig = DEFAULT_LANDING,
) -> DataFrame:
    """Process new pages and return monthly spend per user, dropping months with no spend left."""
    current_ledger = open_ledger(spark, source).writing_to(output_dir)
    stream = Stream(current_ledger, "monthly_spend", "feed_pages", landing)
    ledger = stream.as_at_start(*_PINNED_TABLES)
    entries = _get_unprocessed_entries(stream, ledger)
    sum_totals = _make_sum_aggregator("user_id", "month")
    stream.tables = {
        "changes": IncrementalTable(entries.schema, final_changes),
        "totals": IncrementalTable(
            f"user_id string, month date, {_MEASURES_SCHEMA}", sum_totals
        ),
    }

    def process_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        changes, deltas = _compute_batch_deltas(
            stream, ledger, batch, month=month_start()
        )
        return {"changes": changes, "totals": sum_totals(deltas)}

    stream.once(
        "start",
        lambda: {"totals": sum_totals(owned_spend(ledger, month=month_start()))},
    )
    stream.run(entries, process_batch)
    return stream.read("totals").select(
        "user_id", month_key("month").alias("month"), *spend_totals()
    )


def stream_budget_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    landing: LandingConfig = DEFAULT_LANDING,
) -> DataFrame:
    """Process new pages and return the budgets that are currently exceeded, by month.

    ``read_alert_log`` returns the alerts that each batch raised, updated or withdrew.
    """
    current_ledger = open_ledger(spark, source).writing_to(output_dir)
    stream = Stream(current_ledger, "budget_alerts", "feed_pages", landing)
    ledger = stream.as_at_start(*_PINNED_TABLES, "category_rules", "budgets")
    entries = _get_unprocessed_entries(stream, ledger)
    grain = {"merchant": merchant_label(), "month": month_start()}
    sum_totals = _make_sum_aggregator(*_BUDGET_MONTH_KEY)
    totals_ddl = f"user_id string, category string, month date, {_MEASURES_SCHEMA}"
    stream.tables = {
        "changes": IncrementalTable(entries.schema, final_changes),
        "totals": IncrementalTable(totals_ddl, sum_totals),
        "alerts": IncrementalTable(
            f"{totals_ddl}, target decimal(18,4), event string, batch long",
            lambda events: get_active_alerts(events, _BUDGET_MONTH_KEY),
        ),
    }

    def evaluate_budgets(
        merchant_spend: DataFrame, batch_id: int
    ) -> dict[str, DataFrame]:
        budgets = ledger["budgets"]
        budget_key = ["user_id", "category"]
        category_spend = aggregate_by_category(
            merchant_spend, ledger["category_rules"], "month"
        )
        deltas = stage(category_spend.join(budgets, budget_key, "left_semi"))
        previous_totals, events = (
            stream.parts(name).join(deltas, _BUDGET_MONTH_KEY, "left_semi")
            for name in ("totals", "alerts")
        )
        triggered_alerts = (
            sum_totals(previous_totals.unionByName(deltas))
            .join(budgets, budget_key)
            .filter("spend > target")
        )
        active_alerts = get_active_alerts(events, _BUDGET_MONTH_KEY)
        return {
            "totals": deltas,
            "alerts": diff_alerts(
                active_alerts, triggered_alerts, _BUDGET_MONTH_KEY, batch_id
            ),
        }

    def process_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        changes, deltas = _compute_batch_deltas(stream, ledger, batch, **grain)
        return {"changes": changes, **evaluate_budgets(deltas, batch_id)}

    stream.once(
        "start",
        lambda: evaluate_budgets(owned_spend(ledger, **grain), _BEFORE_FIRST_BATCH),
    )
    stream.run(entries, process_batch)
    return stream.read("alerts").select(
        "user_id",
        "category",
        month_key("month").alias("month"),
        "target",
        *spend_totals(),
    )


def _get_unprocessed_entries(stream: Stream, ledger: Ledger) -> DataFrame:
    pages = unread_pages(
        stream.arriving, link_owners(ledger), ledger["sync_state"], stream.landed
    )
    return filter_valid_entries(explode_feed_entries(pages))


def _make_sum_aggregator(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def sum_totals(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*keys).agg(*sum_columns("spend", "transaction_count"))
        return totals.filter((col("spend") != 0) | (col("transaction_count") != 0))

    return sum_totals


def _compute_batch_deltas(
    stream: Stream, ledger: Ledger, entries: DataFrame, **group_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the changes not superseded by an earlier batch, and their spend deltas with owners."""
    prior_version = col("known")
    prior_changes = stream.parts("changes").join(entries, "transaction_id", "left_semi")
    prior_changes = final_changes(prior_changes).select(
        "transaction_id",
        struct(*FEED_ORDER).alias("known_order"),
        struct(*TRANSACTION_FIELDS).alias("known"),
    )
    changes = stage(
        final_changes(entries)
        .join(prior_changes, "transaction_id", "left")
        .filter(prior_version.isNull() | (struct(*FEED_ORDER) > col("known_order")))
    )
    first_seen_ids = ensure_known_size(
        changes.filter(prior_version.isNull()).select("transaction_id")
    )
    candidates = near_keys(
        ledger.located("bank_transactions"), first_seen_ids, ["transaction_id"]
    )
    stored = candidates.join(
        repartition_by_bucket(first_seen_ids), "transaction_id", "left_semi"
    )
    replaced = stored.select(*TRANSACTION_FIELDS).unionByName(changes.select("known.*"))
    deltas = (
        spend_adjustments(replaced, changes)
        .groupBy(
            "account_id", *(column.alias(name) for name, column in group_by.items())
        )
        .agg(
            F.sum(col("sign") * col("amount")).alias("spend"),
            F.sum("sign").alias("transaction_count"),
        )
    )
    return changes, with_owner(deltas, ledger)
