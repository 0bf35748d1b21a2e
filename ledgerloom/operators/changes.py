"""Merge provider change entries into the transaction and account tables.

Applying only the latest entry per key is equivalent to replaying all entries in order. The latest
entry is selected by aggregation, so duplicates, replays and arrival order do not affect the result.

Merges also log the latest applied entry, with one row per key and link. A log therefore grows with
its table rather than the feed, and no later run of any job applies a stale entry from that link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ledgerloom.functions.spend import is_spend
from ledgerloom.operators.joins import lookup, prefilter_by_keys, salted_lookup
from ledgerloom.operators.keyed import last_per_key
from ledgerloom.operators.merge import merge_with_surrogate_ids
from ledgerloom.sources.buckets import repartition_by_bucket
from ledgerloom.sources.feed import (
    FEED_ORDER,
    invalid,
    is_removal,
    filter_valid_entries,
)
from ledgerloom.sources.ledger import TableChange, Ledger
from ledgerloom.sources.responses import RESPONSE_KEY, RESPONSE_ORDER, account_entries
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import disable_broadcast_if_large
from ledgerloom.sources.stored import FILE_COLUMN

Tables = dict[str, DataFrame | TableChange]

_FEED_LOG = "applied_feed_entries"
_ACCOUNT_LOG = "applied_account_entries"
_ACCOUNT_ENTRY_KEY = ["account_id", "requested_item_id"]


def final_changes(entries: DataFrame) -> DataFrame:
    """Return the latest feed entry for each transaction."""
    return last_per_key(entries, ["transaction_id"], FEED_ORDER)


def merge_transactions(
    ledger: Ledger, entries: DataFrame, across_links: bool = False
) -> Tables:
    """Merge feed entries and return the tables to publish. New rows get IDs in first-seen order.

    With ``across_links``, an entry is also skipped if a link later in feed order has logged one.
    """
    first_upsert = F.min(when(~is_removal(), struct(*FEED_ORDER))).alias("first_upsert")
    changes = stage(
        last_per_key(
            filter_valid_entries(entries), ["transaction_id"], FEED_ORDER, first_upsert
        )
    )
    log_change = TableChange(changes.select("transaction_id", *FEED_ORDER))
    if _FEED_LOG in ledger:
        changes, log_change = _drop_stale_changes(
            changes, ledger.located(_FEED_LOG), across_links
        )
    target = ledger.located("bank_transactions")
    return {
        "bank_transactions": merge_with_surrogate_ids(
            target, changes, "transaction_id", ["first_upsert"], is_removal()
        ),
        _FEED_LOG: log_change,
        "rejected_feed_entries": invalid(entries),
    }


def with_logged_positions(changes: DataFrame, applied_log: DataFrame) -> DataFrame:
    """Add any logged feed positions to ``changes``, which must have one row per transaction.

    ``own_place`` is the position logged for the change's link, and ``FILE_COLUMN`` is the file
    holding that log row. ``last_place`` is the latest position across all links. Both joins use
    only ``transaction_id`` as the join key, so a bucketed log is not shuffled.
    """
    key, pos = "transaction_id", struct(*FEED_ORDER)
    links = repartition_by_bucket(changes.select(key, col("item_id").alias("link")))
    link_pos = when(
        col("item_id") == col("link"), struct(pos.alias("own_place"), FILE_COLUMN)
    )
    positions = (
        prefilter_by_keys(applied_log, changes, [key])
        .join(disable_broadcast_if_large(links), key)
        .groupBy(key)
        .agg(F.max(link_pos).alias("own"), F.max(pos).alias("last_place"))
        .select(key, "own.*", "last_place")
    )
    return repartition_by_bucket(changes).join(
        disable_broadcast_if_large(positions), key, "left"
    )


def spend_adjustments(replaced: DataFrame, changes: DataFrame) -> DataFrame:
    """Return spend deltas, with ``sign`` set to -1 for replaced rows and 1 for incoming rows."""
    columns = ["account_id", "name", "merchant_name", "amount", "date"]
    reversals = replaced.filter(is_spend()).select(*columns, lit(-1).alias("sign"))
    additions = changes.filter(is_spend()).select(*columns, lit(1).alias("sign"))
    return reversals.unionByName(additions)


def get_latest_accounts(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each account."""
    return last_per_key(entries, ["account_id"], RESPONSE_ORDER)


def unapplied(responses: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the responses that no job has applied yet, including late-arriving ones."""
    if "applied_responses" not in ledger:
        return responses
    pending = lookup(responses, ledger["applied_responses"], RESPONSE_KEY, "left_anti")
    return pending.select(responses.columns)


def merge_accounts(
    ledger: Ledger, responses: DataFrame, links: DataFrame | None = None
) -> Tables:
    """Upsert accounts from ``unapplied`` responses and return the tables to publish.

    Accounts missing from the responses are retained. The log stores full entries and substitutes
    for previously applied responses, so passing ``links`` is equivalent to replaying all of their
    responses. Otherwise, only accounts with newer entries in ``responses`` are refreshed, each to
    its latest entry across all links.
    """
    entries = account_entries(responses)
    log_change = TableChange(
        stage(
            last_per_key(
                filter_valid_entries(entries), _ACCOUNT_ENTRY_KEY, RESPONSE_ORDER
            )
        )
    )
    candidates = log_change.added
    if _ACCOUNT_LOG in ledger:
        log_change = _upsert_newer_entries(
            log_change.added, ledger.located(_ACCOUNT_LOG)
        )
        if links is None:
            filter_keys = log_change.added.select("account_id")
        else:
            filter_keys = links.select(col("item_id").alias("requested_item_id"))
        applied = salted_lookup(
            ledger[_ACCOUNT_LOG], filter_keys, filter_keys.columns, "left_semi"
        )
        candidates = log_change.added.unionByName(applied)
    target = ledger.located("bank_accounts")
    changes = stage(get_latest_accounts(candidates))
    return {
        "bank_accounts": merge_with_surrogate_ids(
            target, changes, "account_id", RESPONSE_ORDER
        ),
        _ACCOUNT_LOG: log_change,
        "applied_responses": TableChange(responses.select(*RESPONSE_KEY).distinct()),
        "rejected_accounts": invalid(entries),
    }


def _drop_stale_changes(
    changes: DataFrame, applied_log: DataFrame, across_links: bool
) -> tuple[DataFrame, TableChange]:
    """Return the changes not superseded by a logged entry, and the corresponding log update."""
    pos = struct(*FEED_ORDER)
    logged_pos = col("last_place" if across_links else "own_place")
    with_positions = with_logged_positions(changes, applied_log)
    current = stage(with_positions.filter(logged_pos.isNull() | (pos >= logged_pos)))
    unlogged = current.filter(~pos.eqNullSafe(col("own_place")))
    added = repartition_by_bucket(unlogged.select("transaction_id", *FEED_ORDER))
    superseded = unlogged.select("transaction_id", "item_id", FILE_COLUMN).dropna()
    return current.select(changes.columns), TableChange(added, superseded)


def _upsert_newer_entries(entries: DataFrame, applied_log: DataFrame) -> TableChange:
    """Build a log upsert for entries newer than any logged for the same account and link."""
    pos = struct(*RESPONSE_ORDER)
    logged = prefilter_by_keys(applied_log, entries, _ACCOUNT_ENTRY_KEY)
    joined = entries.join(
        logged.select(*_ACCOUNT_ENTRY_KEY, pos.alias("own"), FILE_COLUMN),
        _ACCOUNT_ENTRY_KEY,
        "left",
    )
    upserts = stage(joined.filter(col("own").isNull() | (pos > col("own"))))
    return TableChange(
        upserts.select(entries.columns),
        upserts.select(*_ACCOUNT_ENTRY_KEY, FILE_COLUMN).dropna(),
    )
