"""Streaming sync of the stored transactions and accounts.

Each batch only appends its input to a queue. The queue is merged into the accounts after every
batch, and into the much larger ledger once per run; input for unregistered links stays queued.
Merges skip entries older than those already applied by any job, so other jobs may run in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ledgerloom.operators import cursors
from ledgerloom.operators.changes import (
    get_latest_accounts,
    merge_accounts,
    merge_transactions,
    unapplied,
)
from ledgerloom.operators.joins import salted_lookup, adaptive_lookup
from ledgerloom.operators.ownership import link_owners
from ledgerloom.sources.feed import PAGE_KEY, explode_feed_entries
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.sizes import ensure_known_size
from ledgerloom.streaming.stream import (
    DEFAULT_LANDING,
    LandingConfig,
    Stream,
    IncrementalTable,
    once_each,
)

_PAGINATION_COLUMNS = (*PAGE_KEY, "error_code", "next_cursor", "has_more")


def stream_sync_transactions(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    landing: LandingConfig = DEFAULT_LANDING,
) -> DataFrame:
    """Apply new feed pages, publish the ledger and then the cursors, and return the transactions.

    Pages are applied if they were unread at the stream's first run. Unlike the batch sync, this
    includes late pages that arrive after their link's cursor has passed them. Cursors only move
    forward, and one that is reset in the meantime stays reset until a batch job replays its feed.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    stream = Stream(ledger, "transactions", "feed_pages", landing)
    initial_state = stream.as_at_start("sync_state")["sync_state"]
    pages = cursors.get_pages_after_cursor(
        stream.arriving, initial_state, stream.landed
    )
    stream.tables = {
        "queue": IncrementalTable(pages.schema, once_each),
        # Pagination history (no entries) for each link, from its last closing page onward.
        "trail": IncrementalTable(pages.select(*_PAGINATION_COLUMNS).schema, once_each),
    }

    def merge_queue() -> dict[str, DataFrame] | None:
        ready, deferred = _split_queue(stream, ledger)
        if ready.isEmpty():
            return None
        ledger.publish(
            "stream",
            **merge_transactions(
                ledger, explode_feed_entries(ready), across_links=True
            ),
        )

        state = ledger["sync_state"]
        prior_history = stream.parts("trail")
        page_history = prior_history.unionByName(ready.select(*_PAGINATION_COLUMNS))
        links_to_advance = ready.select("item_id").subtract(
            _find_reset_links(state, initial_state, prior_history)
        )
        new_pages = cursors.get_pages_after_cursor(
            adaptive_lookup(page_history, links_to_advance, ["item_id"], "left_semi"),
            state,
        )
        ledger.publish(
            "cursors",
            sync_state=cursors.advance(ledger.located("sync_state"), new_pages),
        )
        with_closing_seq = adaptive_lookup(
            page_history,
            cursors.get_last_closing_pages(page_history),
            ["item_id"],
            "left",
        )
        should_retain = col("page_seq") >= coalesce("closing_seq", "page_seq")
        return {"queue": deferred, "trail": with_closing_seq.filter(should_retain)}

    stream.run(pages, lambda batch, _: {"queue": batch})
    stream.drain(merge_queue)
    return ledger.reopened()["bank_transactions"].drop("id")


def stream_refresh_accounts(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    landing: LandingConfig = DEFAULT_LANDING,
) -> DataFrame:
    """Apply new account responses, publishing the accounts after each batch.

    Returns every account with the ``snapshot_seq`` of its latest applied response, which is null
    if the account has not appeared in any response.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    stream = Stream(ledger, "accounts", "account_responses", landing)
    stream.tables = {"queue": IncrementalTable(stream.arriving.schema, once_each)}

    def merge_queue() -> dict[str, DataFrame] | None:
        current_ledger = ledger.reopened()
        ready, deferred = _split_queue(stream, current_ledger)
        if ready.isEmpty():
            return None
        current_ledger.publish(
            "stream",
            **merge_accounts(
                current_ledger, ensure_known_size(unapplied(ready, current_ledger))
            ),
        )
        return {"queue": deferred}

    stream.drain(merge_queue)
    stream.run(
        stream.arriving,
        lambda batch, _: {"queue": batch},
        lambda: stream.drain(merge_queue),
    )
    ledger = ledger.reopened()
    accounts = ledger["bank_accounts"].drop("id")
    if "applied_account_entries" not in ledger:
        return accounts.withColumn("snapshot_seq", lit(None).cast("long"))
    latest_entries = get_latest_accounts(ledger["applied_account_entries"])
    return accounts.join(
        latest_entries.select("account_id", "snapshot_seq"), "account_id", "left"
    )


def _split_queue(stream: Stream, ledger: Ledger) -> list[DataFrame]:
    """Split the queue into rows for registered links and rows for unregistered links."""
    queue = stream.parts("queue")
    links = link_owners(ledger)
    return [
        salted_lookup(queue, links, ["item_id"], how)
        for how in ("left_semi", "left_anti")
    ]


def _find_reset_links(
    state: DataFrame, initial_state: DataFrame, page_history: DataFrame
) -> DataFrame:
    """Return the links whose cursor is now null but was set initially or by the stream."""
    initial_links = initial_state.dropna(subset="last_page_seq").select("item_id")
    previously_synced = initial_links.union(
        cursors.get_last_closing_pages(page_history).select("item_id")
    )
    return (
        state.filter(col("last_page_seq").isNull())
        .select("item_id")
        .intersect(previously_synced)
    )
