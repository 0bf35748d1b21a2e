"""Flatten landed provider responses into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.feed import (
    PAGE_KEY,
    explode_feed_entries,
    invalid,
    is_successful,
)
from ledgerloom.sources.landing import read_json_lines
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.responses import RESPONSE_KEY, account_entries


def with_json_input(ledger: Ledger, table: str, json_dirs: Sequence[Folder]) -> Ledger:
    """Return a ledger with ``table`` read from JSON Lines directories, usable as any job's source.

    Malformed lines are quarantined in ``rejected_<table>_lines``.
    """
    parsed = read_json_lines(ledger.spark, table, json_dirs)
    updated_ledger = ledger.publish(
        "landing", **{f"rejected_{table}_lines": parsed.unreadable}
    )
    return updated_ledger.using(**{table: parsed.rows})


def read_change_feed(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    json_dirs: Sequence[Folder] = (),
) -> DataFrame:
    """Return all added, modified and removed feed entries, with ``problem`` set on invalid ones.

    Pages are read from ``json_dirs`` if given, otherwise from the source, and deduplicated by page
    key. Invalid entries are also published as ``rejected_feed_entries``.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    if json_dirs:
        ledger = with_json_input(ledger, "feed_pages", json_dirs)
    pages = ledger["feed_pages"]
    ledger.publish("feed", rejected_feed_entries=invalid(explode_feed_entries(pages)))
    return explode_feed_entries(
        pages.filter(is_successful()).dropDuplicates(PAGE_KEY)
    ).drop("entry_seq")


def read_account_responses(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    json_dirs: Sequence[Folder] = (),
) -> DataFrame:
    """Return all accounts in successful responses, including invalid and duplicate accounts.

    Responses are read from ``json_dirs`` if given, otherwise from the source, and deduplicated by
    response key.
    """
    ledger = open_ledger(spark, source)
    if json_dirs:
        ledger = with_json_input(
            ledger.writing_to(output_dir), "account_responses", json_dirs
        )
    responses = (
        ledger["account_responses"].filter(is_successful()).dropDuplicates(RESPONSE_KEY)
    )
    return account_entries(responses).drop("problem")
