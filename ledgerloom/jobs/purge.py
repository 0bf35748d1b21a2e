"""Purge deleted users' data from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.operators.joins import prefilter_by_keys, salted_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.merge import delete_by_keys, remove
from ledgerloom.operators.ownership import account_owners, link_owners, with_account
from ledgerloom.schemas import CORE_TABLES, LOGS, TABLES
from ledgerloom.scope import Users, create_users_df
from ledgerloom.sources.ledger import TableChange, Folder, Ledger, Source, open_ledger
from ledgerloom.sources.requests import get_requesting_users
from ledgerloom.sources.sizes import ensure_known_size
from ledgerloom.sources.stored import FILE_COLUMN

# Primary key columns of each table that holds user data.
_TABLE_KEYS = {
    **{table: schema.names[:1] for table, schema in CORE_TABLES.items()},
    "category_rules": ["user_id", "merchant"],
    "budgets": ["user_id", "category"],
}
# The column in each sync log that references the row's source link.
_LOG_LINK_COLUMNS = {
    "applied_feed_entries": "item_id",
    "applied_responses": "item_id",
    "applied_account_entries": "requested_item_id",
}


def purge_user_data(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    users: Users = None,
) -> DataFrame:
    """Delete users and purge all data owned by them or by previously deleted users.

    ``users`` defaults to those who requested deletion. For every user then absent from
    ``app_users``, the delete cascades to their profile, rules, budgets and links, and to those
    links' cursors, accounts, transactions and sync log entries. The tables are published
    atomically. Rows without an owner are retained, as are landed and quarantined input, other
    jobs' results, exports and earlier releases.

    Returns an inventory of the remaining rows: ``table_name``, ``row_key``, ``sub_key`` (a rule's
    merchant or a budget's category), and the owner's ``user_id``, if any.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    users_to_delete = (
        get_requesting_users(ledger, "delete")
        if users is None
        else create_users_df(spark, users)
    )
    retained_users = ensure_known_size(
        remove(ledger["app_users"].select("user_id"), users_to_delete, "user_id")
    )
    orphans = _find_orphaned_rows(ledger, retained_users)
    edits = {
        table: TableChange(ledger[table].limit(0), df) for table, df in orphans.items()
    }
    purged = ledger.publish(
        "purge", **edits, **_build_log_purge_edits(ledger, orphans["bank_links"])
    )
    return union_all(_build_row_inventory(purged, table) for table in _TABLE_KEYS)


def _find_orphaned_rows(
    ledger: Ledger, retained_users: DataFrame
) -> dict[str, DataFrame]:
    """Return, per table, the key and file of each row owned by a user not in ``retained_users``."""

    def select_keys_and_file(table: str, df: DataFrame) -> DataFrame:
        return ensure_known_size(df.select(*_TABLE_KEYS[table], FILE_COLUMN))

    def find_by_user(table: str) -> DataFrame:
        df = ledger.located(table)
        return select_keys_and_file(
            table, salted_lookup(df, retained_users, ["user_id"], "left_anti")
        )

    def find_by_parent(table: str, parent: str) -> DataFrame:
        return select_keys_and_file(
            table,
            _find_child_rows(
                ledger.located(table), orphans[parent], _TABLE_KEYS[parent]
            ),
        )

    orphans = {
        table: find_by_user(table)
        for table in _TABLE_KEYS
        if "user_id" in TABLES[table].names
    }
    orphans["sync_state"] = find_by_parent("sync_state", "bank_links")
    orphans["bank_accounts"] = find_by_parent("bank_accounts", "bank_links")
    orphans["bank_transactions"] = find_by_parent("bank_transactions", "bank_accounts")
    return orphans


def _build_log_purge_edits(ledger: Ledger, links: DataFrame) -> dict[str, TableChange]:
    """Build the edits that delete the given links' entries from the sync logs.

    Log entries hold account details that would otherwise take precedence over a retained link's.
    """

    def build_edit(log: str, link_column: str) -> TableChange:
        deleted_links = links.select(col("item_id").alias(link_column))
        # Start the key with the log's first column to avoid shuffling a bucketed log.
        keys = list(dict.fromkeys([LOGS[log].names[0], link_column]))
        return delete_by_keys(
            _find_child_rows(ledger.located(log), deleted_links, [link_column]), keys
        )

    return {
        log: build_edit(log, column)
        for log, column in _LOG_LINK_COLUMNS.items()
        if log in ledger
    }


def _find_child_rows(df: DataFrame, parents: DataFrame, keys: list[str]) -> DataFrame:
    """Semi-join to ``parents``. Deletions are rare, so a prefilter drops most rows at the scan."""
    return salted_lookup(
        prefilter_by_keys(df, parents, keys), parents, keys, "left_semi"
    )


def _build_row_inventory(ledger: Ledger, table: str) -> DataFrame:
    df = ledger[table]
    if table == "bank_transactions":
        df = with_account(df, ledger, account_owners(ledger), "left")
    elif "user_id" not in df.columns:
        df = salted_lookup(df, link_owners(ledger), ["item_id"], "left")
    row_key, sub_key, *_ = *map(col, _TABLE_KEYS[table]), lit("")
    return df.select(
        lit(table).alias("table_name"),
        row_key.alias("row_key"),
        sub_key.alias("sub_key"),
        "user_id",
    )
