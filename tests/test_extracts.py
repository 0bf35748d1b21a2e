"""Test migration from extracted tables. All names and emails are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom import open_ledger
from ledgerloom.jobs.extracts import migrate_extracted_tables
from ledgerloom.schemas import CORE_TABLES
from tests.support.compare import rows
from tests.support.rows import NOON, cursor, make_base_tables, link, profile, txn, user

MICROSECOND_TIMESTAMP = NOON.replace(microsecond=250)
EXTRACTED_TABLES = {
    "app_users": [
        user("8", "1@mail.example"),
        user("2", "other@mail.example"),
        {**user("9"), "created_at": MICROSECOND_TIMESTAMP},
    ],
    "user_profiles": [
        profile("2"),
        profile("8"),
        profile("9", preferred_currency=None),
    ],
    "bank_links": [
        {**link(item, "2"), "id": n} for n, item in enumerate(["i2", "theirs"])
    ],
    "bank_transactions": [
        txn("a later", id=900),
        txn("b earlier", id=-3),
        txn("stored", 99, id=5),
        txn("broken", None, id=6),
        txn("twice", 1, id=7),
        txn("twice", 2, id=8),
    ],
    "sync_state": [cursor("i1", "c7", 7)],
}


def test_migration_reports_every_row_and_is_idempotent(spark, tables, out, stopping_at):
    folder = tables(**make_base_tables(), bank_transactions=[txn("stored", id=40)])
    for table, records in EXTRACTED_TABLES.items():
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(CORE_TABLES[table].toNullable())
        )
        pq.write_table(arrow_table, Path(folder, f"extracted_{table}.parquet"))
    with stopping_at("migration"):
        migrate_extracted_tables(spark, folder, out)
    assert not open_ledger(spark, out).published

    assert rows(migrate_extracted_tables(spark, folder, out)) == [
        ("app_users", "2", "rejected", None),
        ("app_users", "8", "skipped", None),
        ("app_users", "9", "inserted", None),
        ("bank_links", "i2", "skipped", 2),
        ("bank_links", "theirs", "rejected", None),
        ("bank_transactions", "a later", "inserted", 42),
        ("bank_transactions", "b earlier", "inserted", 41),
        ("bank_transactions", "broken", "rejected", None),
        ("bank_transactions", "stored", "skipped", 40),
        ("bank_transactions", "twice", "rejected", None),
        ("bank_transactions", "twice", "rejected", None),
        ("sync_state", "i1", "inserted", None),
        ("user_profiles", "2", "rejected", None),
        ("user_profiles", "8", "rejected", None),
        ("user_profiles", "9", "inserted", None),
    ]
    assert ("bank_transactions", 6, 3, 1, 2) in rows(
        open_ledger(spark, out)["migration_counts"]
    )

    assert (
        migrate_extracted_tables(spark, folder, out)
        .where("outcome = 'inserted'")
        .isEmpty()
    )
    ledger = open_ledger(spark, out)
    assert rows(ledger["bank_transactions"], "id", "amount") == [
        (40, 1),
        (41, 1),
        (42, 1),
    ]
    assert ("9", "9@mail.example", MICROSECOND_TIMESTAMP) in rows(ledger["app_users"])
    assert rows(ledger["user_profiles"], "user_id", "preferred_currency") == [
        ("9", "USD")
    ]
    assert rows(ledger["sync_state"]) == [("i1", "c7", 7)]
    assert rows(ledger["rejected_extracted_rows"], "row_key", "reason") == [
        ("2", "id_clash"),
        ("2", "rejected_user"),
        ("8", "unknown_user"),
        ("broken", "not_null amount"),
        ("theirs", "rejected_user"),
        ("twice", "unique transaction_id"),
        ("twice", "unique transaction_id"),
    ]


def test_migration_requires_extracted_table(spark, tables):
    with pytest.raises(FileNotFoundError, match="no table has been extracted"):
        migrate_extracted_tables(spark, tables())
