"""Tests for migrating a database dump. All users and corrupt records are synthetic."""

from datetime import datetime

from ledgerloom import open_ledger
from ledgerloom.jobs import migration
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import NOON, make_dump_lines, make_base_tables, money, txn

PAYMENT_JSON_FIELDS = '"account_id": "a1", "date": "2026-05-01", "pending": 1'


def test_migration_is_atomic_and_idempotent(spark, tables, out, stopping_at):
    lines = make_dump_lines(
        ("app_users", {"user_id": 7, "email": "new@mail.example"}),
        ("app_users", {"user_id": 8, "email": "1@mail.example"}),
        ("app_users", {"user_id": 2, "email": "other@mail.example"}),
        ("user_profiles", {"user_id": 7}),
        ("user_profiles", {"user_id": 2}),
        ("user_profiles", {"user_id": 8}),
        ("bank_links", {"item_id": "old", "user_id": "7", "id": 1}),
        ("bank_links", {"item_id": "theirs", "user_id": "2"}),
        ("bank_links", {"item_id": "i1", "user_id": "7"}),
        (
            "sync_state",
            {"item_id": "old", "transactions_cursor": "c", "last_page_seq": 5},
        ),
        (
            "bank_accounts",
            {"account_id": "a9", "item_id": "old", "name": "", "current_balance": "x"},
        ),
        ("schema_version", {"version": 1}),
    )
    folder = tables(**make_base_tables(), legacy_rows=lines)
    run_time = datetime(2026, 7, 1, 9)
    with stopping_at("migration"):
        migration.migrate_database(spark, folder, out)
    assert not open_ledger(spark, out).published

    assert rows(migration.migrate_database(spark, folder, out, run_time)) == [
        ("app_users", 3, 1, 1, 1, 4),
        ("bank_accounts", 1, 1, 0, 0, 3),
        ("bank_links", 3, 1, 1, 1, 3),
        ("bank_transactions", 0, 0, 0, 0, 0),
        ("sync_state", 1, 0, 0, 1, 1),
        ("user_profiles", 3, 2, 0, 1, 1),
    ]
    ledger = open_ledger(spark, out)
    assert rows(ledger["app_users"], "user_id", "created_at")[-2:] == [
        ("3", NOON),
        ("7", run_time),
    ]
    assert rows(ledger["user_profiles"], "preferred_currency", "updated_at") == [
        ("USD", run_time)
    ]
    assert rows(ledger["bank_links"]) == [
        ("i1", 1, "1"),
        ("i2", 2, "2"),
        ("old", 3, "7"),
    ]
    assert rows(ledger["sync_state"]) == [("old", "c", None)]
    assert collect_as_dict(ledger["rejected_lines"], "line_id", "reason") == {
        **dict.fromkeys([3, 5, 8], "id_clash"),
        6: "unknown_user",
        11: "not_null type, type current_balance",
        12: "unreadable",
    }
    assert set(rows(migration.migrate_database(spark, folder, out), "inserted")) == {
        (0,)
    }


def test_dump_values_are_parsed_from_exact_json_text(spark, tables):
    records = [
        '"transaction_id": "stored", "name": "loses", "amount": 9',
        '"transaction_id": 1.10, "name": 1e3, "amount": 12345678901234.56785',
        r'"transaction_id": "b", "name": "say \":5, \\", "amount": "-1E-4", "more": [1, {"x": 2}]',
        '"transaction_id": "a", "name": "\\u00e9 ' + "1, " * 5000 + '", "amount": 1',
    ]
    lines = make_dump_lines(
        *(
            ("bank_transactions", f"{{{record}, {PAYMENT_JSON_FIELDS}}}")
            for record in records
        )
    )
    folder = tables(bank_transactions=[txn("stored", 5, id=40)], legacy_rows=lines)
    migrated_df = migration.migrate_transactions(spark, folder)
    assert rows(migrated_df, "id", "transaction_id", "name", "amount") == [
        (40, "stored", "Shop", 5),
        (41, "1.10", "1e3", money("12345678901234.5679")),
        (42, "b", 'say ":5, \\', money("-0.0001")),
        (43, "a", "é " + "1, " * 5000, 1),
    ]


def test_record_must_be_a_single_valid_json_object(spark, tables):
    valid = '{"item_id": "i"}'
    invalid = [
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}{valid}",
        f"[{valid}]",
        "{'item_id': 'i'}",
    ]
    invalid += ['{"item_id": 01}', "{1: 2}", '{"item_id": "i",}', '"{}"', "7"]
    invalid += ['{"item_id": NaN}', '{"item_id": "i", "more": -Infinity}']
    lines = make_dump_lines(
        *(("sync_state", record) for record in [f" \n{valid}\t", *invalid])
    )
    violations_df = migration.validate_constraints(spark, tables(legacy_rows=lines))
    assert collect_as_dict(violations_df, "line_id", "rule") == dict.fromkeys(
        range(2, len(lines) + 1), "unreadable"
    )
