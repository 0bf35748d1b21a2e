"""Tests for purging deleted users from every stored table. All names and emails are synthetic."""

import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs.purge import purge_user_data
from ledgerloom.jobs.users import register_users
from ledgerloom.sources.releases import list_releases
from tests.support.compare import rows
from tests.support.rows import (
    account,
    cursor,
    link,
    money,
    profile,
    request,
    txn,
    user,
    write_table,
)

REMAINING_ROWS = [
    ("app_users", "1", "", "1"),
    ("bank_accounts", "a0", "", None),
    ("bank_accounts", "a1", "", "1"),
    ("bank_links", "i1", "", "1"),
    ("bank_transactions", "stray", "", None),
    ("bank_transactions", "t0", "", None),
    ("bank_transactions", "t1", "", "1"),
    ("budgets", "1", "Food", "1"),
    ("category_rules", "1", "Shop", "1"),
    ("sync_state", "i0", "", None),
    ("sync_state", "i1", "", "1"),
    ("user_profiles", "1", "", "1"),
]


@pytest.fixture
def folder(tables):
    """User 1 is active, 2 requests deletion and 01 is already deleted. Link i0 was never stored."""
    user_ids = ["1", "2", "01"]
    return tables(
        app_users=[user("1"), user("2")],
        user_profiles=[profile(uid) for uid in user_ids],
        category_rules=[
            {"user_id": uid, "merchant": "Shop", "category": "Food"} for uid in user_ids
        ],
        budgets=[
            {"user_id": uid, "category": "Food", "target": money(5)} for uid in user_ids
        ],
        bank_links=[link(f"i{uid}", uid) for uid in user_ids],
        sync_state=[cursor(f"i{uid}", "c1", 1) for uid in ["0", *user_ids]],
        bank_accounts=[account(f"a{uid}", f"i{uid}") for uid in ["0", *user_ids]],
        bank_transactions=[
            txn("stray", account_id="unknown"),
            *(txn(f"t{uid}", account_id=f"a{uid}") for uid in ["0", *user_ids]),
        ],
        user_requests=[
            *(
                request(n, "delete", uid)
                for n, uid in enumerate(["2", "2", None, " 1"])
            ),
            request(9, "register", email="new@mail.example"),
        ],
    )


def test_purge_is_atomic_and_idempotent(spark, folder, out, stopping_at):
    with stopping_at("purge"):
        purge_user_data(spark, folder, out)
    assert not list_releases(spark, out)

    for _ in range(2):
        assert rows(purge_user_data(spark, folder, out)) == REMAINING_ROWS
    (release,) = list_releases(spark, out)
    assert set(release.paths) == {table for table, *_ in REMAINING_ROWS}
    before = open_ledger(spark, folder)
    after = open_ledger(spark, out)
    assert all(
        set(rows(after[table])) < set(rows(before[table])) for table in release.paths
    )


def test_purge_does_not_rewrite_unaffected_files(spark, folder, tmp_path, out):
    rows_by_file = {
        "clean": [txn("t1", id=1)],
        "mixed": [txn("t2", 1, 0, "a2", id=2), txn("t3", id=3)],
    }
    for name, file_rows in rows_by_file.items():
        write_table(
            tmp_path / "ledger" / f"{name}.parquet", "bank_transactions", file_rows
        )
    source = open_ledger(spark, folder).at(
        {"bank_transactions": str(tmp_path / "ledger")}
    )
    purge_user_data(spark, source, out)
    after = open_ledger(spark, out)
    assert rows(after["bank_transactions"], "transaction_id") == [("t1",), ("t3",)]
    assert rows(
        spark.read.parquet(after.path("bank_transactions")), "transaction_id"
    ) == [("t3",)]


def test_users_argument_overrides_deletion_requests(spark, folder):
    assert set(rows(purge_user_data(spark, folder, users=[1]), "user_id")) == {
        ("2",),
        (None,),
    }


def test_stale_deletion_request_does_not_purge_new_user(spark, folder):
    purge_user_data(spark, folder, folder)
    assert rows(register_users(spark, folder, folder), "user_id") == [("3",)]
    assert ("app_users", "3", "", "3") in rows(purge_user_data(spark, folder, folder))
