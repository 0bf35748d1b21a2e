"""Test the backfill report, including interrupted runs and export failures."""

from pathlib import Path

import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs.backfill import backfill_report, backfill_transactions
from tests.support.compare import rows
from tests.support.rows import account, cursor, link, page, request, response, txn

ACCOUNTS_SNAPSHOT_KEY = "accounts/accounts_20260601T130000Z.csv"
TRANSACTIONS_SNAPSHOT_KEY = "transactions/transactions_20260601T130000Z.csv"


@pytest.fixture
def folder(tables):
    """Set up a full replay for user 1; user 2 resumes from a cursor and takes over account a2."""
    txns = [txn("same"), txn("blank"), txn("dropped"), txn("moved", account_id="a2")]
    missed_page = page(1, added=[txn("same"), txn("missed"), txn("broken", None)])
    return tables(
        bank_links=[link("i1", "1"), link("locked", "1"), link("i2", "2")],
        bank_accounts=[account("a1"), account("a2")],
        bank_transactions=txns,
        sync_state=[cursor("i1", "c1", 1), cursor("i2", "c1", 1)],
        feed_pages=[
            missed_page,
            missed_page,
            page(
                2,
                modified=[txn("blank", merchant_name="")],
                removed=["dropped", "unknown"],
            ),
            page(3, error_code="RATE_LIMIT", added=[txn("ignored")]),
            page(1, "locked", error_code="400 ITEM_LOGIN_REQUIRED"),
            page(1, "i2", added=[txn("read before", account_id="a2")]),
            page(2, "i2", error_code="item_login_required"),
        ],
        account_responses=[response(1, "i2", {"a2": 20})],
        user_requests=[
            request(1, "backfill", "1"),
            request(2, "backfill", "2", reset_cursor=True),
            request(3, "backfill", "2", reset_cursor=False),
            request(4, "backfill", "3"),
            request(5, "backfill"),
        ],
    )


def test_restart_reports_changes_from_interrupted_run(spark, folder, out, stopping_at):
    with stopping_at("export"):
        backfill_report(spark, folder, out)
    assert rows(backfill_report(spark, folder, out)) == [
        (
            "1",
            "needs_reauth",
            2,
            3,
            1,
            2,
            0,
            1,
            2,
            1,
            ACCOUNTS_SNAPSHOT_KEY,
            TRANSACTIONS_SNAPSHOT_KEY,
        ),
        (
            "2",
            "error",
            0,
            0,
            0,
            0,
            1,
            1,
            0,
            0,
            ACCOUNTS_SNAPSHOT_KEY,
            TRANSACTIONS_SNAPSHOT_KEY,
        ),
        ("3", "no_items", 0, 0, 0, 0, 0, 0, 0, 0, None, None),
    ]
    rerun_df = backfill_report(spark, folder, out)
    assert set(rows(rerun_df, "rows_gained", "rows_lost", "rows_changed")) == {
        (0, 0, 0)
    }


def test_export_failure_does_not_roll_back_backfill(spark, folder, out):
    Path(out).mkdir()
    Path(out, "transactions").write_text("a file where the export needs a folder")
    backfill_report(spark, folder, out, users=[1], reset_cursor=False)
    ledger = open_ledger(spark, out)
    assert rows(ledger["backfill_report"]) == [
        ("1", "needs_reauth", 0, 0, 1, 2, 0, 0, 1, 1, ACCOUNTS_SNAPSHOT_KEY, None)
    ]
    remaining_ids = rows(ledger["bank_transactions"], "transaction_id")
    assert remaining_ids == [("blank",), ("moved",), ("same",)]


def test_second_backfill_counts_only_replayed_pages(spark, folder, out):
    backfill_transactions(spark, folder, out, users=[1])
    ledger = open_ledger(spark, out)
    assert rows(ledger["backfill_counts"]) == [("1", True, 3, 1, 2)]
    assert rows(ledger["received_pages"]) == []
    report_df = backfill_report(spark, folder, out, users=[1], reset_cursor=False)
    assert rows(report_df, "added_count", "modified_count", "removed_count") == [
        (0, 0, 0)
    ]
