"""Test change ordering, cursors and crash recovery in the sync, daily and backfill jobs."""

from pathlib import Path

import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs import backfill, daily, sync
from ledgerloom.jobs.exports import ExportFailed
from ledgerloom.schemas import TRANSACTION_FIELDS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_as_dict, sort_rows, rows
from tests.support.rows import (
    cursor,
    make_base_tables,
    link,
    page,
    response,
    txn,
    write_tables,
)


def amounts(transactions_df):
    return collect_as_dict(transactions_df, "transaction_id", "amount")


def list_exported_users(folder):
    return {path.name for path in Path(folder).glob("*/*.csv/user=*")}


@pytest.fixture(scope="module")
def behind(tmp_path_factory):
    """Write a ledger in which both links have one consumed page and one unread page.

    The transaction on i1's consumed page is missing from ``bank_transactions``.
    """
    return write_tables(
        tmp_path_factory.mktemp("behind"),
        **make_base_tables(),
        bank_transactions=[txn("kept", 1, id=40), txn("changed", 2, id=7)],
        sync_state=[cursor("i1", "c1", 1), cursor("i2", "c1", 1)],
        feed_pages=[
            page(1, added=[txn("missed", 3)]),
            page(
                2,
                added=[txn("new", 4), txn("broken", None)],
                modified=[txn("changed", 5)],
            ),
            page(1, "i2"),
            page(2, "i2", added=[txn("theirs", 6, account_id="a3")]),
        ],
        account_responses=[
            response(1, balances={"a1": 10}),
            response(1, "i2", {"a3": 20}),
        ],
    )


@pytest.mark.parametrize(
    ("error", "saved"), [(None, [("i1", "c2", 3)]), ("RATE_LIMIT", [])]
)
def test_sync_applies_latest_entry_and_advances_cursor_only_after_complete_run(
    spark, tables, out, error, saved
):
    initial_txns = [txn("t1", 5), txn("t2", 6), txn("t3", 7)]
    pages = [
        page(
            1,
            added=initial_txns,
            modified=[txn("t1", 8)],
            removed=["t2"],
            has_more=True,
        ),
        page(
            2,
            added=[txn("t2", 9)],
            modified=[txn("t4", 1)],
            removed=["t3", "t9", None],
            has_more=True,
        ),
        page(3, next_cursor=None, error_code=error),
    ]
    folder = tables(**make_base_tables(), feed_pages=pages[::-1])
    transactions_df = sync.sync_transactions(spark, folder, out)
    assert rows(transactions_df, "id", "transaction_id", "amount") == [
        (1, "t1", 8),
        (2, "t2", 9),
        (3, "t4", 1),
    ]
    ledger = open_ledger(spark, folder).writing_to(out)
    assert rows(ledger["sync_state"]) == saved
    assert ("sync_state" in ledger.published) == bool(saved)
    assert rows(ledger["rejected_feed_entries"], "op", "position", "problem") == [
        ("removed", 3, "transaction_id")
    ]


def test_sync_matches_sequential_feed_replay(spark, tables):
    source = {**generate_edge_case_tables(seed=4), "sync_state": []}
    linked_item_ids = {row["item_id"] for row in source["bank_links"]}
    expected_by_id = {row["transaction_id"]: row for row in source["bank_transactions"]}
    for feed_page in sorted(
        source["feed_pages"], key=lambda row: (row["item_id"], row["page_seq"])
    ):
        if (
            feed_page["item_id"] not in linked_item_ids
            or feed_page["error_code"] is not None
        ):
            continue
        for entry in filter(
            None, (feed_page["added"] or []) + (feed_page["modified"] or [])
        ):
            required_values = [
                entry[name]
                for name in ("account_id", "name", "amount", "date", "pending")
            ]
            if entry["transaction_id"] and None not in required_values:
                expected_by_id[entry["transaction_id"]] = entry
        for entry in filter(None, feed_page["removed"] or []):
            expected_by_id.pop(entry["transaction_id"], None)

    columns = ("transaction_id", *TRANSACTION_FIELDS)
    assert rows(sync.sync_transactions(spark, tables(**source)), *columns) == sort_rows(
        tuple(map(row.get, columns)) for row in expected_by_id.values()
    )


def read_published_rows(spark, folder):
    ledger = open_ledger(spark, folder)
    return {name: rows(ledger[name]) for name in ledger.published}


@pytest.fixture(scope="module")
def unbroken(spark, behind, tmp_path_factory):
    """Return the rows of every table published by an uninterrupted run of the daily job."""
    folder = tmp_path_factory.mktemp("unbroken")
    daily.daily_sync_job(spark, behind, folder)
    return read_published_rows(spark, folder)


@pytest.mark.parametrize("step", ["sync", "cursors", "export", "results"])
def test_daily_job_recovers_from_failure_at_any_step(
    spark, behind, out, unbroken, stopping_at, step
):
    with stopping_at(step):
        daily.daily_sync_job(spark, behind, out)
    published_tables = open_ledger(spark, out).published
    assert (
        "sync_state" not in published_tables or "bank_transactions" in published_tables
    )

    assert rows(daily.daily_sync_job(spark, behind, out)) == [
        ("1", "ok", 1, 2, 1, 0, 2, 3),
        ("2", "ok", 1, 1, 0, 0, 1, 1),
        ("3", "no_items", 0, 0, 0, 0, 0, 0),
    ]
    assert read_published_rows(spark, out) == unbroken
    ledger = open_ledger(spark, out)
    assert rows(ledger["bank_transactions"], "id", "amount") == [
        (7, 5),
        (40, 1),
        (41, 4),
        (42, 6),
    ]
    assert rows(ledger["sync_state"]) == [("i1", "c2", 2), ("i2", "c2", 2)]
    assert rows(ledger["bank_accounts"], "id", "current_balance") == [
        (1, 10),
        (2, None),
        (3, 20),
    ]
    assert list_exported_users(out) == {"user=1", "user=2"}


def test_restart_does_not_reinsert_row_deleted_by_another_link(spark, tables, out):
    pages = [page(1, added=[txn("x")], has_more=True), page(1, "i2", removed=["x"])]
    folder = tables(**make_base_tables(), feed_pages=pages)
    first_run, second_run = (
        rows(daily.daily_sync_job(spark, folder, out)) for _ in range(2)
    )
    assert first_run == second_run and first_run[0] == ("1", "ok", 0, 1, 0, 0, 2, 0)


def test_refresh_updates_only_selected_users_and_is_idempotent(spark, behind, out):
    first_run, second_run = (
        rows(daily.refresh_on_demand(spark, behind, out, users=[2])) for _ in range(2)
    )
    assert first_run == second_run and [row[:4] for row in first_run] == [
        ("2", 1, 1, 6)
    ]
    assert rows(open_ledger(spark, out)["sync_state"]) == [
        ("i1", "c1", 1),
        ("i2", "c2", 2),
    ]
    assert list_exported_users(out) == {"user=2"}


def test_different_users_can_be_refreshed_with_same_run_timestamp(spark, behind, out):
    for user_id in (1, 2):
        daily.refresh_on_demand(spark, behind, out, users=[user_id])
        assert set(rows(open_ledger(spark, out)["export_manifest"], "status")) == {
            ("ok",)
        }
    assert list_exported_users(out) == {"user=1", "user=2"}


def test_failed_export_is_recorded_and_job_still_returns_results(spark, behind, out):
    Path(out).mkdir()
    Path(out, "transactions").write_text("a file where the export needs a folder")
    with pytest.warns(ExportFailed, match="the transactions export failed for 1 user"):
        result_df = daily.refresh_on_demand(spark, behind, out, users=[2])
    assert rows(result_df, "total_posted_spend") == [(6,)]
    manifest_df = open_ledger(spark, out)["export_manifest"]
    assert rows(
        manifest_df,
        "dataset",
        "status",
        "rows_uploaded",
        manifest_df["message"].isNull(),
    ) == [
        ("accounts", "ok", 1, True),
        ("transactions", "error", 0, False),
    ]


def test_rejected_entries_persist_across_syncs_without_duplicates(spark, behind, out):
    for job in (
        sync.sync_transactions,
        sync.sync_transactions,
        sync.reset_cursors,
        sync.sync_transactions,
    ):
        job(spark, behind, out)
        rejected_df = open_ledger(spark, out)["rejected_feed_entries"]
        assert rows(rejected_df, "transaction_id") == [("broken",)]


def test_backfill_without_reset_applies_only_unread_pages(spark, behind, out):
    transactions_df = backfill.backfill_transactions(
        spark, behind, out, users=[1], reset_cursor=False
    )
    assert amounts(transactions_df) == {"kept": 1, "changed": 5, "new": 4}
    assert rows(open_ledger(spark, out)["backfill_counts"]) == [("1", False, 2, 1, 0)]


def test_restarted_backfill_restores_missing_rows_and_preserves_existing_rows(
    spark, behind, out, stopping_at
):
    with stopping_at("cursors"):
        backfill.backfill_transactions(spark, behind, out, users=[1])
    assert rows(open_ledger(spark, out)["sync_state"]) == [
        ("i1", None, None),
        ("i2", "c1", 1),
    ]
    transactions_df = backfill.backfill_transactions(spark, behind, out, users=[1])
    assert amounts(transactions_df) == {"kept": 1, "changed": 5, "new": 4, "missed": 3}
    assert list_exported_users(out) == {"user=1"}


def test_link_requiring_login_is_reported_and_reset_for_later_replay(
    spark, tables, out
):
    folder = tables(
        bank_links=[link("i1", "1"), link("locked", "1"), link("down", "2")],
        sync_state=[cursor(item_id, "c1", 1) for item_id in ("i1", "locked", "down")],
        feed_pages=[
            page(1, item_id, added=[txn(item_id)])
            for item_id in ("i1", "locked", "down")
        ],
        account_responses=[
            response(1, balances={"a1": 1}),
            response(1, "locked", error_code="ITEM_LOGIN_REQUIRED"),
            response(1, "down", error_code="INSTITUTION_DOWN"),
        ],
    )
    assert rows(backfill.reauth_and_backfill(spark, folder, out, users=[1, 2])) == [
        ("1", "partial", 2, 1, 1, 0, 0, 1),
        ("2", "skipped", 0, 0, 0, 0, 0, 0),
    ]
    ledger = open_ledger(spark, out)
    assert rows(ledger["links_needing_login"], "item_id") == [("locked",)]
    assert rows(ledger["sync_state"]) == [
        ("down", "c1", 1),
        ("i1", "c1", 1),
        ("locked", None, None),
    ]
