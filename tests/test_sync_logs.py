"""Test that syncs skip already applied changes and their logs do not grow with the feed."""

from pathlib import Path

import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs import purge, sync
from ledgerloom.operators import changes
from ledgerloom.sources.buckets import BUCKETS_CONFIG_KEY
from ledgerloom.sources.feed import explode_feed_entries
from ledgerloom.sources.releases import list_releases
from ledgerloom.sources.scratch import stage
from ledgerloom.streaming.sync import stream_refresh_accounts
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import (
    cursor,
    make_base_tables,
    page,
    response,
    txn,
    write_table,
)
from tests.support.scans import corrupt_parquet_data, list_table_files


def write_table_files(root, table_name, **rows_by_file):
    """Write one Parquet file per keyword argument, creating or appending to the table directory."""
    path = Path(root, f"{table_name}.parquet")
    if path.is_file():
        path.unlink()
    for name, file_rows in rows_by_file.items():
        write_table(path / f"{name}.parquet", table_name, file_rows)
    return path


def test_repeated_syncs_of_same_keys_do_not_grow_log(spark, tables, out):
    pages = [page(n, modified=[txn("x", n)], removed=["y"]) for n in range(1, 11)]
    folder = tables(
        **make_base_tables(), feed_pages=[page(0, "i2", removed=["y"]), *pages]
    )
    ledger = open_ledger(spark, folder).writing_to(out)
    for n in range(11):
        ledger = sync.apply_pages(
            ledger, ledger["feed_pages"].filter(f"page_seq = {n}")
        )
    log_df = ledger["applied_feed_entries"]
    assert rows(log_df) == [("x", "i1", 10, 0), ("y", "i1", 10, 1), ("y", "i2", 0, 0)]
    # The single row for link i2 is still stored in the first release.
    assert {file.split("/")[-3] for file in log_df.inputFiles()} == {
        "00000001-sync",
        "00000011-sync",
    }
    assert rows(ledger["bank_transactions"], "id", "amount") == [(1, 10)]


def find_shuffled_scans(plan, below_exchange=False):
    """Return descriptions of the scans below an Exchange (shuffle) node in the physical plan."""
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    below_exchange |= plan.nodeName() == "Exchange"
    scans = [plan.toString()] if below_exchange and not children else []
    return scans + [
        scan
        for child in children
        for scan in find_shuffled_scans(child, below_exchange)
    ]


def test_bucketed_log_is_not_shuffled_on_read_or_merge(spark, tables, out):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONFIG_KEY, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    pages = [
        page(1, added=[txn(f"t{n}") for n in range(9)]),
        page(2, removed=["t1", "t2"]),
    ]
    ledger = open_ledger(
        session, tables(**make_base_tables(), feed_pages=pages)
    ).writing_to(out)
    ledger = sync.apply_pages(ledger, ledger["feed_pages"].filter("page_seq = 1"))

    entries_df = stage(
        explode_feed_entries(ledger["feed_pages"].filter("page_seq = 2"))
    )
    log = ledger.located("applied_feed_entries")
    merged_df = changes.merge_transactions(ledger, entries_df)[
        "applied_feed_entries"
    ].applied_to(log)
    for df in (changes.with_logged_positions(entries_df, log), merged_df):
        plan = df._jdf.queryExecution().executedPlan()
        assert "Bucketed: true" in plan.toString() and find_shuffled_scans(plan)
        assert not any("Bucketed" in scan for scan in find_shuffled_scans(plan))
    assert collect_as_dict(
        merged_df.filter("page_seq = 2"), "transaction_id", "entry_seq"
    ) == {"t1": 0, "t2": 1}
    assert merged_df.count() == 9


def balances(accounts_df):
    return collect_as_dict(accounts_df, "account_id", "current_balance")


def test_refresh_skips_applied_responses_and_processes_late_arrivals(
    spread_spark, tables, out, monkeypatch
):
    response_counts = []
    original = changes.account_entries
    monkeypatch.setattr(
        changes,
        "account_entries",
        lambda df: response_counts.append(df.count()) or original(df),
    )
    folder = tables(**make_base_tables())
    write_table_files(
        folder, "account_responses", early=[response(3, balances={"a1": 30})]
    )
    for _ in range(2):
        sync.refresh_accounts(spread_spark, folder, out)
    assert len(list_releases(spread_spark, out)) == 1

    write_table_files(
        folder, "account_responses", late=[response(2, balances={"a1": 20, "a2": 21})]
    )
    refreshed_df = sync.refresh_accounts(spread_spark, folder, out)
    assert balances(refreshed_df) == {"a1": 30, "a2": 21, "a3": None}
    assert response_counts == [1, 0, 1]


def test_incremental_refresh_matches_reapplying_responses(spark, tables, out):
    folder = tables(**make_base_tables())
    shared_account_responses = [
        response(1, balances={"a9": 1}),
        response(1, "i2", {"a9": 2}),
    ]
    write_table_files(folder, "account_responses", first=shared_account_responses)

    def refresh_balance(users=None):
        return balances(sync.refresh_accounts(spark, folder, out, users))["a9"]

    assert (refresh_balance(), refresh_balance([1])) == (2, 1)
    write_table_files(
        folder, "account_responses", second=[response(2, balances={"a9": 3})]
    )
    assert refresh_balance() == 2
    assert open_ledger(spark, out)["applied_account_entries"].count() == 2
    purge.purge_user_data(spark, folder, out, users=[2])
    assert refresh_balance() == 3


@pytest.mark.parametrize("buckets", ["0", "3"])
def test_purge_deletes_log_entries_for_user_links(spark, tables, out, buckets):
    spark = spark.newSession()
    spark.conf.set(BUCKETS_CONFIG_KEY, buckets)
    folder = tables(
        **make_base_tables(),
        feed_pages=[page(1, added=[txn("x")]), page(1, "i2", removed=["x", "y"])],
        account_responses=[
            response(1, balances={"a1": 1}),
            response(1, "i2", {"a3": 2}),
        ],
    )
    for user_id in (1, 2):
        sync.sync_transactions(spark, folder, out, users=[user_id])
    sync.refresh_accounts(spark, folder, out)
    log_rows = rows(
        open_ledger(spark, out)["applied_feed_entries"], "transaction_id", "item_id"
    )
    assert log_rows == [("x", "i1"), ("x", "i2"), ("y", "i2")]
    for _ in range(2):
        purge.purge_user_data(spark, folder, out, users=[2])

    ledger = open_ledger(spark, out)
    assert rows(ledger["applied_feed_entries"], "transaction_id", "item_id") == [
        ("x", "i1")
    ]
    assert rows(ledger["applied_responses"]) == [("i1", 1)]
    assert balances(ledger["applied_account_entries"]) == {"a1": 1}
    assert [release.label for release in list_releases(spark, out)].count("purge") == 1


def test_streaming_refresh_does_not_restore_purged_user_entry(spark, tables, out):
    folder = tables(**make_base_tables())
    write_table_files(folder, "account_responses", first=[response(1, "i2", {"a9": 2})])
    sync.refresh_accounts(spark, folder, out)
    purge.purge_user_data(spark, folder, out, users=[2])

    write_table_files(
        folder, "account_responses", second=[response(1, balances={"a9": 3})]
    )
    shared_account_df = stream_refresh_accounts(spark, folder, out).filter(
        "account_id = 'a9'"
    )
    assert rows(shared_account_df, "item_id", "current_balance") == [("i1", 3)]


def test_only_files_with_updated_cursors_are_rewritten(spark, tables, out):
    folder = tables(
        **make_base_tables(), feed_pages=[page(2), page(2, "i2", has_more=True)]
    )
    state_path = write_table_files(
        folder, "sync_state", a=[cursor("i1", "c1", 1)], b=[cursor("i2", "c1", 1)]
    )
    for job, expected in (
        (sync.advance_cursors, ("c2", 2)),
        (sync.reset_cursors, (None, None)),
    ):
        job(spark, folder, out, users=[1])
        job(spark, folder, out, users=[1])
        ledger = open_ledger(spark, out)
        assert rows(ledger["sync_state"]) == [("i1", *expected), ("i2", "c1", 1)]
        assert state_path / "b.parquet" in list_table_files(ledger, "sync_state")
    assert [release.label for release in list_releases(spark, out)] == [
        "cursors",
        "reset",
    ]


def test_replaced_file_is_not_read_again(spark, tables, out):
    folder = tables(**make_base_tables(), feed_pages=[page(1, removed=["x"])])
    rows_by_file = {"a": [txn("x", id=1), txn("y", id=2)], "b": [txn("z", id=3)]}
    table_path = write_table_files(folder, "bank_transactions", **rows_by_file)
    sync.sync_transactions(spark, folder, out)
    corrupt_parquet_data(table_path / "a.parquet")
    assert rows(open_ledger(spark, out)["bank_transactions"], "id") == [(2,), (3,)]
