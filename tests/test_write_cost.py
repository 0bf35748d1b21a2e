"""Write amplification tests: a merge rewrites only affected files and leaves the rest in place."""

import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs import daily, migration, sync
from ledgerloom.operators import cursors
from ledgerloom.operators.ownership import link_owners
from ledgerloom.sources.releases import read_retained_files
from ledgerloom.sources.stored import collect_file_paths, filter_by_files
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import (
    cursor,
    make_dump_lines,
    make_base_tables,
    page,
    txn,
    write_table,
    write_tables,
)


def read_written_ids(output_dir):
    files = Path(output_dir).glob("releases/*/bank_transactions/*.parquet")
    return sorted(
        txn_id
        for file in files
        for txn_id in pq.read_table(file)["transaction_id"].to_pylist()
    )


@pytest.fixture
def folder(tmp_path):
    """Create a ledger with one transaction file per user and an incomplete feed run for user 2."""
    legacy_row = {
        "account_id": "a1",
        "name": "Old",
        "amount": 1,
        "date": "2026-05-01",
        "pending": 0,
    }
    changes = {
        "added": [txn("new", account_id="a3")],
        "removed": ["gone"],
        "has_more": True,
    }
    root = write_tables(
        tmp_path / "the 100% ledger",
        **make_base_tables(),
        feed_pages=[page(1, modified=[txn("mine")]), page(1, "i2", **changes)],
        legacy_rows=make_dump_lines(
            *(
                ("bank_transactions", {**legacy_row, "transaction_id": txn_id})
                for txn_id in ("mine", "old")
            )
        ),
    )
    table_path = Path(root, "bank_transactions.parquet")
    table_path.unlink()
    write_table(
        table_path / "user [1].parquet", "bank_transactions", [txn("mine", id=1)]
    )
    user2_txns = [
        txn("theirs", id=2, account_id="a3"),
        txn("gone", id=3, account_id="a3"),
    ]
    write_table(table_path / "user [2].parquet", "bank_transactions", user2_txns)
    return root


def test_refresh_rewrites_only_files_with_removed_rows(spark, folder, out):
    daily.refresh_on_demand(spark, folder, out, users=[1, 3])
    assert read_written_ids(out) == []
    daily.refresh_on_demand(spark, folder, out, users=[2])
    assert read_written_ids(out) == ["new", "theirs"]

    merged_df = sync.sync_transactions(spark, folder, out)
    assert collect_as_dict(merged_df, "transaction_id", "id") == {
        "mine": 1,
        "theirs": 2,
        "new": 4,
    }
    assert read_written_ids(out) == ["new", "theirs"]


def test_migration_writes_only_inserts_and_later_merges_preserve_them(
    spark, folder, out
):
    migration.migrate_database(spark, folder, out)
    assert set(open_ledger(spark, out).published) == {
        "bank_transactions",
        "rejected_lines",
    }
    assert read_written_ids(out) == ["old"]

    sync.sync_transactions(spark, folder, out)
    assert read_written_ids(out) == ["new", "old", "theirs"]
    moved_ledger = open_ledger(spark, shutil.move(out, f"{out}-moved"))
    assert rows(moved_ledger["bank_transactions"], "id") == [(1,), (2,), (4,), (5,)]


def test_compacted_table_references_no_earlier_files(spark, folder, out):
    expected = rows(sync.sync_transactions(spark, folder, out))
    compacted = open_ledger(spark, folder).writing_to(out).compact("bank_transactions")
    assert rows(compacted["bank_transactions"]) == expected
    assert all(
        "-compaction/" in file for file in compacted["bank_transactions"].inputFiles()
    )


def test_caller_supplied_table_is_written_in_full(spark, folder, out):
    ledger = open_ledger(spark, folder)
    custom_ledger = ledger.using(
        bank_transactions=ledger["bank_transactions"].filter("id <> 2")
    )
    sync.sync_transactions(spark, custom_ledger, out)
    assert read_written_ids(out) == ["mine", "new"]


def test_entries_of_read_pages_are_filtered_before_join(
    spread_spark, tables, monkeypatch
):
    pages = [page(n, added=[txn(f"t{n}")]) for n in range(1, 201)]
    ledger = open_ledger(
        spread_spark,
        tables(
            **make_base_tables(), sync_state=[cursor("i1", "c", 190)], feed_pages=pages
        ),
    )
    join_inputs = []
    original_fn = cursors.unread_pages
    monkeypatch.setattr(
        cursors,
        "unread_pages",
        lambda *args: join_inputs.append(args[0]) or original_fn(*args),
    )
    unread_df = sync.take_unread(ledger, link_owners(ledger))

    (with_entries_df,) = (df for df in join_inputs if "added" in df.columns)
    assert (
        rows(unread_df, "page_seq")
        == rows(with_entries_df, "page_seq")
        == [(n,) for n in range(191, 201)]
    )


def test_version_lists_retained_directories_and_only_their_replaced_files(
    spark, folder, out
):
    sync.sync_transactions(spark, folder, out)
    retained = read_retained_files(
        spark, open_ledger(spark, out).path("bank_transactions")
    )
    assert retained == {
        f"file:{folder}/bank_transactions.parquet": ["user%20%5B2%5D.parquet"]
    }


def test_filter_on_twenty_thousand_files_is_planned_quickly(spark, folder):
    with_paths_df = open_ledger(spark, folder).located("bank_transactions")
    (user1_path,) = collect_file_paths(with_paths_df.filter("id = 1"))
    file_paths = [user1_path, *(f"{user1_path}.{n}" for n in range(20_000))]
    start_time = time.process_time()
    filtered_df = filter_by_files(with_paths_df, file_paths)
    assert rows(filtered_df, "id") == [(1,)]
    assert time.process_time() - start_time < 1
