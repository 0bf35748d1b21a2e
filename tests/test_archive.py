"""Test that full and incremental loads of a CSV export archive produce the same current tables."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs import archive, exports
from ledgerloom.sources.releases import list_releases
from tests.support.compare import rows
from tests.support.rows import (
    account,
    day,
    make_base_tables,
    link,
    money,
    txn,
    write_tables,
)

ONE, TWO, THREE = (datetime(2026, 6, 1, hour) for hour in (1, 2, 3))
# Synthetic value that exercises CSV quoting and escaping.
EDGE_CASE_TEXT = ' "a",\n\\b '
CURRENT_ROWS = [
    (None, "blank", ONE, "Main", 1),
    ("1", "kept", TWO, "Renamed", money("2.0001")),
    ("1", "moved", TWO, None, 1),
    ("2", "moved", ONE, "Main", 1),
]


def current(df):
    return rows(
        df, "user_id", "transaction_id", "exported_at", "account_name", "amount"
    )


def load_table_rows(spark, folder):
    tables = open_ledger(spark, folder)
    return [rows(tables[name]) for name in ("current_accounts", "current_transactions")]


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    """Export all users at 01:00, user 1's transactions at 02:00 and one account at 03:00."""
    root = tmp_path_factory.mktemp("exports")
    first_source = write_tables(
        root / "first",
        bank_links=[link("i1", "1"), link("i2", "2"), link("i0", "")],
        bank_accounts=[account("a1"), account("a3", "i2"), account("", "i0")],
        bank_transactions=[
            txn("kept"),
            txn("vanished"),
            txn("moved", account_id="a3"),
            txn("blank", account_id="", name=""),
        ],
    )
    updated_txns = [
        txn("kept", "2.0001", name=EDGE_CASE_TEXT, merchant_name=""),
        txn("moved", 1, 0, "a2"),
    ]
    second_source = write_tables(
        root / "second", **make_base_tables(), bank_transactions=updated_txns
    )
    renamed = {**make_base_tables(), "bank_accounts": [account("a1", name="Renamed")]}
    folder = root / "the 100% [a+b] archive"
    exports.export_accounts_csv(spark, first_source, folder, run_time=ONE)
    exports.export_transactions_csv(spark, first_source, folder, run_time=ONE)
    exports.export_transactions_csv(spark, second_source, folder, "on/demand", TWO)
    exports.export_accounts_csv(
        spark, write_tables(root / "third", **renamed), folder, "", THREE
    )
    return folder


@pytest.fixture(scope="module")
def at_once(spark, exported, tmp_path_factory):
    folder = tmp_path_factory.mktemp("loaded")
    files_before = read_file_contents(exported)
    result_df = archive.load_export_archive(spark, exported, folder)
    assert read_file_contents(exported) == files_before
    return result_df, load_table_rows(spark, folder)


def copy(exported, target, pattern):
    for snapshot in exported.rglob(pattern):
        shutil.copytree(snapshot, target / snapshot.relative_to(exported))


def test_latest_snapshot_per_user_fully_replaces_older_snapshots(at_once):
    result_df, _ = at_once
    assert current(result_df) == CURRENT_ROWS
    assert rows(
        result_df.filter("transaction_id <> 'moved'").drop(
            "exported_at", "account_name"
        )
    ) == [
        (None, "blank", None, "other", None, None, 1, day(0), False, None, None),
        (
            "1",
            "kept",
            "a1",
            "other",
            EDGE_CASE_TEXT,
            None,
            money("2.0001"),
            day(0),
            False,
            None,
            None,
        ),
    ]


@pytest.mark.parametrize(
    ("hours", "few_users"), [(["1", "[23]"], 0), (["[23]", "1"], 500)]
)
def test_incremental_load_is_order_independent_and_skips_loaded_files(
    spread_spark, exported, at_once, tmp_path, out, monkeypatch, hours, few_users
):
    monkeypatch.setattr(archive, "FEW_USERS", few_users)
    archive_dir = tmp_path / "growing"
    for hour in hours:
        copy(exported, archive_dir, f"*T0{hour}0000Z.csv")
        archive.load_export_archive(spread_spark, archive_dir, out)
        for file in read_file_contents(archive_dir):
            file.write_text("corrupted on purpose, once loaded")
    assert (
        current(archive.load_export_archive(spread_spark, archive_dir, out))
        == CURRENT_ROWS
    )
    assert load_table_rows(spread_spark, out) == at_once[1]
    assert len(list_releases(spread_spark, out)) == 2


def test_incomplete_export_is_deferred_and_interrupted_load_publishes_nothing(
    spark, exported, tmp_path, out, stopping_at
):
    archive_dir = tmp_path / "growing"
    copy(exported, archive_dir, "*T0[13]0000Z.csv")
    shutil.copytree(
        exported / "on", archive_dir / "on", ignore=shutil.ignore_patterns("_complete")
    )
    initial_df = archive.load_export_archive(spark, archive_dir, out)
    assert set(rows(initial_df, "exported_at")) == {(ONE,)}

    shutil.copytree(exported / "on", archive_dir / "on", dirs_exist_ok=True)
    rows_before = load_table_rows(spark, out)
    with stopping_at("archive"):
        archive.load_export_archive(spark, archive_dir, out)
    assert load_table_rows(spark, out) == rows_before
    assert current(archive.load_export_archive(spark, archive_dir, out)) == CURRENT_ROWS


def test_loads_users_added_to_previously_loaded_snapshot(spark, tables, tmp_path, out):
    folder = tables(
        **make_base_tables(), bank_transactions=[txn("t1"), txn("t2", account_id="a3")]
    )
    for user_id in (1, 2):
        exports.export_transactions_csv(
            spark, folder, tmp_path / "archive", users=[user_id]
        )
        loaded_df = archive.load_export_archive(spark, tmp_path / "archive", out)
    assert rows(loaded_df, "transaction_id", "account_name") == [
        ("t1", None),
        ("t2", None),
    ]
