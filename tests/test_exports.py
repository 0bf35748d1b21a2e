"""Test that CSV snapshots round-trip losslessly through Spark and a standard CSV reader."""

import csv
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs import exports
from ledgerloom.sources import snapshots
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import account, day, make_base_tables, link, money, txn, user

SNAPSHOT_KEY = "transactions/transactions_20260601T130000Z.csv"


def read_exported_records(folder):
    records = []
    for path in Path(folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_special_characters_round_trip(spark, tables, out):
    # Synthetic CSV edge cases: all short sequences of special characters, plus known pitfalls.
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "a", "\0", "'"]
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    names += [
        "NULL",
        "null",
        "\\N",
        "#note",
        "\ufeffmark",
        "é\u2028😀",
        "long " * 20_000,
    ]
    txns = [
        txn(f"t{n}", "0.0001", name=name, merchant_name="")
        for n, name in enumerate(names)
    ]
    txns += [
        txn(f"u{n}", unofficial_currency_code=name) for n, name in enumerate(names)
    ]
    folder = tables(**make_base_tables(), bank_transactions=txns)

    exported_df = exports.export_transactions_csv(spark, folder, out)
    csv_records = read_exported_records(Path(out, SNAPSHOT_KEY, "user=1"))
    for column in ("name", "unofficial_currency_code"):
        expected = {row["transaction_id"]: row.get(column) for row in txns}
        assert {
            row["transaction_id"]: row[column] or None for row in csv_records
        } == expected
        assert collect_as_dict(exported_df, "transaction_id", column) == expected
    assert set(rows(exported_df, "merchant_name", "amount")) == {
        (None, money("0.0001")),
        (None, 1),
    }
    assert {row["date"] for row in csv_records} == {"2026-05-01"}


def test_manifest_records_separate_location_per_user(spark, tables, out):
    user_ids = ["7", "007", "a/b", "a%2Fb", "../x", "é *", ""]
    folder = tables(
        app_users=[user(user_id) for user_id in [*user_ids, "idle"]],
        bank_links=[link(f"i{user_id}", user_id) for user_id in user_ids],
        bank_accounts=[
            account(f"a{user_id}", f"i{user_id}", mask="0042") for user_id in user_ids
        ],
    )
    manifest_df = exports.export_manifest(
        spark, folder, out, prefixes={"accounts": "/daily/"}
    )
    locations = collect_as_dict(
        manifest_df.filter("status = 'ok'"), "user_id", "location"
    )
    assert set(locations) == set(user_ids)
    for user_id, location in locations.items():
        assert location.startswith("daily/accounts_20260601T130000Z.csv/")
        assert [
            (r["user_id"], r["mask"])
            for r in read_exported_records(Path(out, location))
        ] == [(user_id, "0042")]
    assert len(list(Path(out).rglob("user=*"))) == len(user_ids)


def test_interrupted_export_resumes_but_completed_partition_is_immutable(
    spark, tables, out
):
    def run_export(*txns):
        manifest_df = exports.export_manifest(
            spark, tables(**make_base_tables(), bank_transactions=txns), out
        )
        return collect_as_dict(
            manifest_df.filter("dataset = 'transactions'"), "user_id", "status"
        )

    txns = [
        txn("t1", merchant_name=""),
        txn("t2"),
        txn("t3"),
        txn("t4", account_id="a3"),
    ]
    run_export(txns[0])
    # Simulate an export that was interrupted after writing a user's first file.
    for marker in Path(out, SNAPSHOT_KEY, "_complete").iterdir():
        marker.unlink()
    assert run_export(*txns[:2]) == {"1": "ok", "2": "no_data", "3": "no_data"}
    assert run_export(*txns) == {"1": "error", "2": "ok", "3": "no_data"}
    csv_records = read_exported_records(Path(out, SNAPSHOT_KEY, "user=1"))
    assert sorted(row["transaction_id"] for row in csv_records) == ["t1", "t2"]


def test_existing_snapshots_are_not_modified(spark, tables, out):
    first_source = tables(
        **make_base_tables(),
        bank_transactions=[txn("t1"), txn("t2"), txn("t3"), txn("t4")],
    )
    updated_txns = [
        txn("t1", merchant_name=""),
        txn("t2", 2),
        txn("t3", account_id="a3"),
    ]
    second_source = tables(**make_base_tables(), bank_transactions=updated_txns[::-1])
    exports.export_transactions_csv(spark, first_source, out)
    files_before = {
        path: path.read_bytes() for path in Path(out, SNAPSHOT_KEY).rglob("*.csv")
    }

    with pytest.raises(FileExistsError):
        exports.export_transactions_csv(spark, second_source, out)
    exports.export_transactions_csv(
        spark, second_source, out, "", run_time=datetime(2026, 6, 2)
    )
    assert {
        path: path.read_bytes() for path in Path(out, SNAPSHOT_KEY).rglob("*.csv")
    } == files_before

    new_snapshot = Path(out, "transactions_20260602T000000Z.csv")
    assert rows(
        exports.diff_snapshots(spark, Path(out, SNAPSHOT_KEY), new_snapshot)
    ) == [
        ("1", "t2", "changed", 1, 2, day(0), day(0)),
        ("1", "t3", "removed", 1, None, day(0), None),
        ("1", "t4", "removed", 1, None, day(0), None),
        ("2", "t3", "added", None, 1, None, day(0)),
    ]


@pytest.fixture
def obstacle(out):
    """A file where the accounts export needs a folder."""
    Path(out).mkdir()
    Path(out, "accounts").write_text("in the way")
    return Path(out, "accounts")


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_retries_only_failed_exports_and_records_every_attempt(
    spark, tables, out, obstacle
):
    def retry(hour):
        retried_df = exports.retry_failed_exports(
            spark, folder, out, datetime(2026, 6, 1, hour)
        )
        return rows(
            retried_df, "user_id", "dataset", "attempt", "status", "rows_uploaded"
        )

    folder = tables(**make_base_tables(), bank_transactions=[txn("t1")])
    exports.export_manifest(spark, folder, out)
    transaction_files = read_file_contents(Path(out, "transactions"))
    assert retry(14) == [
        ("1", "accounts", 2, "error", 0),
        ("2", "accounts", 2, "error", 0),
    ]
    obstacle.unlink()
    assert retry(15) == [("1", "accounts", 3, "ok", 2), ("2", "accounts", 3, "ok", 1)]
    assert read_file_contents(Path(out, "transactions")) == transaction_files

    all_files = read_file_contents(out)
    assert retry(16) == [] and read_file_contents(out) == all_files

    manifest_df = open_ledger(spark, out)["export_manifest"].filter("user_id = '2'")
    location = "accounts/accounts_20260601T150000Z.csv/user=2"
    assert rows(
        manifest_df,
        "dataset",
        "attempt",
        "status",
        "location",
        manifest_df.message != "",
    ) == [
        ("accounts", 1, "error", None, True),
        ("accounts", 2, "error", None, True),
        ("accounts", 3, "ok", location, None),
        ("transactions", 1, "no_data", None, None),
    ]
    assert [
        row["account_id"] for row in read_exported_records(Path(out, location))
    ] == ["a3"]


def test_later_run_resolves_failures_only_for_selected_users(
    spark, tables, out, obstacle
):
    folder = tables(**make_base_tables())
    exports.export_manifest(spark, folder, out)
    obstacle.unlink()
    exports.export_manifest(spark, folder, out, datetime(2026, 6, 2), users=[1])
    retried_df = exports.retry_failed_exports(spark, folder, out, datetime(2026, 6, 3))
    assert rows(retried_df, "user_id", "dataset", "status") == [("2", "accounts", "ok")]


def test_retry_requires_manifest(spark, tables, out):
    with pytest.raises(FileNotFoundError, match="no export has been recorded"):
        exports.retry_failed_exports(spark, tables(), out)


@pytest.mark.parametrize("few_users", [0, snapshots.FEW_USERS])
def test_second_export_returns_only_selected_users(
    spark, tables, out, monkeypatch, few_users
):
    monkeypatch.setattr(snapshots, "FEW_USERS", few_users)
    folder = tables(
        **make_base_tables(), bank_transactions=[txn("t1"), txn("t2", account_id="a3")]
    )
    for export_fn in (exports.export_transactions_csv, exports.export_accounts_csv):
        first_df, second_df = (
            export_fn(spark, folder, out, users=[user_id]) for user_id in (1, 2)
        )
        assert set(rows(first_df, "user_id")) == {("1",)} and rows(
            second_df, "user_id"
        ) == [("2",)]
    assert rows(exports.export_accounts_csv(spark, folder, out, users=[3])) == []


def test_single_user_export_reads_only_that_users_partition(
    spark, tables, out, monkeypatch
):
    folder = tables(
        **make_base_tables(), bank_transactions=[txn("t1"), txn("t2", account_id="a3")]
    )
    exports.export_transactions_csv(spark, folder, out)
    read_paths = set()
    original_read = snapshots.read_folders
    monkeypatch.setattr(
        snapshots,
        "read_folders",
        lambda *args: read_paths.update(args[1]) or original_read(*args),
    )
    rerun_df = exports.export_transactions_csv(spark, folder, out, users=[2])
    assert rows(rerun_df, "transaction_id") == [("t2",)]
    assert {Path(path).name for path in read_paths} == {"user=2"}
