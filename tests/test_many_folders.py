"""Tests that snapshots with many per-user partitions have low per-partition overhead."""

import gzip
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from ledgerloom.jobs import archive, backfill, daily, exports
from ledgerloom.sources import mounted, snapshots
from ledgerloom.sources.files import Location
from ledgerloom.sources.sizes import is_broadcastable
from tests.support.compare import rows
from tests.support.rows import make_base_tables, response, txn

# Synthetic CSV edge cases: all short sequences of special characters, plus known problem values.
SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "\t", "a", "\0", "'"]
TEXTS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in product(SPECIAL_CHARS, repeat=size)
]
TEXTS += [
    None,
    "",
    "NULL",
    "#note",
    "\ufeffmark",
    "a\uffffb",
    "é\u2028😀",
    "long " * 40_000,
]


@pytest.fixture
def awkward(spark):
    user_ids = ["1", "", None, "#a/b é*"]
    records = [(user_ids[n % 4], n, text) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(
        records, "user_id string, id long, name string"
    ).selectExpr(
        "*",
        "CAST(nullif(id, 5) / -10000 AS DECIMAL(18, 4)) AS amount",
        "date_add(DATE '0900-01-01', int(id) * 999) AS date",
        "nullif(id % 3, 0) = 1 AS pending",
        "name AS last",
    )


def test_task_reader_matches_spark_csv_reader(spark, awkward, out, monkeypatch):
    snapshots.write_snapshot(awkward, out, "a b%20+[1]")
    read_args = spark, [f"{out}/a b%20+[1]"], awkward.schema, "file"
    native_df = snapshots.read_folders(*read_args)
    monkeypatch.setattr(snapshots, "_FEW_ENTRIES", 0)
    task_df = snapshots.read_folders(*read_args)
    assert native_df.inputFiles() and not task_df.inputFiles()
    assert task_df.dtypes == native_df.dtypes and rows(task_df) == rows(native_df)


def test_reading_many_directories_uses_few_tasks_and_fixed_file_listing(spark, out):
    for n in range(2000):
        Path(out, f"user={n}").mkdir(parents=True)
        Path(out, f"user={n}", "part.csv").write_text(
            f"user_id,transaction_id\n{n},t\n"
        )
    Path(out, "user=0", ".draft.csv").write_text("user_id,transaction_id\n0,hidden\n")
    snapshot_df = snapshots.read_snapshot(spark, out, exports.TRANSACTIONS_SNAPSHOT)
    Path(out, "user=0", "late.csv.gz").write_bytes(gzip.compress(b"user_id\n0\n"))
    assert snapshot_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert not is_broadcastable(snapshot_df)
    expected = sorted((str(n), "t", None) for n in range(2000))
    assert sorted(rows(snapshot_df, "user_id", "transaction_id", "id")) == expected

    with_compressed_df = snapshots.read_snapshot(
        spark, out, exports.TRANSACTIONS_SNAPSHOT
    )
    assert any(name.endswith("late.csv.gz") for name in with_compressed_df.inputFiles())


def test_task_writer_matches_spark_csv_writer(awkward, out, monkeypatch):
    def write_and_read_back(key):
        snapshots.write_snapshot(awkward, out, key)
        files = Path(out, key).glob("user=*/*")
        return sorted(
            (file.parent.name, sorted(file.read_bytes().split(b"\n"))) for file in files
        )

    with monkeypatch.context() as patch:
        patch.delattr(type(awkward.write), "csv")
        task_output = write_and_read_back("by tasks")
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    assert len(task_output) == 4 and task_output == write_and_read_back("by spark")


def test_write_lines_splits_files_at_line_limit_and_repeats_header(spark, out):
    lines_df = spark.range(5, numPartitions=1).selectExpr(
        "'all' AS folder", "string(id) AS line"
    )
    mounted.write_lines(lines_df, out, "n", lines_per_file=2)
    files = sorted(Path(out, "all").iterdir())
    assert [file.read_text() for file in files] == ["n\n0\n1\n", "n\n2\n3\n", "n\n4\n"]


def test_export_archive_loads_with_task_reader(spark, tables, out, monkeypatch):
    first_source = tables(
        **make_base_tables(), bank_transactions=[txn("t1"), txn("t2", account_id="a3")]
    )
    second_source = tables(**make_base_tables(), bank_transactions=[txn("t3")])
    export_times = datetime(2026, 6, 1), datetime(2026, 6, 2)
    for folder, export_time in zip(
        (first_source, second_source), export_times, strict=True
    ):
        exports.export_transactions_csv(spark, folder, out, "a b/c+%", export_time)
    monkeypatch.setattr(snapshots, "_FEW_ENTRIES", 0)
    archive_df = archive.load_export_archive(spark, out)
    expected = [("1", "t3", export_times[1]), ("2", "t2", export_times[0])]
    assert rows(archive_df, "user_id", "transaction_id", "exported_at") == expected


@pytest.fixture
def exported(spark, out, monkeypatch):
    """Disable Spark's CSV writer and return a callable listing (dataset, user) per output file."""
    monkeypatch.delattr(type(spark.range(0).write), "csv")
    return lambda: sorted(
        (file.parts[-4], file.parts[-2]) for file in Path(out).glob("*/*/user=*/*")
    )


@pytest.fixture
def one_payment(tables):
    return tables(
        **make_base_tables(),
        bank_transactions=[txn("t1")],
        account_responses=[response(1)],
    )


def test_daily_job_uses_task_writer(spark, one_payment, out, exported):
    daily.daily_sync_job(spark, one_payment, out, users=[1])
    assert exported() == [("accounts", "user=1"), ("transactions", "user=1")]


def test_transactions_export_uses_task_writer(spark, one_payment, out, exported):
    exports.export_transactions_csv(spark, one_payment, out)
    assert exported() == [("transactions", "user=1")]


def test_accounts_export_uses_task_writer(spark, one_payment, out, exported):
    exports.export_accounts_csv(spark, one_payment, out)
    assert exported() == [("accounts", "user=1"), ("accounts", "user=2")]


def test_manifest_job_uses_task_writer(spark, one_payment, out, exported):
    exports.export_manifest(spark, one_payment, out, users=[1])
    assert exported() == [("accounts", "user=1"), ("transactions", "user=1")]


def test_retry_writes_only_failed_exports_with_task_writer(
    spark, one_payment, out, exported
):
    Path(out).mkdir()
    Path(out, "accounts").touch()
    with pytest.warns(exports.ExportFailed):
        exports.export_manifest(spark, one_payment, out, users=[1])
    assert exported() == [("transactions", "user=1")]
    Path(out, "accounts").unlink()
    exports.retry_failed_exports(spark, one_payment, out, datetime(2026, 6, 2))
    assert exported() == [("accounts", "user=1"), ("transactions", "user=1")]


def test_backfill_uses_task_writer(spark, one_payment, out, exported):
    backfill.reauth_and_backfill(spark, one_payment, out, users=[1])
    assert exported() == [("accounts", "user=1"), ("transactions", "user=1")]
