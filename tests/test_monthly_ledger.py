"""Tests that merges preserve a ledger's monthly partitioning and that reads are pruned."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom import Scope, open_ledger
from ledgerloom.jobs import daily, exports, migration, monthly, purge, sync, views
from ledgerloom.plans import budgets, checks, dashboard, estimates, listings
from ledgerloom.schemas import BANK_TRANSACTIONS
from ledgerloom.sources.buckets import BUCKETS_CONFIG_KEY
from ledgerloom.sources.releases import list_releases
from ledgerloom.streaming.sync import stream_sync_transactions
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import (
    account,
    make_dump_lines,
    make_base_tables,
    link,
    money,
    page,
    txn,
    user,
    write_table,
    write_tables,
)
from tests.support.scans import (
    profile_ledger_scan,
    corrupt_parquet_data,
    list_table_files,
)

FEBRUARY = -70
MARCH = -40
APRIL = -10
MAY = 0
JUNE = 40
STORED_ROWS_BY_MONTH = {
    "2026-02": [txn("dropped", 1, FEBRUARY, id=1)],
    "2026-03": [txn("quiet", 2, MARCH, id=2), txn("ownerless", 3, MARCH, "a0", id=3)],
    "2026-04": [txn("theirs", 4, APRIL, "a3", id=4), txn("redated", 5, APRIL, id=5)],
    "2026-05": [txn("raised", 6, MAY, "a3", id=6), txn("same", 7, MAY, id=7)],
}
IDS_BEFORE_SYNC = {
    month: {row["transaction_id"] for row in month_rows}
    for month, month_rows in STORED_ROWS_BY_MONTH.items()
}
IDS_AFTER_SYNC = {
    "2026-03": {"quiet", "ownerless"},
    "2026-04": {"theirs"},
    "2026-05": {"raised", "same", "redated"},
    "2026-06": {"new"},
}


@pytest.fixture
def flat(tmp_path):
    modified_txns = [
        txn("redated", 5, MAY),
        txn("raised", 60, MAY, "a3"),
        txn("quiet", 2, MARCH),
    ]
    legacy_txn = {
        "account_id": "a1",
        "name": "Old",
        "amount": 1,
        "date": "2026-04-01",
        "pending": 0,
    }
    return write_tables(
        tmp_path / "env=a b+c",
        **make_base_tables(),
        bank_transactions=[
            row for month_rows in STORED_ROWS_BY_MONTH.values() for row in month_rows
        ],
        feed_pages=[
            page(
                1,
                added=[txn("new", 8, JUNE)],
                modified=modified_txns,
                removed=["dropped"],
            )
        ],
        legacy_rows=make_dump_lines(
            ("bank_transactions", {**legacy_txn, "transaction_id": "old"})
        ),
    )


def write_partitioned_ledger(root, get_partition_dir):
    """Partition the ledger as an external writer might, reusing one file name across partitions."""
    table_path = Path(root, "bank_transactions.parquet")
    table_path.unlink()
    for month, month_rows in STORED_ROWS_BY_MONTH.items():
        write_table(
            table_path / get_partition_dir(month) / "data.parquet",
            "bank_transactions",
            month_rows,
        )
    return root


@pytest.fixture
def by_month(flat):
    return write_partitioned_ledger(flat, "month={}".format)


def get_ids_by_partition(ledger):
    ids_by_partition = defaultdict(set)
    for file in list_table_files(ledger):
        ids = pq.ParquetFile(file).read()["transaction_id"].to_pylist()
        ids_by_partition[file.parent.name.removeprefix("month=")].update(ids)
    return ids_by_partition


def read_account_ids(file):
    return pq.ParquetFile(file).read()["account_id"].to_pylist()


@pytest.mark.parametrize(
    "job", [sync.sync_transactions, daily.daily_sync_job, stream_sync_transactions]
)
def test_sync_preserves_partitioning_and_rewrites_only_changed_months(
    spark, by_month, out, job
):
    job(spark, by_month, out).collect()
    ledger = open_ledger(spark, out)
    assert ledger["bank_transactions"].columns == BANK_TRANSACTIONS.names
    assert get_ids_by_partition(ledger) == IDS_AFTER_SYNC
    reused_partitions = {
        file.parent.name
        for file in list_table_files(ledger)
        if file.is_relative_to(by_month)
    }
    assert reused_partitions == {"month=2026-03"}


def test_migration_and_purge_preserve_partitioning(spread_spark, by_month, out):
    migration.migrate_transactions(spread_spark, by_month, out)
    migrated = open_ledger(spread_spark, out)
    assert get_ids_by_partition(migrated) == IDS_BEFORE_SYNC | {
        "2026-04": {"theirs", "redated", "old"}
    }
    assert list_table_files(open_ledger(spread_spark, by_month)) < list_table_files(
        migrated
    )

    purge.purge_user_data(spread_spark, by_month, out, users=[2])
    remaining = IDS_BEFORE_SYNC | {"2026-04": {"redated", "old"}, "2026-05": {"same"}}
    assert get_ids_by_partition(open_ledger(spread_spark, out)) == remaining


def test_partitioning_not_derivable_from_rows_is_ignored_and_dropped(spark, flat, out):
    source = write_partitioned_ledger(
        flat, lambda month: f"year={month[:4]}/month={month[5:]}"
    )
    april_df = listings.read_transactions(
        spark, source, None, "2026-04-01", "2026-04-30"
    )
    assert rows(april_df, "id") == [(4,), (5,)]
    synced_df = sync.sync_transactions(spark, source, out)
    assert set(collect_as_dict(synced_df, "transaction_id", "id")) == set().union(
        *IDS_AFTER_SYNC.values()
    )
    assert set(get_ids_by_partition(open_ledger(spark, out))) == {"bank_transactions"}


def test_sync_preserves_partitioning_by_table_column(spark, flat, tmp_path, out):
    ledger = open_ledger(spark, flat)
    path = str(tmp_path / "by account")
    ledger["bank_transactions"].write.parquet(path, partitionBy="account_id")
    synced_df = sync.sync_transactions(
        spark, ledger.at({"bank_transactions": path}), out
    )
    assert rows(synced_df) == rows(sync.sync_transactions(spark, flat))
    assert get_ids_by_partition(open_ledger(spark, out))["account_id=a3"] == {
        "theirs",
        "raised",
    }


@pytest.mark.parametrize("buckets", [0, 2])
def test_partitions_are_published_atomically_before_cursors(
    spark, flat, out, stopping_at, buckets
):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONFIG_KEY, buckets)
    with stopping_at("sync"):
        monthly.maintain_monthly_ledger(session, flat, out)
    assert get_ids_by_partition(open_ledger(session, out)) == IDS_BEFORE_SYNC

    assert rows(monthly.maintain_monthly_ledger(session, flat, out)) == [
        ("2026-02", 1, 0, 1, 0, 0, 0, 0, True),
        ("2026-03", 2, 0, 0, 0, 2, 1, 2, False),
        ("2026-04", 2, 0, 1, 0, 1, 1, 4, True),
        ("2026-05", 2, 1, 0, 1, 3, 2, 72, True),
        ("2026-06", 0, 1, 0, 0, 1, 1, 8, True),
    ]
    assert [release.label for release in list_releases(session, out)] == [
        "months",
        "sync",
        "cursors",
    ]
    ledger = open_ledger(session, out)
    assert (
        get_ids_by_partition(ledger) == IDS_AFTER_SYNC
        and ledger.stored("bank_transactions").buckets == buckets
    )
    assert all(
        read_account_ids(file) == sorted(read_account_ids(file))
        for file in list_table_files(ledger)
    )
    assert rows(ledger.transactions("2026-06-01"), "transaction_id") == [("new",)]


def test_empty_ledger_preserves_partition_layout(spark, tables, out):
    folder = tables(**make_base_tables(), feed_pages=[page(1, added=[txn("first")])])
    monthly.store_by_month(open_ledger(spark, folder).writing_to(out))
    sync.sync_transactions(spark, folder, out)
    assert get_ids_by_partition(open_ledger(spark, out)) == {"2026-05": {"first"}}


def test_forced_rewrite_compacts_fragmented_partition(spark, by_month, out):
    migration.migrate_transactions(spark, by_month, out)
    fragmented = open_ledger(spark, by_month).writing_to(out)
    assert monthly.store_by_month(fragmented) is fragmented
    compacted = monthly.store_by_month(fragmented, again=True)
    assert (len(list_table_files(fragmented)), len(list_table_files(compacted))) == (
        5,
        4,
    )
    assert get_ids_by_partition(compacted) == get_ids_by_partition(fragmented)


@pytest.mark.parametrize("buckets", [0, 2])
def test_compaction_rewrites_only_fragmented_partitions(spark, flat, out, buckets):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONFIG_KEY, buckets)
    monthly.store_by_month(open_ledger(session, flat).writing_to(out))
    migration.migrate_transactions(session, flat, out)
    fragmented = open_ledger(session, flat).writing_to(out)

    compacted = monthly.gather_months(fragmented)
    files_before = list_table_files(fragmented)
    files_after = list_table_files(compacted)
    assert files_before & files_after == {
        file for file in files_before if file.parent.name != "month=2026-04"
    }
    assert len({file.parent for file in files_after - files_before}) == 1
    assert all(
        read_account_ids(file) == sorted(read_account_ids(file)) for file in files_after
    )
    assert rows(compacted["bank_transactions"]) == rows(fragmented["bank_transactions"])
    assert monthly.gather_months(compacted) is compacted

    monthly.maintain_monthly_ledger(session, flat, out, gather=True)
    assert get_ids_by_partition(open_ledger(session, out)) == IDS_AFTER_SYNC | {
        "2026-04": {"theirs", "old"}
    }


def test_compaction_sorts_externally_written_partitions(spark, by_month, out):
    compacted = monthly.gather_months(open_ledger(spark, by_month).writing_to(out))
    assert get_ids_by_partition(compacted) == IDS_BEFORE_SYNC
    assert all(
        read_account_ids(file) == sorted(read_account_ids(file))
        for file in list_table_files(compacted)
    )


def write_view_requests(folder, *periods):
    base_request = {
        "requested_at": datetime(2026, 6, 1),
        "kind": "report",
        "user_id": "1",
    }
    requests = [
        {
            **base_request,
            "request_id": n,
            "view_args": {"start_date": start, "end_date": end},
        }
        for n, (start, end) in enumerate(periods)
    ]
    write_table(Path(folder, "user_requests.parquet"), "user_requests", requests)


@pytest.mark.parametrize(
    ("start", "unread", "spend"),
    [("2026-03-01", ["02", "05"], 2), (None, ["05"], 3), ("0001-01-01", ["05"], 3)],
)
def test_custom_views_read_only_the_requested_months(
    spark, by_month, start, unread, spend
):
    write_view_requests(by_month, (start, "2026-03-31"), ("2026-04-01", "2026-04-30"))
    for month in unread:
        # Corrupt the partitions that should be pruned, so any attempt to open them fails.
        Path(
            by_month, f"bank_transactions.parquet/month=2026-{month}/data.parquet"
        ).write_text("x")
    reports_df = views.custom_view_reports(spark, by_month)
    assert collect_as_dict(reports_df, "request_id", "total_spend") == {0: spend, 1: 5}


ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def fixed_plans(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def large_ledger(spark, folder):
    """Write three months in 60 files: 100 users, two accounts each, 100 rows per account-month."""
    user_ids = [str(n) for n in range(100)]
    write_tables(
        folder,
        app_users=[user(user_id) for user_id in user_ids],
        bank_links=[link(f"i{user_id}", user_id) for user_id in user_ids],
        bank_accounts=[account(f"a{n}", f"i{n % 100}") for n in range(200)],
        budgets=[{"user_id": "7", "category": "Uncategorized", "target": money(150)}],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "60")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    generated_df = session.range(ROW_COUNT).selectExpr(
        "concat('t', id) AS transaction_id",
        "id",
        "concat('a', id % 200) AS account_id",
        "'Shop' AS name",
        "1 AS amount",
        "make_date(2026, 3 + id % 3, 1 + id % 28) AS date",
        "false AS pending",
    )
    transactions_df = generated_df.to(BANK_TRANSACTIONS.toNullable())
    ledger = open_ledger(session, folder).using(bank_transactions=transactions_df)
    monthly.store_by_month(ledger.writing_to(folder))
    return folder


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    return large_ledger(spark, tmp_path_factory.mktemp("large"))


def test_budget_progress_scans_single_month_partition(fixed_plans, large):
    progress_df = budgets.budget_progress(fixed_plans, large)
    scan = profile_ledger_scan(progress_df)
    assert rows(progress_df, "total_spend", "over_budget") == [(200, True)]
    assert (
        ">= 2026-04" in scan.partition_filters
        and "<= 2026-04" in scan.partition_filters
    )
    assert scan.files == len(list(large.rglob("month=2026-04/*.parquet"))) > 1


def test_date_bounds_filter_exactly_and_prune_partitions(fixed_plans, large):
    bounds = {"start_date": "2026-04-28", "end_date": "2026-05-01"}
    march_file_count = len(list(large.rglob("month=2026-03/*.parquet")))
    all_df = listings.read_transactions(fixed_plans, large)
    filtered_df = listings.read_transactions(fixed_plans, large, **bounds)
    assert rows(filtered_df) == rows(
        all_df.filter(all_df.date.between(*bounds.values()))
    )
    for report_df in (
        filtered_df,
        checks.daily_counts(fixed_plans, large, **bounds),
        estimates.approx_spend_quantiles(fixed_plans, large, Scope(**bounds)),
    ):
        assert (
            profile_ledger_scan(report_df).files
            == len(all_df.inputFiles()) - march_file_count
        )


@pytest.mark.parametrize(
    "report",
    [
        listings.read_transactions,
        listings.list_transactions,
        dashboard.dashboard_summary,
        dashboard.recent_transactions,
    ],
)
def test_single_user_report_scans_small_fraction_of_rows(fixed_plans, large, report):
    assert (
        600
        <= profile_ledger_scan(report(fixed_plans, large, users=[7])).rows
        < ROW_COUNT / 6
    )


def test_user_without_accounts_gets_no_rows(spark, large):
    assert rows(listings.read_transactions(spark, large, users=["nobody"])) == []


def test_single_user_export_skips_data_in_unrelated_files(spark, tmp_path, out):
    folder = large_ledger(spark, tmp_path)
    files = list_table_files(open_ledger(spark, folder))
    unrelated_files = [
        file for file in files if not {"a7", "a107"} & set(read_account_ids(file))
    ]
    assert len(unrelated_files) > 0.8 * len(files)
    for file in unrelated_files:
        corrupt_parquet_data(file)

    manifest_df = exports.export_manifest(spark, folder, out, users=[7])
    assert collect_as_dict(manifest_df, "dataset", "rows_uploaded") == {
        "accounts": 2,
        "transactions": 600,
    }
    summary_df = daily.refresh_on_demand(spark, folder, out, users=[7])
    assert rows(summary_df, "transaction_count") == [(600,)]
