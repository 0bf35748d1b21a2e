"""Test versioned publishing, temporary staging and JSON Lines ingestion."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from ledgerloom import open_ledger
from ledgerloom.catalog import commands
from ledgerloom.jobs import ingest, marts
from ledgerloom.sources.releases import ConflictError
from ledgerloom.sources.scratch import get_checkpoint_dir, stage, temporary_staging
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import rows
from tests.support.rows import make_base_tables, txn


def test_tables_are_published_atomically(spark, tables, out):
    ledger = open_ledger(spark, tables(**make_base_tables())).writing_to(out)
    one_user_df = ledger["app_users"].limit(1)
    failing_df = ledger["bank_links"].withColumn(
        "user_id", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        ledger.publish("first", app_users=one_user_df, bank_links=failing_df)
    assert ledger.reopened()["app_users"].count() == 3

    ledger.publish("second", app_users=one_user_df)
    assert ledger.reopened()["app_users"].count() == 1
    assert ledger["app_users"].count() == 3


def test_concurrent_publish_to_same_table_raises_conflict(spark, tables, out):
    ledger = open_ledger(spark, tables(**make_base_tables())).writing_to(out)
    updated_ledger = ledger.publish("faster", app_users=ledger["app_users"].limit(2))
    with pytest.raises(ConflictError):
        ledger.publish("slower", app_users=ledger["app_users"])
    ledger.publish("unrelated", bank_links=ledger["bank_links"])
    updated_ledger.publish("next", app_users=updated_ledger["app_users"].limit(1))
    assert ledger.reopened()["app_users"].count() == 1


def test_publishing_to_source_folder_updates_current_version(spark, tables):
    folder = tables(**make_base_tables())
    ledger = open_ledger(spark, folder)
    with pytest.raises(ValueError, match="read-only"):
        ledger.publish("trim", app_users=ledger["app_users"])
    ledger.writing_to(folder).publish("trim", app_users=ledger["app_users"].limit(2))
    assert open_ledger(spark, folder)["app_users"].count() == 2


def test_temporary_staging_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    outer_df = stage(spark.range(3))
    with temporary_staging(spark):
        temp_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert (
            temp_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and temp_file.exists()
        )
    assert not temp_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_owned_ledger_is_partitioned_by_month_and_fully_overwritten(spark, tables, out):
    initial_folder = tables(
        **make_base_tables(), bank_transactions=[txn("t1", on=-1), txn("t2")]
    )
    marts.publish_owned_ledger(spark, initial_folder, out)
    assert {path.name for path in Path(out).rglob("month=*")} == {
        "month=2026-04",
        "month=2026-05",
    }

    marts.publish_owned_ledger(
        spark, tables(**make_base_tables(), bank_transactions=[txn("t2")]), out
    )
    assert rows(open_ledger(spark, out)["owned_ledger"], "transaction_id", "month") == [
        ("t2", "2026-05")
    ]


def test_dashboard_tables_match_reports(spark, tables, out):
    folder = tables(
        **make_base_tables(), bank_transactions=[txn("t1"), txn("t2", name="Other")]
    )
    marts.build_dashboard_tables(spark, folder, out)
    ledger = open_ledger(spark, out)
    assert len(ledger.published) == 8
    for report in ledger.published:
        assert rows(ledger[report]) == rows(commands()[report](spark, folder))


@pytest.mark.parametrize(
    ("table", "read"),
    [
        ("feed_pages", ingest.read_change_feed),
        ("account_responses", ingest.read_account_responses),
    ],
)
def test_jsonl_ingest_matches_parquet_and_quarantines_malformed_lines(
    spark, tables, tmp_path, out, table, read
):
    source_rows = generate_edge_case_tables(seed=3)[table]
    lines = [json.dumps(row, default=str) for row in source_rows]
    # Deliberately malformed: truncated JSON, a non-object, a missing key and a type mismatch.
    malformed_lines = [
        lines[0][:40],
        "[1]",
        "{}",
        json.dumps({**source_rows[0], "fetched_at": "soon"}, default=str),
    ]
    folders = [tmp_path / "monday", tmp_path / "tuesday"]
    for folder, batch in zip(
        folders, (lines[::2] + malformed_lines, ["", *lines[1::2]]), strict=True
    ):
        folder.mkdir()
        (folder / "part.jsonl").write_text("\n".join(batch))

    assert rows(read(spark, tables(), out, folders)) == rows(
        read(spark, tables(**{table: source_rows}))
    )
    rejected_df = open_ledger(spark, out)[f"rejected_{table}_lines"]
    assert rows(rejected_df, "line") == [(line,) for line in sorted(malformed_lines)]
