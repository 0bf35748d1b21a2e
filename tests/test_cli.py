"""Test the command-line interface."""

from pathlib import Path

import pytest

from ledgerloom.catalog import commands
from ledgerloom.cli import build_parser, main
from tests.support.compare import rows
from tests.support.rows import make_base_tables, txn


def test_report_accepts_filter_options(spark, tables, out):
    txns = [
        txn("t1", 5, pending=True),
        txn("t2", 9, -1),
        txn("t3", 1, name="Less"),
        txn("t4", 1, 0, "a3"),
    ]
    source = tables(**make_base_tables(), bank_transactions=txns)
    options = "--users 1 --include-pending --start-date 2026-05-01 --limit 1".split()
    main(["top_merchants", "--source", source, "--save", out, *options], spark)
    assert rows(spark.read.parquet(out)) == [("1", 1, "Shop", 5, 1)]


def test_job_uses_run_time_in_output_path_and_prints_result(spark, tables, out, capsys):
    options = ["--output-dir", out, "--run-time", "2026-07-01T02:00:00+02:00"]
    main(
        ["export_accounts_csv", "--source", tables(**make_base_tables()), *options],
        spark,
    )
    assert Path(out, "accounts/accounts_20260701T000000Z.csv/user=2").is_dir()
    assert "a3" in capsys.readouterr().out


def test_rejected_export_logs_error_and_exits_nonzero(
    spark, tables, out, capsys, caplog
):
    def run_export(*txns):
        source = tables(**make_base_tables(), bank_transactions=txns)
        options = ["--output-dir", out, "--run-time", "2026-07-01", "--users", "1"]
        main(["export_manifest", "--source", source, *options], spark)

    run_export(txn("t1"))
    with pytest.raises(SystemExit, match="1"):
        run_export(txn("t2"))
    assert "error" in capsys.readouterr().out
    assert (
        "the transactions export failed for 1 user(s): the user's folder holds"
        in caplog.text
    )


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name in commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out
