"""Test the read, shuffle and per-row costs of exports when no table can be broadcast."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, split_part, udf
from pyspark.sql.types import StructType

from ledgerloom.jobs import backfill, daily, exports
from ledgerloom.operators import joins
from ledgerloom.sources import mounted, snapshots
from tests.support.compare import rows
from tests.support.rows import make_base_tables, response, txn

NOTES_SCHEMA = "user_id string, note string, id long"


def make_counting_udf(spark):
    """Return an accumulator and an identity string UDF that increments it on each call."""
    calls = spark.sparkContext.accumulator(0)
    return calls, udf(lambda text: calls.add(1) or text).asNondeterministic()


def read_with_distributed_listing(spark, out, contents, label_fn):
    for name, content in contents.items():
        Path(out, name).mkdir(parents=True)
        Path(out, name, "part.csv").write_bytes(content)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(snapshots, "_FEW_ENTRIES", 0)
        return snapshots.read_folders(
            spark, [out], StructType.fromDDL(NOTES_SCHEMA), "folder", label_fn
        )


def folder_of(location):
    return split_part(location, lit("/"), lit(-2))


def test_label_is_evaluated_once_per_file(spark, out):
    calls, counting_udf = make_counting_udf(spark)
    contents = {f"{n}": b"user_id,note,id\n" + b"%d,x,1\n" % n * n for n in range(40)}
    result_df = read_with_distributed_listing(
        spark, out, contents, lambda path: counting_udf(folder_of(path))
    )
    expected = [(f"{n}", "x", 1, f"{n}") for n in range(40) for _ in range(n)]
    assert sorted(rows(result_df)) == sorted(expected)
    assert calls.value == 40


@pytest.mark.parametrize("bundle_bytes", [40, 1 << 20])
def test_malformed_file_does_not_affect_other_files(
    spark, out, monkeypatch, bundle_bytes
):
    # Synthetic CSV data, most of it intentionally malformed.
    unicode_text = " \ufeffé😀 "
    rows_by_body = {
        b'u,"a\r\n""b"",\\\rc",1\n': [("u", 'a\r\n"b",\\\rc', 1)],
        f"u,{unicode_text},1\r\n\nu,NULL,x".encode(): [
            ("u", unicode_text, 1),
            ("u", "NULL", None),
        ],
        b"user_id,note,id\n,,\n": [("user_id", "note", None), (None, None, None)],
        b'u,"\0,\0",1\n': [("u", "\0,\0", 1)],
        b"u\nu,x,1,more\n": [("u", None, None), ("u", "x", 1)],
        b"u,\xff,1\n": [("u", "\ufffd", 1)],
        b'u,x,"1': [("u", "x", 1)],
        b"": [],
    }
    bodies = [*rows_by_body, *list(rows_by_body)[:3] * 20]
    contents = {f"{n}": b"user_id,note,id\n" + body for n, body in enumerate(bodies)}
    monkeypatch.setattr(mounted, "_BUNDLE_BYTES", bundle_bytes)
    result_df = read_with_distributed_listing(
        spark, out, {**contents, "empty": b""}, folder_of
    )
    expected = [
        (*row, f"{n}") for n, body in enumerate(bodies) for row in rows_by_body[body]
    ]
    assert sorted(rows(result_df), key=repr) == sorted(expected, key=repr)


@pytest.fixture
def payments(tables):
    txns = [*(txn(f"t{n}") for n in range(50)), txn("other", account_id="a3")]
    return tables(
        **make_base_tables(),
        bank_transactions=txns,
        account_responses=[response(1, "i2")],
    )


@pytest.fixture
def gathered(monkeypatch):
    """Record the columns of each DataFrame that is shuffled into per-user folders."""
    shuffled_columns = []
    original_by_user = snapshots._by_user
    monkeypatch.setattr(
        snapshots,
        "_by_user",
        lambda df: shuffled_columns.append(df.columns) or original_by_user(df),
    )
    return shuffled_columns


def test_daily_job_shuffles_serialized_lines(spread_spark, payments, out, gathered):
    result_df = daily.daily_sync_job(spread_spark, payments, out)
    assert rows(result_df, "user_id", "transactions_exported") == [
        ("1", 50),
        ("2", 1),
        ("3", 0),
    ]
    assert gathered == [["user_id", "line"]] * 2


def test_file_boundaries_are_independent_of_arrow_batches(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    lines_df = session.range(14, numPartitions=1)
    lines_df = lines_df.selectExpr(
        "string(id % 2) AS folder", "repeat('é', int(id)) AS line"
    )
    mounted.write_lines(lines_df, out, "n", lines_per_file=5)
    for folder in (0, 1):
        paths = sorted(Path(out, f"{folder}").iterdir())
        first, second = (path.read_text("utf-8").splitlines() for path in paths)
        assert (first[0], len(first), second[0]) == ("n", 6, "n")
        assert sorted(first[1:] + second[1:]) == ["é" * n for n in range(folder, 14, 2)]


def test_retry_shuffles_only_failed_exports(spread_spark, payments, out, gathered):
    Path(out).mkdir()
    Path(out, "accounts").touch()
    with pytest.warns(exports.ExportFailed):
        exports.export_manifest(spread_spark, payments, out)
    Path(out, "accounts").unlink()
    gathered.clear()
    retried_df = exports.retry_failed_exports(
        spread_spark, payments, out, datetime(2026, 6, 2)
    )
    expected = [("1", "accounts", 2), ("2", "accounts", 1)]
    assert rows(retried_df, "user_id", "dataset", "rows_uploaded") == expected
    assert gathered == [["user_id", "line"]]


def count_owner_joins(spark, monkeypatch, dataset):
    """Return an accumulator that increments each time a dataset row is joined to its owner."""
    (calls, counting_udf), original_query = (
        make_counting_udf(spark),
        exports._DATASET_QUERIES[dataset],
    )
    overrides = {"user_id": counting_udf("user_id")}
    monkeypatch.setitem(
        exports._DATASET_QUERIES,
        dataset,
        lambda *args: original_query(*args).withColumns(overrides),
    )
    return calls


def read_completed_users(spark, out):
    return rows(
        spark.read.parquet(*map(str, Path(out).glob("*/*/_complete/*.parquet")))
    )


def test_transactions_export_evaluates_owner_join_once(
    spread_spark, payments, out, monkeypatch
):
    calls = count_owner_joins(spread_spark, monkeypatch, "transactions")
    assert exports.export_transactions_csv(spread_spark, payments, out).count() == 51
    assert calls.value == 51
    assert read_completed_users(spread_spark, out) == [("1",), ("2",)]


def test_accounts_export_evaluates_owner_join_once(
    spread_spark, payments, out, monkeypatch
):
    calls = count_owner_joins(spread_spark, monkeypatch, "accounts")
    assert exports.export_accounts_csv(spread_spark, payments, out).count() == 3
    assert calls.value == 3
    assert read_completed_users(spread_spark, out) == [("1",), ("2",)]


def test_manifest_job_shuffles_serialized_lines(spread_spark, payments, out, gathered):
    manifest_df = exports.export_manifest(spread_spark, payments, out).filter(
        "user_id = '1'"
    )
    assert rows(manifest_df, "dataset", "rows_uploaded") == [
        ("accounts", 2),
        ("transactions", 50),
    ]
    assert gathered == [["user_id", "line"]] * 2


def test_backfill_shuffles_only_selected_users_transactions(
    spread_spark, payments, out, monkeypatch
):
    shuffled_dfs, original_lookup = [], joins.lookup
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda *args: shuffled_dfs.append(args[0]) or original_lookup(*args),
    )
    monkeypatch.setattr(joins, "_FEW_KEYS", 0)
    backfill.reauth_and_backfill(spread_spark, payments, out, users=[2])
    transaction_dfs = [df for df in shuffled_dfs if "transaction_id" in df.columns]
    assert [rows(df, "transaction_id") for df in transaction_dfs] == [[("other",)]]
    assert [path.name for path in Path(out).glob("transactions/*/user=*")] == ["user=2"]


@pytest.mark.parametrize(
    ("limit", "join"), [(400, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_owners_do_not_fit_in_task(
    spark, payments, limit, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    transactions_df = exports.list_transactions(session, payments)
    plan = transactions_df._jdf.queryExecution().executedPlan().toString()
    assert [token for token in plan.split() if token.endswith("Join")] == [join]
    assert rows(transactions_df.groupBy("user_id").count()) == [("1", 50), ("2", 1)]
