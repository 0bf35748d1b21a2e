"""Test that syncing large tables reuses previously found keys instead of recomputing them."""

from ledgerloom import open_ledger
from ledgerloom.jobs import sync
from ledgerloom.operators import joins
from ledgerloom.operators.ownership import link_owners
from ledgerloom.sources.stored import near_keys
from tests.support.compare import rows
from tests.support.rows import make_base_tables, page, response, txn


def capture_first_arguments(monkeypatch, func_name):
    """Spy on a ``joins`` function and return a list that records each call's first argument."""
    captured, original = [], getattr(joins, func_name)
    monkeypatch.setattr(
        joins, func_name, lambda *args: captured.append(args[0]) or original(*args)
    )
    return captured


def test_each_landing_table_is_sampled_once(spread_spark, tables, monkeypatch):
    folder = tables(
        **make_base_tables(),
        feed_pages=[page(1), page(2)],
        account_responses=[response(1)]
    )
    ledger = open_ledger(spread_spark, folder)
    sampled_dfs = capture_first_arguments(monkeypatch, "_frequent_hashes")
    assert rows(sync.take_unread(ledger, link_owners(ledger)), "page_seq") == [
        (1,),
        (2,),
    ]
    assert rows(
        sync.get_unapplied_responses(ledger, link_owners(ledger)), "snapshot_seq"
    ) == [(1,)]
    for name in ("feed_pages", "account_responses"):
        assert (
            sum(any(name in file for file in df.inputFiles()) for df in sampled_dfs)
            == 1
        )


def test_full_row_lookup_uses_only_existing_keys(spread_spark, tables, monkeypatch):
    folder = tables(
        **make_base_tables(), bank_transactions=[txn("t1"), txn("t2"), txn("other")]
    )
    stored_table = open_ledger(spread_spark, folder).located("bank_transactions")
    lookup_keys_df = spread_spark.range(500).selectExpr(
        "concat('t', id) AS transaction_id"
    )
    captured_dfs = capture_first_arguments(monkeypatch, "may_be_among")
    candidates_df = near_keys(stored_table, lookup_keys_df, ["transaction_id"])
    assert rows(candidates_df, "transaction_id") == [("t1",), ("t2",)]
    assert [keys_df.count() for keys_df in captured_dfs] == [500, 2]
