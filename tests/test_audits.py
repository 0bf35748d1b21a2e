"""Test the boundary conditions of matching and audits with hand-written rows."""

from datetime import timedelta

from ledgerloom.plans import connections, feed_audits, identity, matching
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import NOON, account, day, make_base_tables, page, txn


def test_refund_prefers_exact_amount_then_latest_larger_purchase(spark, tables):
    purchases = [
        txn("too old", 7, -61),
        txn("same size", 5, -60),
        txn("large", 90, -3),
        txn("arrived later", 20, -3),
        txn("too small", 4, 0),
        txn("afterwards", 500, 1),
    ]
    refunds = [txn(f"back {amount}", -amount) for amount in (5, 7, 50, 91)]
    matches_df = matching.refund_matches(
        spark, tables(**make_base_tables(), bank_transactions=purchases + refunds)
    )
    assert collect_as_dict(matches_df, "refund_id", "purchase_id") == {
        "back 5": "same size",
        "back 7": "arrived later",
        "back 50": "large",
    }


def test_stale_pending_matches_closest_amount_within_7_days_and_25_percent(
    spark, tables
):
    pending = [txn(f"hold {amount}", amount, pending=True) for amount in (8, 100, 40)]
    pending.append(txn("fresh", 8, 1, pending=True))
    posted = [
        txn("quarter", 10, 7),
        txn("above", 101, 1),
        txn("below", 99, 2),
        txn("late", 40, 8),
    ]
    folder = tables(**make_base_tables(), bank_transactions=pending + posted)
    stale_df = matching.stale_pending_transactions(spark, folder)
    assert collect_as_dict(stale_df, "transaction_id", "posted_transaction_id") == {
        "hold 8": "quarter",
        "hold 100": "above",
        "hold 40": None,
    }


def test_relinked_accounts_are_grouped_transitively(spark, tables):
    payments = {
        "old": [1, 2, 3],
        "middle": [1, 2, 3, 4, 5, 6],
        "new": [4, 5, 6],
        "near": [1, 1, 2],
    }
    folder = tables(
        bank_accounts=[account(name, f"link {name}", mask="0042") for name in payments],
        bank_transactions=[
            txn(f"{name}{n}", amount, account_id=name)
            for name, amounts in payments.items()
            for n, amount in enumerate(amounts)
        ],
    )
    assert rows(identity.relinked_account_groups(spark, folder)) == [
        ("middle", "middle", 3, 3, 6),
        ("new", "middle", 3, 3, 15),
        ("old", "middle", 3, 0, 0),
    ]


def test_coverage_gap_requires_30_inactive_days_and_can_extend_to_ledger_end(
    spark, tables
):
    txns = [
        txn("t1"),
        txn("t2", on=30),
        txn("t3", on=61),
        txn("t4", on=91, account_id="unknown"),
    ]
    assert rows(
        connections.coverage_gaps(
            spark, tables(**make_base_tables(), bank_transactions=txns)
        )
    ) == [
        ("i1", day(31), "1", day(60), 30, False),
        ("i1", day(62), "1", day(91), 30, True),
    ]


def test_each_audit_detects_feed_anomalies(spark, tables):
    feed = [
        page(1, request_cursor="from before the feed was kept"),
        page(2, request_cursor="c1", landed_at=NOON + timedelta(days=2)),
        page(3, request_cursor="c2", next_cursor=None, error_code="RATE_LIMIT"),
        page(7, request_cursor="c2", next_cursor=None, error_code="INSTITUTION_DOWN"),
        page(8, request_cursor="c1"),
        page(10, request_cursor="c9", has_more=True),
    ]
    folder = tables(**make_base_tables(), feed_pages=feed + feed[:2])
    assert rows(feed_audits.feed_continuity_audit(spark, folder)) == [
        ("i1", 6, 2, 2, 1, 1, True)
    ]
    outages_df = connections.connection_outages(spark, folder)
    assert rows(
        outages_df, "first_page_seq", "failed_pages", "last_error", "recovered_at"
    ) == [(3, 2, "INSTITUTION_DOWN", feed[4]["fetched_at"])]
    assert rows(feed_audits.cursor_lineage(spark, folder).drop("item_id")) == [
        (1, None, 1, 0, 2),
        (2, 1, 1, 1, 0),
        (8, 1, 1, 1, 0),
        (10, None, 10, 0, 0),
    ]
