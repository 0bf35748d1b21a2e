"""Test the adjusted ledger against hand-computed results and a row-by-row reference."""

from collections import Counter, defaultdict

import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs.adjusted import publish_adjusted_ledger
from ledgerloom.spec import load_spec_sql, prepend_shared_ctes
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import sort_rows, query_duckdb, query_rows, rows
from tests.support.rows import account, link, money, txn
from tests.test_transfers import greedy_pairs

POSTED_SQL = prepend_shared_ctes("""
    SELECT t.*, t.date - DATE '1970-01-01' AS day, a.id AS seniority
    FROM owned t JOIN bank_accounts a USING (account_id) WHERE NOT pending ORDER BY seniority
""")


def reference_adjusted_spend(folder):
    posted = list(query_duckdb(folder, POSTED_SQL).to_pandas().itertuples())
    groups = dict(
        row[:2] for row in query_rows(folder, load_spec_sql("relinked_account_groups"))
    )
    roles, min_seniority, refund_totals = {}, {}, Counter()

    def get_unclassified():
        return [t for t in posted if t.transaction_id not in roles]

    for t in posted:
        dedup_key = (
            t.user_id,
            groups.get(t.account_id, t.account_id),
            t.date,
            t.amount,
            t.name,
        )
        if min_seniority.setdefault(dedup_key, t.seniority) < t.seniority:
            roles[t.transaction_id] = ("repeat", None)

    transfer_legs = [
        (
            t.transaction_id,
            t.id,
            t.account_id,
            t.day,
            t.amount > 0,
            (t.user_id, abs(t.amount)),
        )
        for t in get_unclassified()
    ]
    for outflow_id, inflow_id, _ in greedy_pairs(transfer_legs):
        roles |= {
            outflow_id: ("transfer", inflow_id),
            inflow_id: ("transfer", outflow_id),
        }

    by_payee = defaultdict(list)
    for t in get_unclassified():
        by_payee[t.account_id, t.merchant].append(t)
    for t in (t for t in get_unclassified() if t.amount < 0):
        candidates = [
            (p.amount == -t.amount, p.date, p.id, p.transaction_id)
            for p in by_payee[t.account_id, t.merchant]
            if p.amount >= -t.amount and 0 <= t.day - p.day <= 60
        ]
        if candidates:
            roles[t.transaction_id] = ("refund", max(candidates)[-1])
            refund_totals[max(candidates)[-1]] -= t.amount

    for t in posted:
        role, matched_id = roles.get(
            t.transaction_id, ("spend" if t.amount > 0 else "other", None)
        )
        net_spend = (
            max(t.amount - refund_totals[t.transaction_id], 0) if role == "spend" else 0
        )
        yield t.transaction_id, t.user_id, t.date, t.amount, role, matched_id, net_spend


def test_roles_are_assigned_in_precedence_order(spark, tables, out):
    item_ids = {"old": "i1", "new": "i2", "partner": "i3"}
    folder = tables(
        bank_links=[link("i1", "1"), link("i2", "1"), link("i3", "2")],
        bank_accounts=[
            *(account(a, i, mask="0042") for a, i in item_ids.items()),
            account("savings"),
        ],
        bank_transactions=[
            *(
                txn(f"{a} {amount}", amount, 0, a)
                for a in reversed(item_ids)
                for amount in (10, 20, 500)
            ),
            txn("saved", -500, 3, "savings"),
            txn("too large", -500, 9, "old"),
            txn("back 1", -15, 10, "old"),
            txn("back 2", -15, 60, "old"),
            txn("too late", -10, 61, "old"),
            txn("part", "-0.0001", 9, "partner"),
            txn("of a repeat", -10, 9, "new"),
            txn("pending", 7, 0, "old", pending=True),
            txn("ownerless", 7, 0, "unknown"),
        ],
    )
    assert rows(
        publish_adjusted_ledger(spark, folder, out),
        *("transaction_id", "role", "matched_id", "net_spend"),
    ) == [
        ("back 1", "refund", "old 20", 0),
        ("back 2", "refund", "old 20", 0),
        ("new 10", "repeat", None, 0),
        ("new 20", "repeat", None, 0),
        ("new 500", "repeat", None, 0),
        ("of a repeat", "other", None, 0),
        ("old 10", "spend", None, 10),
        ("old 20", "spend", None, 0),
        ("old 500", "transfer", "saved", 0),
        ("part", "refund", "partner 500", 0),
        ("partner 10", "spend", None, 10),
        ("partner 20", "spend", None, 20),
        ("partner 500", "spend", None, money("499.9999")),
        ("saved", "transfer", "old 500", 0),
        ("too large", "other", None, 0),
        ("too late", "other", None, 0),
    ]
    assert publish_adjusted_ledger(spark, tables(), out).isEmpty()
    assert set(open_ledger(spark, out).published) == {"adjusted_ledger"}


@pytest.mark.parametrize("ledger", ["sample", "awkward"])
def test_adjusted_ledger_matches_reference(spark, spread_spark, sample, tables, ledger):
    session = spark if ledger == "sample" else spread_spark
    folder = (
        sample if ledger == "sample" else tables(**generate_edge_case_tables(seed=2))
    )
    assert rows(publish_adjusted_ledger(session, folder)) == sort_rows(
        reference_adjusted_spend(folder)
    )
