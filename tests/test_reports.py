"""Test reports on handcrafted ledgers, covering arguments that the SQL specs leave at default."""

import random
from datetime import date
from fractions import Fraction
from statistics import mean, pvariance

import pytest

from ledgerloom import Scope, open_ledger
from ledgerloom.plans import budgets, checks, dashboard, listings, trends
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import day, make_base_tables, money, profile, txn, write_tables

FIRST_USER_SCOPE = Scope(users=[1])


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        **make_base_tables(),
        bank_transactions=[
            txn("t1", "8.75", -1, merchant_name="Cafe"),
            txn("t2", "10", 0, name="Cafe", merchant_name=""),
            txn("t3", "18.75", 0, "a2", name="Books"),
            txn("t4", "24.10", 1, "a2", merchant_name="Deli", pending=True),
            txn("t5", "-5", 2, merchant_name="Cafe"),
            txn("t6", "0", 2, merchant_name="Cafe"),
            txn("t7", "99.99", 0, "a3", merchant_name="Cafe"),
            txn("t8", "50", 3, "unknown", merchant_name="Cafe"),
        ],
        user_profiles=[profile("2", first_name="Bo"), profile("gone")],
        category_rules=[
            {"user_id": "1", "merchant": name, "category": "Food"}
            for name in ("Cafe", "Deli")
        ],
        budgets=[
            {"user_id": user, "category": "Food", "target": money(20)} for user in "12"
        ],
    )


def test_summary_counts_all_rows_but_sums_only_outflows(spark, ledger):
    assert rows(dashboard.dashboard_summary(spark, ledger, users=["1", "3", "9"])) == [
        ("1", 2, 6, money("37.50"), money("24.10"), day(2)),
        ("3", 0, 0, 0, 0, None),
    ]


def test_pending_rows_are_included_only_when_requested(spark, ledger):
    april_row = ("1", "2026-04", money("8.75"), 1)
    assert rows(dashboard.spend_by_month(spark, ledger, FIRST_USER_SCOPE)) == [
        april_row,
        ("1", "2026-05", money("28.75"), 2),
    ]
    assert rows(
        dashboard.spend_by_month(spark, ledger, Scope([1], include_pending=True))
    ) == [
        april_row,
        ("1", "2026-05", money("52.85"), 3),
    ]


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2026-05-01", "2026-05-01", [0]),
        ("", date(2026, 4, 30), [-1]),
        (None, "", [-1, 0]),
    ],
)
def test_date_bounds_are_inclusive_and_optional(spark, ledger, start, end, days):
    result_df = dashboard.spend_by_day(
        spark, ledger, Scope([1], start_date=start, end_date=end)
    )
    assert rows(result_df, "date") == [(day(offset),) for offset in days]


def test_scope_accepts_user_dataframe_and_merchant_list(spark, ledger):
    scope = Scope(
        spark.sql("SELECT explode(array(2, 2, 1)) AS user_id"),
        merchants=["Cafe", "deli"],
    )
    assert rows(dashboard.spend_by_merchant(spark, ledger, scope)) == [
        ("1", "Cafe", money("18.75"), 2, 1),
        ("2", "Cafe", money("99.99"), 1, 1),
    ]
    assert rows(dashboard.spend_by_month(spark, ledger, Scope(users=[]))) == []


@pytest.mark.parametrize(
    ("report", "limit", "expected"),
    [
        (dashboard.top_merchants, 0, {1: "Cafe", 2: "Books"}),
        (dashboard.top_merchants, -2, {1: "Cafe"}),
        (dashboard.spend_by_merchant, 0, {1: "Cafe"}),
    ],
)
def test_equal_totals_are_ranked_by_count(spark, ledger, report, limit, expected):
    assert (
        collect_as_dict(
            report(spark, ledger, FIRST_USER_SCOPE, limit), "position", "merchant"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (0, {"$0-$9": 1, "$10-$19": 2}),
        (-1, {"$8-$8": 1, "$10-$10": 1, "$18-$18": 1}),
        (25, {"$0-$24": 3}),
    ],
)
def test_bucket_sizes(spark, ledger, size, expected):
    result_df = dashboard.spend_by_amount_bucket(spark, ledger, FIRST_USER_SCOPE, size)
    assert collect_as_dict(result_df, "bucket_label", "transaction_count") == expected


def test_recent_transactions_span_accounts_and_break_ties_by_insertion_order(
    spark, ledger
):
    result_df = dashboard.recent_transactions(spark, ledger, ["1"], limit=3)
    assert collect_as_dict(result_df, "position", "transaction_id") == {
        1: "t6",
        2: "t5",
        3: "t4",
    }


def test_budget_progress_for_custom_period(spark, ledger):
    may_scope = Scope(include_pending=True, start_date="2026-05-01")
    assert rows(budgets.budget_progress(spark, ledger, may_scope)) == [
        (
            "1",
            "Food",
            20,
            money("34.10"),
            2,
            money("-14.10"),
            pytest.approx(1.705),
            True,
        ),
        ("2", "Food", 20, 0, 0, 20, 0.0, False),
    ]


def test_user_filter_preserves_budget_month(spark, ledger):
    april_df = budgets.budget_progress(spark, ledger, FIRST_USER_SCOPE)
    may_df = budgets.budget_progress(
        spark, ledger, FIRST_USER_SCOPE, month="2026-05-20"
    )
    assert rows(april_df, "total_spend") + rows(may_df, "total_spend") == [
        (money("8.75"),),
        (10,),
    ]


def test_coverage_counts_rows_without_an_owner(spark, ledger):
    result_df = checks.check_transaction_coverage(
        spark, ledger, day(5), day(6), day(0), recent_days=1
    )
    assert rows(result_df) == [
        ("overall", day(-1), day(3), 8),
        ("range_total", day(5), day(6), 0),
        ("recent_day", day(3), day(3), 1),
    ]


def test_period_total_sums_rounded_daily_totals(spark, tables):
    folder = tables(
        **make_base_tables(),
        bank_transactions=[txn("t1", "0.005"), txn("t2", "0.005", 1)],
    )
    assert rows(checks.period_spend_total(spark, folder)) == [("1", money("0.02"), 2)]
    assert rows(dashboard.spend_by_month(spark, folder), "total_spend") == [
        (money("0.01"),)
    ]


def test_users_are_filtered_by_id_or_exact_email(spark, ledger):
    by_email_df = listings.users_with_profiles(
        spark, ledger, emails=["2@mail.example", "1@MAIL.example"]
    )
    assert rows(by_email_df, "user_id", "has_profile", "first_name") == [
        ("2", True, "Bo")
    ]
    by_id_df = listings.users_with_profiles(spark, ledger, users=[3, "gone"])
    assert rows(by_id_df, "user_id", "has_profile", "preferred_currency") == [
        ("3", False, None)
    ]


def test_sql_parameter_binding_prevents_injection(spark, ledger):
    query = "SELECT count(*) FROM bank_transactions WHERE merchant_name = :name"
    assert rows(listings.ledger_sql(spark, ledger, query, {"name": "Cafe"})) == [(5,)]
    assert rows(
        listings.ledger_sql(spark, ledger, query, {"name": "x' OR 'a' = 'a"})
    ) == [(0,)]


def test_custom_dataframe_can_override_table(spark, ledger):
    base_ledger = open_ledger(spark, ledger)
    filtered_ledger = base_ledger.using(
        bank_transactions=base_ledger["bank_transactions"].filter("amount < 9")
    )
    assert rows(dashboard.spend_by_month(spark, filtered_ledger)) == [
        ("1", "2026-04", money("8.75"), 1)
    ]


@pytest.mark.parametrize(
    ("history", "threshold"),
    [
        (["0.1"] * 20, "0.1"),
        (["0.1", "0.3"] * 10, "0.5"),
        (["9999999999.9998"] * 20, "9999999999.9998"),
        (["10000000000000.0001", "30000000000000.0003"] * 10, "50000000000000.0005"),
    ],
)
def test_unusual_spend_is_exact_at_the_threshold(spark, tables, history, threshold):
    prior_txns = [
        txn(f"h{n}", amount, -90 if n else -1) for n, amount in enumerate(history)
    ]
    payments = [txn("at", threshold), txn("above", money(threshold) + money("0.0001"))]
    folder = tables(
        **make_base_tables(),
        bank_transactions=[*prior_txns, txn("old", 5000, -91), *payments],
    )
    result_df = trends.unusual_spend_alerts(spark, folder)
    assert rows(result_df, "transaction_id", "history_count") == [("above", 20)]


@pytest.mark.parametrize("largest", ["900.0001", "99999999999999.9999"])
def test_unusual_spend_matches_exact_fraction_arithmetic(spark, tables, largest):
    rng = random.Random(1)
    amounts = [largest] + ["0.0001", "7.5", "12"] * 3
    txns = [
        txn(f"t{n:04}", rng.choice(amounts), -rng.randrange(4000)) for n in range(1500)
    ]
    expected = []
    for row in txns:
        history = [
            Fraction(r["amount"])
            for r in txns
            if 1 <= (row["date"] - r["date"]).days <= 90
        ]
        if len(history) >= 20:
            deviation = Fraction(row["amount"]) - mean(history)
            variance = pvariance(history)
            if deviation > 0 and deviation**2 > 9 * variance:
                threshold = pytest.approx(mean(history) + 3 * variance**0.5, rel=1e-9)
                expected.append((row["transaction_id"], threshold))
    result_df = trends.unusual_spend_alerts(
        spark, tables(**make_base_tables(), bank_transactions=txns)
    )
    assert rows(result_df, "transaction_id", "threshold") == expected
