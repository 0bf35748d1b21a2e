"""Boundary-case tests for reports and audits, with hand-calculated expected results."""

from datetime import date, datetime, timedelta

from ledgerloom.jobs import history, marts, migration, recovery, views
from ledgerloom.plans import (
    budgets,
    checks,
    connections,
    dashboard,
    estimates,
    feed_audits,
    identity,
    listings,
    matching,
    trends,
    wealth,
)
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import (
    NOON,
    account,
    cursor,
    day,
    make_dump_lines,
    make_base_tables,
    link,
    money,
    page,
    profile,
    request,
    response,
    txn,
    user,
)


def rule(user_id, merchant, category):
    return {"user_id": user_id, "merchant": merchant, "category": category}


def budget(target, category="Uncategorized"):
    return {"user_id": "1", "category": category, "target": money(target)}


def payments(*amounts_and_days, **fields):
    return [
        txn(f"{fields}{n}", *args, **fields) for n, args in enumerate(amounts_and_days)
    ]


def test_overspend_alert_requires_spend_strictly_above_target(spark, tables):
    txns = payments((10, -1), (4, 0), (6, 1), ("0.0001", 2), ("2.005", 9))
    input_dir = tables(
        **make_base_tables(), budgets=[budget(10)], bank_transactions=txns
    )
    assert rows(budgets.budget_overspend_alerts(spark, input_dir)) == [
        ("1", "Uncategorized", "2026-05", 10, day(2), 10, money("12.01"))
    ]


def test_missing_month_is_zero_filled_and_next_ratio_is_null(spark, tables):
    input_dir = tables(
        **make_base_tables(), bank_transactions=payments((8, -31), (2, 0), (3, 31))
    )
    changes_df = budgets.category_month_over_month(spark, input_dir).drop(
        "user_id", "category"
    )
    assert rows(changes_df) == [
        ("2026-03", 8, None, None),
        ("2026-04", 0, -8, -1),
        ("2026-05", 2, 2, None),
        ("2026-06", 3, 1, 0.5),
    ]


def test_merchants_without_user_rule_get_most_common_category(spark, tables):
    txns = [txn(name, amount, name=name) for amount, name in enumerate("ABCDEFG", 1)]
    input_dir = tables(
        **make_base_tables(),
        budgets=[budget(1)],
        bank_transactions=[*txns, txn("no budget", account_id="a3")],
        category_rules=[
            rule("1", "G", "Own"),
            rule("2", "F", "food"),
            rule("3", "F", "Food"),
        ],
    )
    merchants_df = budgets.uncategorized_merchants(spark, input_dir)
    assert collect_as_dict(merchants_df, "position", "merchant") == dict(
        enumerate("FEDCB", 1)
    )
    assert rows(merchants_df.dropna(), "merchant", "common_category") == [("F", "Food")]


def test_cash_flow_rounds_each_direction_and_ratio_requires_positive_income(
    spark, tables
):
    txns = payments(("50.004", -1), ("-20.005", -1), (0, 0), (5, 0, "a3"))
    input_dir = tables(
        **make_base_tables(),
        user_profiles=[
            profile("1", monthly_income=money(200)),
            profile("2", monthly_income=money(0)),
        ],
        bank_transactions=[*txns, txn("held", 99, 40, pending=True)],
    )
    assert rows(wealth.monthly_cash_flow(spark, input_dir)) == [
        ("1", "2026-04", money("20.01"), 50, money("-29.99"), money("-29.99"), 0.25),
        ("1", "2026-05", 0, 0, 0, money("-29.99"), 0),
        ("2", "2026-05", 0, 5, -5, -5, None),
    ]


def test_net_worth_and_goal_progress_are_derived_from_balances(spark, tables):
    def make_account(account_id, account_type, subtype, balance, currency="USD"):
        details = {"current_balance": money(balance), "iso_currency_code": currency}
        return account(account_id, type=account_type, subtype=subtype, **details)

    def make_goal_profile(user_id, savings, due_date, debt):
        amounts = {
            "savings_goal_amount": money(savings),
            "debt_payoff_goal": money(debt),
        }
        return profile(user_id, savings_goal_date=due_date, **amounts)

    input_dir = tables(
        bank_links=[link("i1", "1")],
        bank_accounts=[
            make_account("overdrawn", "depository", None, -10),
            make_account("nest", "depository", "savings", 100),
            make_account("card", "credit", None, 30),
            make_account("blank", "loan", None, None, None),
        ],
        user_profiles=[
            make_goal_profile("1", 150, day(41), 60),
            make_goal_profile("2", 5, day(31), 0),
            profile("3"),
        ],
    )
    assert rows(wealth.net_worth(spark, input_dir)) == [
        ("1", "USD", 90, 30, 60, 3, 0),
        ("1", "unknown", 0, 0, 0, 1, 1),
    ]
    assert rows(wealth.goal_progress(spark, input_dir)) == [
        ("1", 100, 30, 50, 10, 5, 0.5),
        ("2", 0, 0, 5, 0, None, None),
    ]
    ranking = collect_as_dict(
        dashboard.account_balances(spark, input_dir), "position", "account_id"
    )
    assert ranking == {1: "card", 2: "nest", 3: "overdrawn", 4: "blank"}


def test_balance_is_forward_filled_until_next_observation(spark, tables):
    responses = [
        response(1, balances={"a1": 5}),
        response(2, balances={"a1": 7}, fetched_at=NOON + timedelta(days=1)),
        response(3, balances={"a1": 99}, error_code="RATE_LIMIT"),
        response(4, balances={"a1": 4}),
        response(5, balances={"a1": None}),
    ]
    history_df = wealth.daily_balance_history(
        spark, tables(**make_base_tables(), account_responses=responses)
    )
    assert rows(history_df, "date", "balance", "age_days", "balance_change") == [
        (day(1), 7, 0, None),
        (day(2), 7, 1, 0),
        (day(3), 7, 2, 0),
        (day(4), 4, 0, -3),
    ]


def test_rolling_windows_include_6_and_29_preceding_days(spark, tables):
    txns = payments((1, -24), (2, -23), (4, -1), (8, 0), (16, 6))
    actual = rows(
        trends.rolling_spend(
            spark, tables(**make_base_tables(), bank_transactions=txns)
        )
    )
    assert actual[-1] == ("1", day(6), 16, 24, 30, 24)


def test_leaderboard_keeps_top_100_but_computes_shares_over_all_merchants(
    spark, tables
):
    txns = [txn(f"t{n}", name=f"M{n:03d}") for n in range(100)]
    txns += payments((50, 0), (25, 1, "a2"), (25, 2, "a3"), (7, 3, "unknown"))
    actual = rows(
        trends.merchant_leaderboard(
            spark, tables(**make_base_tables(), bank_transactions=txns)
        )
    )
    assert actual[0] == ("2026-05", 1, "Shop", 100, 3, 2, 0.5)
    assert actual[-1] == ("2026-05", 100, "M098", 1, 1, 1, 0.005)


def test_recurring_payment_requires_75_percent_of_amounts_and_intervals_in_tolerance(
    spark, tables
):
    txns = payments((8, 0), (10, 6), (12, 14), (50, 21), name="Amounts just fit")
    txns += payments((8, 0), (10, 6), ("12.01", 14), (50, 21), name="Amounts just miss")
    txns += payments(
        *((9, offset) for offset in (0, 27, 60, 90, 91)), name="Gaps just fit"
    )
    txns += payments(
        *((9, offset) for offset in (0, 26, 60, 90, 120)), name="Gaps just miss"
    )
    txns += payments((9, 0), (9, 7), (9, 14), name="Too few")
    recurring_df = trends.recurring_payments(
        spark, tables(**make_base_tables(), bank_transactions=txns)
    )
    assert rows(recurring_df) == [
        ("1", "Amounts just fit", "weekly", 4, 10, day(0), day(21), day(28)),
        ("1", "Gaps just fit", "monthly", 5, 9, day(0), day(91), day(121)),
    ]


def test_orphans_are_found_at_every_level(spark, tables):
    input_dir = tables(
        bank_links=[link("i1", "gone")],
        bank_accounts=[account("a1"), account("a2", "lost"), account("a3", "lost")],
        bank_transactions=payments((1, 0), (2, 0, "a2"), (-9, 0, "a3"), (4, 0, "none")),
        sync_state=[cursor("lost", "c", 1)],
        user_profiles=[profile("gone")],
    )
    assert rows(checks.orphan_audit(spark, input_dir)) == [
        ("bank_accounts", "lost", 2, 2, 2),
        ("bank_links", "gone", 1, 1, 1),
        ("bank_transactions", "none", 1, 1, 4),
        ("sync_state", "lost", 1, 0, 0),
        ("user_profiles", "gone", 1, 0, 0),
    ]


def test_dashboard_check_uses_inclusive_week_bounds(spark, tables):
    txns = payments(
        (1, -6), ("2.005", -5), ("3.005", 1), (4, 2), (-5, 9), (6, 1, "unknown")
    )
    input_dir = tables(**make_base_tables(), bank_transactions=txns)
    assert rows(checks.check_dashboard_data(spark, input_dir).drop("user_id")) == [
        ("last_days", 1, "2026-04-25", 1, 1),
        ("last_days", 2, "2026-04-26", money("2.01"), 1),
        ("last_days", 3, "2026-05-02", money("3.01"), 1),
        ("last_days", 4, "2026-05-03", 4, 1),
        ("period_day", 1, "2026-04-26", money("2.01"), 1),
        ("period_day", 2, "2026-05-02", money("3.01"), 1),
        ("period_total", 1, None, money("5.02"), 2),
        ("summary", 1, "2026-05-10", money("10.01"), 5),
        ("top_merchants", 1, "Shop", money("10.01"), 4),
    ]
    assert rows(marts.check_database_status(spark, input_dir)) == [
        (3, 2, 6, day(-6), day(9), 3, 2)
    ]


def test_read_pages_are_reconciled_and_unread_pages_restate_spend(spark, tables):
    read_page = page(
        1,
        added=[txn("same"), txn("lost", 2), txn("off", 3), txn("moved", 9)],
        removed=["stale"],
    )
    unread_page = page(2, modified=[txn("moved", 5, -1), txn(None)])
    input_dir = tables(
        **make_base_tables(),
        bank_transactions=[txn(txn_id) for txn_id in ("same", "off", "stale", "moved")],
        sync_state=[cursor("i1", "c1", 1), cursor("i2", "", 7)],
        feed_pages=[
            read_page,
            unread_page,
            unread_page,
            page(3, removed=["same"], error_code="RATE_LIMIT"),
        ],
    )
    findings_df = feed_audits.reconcile_ledger_with_feed(spark, input_dir)
    assert rows(
        findings_df, "transaction_id", "finding", "feed_amount", "ledger_amount"
    ) == [
        ("lost", "missing", 2, None),
        ("off", "different", 3, 1),
        ("stale", "not_removed", None, 1),
    ]
    assert rows(feed_audits.monthly_spend_restatement(spark, input_dir)) == [
        ("1", "2026-04", 0, 5, 5, 0, 1),
        ("1", "2026-05", 4, 3, -1, 4, 3),
    ]
    assert rows(connections.sync_backlog(spark, input_dir)) == [
        ("i1", "1", "c1", 1, False, 2, 2, unread_page["fetched_at"]),
        ("i2", "2", "", 7, True, 0, 0, None),
    ]


def test_migration_conflicts_use_exact_comparison_with_first_dump_line(spark, tables):
    base_record = {
        "transaction_id": "t1",
        "account_id": "a1",
        "name": "Shop",
        "date": "2026-05-01",
    }
    first_record = {
        **base_record,
        "amount": "1.00004",
        "pending": 1,
        "merchant_name": "",
    }
    lines = make_dump_lines(
        *(
            ("bank_transactions", r)
            for r in (first_record, {**base_record, "amount": 9, "pending": 0})
        )
    )
    conflicts_df = migration.migration_conflicts(
        spark, tables(bank_transactions=[txn("t1")], legacy_rows=lines)
    )
    assert rows(conflicts_df) == [
        ("t1", "merchant_name", 1, 1, 1),
        ("t1", "pending", 1, 1, 1),
    ]


def test_user_migration_assigns_first_matching_outcome(spark, tables):
    # Synthetic user records.
    cases = [
        ({"user_id": 7, "email": "a", "created_at": "2026-02-30 00:00:00"}, "invalid"),
        ({"user_id": 7, "email": "1@mail.example"}, "email_exists"),
        ({"user_id": 7, "email": "a"}, "inserted"),
        ({"user_id": 7, "email": "A"}, "id_clash"),
        ({"user_id": 8, "email": "A"}, "email_exists"),
    ]
    input_dir = tables(
        **make_base_tables(),
        legacy_rows=make_dump_lines(*(("app_users", r) for r, _ in cases)),
    )
    outcomes = collect_as_dict(
        migration.migrate_users(spark, input_dir), "line_id", "outcome"
    )
    assert list(outcomes.values()) == [outcome for _, outcome in cases]


def test_duplicate_charges_match_on_account_date_merchant_and_amount(spark, tables):
    duplicates = [
        txn("late", 5, id=90),
        txn("first", 5),
        txn("named", 5, name="x", merchant_name="Shop"),
    ]
    non_duplicates = [
        *payments(("5.0001", 0), (5, 1), (5, 0, "a2")),
        txn("held", 5, pending=True),
    ]
    result_df = matching.duplicate_charges(
        spark,
        tables(**make_base_tables(), bank_transactions=duplicates + non_duplicates),
    )
    assert rows(
        result_df, "transaction_id", "original_transaction_id", "group_size"
    ) == [
        ("late", "first", 3),
        ("named", "first", 3),
    ]


def test_aliases_link_transitively_via_descriptions_with_at_most_five_merchants(
    spark, tables
):
    merchants_by_desc = {"five": "ABCDE", "bridge": "EF ", "six": "FGHIJK"}
    txns = [
        txn(f"{desc}{m}", name=desc, merchant_name=m)
        for desc, names in merchants_by_desc.items()
        for m in names
    ]
    groups_df = identity.merchant_alias_groups(spark, tables(bank_transactions=txns))
    assert collect_as_dict(groups_df, "merchant_name", "canonical_name") == dict(
        zip("ABCDEFGHIJK", "EEEEEEGHIJK")
    )


def test_connection_health_uses_latest_response_per_link(spark, tables):
    links = [link("i1", "1"), link("locked", "1"), link("silent", "1"), link("i2", "2")]
    responses = [
        response(1, error_code="X"),
        response(2),
        response(1, "i2"),
        response(1, "locked"),
    ]
    responses.append(response(2, "locked", error_code="400 ITEM_LOGIN_REQUIRED"))
    input_dir = tables(
        **{**make_base_tables(), "bank_links": links}, account_responses=responses
    )
    assert rows(connections.user_connection_health(spark, input_dir)) == [
        ("1", True, 3, 1, 1, "partial"),
        ("2", True, 1, 1, 0, "all"),
        ("3", False, 0, 0, 0, "none"),
    ]


def test_arrival_delay_deduplicates_pages(spark, tables):
    feed_page = page(
        1,
        added=[txn(None, on=-delay) for delay in range(1, 101)],
        modified=[txn("t", on=2)],
    )
    assert rows(
        estimates.approx_arrival_delay(spark, tables(feed_pages=[feed_page, feed_page]))
    ) == [
        ("2026-05", "added", 100, 50, 95, 99, 100),
        ("2026-05", "modified", 1, -2, -2, -2, -2),
    ]


def test_resumed_sync_replays_one_page_and_misses_late_arriving_page(spark, tables):
    arrival_times = {
        1: datetime(2026, 5, 22),
        2: NOON,
        3: datetime(2026, 5, 26),
        4: datetime(2026, 5, 27),
    }
    pages = [
        page(n, added=[txn(f"t{n}", n)], landed_at=ts)
        for n, ts in arrival_times.items()
    ]
    result_df = recovery.resume_interrupted_sync(
        spark, tables(**make_base_tables(), feed_pages=pages)
    )
    assert rows(result_df) == [
        ("i1", "c4", 4, 1, 1, 3, 9),
        ("i2", None, None, 0, 0, 0, 0),
    ]


def test_each_view_applies_its_own_filters_and_limit(spread_spark, tables):
    txns = [
        txn("t1", 1, 0, name="A"),
        txn("t2", 2, 1, name="B"),
        txn("t3", 4, 2, name="C", pending=True),
    ]
    cases = [
        (None, "BA"),
        ({"include_pending": "TRUE", "max_rows": 2}, "CB"),
        ({"max_rows": 0}, "B"),
        ({"start_date": "", "end_date": "2026-05-01"}, "A"),
        ({"merchants": ["A", "A", "b"]}, "A"),
        ({"start_date": "2026-5-1"}, ""),
        *(({"max_rows": limit}, "BA") for limit in range(90, 110)),
    ]
    requests = [
        request(n, "report", "1", view_args=args) for n, (args, _) in enumerate(cases)
    ]
    input_dir = tables(
        **make_base_tables(), bank_transactions=txns, user_requests=requests
    )
    actual = rows(
        views.custom_view_reports(spread_spark, input_dir),
        "request_id",
        "position",
        "merchant",
    )
    assert actual == [
        (n, *row) for n, (_, names) in enumerate(cases) for row in enumerate(names, 1)
    ]


def test_version_history_and_as_of_ledger_are_rebuilt_from_feed_only(spark, tables):
    first_page = page(1, added=[txn("t1", 5)], modified=[txn("t1", 7, -1)])
    second_page = page(2, removed=["t1"], landed_at=datetime(2026, 5, 3))
    input_dir = tables(feed_pages=[second_page, first_page, first_page])
    versions_df = history.transaction_history(spark, input_dir)
    assert rows(versions_df, "version", "op", "valid_to", "amount_change") == [
        (1, "added", first_page["fetched_at"], None),
        (2, "modified", second_page["fetched_at"], 2),
        (3, "removed", None, None),
    ]
    snapshot_df = history.rebuild_ledger_as_of(spark, input_dir)
    assert rows(snapshot_df, "page_seq", "amount", "date") == [
        (1, 7, date(2026, 4, 30))
    ]


def test_listings_match_ids_and_emails_exactly_and_include_orphans(spark, tables):
    input_dir = tables(
        app_users=[user("1", "Ann@mail.example"), user("01"), user("3")],
        bank_links=[
            link("i1", "1"),
            link("i2", "1"),
            link("i3", "01"),
            link("stray", "9"),
        ],
        bank_transactions=[txn("ownerless", account_id="unknown")],
    )
    assert rows(listings.list_items(spark, input_dir, [1, 9])) == [
        ("1", "i1", 1),
        ("1", "i2", 2),
        ("9", "stray", 4),
    ]
    assert rows(listings.list_users(spark, input_dir, [1, 9])) == [
        ("1", "Ann@mail.example", NOON)
    ]
    by_email_df = listings.list_users(
        spark, input_dir, emails=["ann@mail.example", "3@mail.example"]
    )
    assert rows(by_email_df, "user_id") == [("3",)]
    assert rows(connections.user_link_status(spark, input_dir)) == [
        ("01", "linked", 1),
        ("1", "linked", 2),
        ("3", "no_items", 0),
    ]
    row_counts = collect_as_dict(
        checks.table_census(spark, input_dir), "table_name", "row_count"
    )
    assert row_counts == {"app_users": 3, "bank_links": 4, "bank_transactions": 1}


def test_sync_counts_include_invalid_entries_but_skip_duplicate_read_and_failed_pages(
    spark, tables
):
    unread_page = page(2, added=[txn("a"), txn("a"), None], removed=[None])
    input_dir = tables(
        **make_base_tables(),
        sync_state=[cursor("i1", "c1", 1), cursor("i2", "", 5)],
        feed_pages=[
            page(1, added=[txn("read")]),
            unread_page,
            unread_page,
            page(3, modified=[txn("failed")], error_code="RATE_LIMIT"),
            page(1, "i2", modified=[txn("after a reset")]),
            page(1, "unknown", added=[txn("unlinked")]),
        ],
    )
    assert rows(connections.sync_counts(spark, input_dir)) == [
        ("1", 3, 0, 1),
        ("2", 0, 1, 0),
    ]
