"""Tests that the ML models beat simple baselines on held-out data without data leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from ledgerloom import open_ledger
from ledgerloom.models.anomalies import transaction_anomaly_scores
from ledgerloom.models.categories import suggest_categories
from ledgerloom.models.forecast import forecast_monthly_spend
from ledgerloom.models.merchants import infer_merchant_names
from ledgerloom.models.segments import SHARE_COLUMNS, user_spend_segments
from ledgerloom.spec import prepend_shared_ctes
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_as_dict, query_rows, rows
from tests.support.rows import make_base_tables, txn

# Reference SQL for the leading output columns of each model that can be checked exactly.
EXACT_MATCH_SQL = {
    suggest_categories: """
        SELECT merchant FROM category_rules
        UNION SELECT coalesce(nullif(merchant_name, ''), name) FROM bank_transactions""",
    infer_merchant_names: """
        SELECT transaction_id, if(merchant_name <> '', 'test', 'missing'), nullif(merchant_name, '')
        FROM bank_transactions WHERE (merchant_name <> '' AND date < '2026-05-01') IS NOT TRUE""",
    forecast_monthly_spend: """
        SELECT user_id, round(sum(if(month = '2026-03', amount, 0)), 2),
               round(sum(if(month = '2026-04', amount, 0)), 2)
        FROM spend GROUP BY user_id HAVING min(month) < '2026-04'""",
    user_spend_segments: """
        SELECT user_id, count(*) FILTER (amount < 10) / count(*),
               count(*) FILTER (amount >= 10 AND amount < 25) / count(*),
               count(*) FILTER (amount >= 25 AND amount < 50) / count(*),
               count(*) FILTER (amount >= 50 AND amount < 100) / count(*),
               count(*) FILTER (amount >= 100) / count(*)
        FROM spend GROUP BY user_id""",
    transaction_anomaly_scores: "SELECT transaction_id, user_id, date, merchant, amount FROM spend",
}


def override_ledger_column(spark, folder, table, column, sql_expr):
    ledger = open_ledger(spark, folder)
    return ledger.using(**{table: ledger[table].withColumn(column, expr(sql_expr))})


@pytest.mark.parametrize("model", EXACT_MATCH_SQL, ids=lambda model: model.__name__)
def test_models_match_reference_sql_on_edge_case_and_empty_ledgers(
    spark, tables, model
):
    for folder in (tables(**generate_edge_case_tables(seed=8)), tables()):
        expected = query_rows(folder, prepend_shared_ctes(EXACT_MATCH_SQL[model]))
        for actual_row, expected_row in zip(
            rows(model(spark, folder)), expected, strict=True
        ):
            assert actual_row[: len(expected_row)] == expected_row


def test_category_suggestions_beat_majority_baseline_without_label_leakage(
    spark, sample
):
    suggestions_df = suggest_categories(spark, sample)
    predictions = suggestions_df.collect()
    train_label_counts = Counter(
        row.label for row in predictions if row.split == "train"
    )
    assert all(
        row.suggested_category in train_label_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    held_out = [row for row in predictions if row.split == "test"]
    accuracy = np.mean([row.suggested_category == row.label for row in held_out])
    baseline = np.mean(
        [row.label == train_label_counts.most_common(1)[0][0] for row in held_out]
    )
    assert len(held_out) >= 50 and accuracy >= baseline + 0.25

    mask_expr = "IF(crc32(merchant) % 5 = 0, 'spoiled', category)"
    rerun_df = suggest_categories(
        spark,
        override_ledger_column(spark, sample, "category_rules", "category", mask_expr),
    )
    assert rows(rerun_df.drop("label")) == rows(suggestions_df.drop("label"))


def test_token_shared_with_labeled_merchants_determines_category(spark, tables):
    category_by_token = {"Fuel": "Transport", "Café": "Coffee", "商店": "Groceries"}
    rules = [
        {"user_id": "1", "merchant": f"{prefix} {token}", "category": category}
        for token, category in category_by_token.items()
        for prefix in "ABCDEFGH"
    ]
    expected = {
        "POS NEW FUEL #12": "transport",
        "new cafe": "coffee",
        "Z 商店\n": "groceries",
    }
    edge_case_names = ["", " ", "fuel " * 3000]
    transactions = [
        txn(f"t{n}", name=name) for n, name in enumerate([*expected, *edge_case_names])
    ]
    result_df = suggest_categories(
        spark, tables(category_rules=rules, bank_transactions=transactions)
    )
    suggested = collect_as_dict(result_df, "merchant", "suggested_category")
    assert expected.items() <= suggested.items() and None not in suggested.values()


def test_infers_merchant_from_unseen_description(spark, tables):
    merchants = ["José's Garden", "Northside Fuel", "Harbour Books", "Corner Pantry"]
    labeled = [
        txn(name, on=-9, name=f"CARD PURCHASE {name}", merchant_name=name)
        for name in merchants
    ]
    expected = {
        "TAP *JOSESGARDEN #41": "José's Garden",
        "CARD PURCHASE NORTHSIDE FU": "Northside Fuel",
        "memo " * 2000 + "harbour books": "Harbour Books",
        "CARD PURCHASE 123": None,
        "": None,
    }
    unlabeled = [txn(name, name=name) for name in expected]
    result_df = infer_merchant_names(
        spark, tables(bank_transactions=labeled + unlabeled)
    )
    assert collect_as_dict(result_df, "transaction_id", "inferred_merchant") == expected


def test_suggests_no_category_without_rules(spark, tables):
    result_df = suggest_categories(spark, tables(bank_transactions=[txn("t1")]))
    assert rows(result_df) == [("Shop", "unlabeled", None, None, None)]


def test_merchant_inference_beats_exact_match_baseline_without_label_leakage(
    spark, sample
):
    held_out = query_rows(
        sample,
        """SELECT transaction_id, merchant_name,
                  (SELECT merchant_name FROM bank_transactions e
                   WHERE e.name = t.name AND e.date < '2026-05-01' AND e.merchant_name <> ''
                   GROUP BY ALL ORDER BY count(*) DESC, merchant_name LIMIT 1)
           FROM bank_transactions t WHERE date >= '2026-05-01' AND merchant_name <> ''""",
    )
    predictions = collect_as_dict(
        infer_merchant_names(spark, sample), "transaction_id", "inferred_merchant"
    )
    accuracy = np.mean([predictions[key] == actual for key, actual, _ in held_out])
    assert accuracy > np.mean(
        [exact_match == actual for _, actual, exact_match in held_out]
    )
    unseen_correct = [
        predictions[key] == actual
        for key, actual, exact_match in held_out
        if exact_match is None
    ]
    assert len(unseen_correct) >= 50 and np.mean(unseen_correct) >= 0.7

    mask_expr = "IF(date >= '2026-05-01', 'spoiled', merchant_name)"
    ledger = override_ledger_column(
        spark, sample, "bank_transactions", "merchant_name", mask_expr
    )
    rerun_df = infer_merchant_names(spark, ledger)
    assert (
        collect_as_dict(rerun_df, "transaction_id", "inferred_merchant") == predictions
    )


def test_forecast_beats_previous_month_baseline_without_lookahead(spark, sample):
    forecasts = forecast_monthly_spend(spark, sample).collect()
    mae = np.mean([abs(row.forecast - float(row.actual_spend)) for row in forecasts])
    assert mae < np.mean(
        [float(abs(row.previous_spend - row.actual_spend)) for row in forecasts]
    )

    ledger = override_ledger_column(
        spark,
        sample,
        "bank_transactions",
        "amount",
        "IF(date < '2026-04-01', amount, 7)",
    )
    assert collect_as_dict(
        forecast_monthly_spend(spark, ledger), "user_id", "forecast"
    ) == {row.user_id: row.forecast for row in forecasts}


def test_forecast_favors_latest_month_when_spend_trends_upward(spark, tables):
    rising_txns = [txn(f"t{n}", 100 - 10 * n, -45 - 30 * n) for n in range(8)]
    result_df = forecast_monthly_spend(
        spark, tables(**make_base_tables(), bank_transactions=rising_txns)
    )
    assert rows(result_df) == [("1", 100, 0, 100.0)]


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(spark, sample):
    result = np.array(
        user_spend_segments(spark, sample).select("segment", *SHARE_COLUMNS).collect()
    )
    segments = result[:, 0].astype(int)
    shares = result[:, 1:]
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((shares - centroids[segments]) ** 2).sum() <= 0.6 * (
        (shares - shares.mean(0)) ** 2
    ).sum()


def test_users_with_equal_shares_get_same_segment(spark, tables):
    folder = tables(
        **make_base_tables(), bank_transactions=[txn("t1"), txn("t2", account_id="a3")]
    )
    assert collect_as_dict(
        user_spend_segments(spark, folder), "user_id", "segment"
    ) == {"1": 0, "2": 0}


def test_injected_anomalies_score_highest_with_correct_reason(spark, tables):
    normal_txns = [
        txn(f"usual{n}", 10 + n % 3, -7 * (n // 2) - n % 2) for n in range(100)
    ]
    anomalies = [
        txn("amount", 900),
        txn("merchant", 11, name="Elsewhere"),
        txn("account", 11, account_id="a2"),
        txn("weekday", 11, on=2),
    ]
    other_user_txn = txn("only payment of another user", 5000, account_id="a3")
    folder = tables(
        **make_base_tables(),
        bank_transactions=[*normal_txns, *anomalies, other_user_txn],
    )
    top_scores_df = (
        transaction_anomaly_scores(spark, folder)
        .orderBy(desc("anomaly_score"))
        .limit(4)
    )
    assert collect_as_dict(top_scores_df, "transaction_id", "main_reason") == {
        row["transaction_id"]: row["transaction_id"] for row in anomalies
    }
