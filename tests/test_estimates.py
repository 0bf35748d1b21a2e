"""Test that estimates stay within their error bounds, even when the sketches discard data."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    count_distinct,
    date_format,
    explode,
    lit,
    sort_array,
)

from ledgerloom import open_ledger
from ledgerloom.functions.spend import is_spend, merchant_label
from ledgerloom.jobs.reach import approx_merchant_reach, reach_between
from ledgerloom.plans import estimates
from ledgerloom.plans.listings import list_transactions
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import make_base_tables, money, txn


@pytest.fixture(params=["large", "awkward", "empty"])
def ledger(request, spark, tables):
    """Build a large, edge-case or empty ledger.

    The large ledger is skewed: one account has a third of the rows, and merchants have a long tail.
    """
    if request.param != "large":
        return open_ledger(
            spark,
            tables(
                **(
                    generate_edge_case_tables(seed=7)
                    if request.param == "awkward"
                    else {}
                )
            ),
        )
    accounts_df = spark.range(9000).selectExpr(
        "string(id) AS account_id", "string(id) AS item_id"
    )
    return open_ledger(spark, tables()).using(
        bank_accounts=accounts_df,
        bank_links=accounts_df.selectExpr(
            "item_id", "string(int(item_id) % 8000) AS user_id"
        ),
        bank_transactions=spark.range(150_000, numPartitions=6).selectExpr(
            "id",
            "string(id) AS transaction_id",
            "string(IF(id % 3 = 0, 0, pmod(hash(id), 9000))) AS account_id",
            "string(int(exp(pow(pmod(hash(id, 1), 100000) / 1e5, 2) * 20))) AS name",
            "CAST(pmod(hash(id, 2), 1000000) / 100 AS DECIMAL(18, 4)) AS amount",
            "date_add(DATE '2026-04-01', int(id % 60)) AS date",
            "id % 50 = 0 AS pending",
            "string(NULL) AS merchant_name",
            "'USD' AS iso_currency_code",
            "string(NULL) AS unofficial_currency_code",
        ),
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, ledger):
    spend_df = list_transactions(spark, ledger).filter(is_spend())
    amounts_by_user = dict(
        spend_df.groupBy("user_id").agg(sort_array(collect_list("amount"))).collect()
    )
    actual = estimates.approx_spend_quantiles(spark, ledger).collect()
    assert sorted(row.user_id for row in actual) == sorted(amounts_by_user)
    for row in actual:
        amounts = amounts_by_user[row.user_id]
        assert row.transaction_count == len(amounts)
        for name, quantile in estimates.SPEND_QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_precision_of_max_amount(spark, tables):
    max_amount = money("99999999999999.9999")
    folder = tables(**make_base_tables(), bank_transactions=[txn("t1", max_amount)])
    assert rows(estimates.approx_spend_quantiles(spark, folder)) == [
        ("1", 1, *[max_amount] * 3)
    ]


def test_frequent_merchants_include_all_heavy_hitters_and_exclude_rare_ones(
    spark, ledger
):
    counts_df = (
        ledger["bank_transactions"].filter(is_spend()).groupBy(merchant_label()).count()
    )
    exact_counts = dict(counts_df.collect())
    total = sum(exact_counts.values())
    actual = rows(estimates.approx_frequent_merchants(spark, ledger))
    assert {name for name, n in exact_counts.items() if n > 0.002 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, total_count in actual:
        assert total_count == total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total <= exact_counts[name]


def test_reach_is_within_tolerance_and_mergeable_from_stored_months(spark, ledger, out):
    exact_df = (
        list_transactions(spark, ledger)
        .filter(is_spend())
        .withColumn(
            "period", explode(array(date_format("date", "yyyy-MM"), lit("all")))
        )
        .groupBy(merchant_label().alias("merchant"), "period")
        .agg(count("*").alias("payments"), count_distinct("user_id").alias("users"))
    )
    approx_df = approx_merchant_reach(spark, ledger, out)
    within_tolerance = (
        "payments = transaction_count AND abs(user_estimate - users) <= 0.05 * users"
    )
    joined_df = exact_df.join(approx_df, ["merchant", "period"], "full")
    assert joined_df.filter(f"({within_tolerance}) IS NOT TRUE").isEmpty()

    may_reach_df = reach_between(
        open_ledger(spark, out)["merchant_reach"], "2026-05", "2026-05"
    )
    assert collect_as_dict(
        may_reach_df, "merchant", "transaction_count"
    ) == collect_as_dict(exact_df.filter("period = '2026-05'"), "merchant", "payments")
