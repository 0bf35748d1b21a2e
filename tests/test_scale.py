"""Test the query plan properties that the library relies on to scale."""

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    udf,
)

from ledgerloom import Scope
from ledgerloom.jobs.marts import build_dashboard_tables
from ledgerloom.jobs.migration import migrate_transactions
from ledgerloom.jobs.sync import sync_transactions
from ledgerloom.operators.joins import lookup, prefilter_by_keys, salted_lookup
from ledgerloom.operators.merge import remove
from ledgerloom.operators.sequence import rank_within_groups
from ledgerloom.plans import checks, dashboard, listings, matching
from ledgerloom.sources.buckets import BUCKETS_CONFIG_KEY
from ledgerloom.sources.ledger import open_ledger
from ledgerloom.sources.sizes import is_broadcastable
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import make_base_tables, txn


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, using 10 KB AQE size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = session.range(60_000, numPartitions=12)
    return ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "sha2(string(id), 256) AS payload"
    )


def largest_task_share(df):
    """Return the fraction of rows in the largest partition.

    Counts over all columns so that Spark cannot eliminate a join whose columns are unused.
    """
    by_partition = df.withColumn("task", spark_partition_id()).groupBy("task")
    counts_df = by_partition.agg(count_distinct(struct(*df.columns)).alias("rows"))
    partition_sizes = collect_as_dict(counts_df, "task", "rows").values()
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_splits_hot_key_when_joining_to_own_aggregate(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key")) > 0.33
    assert largest_task_share(lookup(skewed, counts_df, ["key"])) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_key_without_adaptive_execution(skewed, how):
    skewed.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = (
        skewed.groupBy("key").count().filter(col("key") % 2 == int(how == "left_anti"))
    )
    salted_df = salted_lookup(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert largest_task_share(salted_df) < 0.1 < 0.33 < largest_task_share(unsalted_df)
    assert rows(salted_df) == rows(unsalted_df)


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup(skewed, skewed.select(col("key").cast("int")), ["key"])


def test_owner_tables_are_broadcast_only_below_threshold(spark, sample, plan_of):
    assert "SortMergeJoin" not in plan_of(dashboard.spend_by_month(spark, sample))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" not in plan_of(dashboard.spend_by_month(session, sample))


def test_report_for_few_users_does_not_shuffle_large_ledger(spark, sample, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    report_df = dashboard.spend_by_month(session, sample, Scope(users=[1, 2]))
    assert "SortMergeJoin" not in plan_of(report_df)
    assert rows(report_df) == rows(
        dashboard.spend_by_month(spark, sample).filter("user_id IN (1, 2)")
    )


def test_table_of_unknown_size_is_not_broadcastable(spark):
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "key int")
    )


def test_exploded_table_is_not_broadcastable(spark):
    assert is_broadcastable(spark.range(9))
    assert not is_broadcastable(
        spark.range(9).select(explode(sequence("id", lit(10**9))))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spread_spark):
    filtered_df = prefilter_by_keys(
        spread_spark.range(50_000), spread_spark.range(0, 50_000, 50), ["id"]
    )
    assert filtered_df.filter("id % 50 = 0").count() == 1000 > filtered_df.count() - 10


@pytest.mark.parametrize(
    ("report", "most"),
    [
        (dashboard.spend_by_month, 1),
        (dashboard.recent_transactions, 1),
        (checks.check_dashboard_data, 2),
        (matching.duplicate_charges, 2),
        (build_dashboard_tables, 4),
    ],
)
def test_large_ledger_scan_count(spread_spark, tables, report, most):
    rows_scanned = spread_spark.sparkContext.accumulator(0)
    count_row = udf(lambda: rows_scanned.add(1) is None, "boolean").asNondeterministic()
    ledger = open_ledger(
        spread_spark,
        tables(**make_base_tables(), bank_transactions=[txn("a"), txn("b")]),
    )
    instrumented_df = ledger["bank_transactions"].filter(count_row())
    report(spread_spark, ledger.using(bank_transactions=instrumented_df)).collect()
    assert rows_scanned.value == 2 * most


def test_filter_on_large_listing_is_pushed_down(spread_spark, sample, plan_of):
    recent_df = listings.list_transactions(spread_spark, sample).filter(
        "date >= '2026-05-01'"
    )
    assert "GreaterThanOrEqual(date,2026-05-01)" in plan_of(recent_df)


def test_ranking_distributes_skewed_group_across_tasks(skewed):
    ranked_df = rank_within_groups(skewed, ["key"], ["payload"]).filter("position > 0")
    assert largest_task_share(ranked_df) < 0.15


def test_report_prunes_columns_and_pushes_down_date_filter(spark, sample, plan_of):
    plan = plan_of(
        dashboard.spend_by_month(spark, sample, Scope(start_date="2026-04-01"))
    )
    assert "GreaterThanOrEqual(date,2026-04-01)" in plan
    assert (
        "struct<account_id:string,amount:decimal(18,4),date:date,pending:boolean>"
        in plan
    )


@pytest.mark.parametrize(
    "report", [dashboard.recent_transactions, dashboard.top_merchants]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample, plan_of, report):
    limit_lines = [
        line
        for line in plan_of(report(spark, sample)).splitlines()
        if "row_number()," in line
    ]
    assert any(line.endswith("Partial") for line in limit_lines)


def test_bucketed_ledger_matches_unbucketed_and_merges_without_shuffle(
    spark, tables, tmp_path, plan_of
):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONFIG_KEY, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    folder = tables(**generate_edge_case_tables(seed=9))
    bucketed_path = tmp_path / "it's bucketed"
    for job in (sync_transactions, migrate_transactions, sync_transactions):
        merged_df = job(session, folder, bucketed_path)
        assert rows(merged_df) == rows(job(spark, folder, tmp_path / "plain"))
    assert len(merged_df.inputFiles()) <= 2 * 3

    delete_keys_df = session.range(9).selectExpr("concat('t', id) AS transaction_id")
    remaining_df = remove(
        open_ledger(session, bucketed_path)["bank_transactions"],
        delete_keys_df,
        "transaction_id",
    )
    assert (
        "Bucketed: true" in plan_of(remaining_df)
        and plan_of(remaining_df).count("hashpartitioning") == 1
    )
