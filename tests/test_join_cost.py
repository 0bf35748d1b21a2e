"""Tests for join broadcast and shuffle behavior, using a 20 KB broadcast threshold."""

import pytest
from pyspark.sql.functions import col, count_if, explode, lit, sequence

from ledgerloom.operators import joins
from ledgerloom.operators.merge import get_new_rows
from ledgerloom.sources.scratch import stage
from tests.support.compare import rows


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


def capture_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_lookup_does_not_broadcast_exploded_small_table(session, capsys):
    exploded_df = session.range(2).select(
        explode(sequence("id", lit(50_000))).alias("id")
    )
    result_df = joins.lookup(exploded_df, session.range(10_000), ["id"])
    assert "Broadcast" not in capture_query_plan(result_df, capsys)
    assert result_df.count() == 19_999


def test_get_new_rows_does_not_broadcast_large_target_keys(session, capsys):
    padding_columns = {f"text_{n}": lit("same") for n in range(9)}
    target_df = stage(
        session.range(20_000, numPartitions=1).withColumns(padding_columns)
    )
    incoming_df = session.range(19_999, 20_001).withColumn("line_id", col("id"))
    new_df = get_new_rows(target_df, incoming_df, "id", ["line_id"])
    assert "Broadcast" not in capture_query_plan(new_df, capsys)
    assert rows(new_df, "id") == [(20_000,)]


def test_sparse_lookup_prefilters_unmatched_rows_before_shuffle(session, monkeypatch):
    shuffled_counts = []
    original_lookup = joins.lookup
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda *args: shuffled_counts.append(args[0].count()) or original_lookup(*args),
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_df = session.range(5000).selectExpr("nullif(id % 2500, 7) AS key", "id")
    small_df = session.range(0, 5000, 100).selectExpr(
        "nullif(id % 2500, 100) AS key", "id AS value"
    )
    assert rows(joins.sparse_lookup(large_df, small_df, ["key"])) == rows(
        large_df.join(small_df, "key", "left")
    )
    assert 48 <= sum(shuffled_counts) < 60


def test_large_bloom_filter_uses_two_bytes_per_key(session, capsys):
    keys_df = session.range(0, 800_000, 2)
    filtered_df = joins.prefilter_by_keys(session.range(800_000), keys_df, ["id"])
    assert "Range (0, 100000," in capture_query_plan(filtered_df, capsys)
    true_positives, false_positives = filtered_df.agg(
        *(count_if(col("id") % 2 == n) for n in (0, 1))
    ).first()
    assert true_positives == 400_000 and false_positives < 4000
