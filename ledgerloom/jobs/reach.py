"""Estimate distinct paying users per merchant from stored HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from ledgerloom.functions.dates import month_key, month_start
from ledgerloom.functions.spend import merchant_label, sum_columns
from ledgerloom.operators.ownership import owned_spend
from ledgerloom.sources.ledger import Folder, Source, open_ledger

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay exact and small.
_HLL_PRECISION = 14


def approx_merchant_reach(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Return estimated user and exact payment counts per merchant, by month and for ``all`` months.

    The monthly sketches are published as ``merchant_reach``, so ``reach_between`` can query any
    range of months without reading the ledger.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION)
    monthly = (
        owned_spend(ledger, merchant=merchant_label(), month=month_start())
        .groupBy("merchant", "month")
        .agg(*sum_columns("transaction_count"), user_sketch.alias("users"))
        .withColumn("month", month_key("month"))
    )
    sketches = ledger.publish("reach", merchant_reach=monthly)["merchant_reach"]
    monthly_estimates = sketches.select(
        "merchant",
        col("month").alias("period"),
        "transaction_count",
        hll_sketch_estimate("users").alias("user_estimate"),
    )
    return monthly_estimates.unionByName(
        reach_between(sketches).withColumn("period", lit("all"))
    )


def reach_between(
    sketches: DataFrame, first_month: str | None = None, last_month: str | None = None
) -> DataFrame:
    """Estimate distinct users per merchant over an inclusive range of ``YYYY-MM`` months."""
    if first_month:
        sketches = sketches.filter(col("month") >= first_month)
    if last_month:
        sketches = sketches.filter(col("month") <= last_month)
    estimate = hll_sketch_estimate(hll_union_agg("users"))
    return sketches.groupBy("merchant").agg(
        *sum_columns("transaction_count"), estimate.alias("user_estimate")
    )
