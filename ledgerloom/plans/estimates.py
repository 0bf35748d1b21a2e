"""Distribution estimates from bounded-size sketches and histograms, built per task and merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
)

from ledgerloom.functions.dates import month_key, month_start
from ledgerloom.functions.money import SCALE_FACTOR, to_scaled_units
from ledgerloom.functions.spend import is_spend, merchant_label
from ledgerloom.operators.ownership import get_spend_transactions, with_owner
from ledgerloom.schemas import MONEY
from ledgerloom.scope import ALL_SPEND, Scope
from ledgerloom.sources.feed import deduplicate_pages, is_successful
from ledgerloom.sources.ledger import Source, open_ledger

SPEND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
DELAY_PERCENTILES = {"p50": 50, "p95": 95, "p99": 99}

# The KLL sketch is exact up to this many values; beyond that, rank error is within about 0.07%.
_QUANTILE_SKETCH_SIZE = 4096
# Frequent-item sketches are merged in this many groups first, so no task receives them all.
_MERGE_GROUPS = 256


def approx_spend_quantiles(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND
) -> DataFrame:
    """Estimate each user's p50, p90 and p99 payment amounts, without interpolation.

    Sketches are built per account, and only the sketches are joined to owners and merged.
    """
    ledger = open_ledger(spark, source)
    sketch_size = lit(_QUANTILE_SKETCH_SIZE)
    per_account = (
        get_spend_transactions(ledger, scope)
        .groupBy("account_id")
        .agg(
            kll_sketch_agg_bigint(to_scaled_units(col("amount")), sketch_size).alias(
                "sketch"
            )
        )
    )
    per_user = (
        with_owner(per_account, ledger, scope.users)
        .groupBy("user_id")
        .agg(kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"))
    )
    units = kll_sketch_get_quantile_bigint(
        "sketch", lit(list(SPEND_QUANTILES.values()))
    )
    quantiles = (
        (col("units")[index].cast("decimal(18,0)") / SCALE_FACTOR)
        .cast(MONEY)
        .alias(name)
        for index, name in enumerate(SPEND_QUANTILES)
    )
    return per_user.withColumn("units", units).select(
        "user_id",
        kll_sketch_get_n_bigint("sketch").alias("transaction_count"),
        *quantiles,
    )


def approx_frequent_merchants(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find frequent merchants across all posted payments, including orphaned ones, in one pass.

    Returns every merchant above ``min_share`` and none below half of it. A frequent-items sketch
    bounds each count's error to a quarter of that share and avoids shuffling the long tail.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"min_share must lie above 0 and at most at 1, got {min_share}"
        )
    max_items_tracked = lit(math.ceil(16 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", "merchant", max_items_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    global_summary = (
        open_ledger(spark, source)["bank_transactions"]
        .filter(is_spend())
        .select(merchant_label().alias("merchant"), spark_partition_id().alias("task"))
        .groupBy(col("task") % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant because Spark cannot merge sketches in a task with no input.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_count"))
    )
    estimates = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    candidates = global_summary.select(
        estimates.alias("merchant", "count_estimate"), "total_count"
    )
    return candidates.filter(
        col("count_estimate") >= 0.75 * min_share * col("total_count")
    )


def approx_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute arrival delay percentiles for added and modified transactions, by landing month.

    This shows when a period's totals stabilize. Delays are whole days from transaction date to
    landing date, so a histogram is as compact as a sketch and gives exact percentiles.
    """
    pages = deduplicate_pages(
        open_ledger(spark, source)["feed_pages"].filter(is_successful()),
        col("landed_at").cast("date").alias("landed"),
        col("added.date").alias("added"),
        col("modified.date").alias("modified"),
    )
    histogram = (
        pages.unpivot("landed", ["added", "modified"], "op", "dates")
        .select("landed", "op", explode("dates").alias("date"))
        .dropna(subset="date")
        .groupBy(month_start("landed").alias("month"), "op", datediff("landed", "date"))
        .count()
        .toDF("month", "op", "delay", "entries")
    )
    window = Window.partitionBy("month", "op")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("entries").over(window.orderBy("delay")),
            "all": F.sum("entries").over(window),
        }
    )
    percentiles = (
        F.min(when(col("so_far") * 100 >= col("all") * percent, col("delay"))).alias(
            name
        )
        for name, percent in DELAY_PERCENTILES.items()
    )
    summary = cumulative_counts.groupBy("month", "op").agg(
        F.sum("entries").alias("entry_count"),
        *percentiles,
        F.max("delay").alias("max_delay"),
    )
    return summary.withColumn("month", month_key("month"))
