"""User segmentation by payment size distribution."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from ledgerloom.operators.ownership import get_spend_transactions, with_owner
from ledgerloom.scope import ALL_SPEND, Scope
from ledgerloom.sources.ledger import Source, open_ledger
from ledgerloom.sources.scratch import stage

BAND_STARTS = (0, 10, 25, 50, 100)
SHARE_COLUMNS = tuple(f"share_{start}" for start in BAND_STARTS)

_MAX_ITERATIONS = 100
_SEED = 1


def user_spend_segments(
    spark: SparkSession, source: Source, scope: Scope = ALL_SPEND, segments: int = 5
) -> DataFrame:
    """Return each spending user's share of payments in five amount bands and k-means ``segment``.

    Segments are numbered from 0 in no particular order.
    """
    ledger = open_ledger(spark, source)
    bands = zip_longest(SHARE_COLUMNS, BAND_STARTS, BAND_STARTS[1:])
    per_account = (
        get_spend_transactions(ledger, scope)
        .groupBy("account_id")
        .agg(
            count("*").alias("payments"),
            *(count_if(_in_band(start, end)).alias(name) for name, start, end in bands),
        )
    )
    user_shares = stage(
        with_owner(per_account, ledger, scope.users)
        .groupBy("user_id")
        .agg(*((F.sum(name) / F.sum("payments")).alias(name) for name in SHARE_COLUMNS))
    )
    points = (
        user_shares.groupBy(*SHARE_COLUMNS).count().sortWithinPartitions(*SHARE_COLUMNS)
    )
    # Spark's k-means fails unless it finds k distinct initial centroids.
    k = points.limit(segments).count()
    if k < 2:
        return user_shares.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=k,
        initSteps=k,
        maxIter=_MAX_ITERATIONS,
        seed=_SEED,
        weightCol="count",
        predictionCol="segment",
    )
    features = array_to_vector(array(*SHARE_COLUMNS))
    model = kmeans.fit(points.withColumn("features", features))
    return model.transform(user_shares.withColumn("features", features)).drop(
        "features"
    )


def _in_band(start: int, end: int | None) -> Column:
    meets_lower_bound = col("amount") >= start
    return (
        meets_lower_bound if end is None else meets_lower_bound & (col("amount") < end)
    )
