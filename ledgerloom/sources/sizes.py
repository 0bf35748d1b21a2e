"""Size estimation for deciding whether a DataFrame can be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.sources.scratch import stage

_PLAN_PATTERNS = "org.apache.spark.sql.catalyst.trees.TreePattern"


def is_broadcastable(df: DataFrame, parts: int = 1) -> bool:
    """Return whether the total size of the DataFrame's sources is within the broadcast threshold.

    This is an upper bound for any DataFrame with no more rows than its sources. Spark estimates a
    join's size as the product of its sides, so it would shuffle the other table before detecting
    that this one is small. Sources of unknown size and plans that explode rows count as too large.
    With ``parts``, the threshold applies to each of that many equal splits of the DataFrame.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    if plan.containsPattern(getattr(spark._jvm, _PLAN_PATTERNS).GENERATE()):
        return False
    leaves = plan.collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return sum(sizes) <= threshold * parts


def ensure_known_size(df: DataFrame) -> DataFrame:
    """Stage ``df`` to get accurate size statistics, unless it is a plain scan or broadcastable.

    A filter or aggregation may greatly reduce a large source. Adaptive query execution would also
    detect that, but only after it has started shuffling the other side of the join.
    """
    is_table_scan = df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    return df if is_table_scan or is_broadcastable(df) else stage(df)


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast, unless ``is_broadcastable(df)``.

    Spark estimates size from compressed file sizes and the fraction of columns selected, and
    ignores exploded rows. Data estimated at a few megabytes can take gigabytes of memory.
    """
    return df if is_broadcastable(df) else df.hint("merge")
