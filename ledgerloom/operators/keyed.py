"""Select one row per key, using aggregation so that hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key in ascending ``order_by`` order, plus any ``extra_aggs``.

    Partial aggregation means each task shuffles only one row per key.
    """
    return _one_per_key(max_by, df, keys, order_by, extra_aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order; see ``last_per_key``."""
    return _one_per_key(min_by, df, keys, order_by, extra_aggs)


def mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return the optionally weighted mode of ``value_col`` per key; ties go to the smallest value.

    ``votes`` is the mode's count or total weight, and ``all_votes`` is the total for the key.
    """
    votes = count("*") if weight is None else F.sum(weight)
    value_counts = df.groupBy(*keys, value_col).agg(votes.alias("votes"))
    return value_counts.groupBy(*keys).agg(
        F.min(struct(-col("votes"), value_col))[value_col].alias(value_col),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("all_votes"),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    aggregated = df.groupBy(*keys).agg(selected_row, *extra_aggs)
    return aggregated.select(
        *("_row.*" if name == "_row" else name for name in aggregated.columns)
    )
