"""Skew-resistant window calculations over groups of any size.

A standard window processes each group in one task. Here rows are globally sorted by group and
order, which gives evenly sized range partitions regardless of skew. Each partition is windowed
independently, and a group that spans partitions is combined with a one-row aggregate of the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.sources.scratch import stage

# ``monotonically_increasing_id`` stores the partition id above this many bits of row number.
_ROW_BITS = 33


class Measure(NamedTuple):
    """An aggregate of ``value`` over a group's preceding rows, or following rows if ``looks_ahead``.

    ``aggregate`` must also be valid over partial aggregates. ``combine`` takes the result within
    the row's partition (``near``) and the result over other partitions (``far``); either may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def position() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return Measure(
        lit(1), F.sum, lambda near, far: zeroifnull(near) + zeroifnull(far) + 1
    )


def min_before(value: Column) -> Measure:
    """Return a measure for the minimum value over preceding rows."""
    return Measure(value, F.min, least)


def max_before(value: Column) -> Measure:
    """Return a measure for the maximum value over preceding rows."""
    return Measure(value, F.max, greatest)


def previous(value: Column) -> Measure:
    """Return a measure for the last non-null value in preceding rows."""
    return Measure(_tag_with_position(value), F.max, _nearest_value)


def following(value: Column) -> Measure:
    """Return a measure for the first non-null value in following rows."""
    return Measure(_tag_with_position(value), F.min, _nearest_value, looks_ahead=True)


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed in ``order_by`` order within each group of ``keys``.

    The sort runs eagerly. Ties in ``order_by`` get an arbitrary but fixed order.
    """
    partitioned_df = _with_cross_partition_measures(
        _range_partition(rows, [*keys, *order_by]), struct(*keys), measures
    )
    local_window = Window.partitionBy("_slice", *keys)
    measure_columns = (
        measure.combine(
            measure.aggregate(measure.value).over(
                _build_window_frame(local_window, "_place", measure)
            ),
            col(f"_far_{name}"),
        ).alias(name)
        for name, measure in measures.items()
    )
    return partitioned_df.select(*rows.columns, *measure_columns)


def with_row_number(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``number``, a global 1-based row number in the given order, without a global window."""
    partitioned_df = _with_cross_partition_measures(
        _range_partition(rows, order_by), col("_slice") >= 0, {"rows": position()}
    )
    row_number = zeroifnull("_far_rows") + _row_index_in_partition() + 1
    return partitioned_df.select(*rows.columns, row_number.alias("number"))


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1 as ``position``, keeping the first ``limit`` if given.

    Spark applies a small limit in every task before the shuffle, so a standard window is safe then.
    """
    group_limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit is not None and limit <= group_limit_threshold:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked_df = rows.withColumn("position", F.row_number().over(window))
    else:
        ranked_df = with_running_measures(rows, keys, order_by, position=position())
    limited_df = (
        ranked_df if limit is None else ranked_df.filter(col("position") <= limit)
    )
    return limited_df.withColumn("position", col("position").cast("int"))


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add an increasing row id, ``_place``, and a partition id, ``_slice``.

    The result is staged because range boundaries come from a sample and would shift if partitions
    were recomputed after an executor failure.
    """
    sorted_df = rows.orderBy(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    return stage(sorted_df).withColumn("_slice", shiftright("_place", _ROW_BITS))


def _row_index_in_partition() -> Column:
    return col("_place") - shiftleft("_slice", _ROW_BITS)


def _with_cross_partition_measures(
    partitioned_df: DataFrame, group_key: Column, measures: dict[str, Measure]
) -> DataFrame:
    """Add ``_far_<name>`` for each measure, aggregated over the group's rows in other partitions.

    Only a group that starts a partition can span several. So at any data size, both broadcasts
    have at most two rows per partition, and each window group at most one.
    """
    if len(partitioned_df.inputFiles()) <= 1:
        return partitioned_df.withColumns(
            {f"_far_{name}": lit(None) for name in measures}
        )
    keyed_df = partitioned_df.withColumn("_group", group_key)
    boundary_groups_df = keyed_df.filter(_row_index_in_partition() == 0).select(
        "_group"
    )
    partial_aggs_df = (
        keyed_df.join(broadcast(boundary_groups_df), "_group", "left_semi")
        .groupBy("_slice", "_group")
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    group_window = Window.partitionBy("_group")
    cross_partition_columns = (
        measure.aggregate(col(name))
        .over(_build_window_frame(group_window, "_slice", measure))
        .alias(f"_far_{name}")
        for name, measure in measures.items()
    )
    cross_partition_df = partial_aggs_df.select(
        "_slice", "_group", *cross_partition_columns
    )
    return keyed_df.join(broadcast(cross_partition_df), ["_slice", "_group"], "left")


def _build_window_frame(
    window: WindowSpec, order_column: str, measure: Measure
) -> WindowSpec:
    # Reverse the order to look ahead: Spark rescans an unbounded following frame for every row.
    ordered_window = window.orderBy(
        desc(order_column) if measure.looks_ahead else asc(order_column)
    )
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def _tag_with_position(value: Column) -> Column:
    return when(value.isNotNull(), struct("_place", value.alias("value")))


def _nearest_value(near: Column, far: Column) -> Column:
    return coalesce(near, far)["value"]
