"""Column expressions for filtering spend and for labelling and ranking merchants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit

from ledgerloom.functions.text import blank_to_null


def is_spend(include_pending: bool = False) -> Column:
    """Match outflows, posted only by default. Zero amounts and refunds are excluded, not netted."""
    is_outflow = col("amount") > 0
    return is_outflow if include_pending else is_outflow & ~col("pending")


def merchant_label() -> Column:
    """Return the merchant name, falling back to the statement text. Preserves case and spaces."""
    return coalesce(blank_to_null("merchant_name"), "name")


def sum_columns(*names: str) -> list[Column]:
    """Sum partial aggregates, keeping the original column names."""
    return [F.sum(name).alias(name) for name in names]


def fill_null_counts(*names: str) -> list[Column]:
    """Replace null counts from an outer join with 0."""
    return [coalesce(name, lit(0)).alias(name) for name in names]


def merchant_order() -> list[Column]:
    """Return sort keys: spend descending, transaction count descending, then merchant name."""
    return [desc("total_spend"), desc("transaction_count"), asc("merchant")]
