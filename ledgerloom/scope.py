"""User and transaction filters that define the scope of a report."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from ledgerloom.functions.dates import DateLike, as_date, date_between
from ledgerloom.functions.spend import is_spend, merchant_label
from ledgerloom.operators.joins import salted_lookup

# None for all users, a small collection of ids, or a DataFrame of any size with ``user_id``.
Users = Collection[str | int] | DataFrame | None


@dataclass(frozen=True)
class Scope:
    """Filters shared by spend reports. Defaults to all posted spend for all users.

    Date bounds are inclusive; ``None`` or an empty string means unbounded. ``merchants`` holds
    exact merchant labels; an empty collection disables the merchant filter.
    """

    users: Users = None
    include_pending: bool = False
    start_date: DateLike | None = None
    end_date: DateLike | None = None
    merchants: Collection[str] = ()

    def __post_init__(self) -> None:
        as_date(self.start_date)
        as_date(self.end_date)

    def spend_condition(self) -> Column:
        """Return the predicate for in-scope spend. The user filter is not included."""
        condition = is_spend(self.include_pending) & date_between(
            self.start_date, self.end_date
        )
        if self.merchants:
            condition &= merchant_label().isin(list(self.merchants))
        return condition


ALL_SPEND = Scope()


def filter_users(df: DataFrame, users: Users) -> DataFrame:
    """Filter ``df`` to the given users. Integer ids are cast to strings."""
    if users is None:
        return df
    if isinstance(users, DataFrame):
        user_ids = users.select(col("user_id").cast("string"))
        return salted_lookup(df, user_ids, ["user_id"], "left_semi").select(*df.columns)
    return df.filter(col("user_id").isin(_normalize_user_ids(users)))


def create_users_df(
    spark: SparkSession, users: Collection[str | int] | DataFrame
) -> DataFrame:
    """Return a DataFrame of the given users' distinct, non-null ``user_id`` values."""
    if not isinstance(users, DataFrame):
        id_array = lit(_normalize_user_ids(users)).cast("array<string>")
        users = spark.range(1).select(explode(id_array).alias("user_id"))
    return users.select(col("user_id").cast("string")).dropna().distinct()


def positive_or_default(value: int | None, default: int) -> int:
    """Normalize a size or limit: ``None`` or 0 uses the default, and negatives are clamped to 1."""
    return max(value or default, 1)


def _normalize_user_ids(users: Collection[str | int]) -> list[str]:
    if isinstance(users, str):
        raise TypeError(
            f"users must be a collection of ids, not the single text {users!r}"
        )
    return [str(user_id) for user_id in users]
