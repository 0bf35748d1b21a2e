"""Monthly spend forecasting from each user's spend history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    lit,
    map_from_entries,
    min_by,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from ledgerloom import defaults
from ledgerloom.functions.dates import DateLike, as_date
from ledgerloom.functions.money import round_to_cents
from ledgerloom.operators.ownership import spend_per_user
from ledgerloom.sources.ledger import Source, open_ledger
from ledgerloom.sources.scratch import stage

LOOKBACK_MONTHS = (1, 3, 6, 12)
BACKTEST_MONTHS = 3


def forecast_monthly_spend(
    spark: SparkSession,
    source: Source,
    month: DateLike = defaults.SETTLED_MONTH_START,
    memories: Sequence[int] = LOOKBACK_MONTHS,
) -> DataFrame:
    """Forecast spend in the month containing the given date for each user with prior spend.

    ``forecast`` is the median monthly spend over a lookback window, which is robust to one-off
    purchases. One window length is selected from ``memories`` for all users by backtesting on the
    previous three months. The previous month's spend and the actual spend are included for
    comparison; no data from the target month or later leaks into the forecast.
    """
    target = as_date(month)
    months_back = (target.year - year("date")) * 12 + target.month - F.month("date")
    lag = col("back")
    history_entry = when(lag > 0, struct(lag, col("spend").cast("double")))
    users = (
        spend_per_user(open_ledger(spark, source), back=months_back)
        .groupBy("user_id")
        .agg(
            round_to_cents(F.sum(when(lag == 1, col("spend")))).alias("previous_spend"),
            round_to_cents(F.sum(when(lag == 0, col("spend")))).alias("actual_spend"),
            map_from_entries(collect_list(history_entry)).alias("earlier"),
            F.max(lag).alias("months_known"),
        )
        .filter(col("months_known") > 0)
    )
    spend_by_lag = transform(
        sequence(lit(1), "months_known"),
        lambda n: zeroifnull(try_element_at("earlier", n)),
    )
    users = stage(users.withColumn("history", spend_by_lag).drop("earlier"))
    forecast = _median(F.slice("history", 1, col("memory")))
    return users.withColumn("memory", _select_best_lookback(users, memories)).select(
        "user_id", "previous_spend", "actual_spend", forecast.alias("forecast")
    )


def _select_best_lookback(users: DataFrame, lookbacks: Sequence[int]) -> Column:
    """Select the lookback with the lowest backtest error, or the longest on ties or with no data.

    Errors are normalised by each user's peak monthly spend, so one high spender cannot dominate.
    """
    lag = col("back")
    prediction = _median(F.slice("history", lag + 1, col("memory")))
    error = F.abs(prediction - element_at("history", lag)) / array_max("history")
    errors = (
        users.withColumn("back", explode(sequence(lit(1), lit(BACKTEST_MONTHS))))
        .filter(lag < col("months_known"))
        .withColumn("memory", explode(lit(list(lookbacks))))
        .groupBy("memory")
        .agg(F.sum(error.cast("decimal(8,6)")).alias("error"))
    )
    best_lookback = min_by("memory", struct("error", -col("memory")))
    return errors.agg(coalesce(best_lookback, lit(max(lookbacks)))).scalar()


def _median(values: Column) -> Column:
    ordered = sort_array(values)
    last = size(values) - 1
    return (
        get(ordered, shiftright(last, 1)) + get(ordered, shiftright(last + 1, 1))
    ) / 2
