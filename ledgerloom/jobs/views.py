"""Build custom views (per-user merchant reports with individual filters) in one batch job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.money import round_to_cents
from ledgerloom.functions.spend import merchant_label, merchant_order
from ledgerloom.functions.text import first_failed_check, is_blank
from ledgerloom.operators.joins import lookup, salted_lookup, adaptive_lookup
from ledgerloom.operators.ownership import spend_per_user
from ledgerloom.operators.sequence import rank_within_groups
from ledgerloom.scope import Scope
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.requests import get_requests
from ledgerloom.sources.scratch import stage

_EXACT_SPEND_TYPE = "decimal(38,4)"
# Views limited to at most this many rows use a per-task top-k, which avoids a global sort.
_SMALL_VIEW_LIMIT = 100
_VIEWS_PER_SALT_BUCKET = 8


def custom_view_reports(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Return the requesting user's ranked spend per merchant for each report request.

    A request may set a date range, include pending rows, filter by merchant and limit the rows.
    Requests with an unparseable date are published to ``rejected_view_requests``. Identical views
    are deduplicated and computed once. If the ledger is partitioned by month, only the partitions
    from the earliest to the latest requested date are read.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    requests = stage(_parse_requests(ledger))
    ledger.publish(
        "views", rejected_view_requests=requests.dropna(subset="reason").drop("view")
    )

    accepted = requests.filter(col("reason").isNull()).select("request_id", "view")
    views = accepted.groupBy("view").agg(F.min("request_id").alias("view_id"))
    totals = _aggregate_view_spend(ledger, views.select("view_id", "view.*"))
    is_small = (col("max_rows") <= _SMALL_VIEW_LIMIT).eqNullSafe(True)
    small_views = rank_within_groups(
        totals.filter(is_small), ["view_id"], merchant_order(), _SMALL_VIEW_LIMIT
    )
    large_views = rank_within_groups(
        totals.filter(~is_small), ["view_id"], merchant_order()
    )
    results = small_views.unionByName(large_views).filter(
        col("max_rows").isNull() | (col("position") <= greatest("max_rows", lit(1)))
    )
    request_view_ids = salted_lookup(accepted, views, ["view"]).select(
        "request_id", "view_id"
    )
    return lookup(results, request_view_ids, ["view_id"]).select(
        "request_id",
        "position",
        "user_id",
        "merchant",
        "total_spend",
        "transaction_count",
    )


def _parse_requests(ledger: Ledger) -> DataFrame:
    args = col("view_args")
    bounds = {name: parse_date(args[name]) for name in ("start_date", "end_date")}
    date_checks = {
        f"bad_{name}": ~is_blank(args[name]) & day.isNull()
        for name, day in bounds.items()
    }
    view = struct(
        "user_id",
        *(day.alias(name) for name, day in bounds.items()),
        args["include_pending"]
        .rlike(r"(?i)\Atrue\z")
        .eqNullSafe(True)
        .alias("with_pending"),
        args["merchants"].alias("merchants"),
        args["max_rows"].alias("max_rows"),
    )
    requests = get_requests(ledger, "report", "user_id", "view_args").distinct()
    return requests.withColumns(
        {"view": view, "reason": first_failed_check(**date_checks)}
    )


def _aggregate_view_spend(ledger: Ledger, views: DataFrame) -> DataFrame:
    """Aggregate spend per view and merchant.

    Views join to pre-aggregated merchant rows rather than transactions. Each merchant row gets two
    join keys: its name, for views that list merchants, and a salt bucket, for views that cover all
    of the user's merchants. Users with many views get more buckets, so that no single join key
    produces the full cross product of their views and merchants.
    """

    def build_name_key(merchant: Column) -> Column:
        return struct(merchant.alias("name"), lit(0).alias("lane"))

    def build_salt_key(salt: Column) -> Column:
        return struct(lit(None).cast("string").alias("name"), salt.alias("lane"))

    num_partitions = int(ledger.spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = least(
        ceil(count("*") / _VIEWS_PER_SALT_BUCKET), lit(num_partitions)
    ).cast("int")
    bucket_counts = views.groupBy("user_id").agg(num_buckets.alias("lanes"))
    scope = _get_covering_scope(views, bucket_counts)
    histories = stage(
        adaptive_lookup(
            _build_merchant_histories(ledger, scope), bucket_counts, ["user_id"]
        )
    )
    history_keys = array(
        build_salt_key(pmod(F.hash("merchant"), "lanes")),
        build_name_key(col("merchant")),
    )
    name_keys = transform(array_distinct(array_compact("merchants")), build_name_key)
    salt_keys = transform(sequence(lit(0), col("lanes") - 1), build_salt_key)
    view_keys = when(array_size("merchants") > 0, name_keys).otherwise(salt_keys)
    exploded_views = adaptive_lookup(views, bucket_counts, ["user_id"]).withColumn(
        "choice", explode(view_keys)
    )
    matched = lookup(
        histories.withColumn("choice", explode(history_keys)),
        exploded_views.drop("merchants", "lanes"),
        ["user_id", "choice"],
    )
    zero_spend = lit(0).cast(_EXACT_SPEND_TYPE)
    zero_count = lit(0).cast("long")
    return (
        matched.filter(exists("days", _matches_view_filters))
        .withColumn("days", F.filter("days", _matches_view_filters))
        .select(
            "view_id",
            "user_id",
            "merchant",
            round_to_cents(aggregate("days.spend", zero_spend, _add)).alias(
                "total_spend"
            ),
            aggregate("days.transaction_count", zero_count, _add).alias(
                "transaction_count"
            ),
            "max_rows",
        )
    )


def _get_covering_scope(views: DataFrame, users: DataFrame) -> Scope:
    """Return the narrowest scope covering all views, so that other month partitions are pruned."""
    scope_args = views.agg(
        bool_or("with_pending").eqNullSafe(True).alias("include_pending"),
        when(every(isnotnull("start_date")), F.min("start_date")).alias("start_date"),
        when(every(isnotnull("end_date")), F.max("end_date")).alias("end_date"),
    )
    return Scope(users, **scope_args.first().asDict())


def _build_merchant_histories(ledger: Ledger, scope: Scope) -> DataFrame:
    """Collect ``days`` per user and merchant: at most one posted and one pending total per date."""
    daily = spend_per_user(
        ledger,
        scope,
        merchant=merchant_label(),
        date=col("date"),
        pending=col("pending"),
    )
    day = struct("date", "pending", "spend", "transaction_count")
    return daily.groupBy("user_id", "merchant").agg(collect_list(day).alias("days"))


def _matches_view_filters(day: Column) -> Column:
    date = day["date"]
    in_range = date.between(coalesce("start_date", date), coalesce("end_date", date))
    return in_range & (col("with_pending") | ~day["pending"])


def _add(total: Column, value: Column) -> Column:
    return total + value
