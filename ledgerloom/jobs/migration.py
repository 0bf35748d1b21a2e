"""Migrate the legacy database dump into the ledger tables.

Existing rows take precedence, and dump lines are deduplicated by keeping the first valid line per
key. The migration is therefore idempotent: a restart or accidental rerun inserts no duplicates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from ledgerloom import defaults
from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.keyed import first_per_key, union_all
from ledgerloom.operators.merge import get_new_rows, append, remove
from ledgerloom.schemas import CORE_TABLES, TRANSACTION_FIELDS, get_primary_key
from ledgerloom.sources.buckets import repartition_by_bucket
from ledgerloom.sources.dump import (
    DUMP_ORDER,
    check_lines,
    invalid_lines,
    rejected_lines,
    valid_rows,
)
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.parallel import run_in_parallel
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.sizes import disable_broadcast_if_large


def migrate_database(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Migrate all six core tables, publish them atomically, and return counts per table.

    Lines are ``rejected`` if they are invalid, if a user's id belongs to another user, if a profile
    or link references such an id, or if a profile is orphaned. They are ``skipped`` if their key
    (email, for users) already exists. Users keep their ids; other rows are assigned new ones.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    checked_lines = check_lines(ledger["legacy_rows"])
    users = _validate_new_users(checked_lines, ledger["app_users"], run_time)
    new_users = users.filter(col("reason").isNull())
    conflicting_ids = (
        users.dropna(subset="reason").select("user_id", "reason").distinct()
    )
    known_users = union_all([ledger["app_users"], new_users]).select("user_id", "email")

    def get_missing_rows(table: str) -> DataFrame:
        valid_df = valid_rows(checked_lines, table, run_time)
        return get_new_rows(ledger[table], valid_df, get_primary_key(table), DUMP_ORDER)

    unknown_user_reason = when(col("email").isNull(), "unknown_user")
    classified = {
        "app_users": users,
        "bank_links": lookup(
            get_missing_rows("bank_links"), conflicting_ids, ["user_id"], "left"
        ),
        "user_profiles": get_missing_rows("user_profiles")
        .join(conflicting_ids, "user_id", "left")
        .join(disable_broadcast_if_large(known_users), "user_id", "left")
        .withColumn("reason", coalesce("reason", unknown_user_reason)),
    }

    def append_new_rows(table: str) -> DataFrame:
        df = (
            classified[table].filter(col("reason").isNull())
            if table in classified
            else get_missing_rows(table)
        )
        return append(ledger[table], df, DUMP_ORDER)

    changes = dict(
        zip(
            CORE_TABLES,
            run_in_parallel(spark, append_new_rows, CORE_TABLES),
            strict=True,
        )
    )
    rejection_reasons = union_all(
        df.select("line_id", "reason") for df in classified.values()
    )
    rejected_df = stage(rejected_lines(checked_lines, rejection_reasons))
    updated_ledger = ledger.publish("migration", **changes, rejected_lines=rejected_df)
    return _build_migration_report(checked_lines, rejected_df, ledger, updated_ledger)


def migrate_transactions(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Insert new transactions in dump order and return the updated transactions table."""
    ledger = open_ledger(spark, source).writing_to(output_dir)
    table = "bank_transactions"
    checked_lines = check_lines(ledger["legacy_rows"], table)
    new_transactions = get_new_rows(
        ledger[table], valid_rows(checked_lines, table), "transaction_id", DUMP_ORDER
    )
    return ledger.publish(
        "migration",
        bank_transactions=append(ledger[table], new_transactions, DUMP_ORDER),
        rejected_lines=invalid_lines(checked_lines),
    )[table]


def migrate_users(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Migrate users from the dump, preserving their ids, and return each line's ``outcome``.

    The outcome is ``invalid``, ``email_exists``, ``id_clash`` if the id belongs to another user, or
    ``inserted``. A missing creation time defaults to ``run_time``.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    checked_lines = check_lines(ledger["legacy_rows"], "app_users")
    users = _validate_new_users(checked_lines, ledger["app_users"], run_time)
    ledger.publish(
        "migration",
        app_users=append(
            ledger["app_users"], users.filter(col("reason").isNull()), DUMP_ORDER
        ),
        rejected_lines=rejected_lines(checked_lines, users),
    )
    outcomes = users.select(
        "line_id", coalesce("reason", lit("inserted")).alias("verdict")
    )
    fallback_outcome = when(size("faults") > 0, "invalid").otherwise("email_exists")
    return checked_lines.join(outcomes, "line_id", "left").select(
        "line_id",
        "fields.user_id",
        "fields.email",
        coalesce("verdict", fallback_outcome).alias("outcome"),
    )


def validate_constraints(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Publish and return all schema constraint violations in the dump, without migrating it.

    The ``rule`` is ``unreadable``, ``not_null``, ``type``, ``unique`` within the dump, or
    ``foreign_key`` for a profile whose user is in neither the ledger nor the dump.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    checked_lines = check_lines(ledger["legacy_rows"])
    violations = union_all(
        [
            checked_lines.select("line_id", "table_name", inline("faults")),
            _find_duplicate_keys(checked_lines),
            _find_orphaned_profiles(checked_lines, ledger["app_users"]),
        ]
    ).select("line_id", "table_name", "rule", "column_name")
    return ledger.publish("validation", dump_violations=violations)["dump_violations"]


def migration_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return legacy transaction fields that differ from the stored ones and would be discarded."""
    ledger = open_ledger(spark, source)
    table = "bank_transactions"
    valid_df = valid_rows(check_lines(ledger["legacy_rows"], table), table)
    legacy_df = repartition_by_bucket(
        first_per_key(valid_df, ["transaction_id"], DUMP_ORDER)
    )
    mismatched_columns = (
        when(~col(f"old.{name}").eqNullSafe(col(f"stored.{name}")), name)
        for name in TRANSACTION_FIELDS
    )
    joined = legacy_df.alias("old").join(
        ledger[table].alias("stored"), "transaction_id"
    )
    return joined.select(
        "transaction_id",
        explode(array_compact(array(*mismatched_columns))).alias("column_name"),
        "line_id",
        col("old.amount").alias("legacy_amount"),
        col("stored.amount").alias("stored_amount"),
    )


def _validate_new_users(
    checked_lines: DataFrame, existing_users: DataFrame, run_time: datetime
) -> DataFrame:
    """Return legacy users with a new email, setting ``reason`` where the id is already in use."""
    candidates = get_new_rows(
        existing_users,
        valid_rows(checked_lines, "app_users", run_time),
        "email",
        DUMP_ORDER,
    )
    valid_users = get_new_rows(existing_users, candidates, "user_id", DUMP_ORDER)
    conflicting_users = remove(candidates, valid_users, "line_id").withColumn(
        "reason", lit("id_clash")
    )
    return stage(union_all([valid_users, conflicting_users]))


def _build_migration_report(
    checked_lines: DataFrame,
    rejected_df: DataFrame,
    ledger_before: Ledger,
    ledger_after: Ledger,
) -> DataFrame:
    def count_by_table(df: DataFrame, metric: str) -> DataFrame:
        return df.groupBy("table_name").agg(count("*").alias(metric))

    table_counts = (
        ledger[table].agg(lit(table).alias("table_name"), count("*").alias(metric))
        for metric, ledger in (
            ("stored_rows", ledger_before),
            ("target_rows", ledger_after),
        )
        for table in CORE_TABLES
    )
    metrics = ("source_rows", "rejected", "stored_rows", "target_rows")
    line_counts = [
        count_by_table(checked_lines, "source_rows"),
        count_by_table(rejected_df, "rejected"),
    ]
    counts = (
        union_all([*line_counts, *table_counts])
        .filter(col("table_name").isin(list(CORE_TABLES)))
        .groupBy("table_name")
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in metrics))
    )
    inserted_count = col("target_rows") - col("stored_rows")
    return counts.select(
        "table_name",
        "source_rows",
        "rejected",
        (col("source_rows") - col("rejected") - inserted_count).alias("skipped"),
        inserted_count.alias("inserted"),
        "target_rows",
    )


def _find_duplicate_keys(checked_lines: DataFrame) -> DataFrame:
    unique_columns = [
        *((table, get_primary_key(table)) for table in CORE_TABLES),
        ("app_users", "email"),
    ]
    key_structs = (
        when(
            col("table_name") == table,
            struct(
                lit(column).alias("column_name"), col(f"fields.{column}").alias("value")
            ),
        )
        for table, column in unique_columns
    )
    key_values = checked_lines.select(
        "line_id", "table_name", inline(array(*key_structs))
    ).dropna()
    key_columns = ["table_name", "column_name", "value"]
    duplicate_keys = (
        key_values.groupBy(*key_columns)
        .agg(F.min("line_id").alias("first_line"), count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    duplicate_lines = salted_lookup(key_values, duplicate_keys, key_columns).filter(
        col("line_id") > col("first_line")
    )
    return duplicate_lines.withColumn("rule", lit("unique"))


def _find_orphaned_profiles(
    checked_lines: DataFrame, existing_users: DataFrame
) -> DataFrame:
    line_user_ids = checked_lines.select(
        "line_id", "table_name", "fields.user_id"
    ).dropna()
    users = union_all(
        [existing_users, line_user_ids.filter(col("table_name") == "app_users")]
    )
    profiles = line_user_ids.filter(col("table_name") == "user_profiles")
    orphans = salted_lookup(
        profiles, users.select("user_id").distinct(), ["user_id"], "left_anti"
    )
    return orphans.withColumns(
        {"rule": lit("foreign_key"), "column_name": lit("user_id")}
    )
