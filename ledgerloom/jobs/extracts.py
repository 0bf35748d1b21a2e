"""Migrate a legacy database from extracted tables that already use the ledger's column types.

Existing rows take precedence, so the migration is idempotent: reruns insert no duplicates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from ledgerloom import defaults
from ledgerloom.functions.text import first_failed_check
from ledgerloom.operators.joins import prefilter_by_keys, salted_lookup
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.merge import append
from ledgerloom.schemas import CORE_TABLES, LONG, get_primary_key
from ledgerloom.sources.buckets import repartition_by_bucket
from ledgerloom.sources.dump import column_defaults
from ledgerloom.sources.ledger import TableChange, Folder, Ledger, Source, open_ledger
from ledgerloom.sources.parallel import run_in_parallel
from ledgerloom.sources.scratch import stage

_OUTCOMES = ("rejected", "skipped", "inserted")


def migrate_extracted_tables(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Insert new ``extracted_<table>`` rows into the six core tables and return each row's outcome.

    The inputs are published by ``extract_table``; a missing table is treated as empty. A row is
    ``skipped`` if its key (email, for users) already exists. It is ``rejected`` if it lacks a
    required value, shares its key with another extracted row, is a user whose id is already in use,
    belongs to a rejected user, or is an orphaned profile. All other rows are ``inserted``.
    ``target_id`` is the stored id of a link, account or transaction; new ids follow source order.

    The tables are published atomically, along with ``migration_outcomes``, per-table
    ``migration_counts``, and ``rejected_extracted_rows`` with their rejection reasons.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    if not any(f"extracted_{table}" in ledger for table in CORE_TABLES):
        raise FileNotFoundError(f"no table has been extracted to {ledger.output_dir}")

    existing_ids = ledger["app_users"].select(
        "user_id", lit("id_clash").alias("objection")
    )
    users = _with_outcome(
        _add_rejection_reasons(
            _validate_extracted_rows(ledger, "app_users", run_time),
            existing_ids,
            "user_id",
        )
    )

    def migrate_table(table: str) -> tuple[DataFrame, TableChange]:
        df = (
            users
            if table == "app_users"
            else _classify_extracted_rows(ledger, table, users, run_time)
        )
        order_by = [
            name for name in ("id", get_primary_key(table)) if name in df.columns
        ]
        return df, append(ledger[table], df.filter(_has_outcome("inserted")), order_by)

    migrated = dict(
        zip(
            CORE_TABLES, run_in_parallel(spark, migrate_table, CORE_TABLES), strict=True
        )
    )
    classified = {table: df for table, (df, _) in migrated.items()}
    return ledger.publish(
        "migration",
        **{table: change for table, (_, change) in migrated.items()},
        migration_outcomes=union_all(
            _select_outcomes(table, *result) for table, result in migrated.items()
        ),
        migration_counts=union_all(
            _count_outcomes(table, df) for table, df in classified.items()
        ),
        rejected_extracted_rows=union_all(
            _select_rejected_rows(table, df) for table, df in classified.items()
        ),
    )["migration_outcomes"]


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome


def _validate_extracted_rows(
    ledger: Ledger, table: str, run_time: datetime
) -> DataFrame:
    """Return extracted rows with ``is_stored``, ``target_id`` and any violation as ``reason``."""
    schema = CORE_TABLES[table]
    extracted_table = f"extracted_{table}"
    extracted_df = (
        ledger[extracted_table] if extracted_table in ledger else ledger[table].limit(0)
    )
    default_values = column_defaults(run_time).items()
    fill_exprs = {
        column: coalesce(column, v)
        for column, v in default_values
        if column in schema.names
    }
    null_checks = {
        f"not_null {f.name}": isnull(f.name) for f in schema if not f.nullable
    }
    df = extracted_df.select(schema.names).withColumns(fill_exprs)
    df = df.withColumn("reason", first_failed_check(**null_checks))

    join_key = "email" if table == "app_users" else get_primary_key(table)
    for column in dict.fromkeys([get_primary_key(table), join_key]):
        duplicate_keys = extracted_df.groupBy(column).count().filter(col("count") > 1)
        violations = duplicate_keys.select(
            column, lit(f"unique {column}").alias("objection")
        )
        df = _add_rejection_reasons(df, violations, column)

    target_id = col("id") if "id" in schema.names else lit(None).cast(LONG)
    existing_df = prefilter_by_keys(ledger[table], extracted_df, [join_key]).select(
        join_key, lit(True).alias("is_stored"), target_id.alias("target_id")
    )
    return repartition_by_bucket(df).join(existing_df, join_key, "left")


def _classify_extracted_rows(
    ledger: Ledger, table: str, users: DataFrame, run_time: datetime
) -> DataFrame:
    """Assign an ``outcome`` to each extracted row, using the already classified ``users``."""
    df = _validate_extracted_rows(ledger, table, run_time)
    if "user_id" in df.columns:
        rejected_ids = (
            users.filter(_has_outcome("rejected")).select("user_id").distinct()
        )
        df = _add_rejection_reasons(
            df, rejected_ids.withColumn("objection", lit("rejected_user")), "user_id"
        )
    if table == "user_profiles":
        known_users = union_all(
            [ledger["app_users"], users.filter(_has_outcome("inserted"))]
        )
        unknown_ids = df.select("user_id").subtract(known_users.select("user_id"))
        df = _add_rejection_reasons(
            df, unknown_ids.withColumn("objection", lit("unknown_user")), "user_id"
        )
    return _with_outcome(df)


def _add_rejection_reasons(
    df: DataFrame, violations: DataFrame, join_key: str
) -> DataFrame:
    """Fill each null ``reason`` with the matching ``objection`` from ``violations``, if any."""
    joined = salted_lookup(df, violations, [join_key], "left")
    return joined.withColumn("reason", coalesce("reason", "objection")).drop(
        "objection"
    )


def _with_outcome(df: DataFrame) -> DataFrame:
    outcome = when(col("is_stored"), "skipped").when(isnotnull("reason"), "rejected")
    return stage(df.withColumn("outcome", outcome.otherwise("inserted")))


def _select_outcomes(
    table: str, classified_df: DataFrame, change: TableChange
) -> DataFrame:
    inserted_df = change.added.withColumnRenamed("id", "target_id")
    df = union_all(
        [classified_df.filter(~_has_outcome("inserted")), inserted_df]
    ).fillna({"outcome": "inserted"})
    return df.select(*_row_identifier_columns(table), "outcome", "target_id")


def _count_outcomes(table: str, classified_df: DataFrame) -> DataFrame:
    return classified_df.agg(
        lit(table).alias("table_name"),
        count("*").alias("source_rows"),
        *(count_if(_has_outcome(outcome)).alias(outcome) for outcome in _OUTCOMES),
    )


def _select_rejected_rows(table: str, classified_df: DataFrame) -> DataFrame:
    record = to_json(struct(*CORE_TABLES[table].names)).alias("record")
    return classified_df.filter(_has_outcome("rejected")).select(
        *_row_identifier_columns(table), record, "reason"
    )


def _row_identifier_columns(table: str) -> list[Column]:
    return [
        lit(table).alias("table_name"),
        col(get_primary_key(table)).alias("row_key"),
    ]
