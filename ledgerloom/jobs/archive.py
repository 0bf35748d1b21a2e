"""Load an archive of CSV exports into tables that analysts can query without the ledger.

Each export is a full snapshot of the users it covers, so only the latest per user is needed. It is
identified from the snapshots' lists of completed users, so superseded CSV files are never parsed.
"""

from __future__ import annotations

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from ledgerloom.functions.text import blank_to_null
from ledgerloom.jobs.exports import ACCOUNTS_SNAPSHOT, TRANSACTIONS_SNAPSHOT
from ledgerloom.operators.joins import salted_lookup, adaptive_lookup
from ledgerloom.operators.keyed import last_per_key
from ledgerloom.schemas import TRANSACTION_FIELDS
from ledgerloom.sources.files import Location, literally
from ledgerloom.sources.ledger import TableChange, Folder, Ledger, open_ledger
from ledgerloom.sources.parallel import run_in_parallel
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.snapshots import (
    FEW_USERS,
    file_location,
    find_snapshots,
    read_folders,
    list_completion_files,
    user_partition_path,
)
from ledgerloom.sources.stored import FILE_COLUMN

log = logging.getLogger(__name__)

_SCHEMAS = {"accounts": ACCOUNTS_SNAPSHOT, "transactions": TRANSACTIONS_SNAPSHOT}
_EXPORT_KEY_COLUMNS = ["user_id", "dataset"]
# Break timestamp ties by export key: the key that sorts last is treated as newer.
_RECENCY_COLUMNS = ["exported_at", "export_key"]


def load_export_archive(
    spark: SparkSession, source: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Load each user's latest CSV snapshots from an export archive and return their transactions.

    ``source`` is any directory with snapshots at any depth, and is only read. Rows are published
    to ``current_accounts`` and ``current_transactions`` with their snapshot's ``exported_at``
    timestamp. A newer snapshot replaces all of a user's rows, while users missing from it keep
    their existing rows. A user's partition is loaded only after its export has completed.

    Reruns with the same ``output_dir`` are incremental. Loading exports one at a time, in any order
    or more than once produces the same tables. Empty strings become null. Returned transactions
    include the account name and type when the account is found among the user's accounts.
    """
    tables = open_ledger(spark, source).writing_to(output_dir)
    archive = Location(spark, tables.data_dir)
    receipts = _find_unprocessed_receipts(tables, archive)
    newer_snapshots = _find_newer_snapshots(tables, archive, receipts)

    def load_dataset(dataset: str) -> TableChange:
        return _build_replacement_edit(
            tables, archive, dataset, newer_snapshots.filter(col("dataset") == dataset)
        )

    accounts, transactions = run_in_parallel(spark, load_dataset, _SCHEMAS)
    tables = tables.publish(
        "archive",
        current_accounts=accounts,
        current_transactions=transactions,
        current_snapshots=TableChange(
            newer_snapshots.drop(FILE_COLUMN),
            newer_snapshots.select(*_EXPORT_KEY_COLUMNS, FILE_COLUMN).dropna(),
        ),
        loaded_receipts=TableChange(receipts),
    )
    return _join_accounts(tables["current_transactions"], tables["current_accounts"])


def _find_unprocessed_receipts(tables: Ledger, archive: Location) -> DataFrame:
    """Return the snapshot completion files that previous loads have not processed.

    A ``receipt`` file lists completed users. One is written each time an export adds users to a
    snapshot.
    """
    rows = []
    for snapshot in find_snapshots(archive, _SCHEMAS):
        file_names = list_completion_files(archive / snapshot.export_key)
        rows += ({**snapshot._asdict(), "receipt": name} for name in file_names)
        if not file_names:
            log.warning(
                "%s is left out until an export to it has finished", snapshot.export_key
            )
    string_fields = dict.fromkeys(("export_key", "receipt", "dataset"), pa.string())
    arrow_schema = pa.schema({**string_fields, "exported_at": pa.timestamp("us")})
    spark_schema = (
        "export_key string, receipt string, dataset string, exported_at timestamp_ntz"
    )
    receipts = tables.spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema), spark_schema
    )
    if "loaded_receipts" not in tables:
        return receipts
    return stage(
        receipts.join(tables["loaded_receipts"], ["export_key", "receipt"], "left_anti")
    )


def _find_newer_snapshots(
    tables: Ledger, archive: Location, receipts: DataFrame
) -> DataFrame:
    """Return the latest snapshot per user and dataset in ``receipts``, if newer than that loaded.

    ``FILE_COLUMN`` identifies the ``current_snapshots`` file containing the superseded entry.
    """
    paths = [f"{archive}/{row.export_key}/{row.receipt}" for row in receipts.collect()]
    users = tables.spark.read.schema("user_id string").parquet(*map(literally, paths))
    snapshots = receipts.drop("receipt").distinct()
    keyed_users = users.withColumn(
        "export_key", _snapshot_key_from_path(archive, file_location())
    )
    user_snapshots = salted_lookup(keyed_users, snapshots, ["export_key"])
    latest = last_per_key(user_snapshots, _EXPORT_KEY_COLUMNS, _RECENCY_COLUMNS)
    if "current_snapshots" not in tables:
        return stage(latest.withColumn(FILE_COLUMN, lit(None).cast("string")))
    recency = struct(*_RECENCY_COLUMNS)
    loaded = tables.located("current_snapshots").select(
        *_EXPORT_KEY_COLUMNS, recency.alias("loaded"), FILE_COLUMN
    )
    is_newer = col("loaded").isNull() | (recency > col("loaded"))
    return stage(
        latest.join(loaded, _EXPORT_KEY_COLUMNS, "left").filter(is_newer).drop("loaded")
    )


def _build_replacement_edit(
    tables: Ledger, archive: Location, dataset: str, snapshots: DataFrame
) -> TableChange:
    """Build the change that replaces each user's rows with those from their newer snapshot.

    If a snapshot is the latest for only a few users, only those users' partitions are read.
    """
    with_counts = salted_lookup(
        snapshots, snapshots.groupBy("export_key").count(), ["export_key"]
    )
    snapshot_path = col("export_key")
    read_path = when(
        col("count") <= FEW_USERS, user_partition_path(snapshot_path)
    ).otherwise(snapshot_path)
    paths = [
        f"{archive}/{row[0]}"
        for row in with_counts.select(read_path).distinct().collect()
    ]
    schema = _SCHEMAS[dataset]
    table_name = f"current_{dataset}"
    records = read_folders(
        tables.spark,
        paths,
        schema,
        "export_key",
        partial(_snapshot_key_from_path, archive),
    )
    user_snapshots = snapshots.select("user_id", *_RECENCY_COLUMNS)
    current = adaptive_lookup(
        records.fillna({"user_id": ""}), user_snapshots, ["user_id", "export_key"]
    )
    new_rows = current.select("user_id", "exported_at", *schema.names[1:])
    if table_name not in tables or not paths:
        return TableChange(new_rows)
    user_files = tables.located(table_name).select("user_id", FILE_COLUMN).distinct()
    return TableChange(
        new_rows,
        stage(user_files.join(snapshots.select("user_id"), "user_id", "left_semi")),
    )


def _snapshot_key_from_path(archive: Location, file: Column) -> Column:
    """Extract the snapshot key: the archive-relative directory two levels above the file."""
    rel_path = substr(file, lit(len(str(archive).rstrip("/")) + 2))
    return left(
        rel_path, length(rel_path) - length(substring_index(rel_path, "/", -2)) - 1
    )


def _join_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    join_keys = ["user_id", "account_id"]
    account_details = accounts.fillna("", join_keys).select(
        *join_keys, col("name").alias("account_name"), col("type").alias("account_type")
    )
    joined = salted_lookup(
        transactions.fillna("", join_keys),
        account_details,
        join_keys,
        "left",
        spread_by="id",
    )
    return joined.withColumns({name: blank_to_null(name) for name in join_keys}).select(
        "user_id",
        "transaction_id",
        "exported_at",
        "account_id",
        "account_name",
        "account_type",
        *TRANSACTION_FIELDS[1:],
    )
