"""Helpers for checking which files and rows a query scans."""

from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from ledgerloom.sources.stored import collect_file_paths


class ScanInfo(NamedTuple):
    files: int
    rows: int
    partition_filters: str


def profile_ledger_scan(df):
    """Run a query and return the metrics and partition filters of its transactions scan.

    The query must scan the transactions exactly once, with adaptive query execution disabled.
    """
    profiled_df = df.select("*")
    profiled_df.collect()
    leaves = profiled_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    (scan,) = (
        node for node in scans if "transaction_id" in node.relation().schema().toDDL()
    )
    num_files, num_rows = (
        scan.metrics().apply(name).value() for name in ("numFiles", "numOutputRows")
    )
    return ScanInfo(num_files, num_rows, scan.partitionFilters().mkString(" and "))


def list_table_files(ledger, table="bank_transactions"):
    """Return the local paths of a table's data files."""
    return {
        Path(unquote(urlparse(uri).path))
        for uri in collect_file_paths(ledger.located(table))
    }


def corrupt_parquet_data(path):
    """Corrupt a Parquet file's data but not its footer, so scans fail unless they skip the data."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
