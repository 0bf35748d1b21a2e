"""Synthetic row factories with sensible defaults, so tests specify only the relevant fields."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.schemas import TABLES

MAY_FIRST = date(2026, 5, 1)
NOON = datetime(2026, 5, 1, 12)


def money(value):
    return None if value is None else Decimal(str(value))


def day(offset):
    return MAY_FIRST + timedelta(days=offset)


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_tables(folder, **rows):
    """Write every table as Parquet. An ``id`` column defaults to the row's 1-based position."""
    for table in TABLES:
        rows_with_ids = [
            {"id": n, **row} for n, row in enumerate(rows.pop(table, []), 1)
        ]
        write_table(Path(folder) / f"{table}.parquet", table, rows_with_ids)
    assert not rows, f"no such tables: {list(rows)}"
    return str(folder)


def user(user_id, email=None):
    return {
        "user_id": user_id,
        "email": email or f"{user_id}@mail.example",
        "created_at": NOON,
    }


def profile(user_id, **fields):
    return {
        "user_id": user_id,
        "preferred_currency": "USD",
        "updated_at": NOON,
        **fields,
    }


def link(item_id, user_id):
    return {"item_id": item_id, "user_id": user_id}


def account(account_id, item_id="i1", **fields):
    return {
        "account_id": account_id,
        "item_id": item_id,
        "name": "Main",
        "type": "other",
        **fields,
    }


def cursor(item_id, value, last_page_seq):
    return {
        "item_id": item_id,
        "transactions_cursor": value,
        "last_page_seq": last_page_seq,
    }


def txn(transaction_id, amount=1, on=0, account_id="a1", **fields):
    return {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "name": "Shop",
        "amount": money(amount),
        "date": day(on),
        "pending": False,
        **fields,
    }


def page(page_seq, item_id="i1", removed=(), **fields):
    timestamp = NOON + timedelta(minutes=page_seq)
    return {
        "item_id": item_id,
        "page_seq": page_seq,
        "fetched_at": timestamp,
        "landed_at": timestamp,
        "next_cursor": f"c{page_seq}",
        "has_more": False,
        "removed": [{"transaction_id": transaction_id} for transaction_id in removed],
        **fields,
    }


def response(snapshot_seq, item_id="i1", balances=None, **fields):
    accounts = [
        account(account_id, balances={"current": money(balance)})
        for account_id, balance in (balances or {}).items()
    ]
    return {
        "item_id": item_id,
        "snapshot_seq": snapshot_seq,
        "fetched_at": NOON + timedelta(days=snapshot_seq),
        "item": {"item_id": item_id},
        "accounts": accounts,
        **fields,
    }


def request(request_id, kind, user_id=None, **fields):
    timestamp = NOON + timedelta(minutes=request_id)
    return {
        "request_id": request_id,
        "requested_at": timestamp,
        "kind": kind,
        "user_id": user_id,
        **fields,
    }


def make_dump_lines(*lines):
    """Build dump lines from ``(table_name, record)`` pairs; each record is a dict or raw text."""
    return [
        {
            "line_id": n,
            "table_name": table,
            "record": json.dumps(r) if isinstance(r, dict) else r,
        }
        for n, (table, r) in enumerate(lines, 1)
    ]


def make_base_tables():
    """Return baseline users, links and accounts.

    User 1 has accounts a1 and a2 on link i1, user 2 has a3 on i2, and user 3 has none.
    """
    return {
        "app_users": [user("1"), user("2"), user("3")],
        "bank_links": [link("i1", "1"), link("i2", "2")],
        "bank_accounts": [account("a1"), account("a2"), account("a3", "i2")],
    }
