"""User requests from the app: sign-ups, forms, new links, reports, refreshes and deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.sources.ledger import Ledger

REQUEST_ORDER = ("requested_at", "request_id")


def get_requests(ledger: Ledger, kind: str, *columns: Column | str) -> DataFrame:
    """Return requests of one kind with the given columns. The result may contain duplicates."""
    requests = ledger["user_requests"].filter(col("kind") == kind)
    return requests.select("request_id", "requested_at", *columns)


def get_requesting_users(ledger: Ledger, kind: str) -> DataFrame:
    """Return each distinct ``user_id`` that made a request of the given kind."""
    return get_requests(ledger, kind, "user_id").select("user_id").dropna().distinct()
