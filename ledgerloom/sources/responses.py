"""The provider's account responses, each a full snapshot of one link's accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from ledgerloom.functions.text import first_failed_check, is_blank
from ledgerloom.sources.feed import is_successful

RESPONSE_KEY = ("item_id", "snapshot_seq")
RESPONSE_ORDER = ("requested_item_id", "snapshot_seq", "position")

# The provider's error code for a link whose user must reauthenticate with the bank.
LOGIN_REQUIRED = "ITEM_LOGIN_REQUIRED"


def link_status() -> Column:
    """Derive the link status from a response: ``ok``, ``needs_reauth`` or ``error``."""
    needs_reauth = col("error_code").contains(LOGIN_REQUIRED)
    return (
        when(is_successful(), "ok")
        .when(needs_reauth, "needs_reauth")
        .otherwise("error")
    )


def account_entries(responses: DataFrame, *response_columns: str) -> DataFrame:
    """Explode successful responses into one row per account, retaining ``response_columns``.

    ``requested_item_id`` is the link in the request, and ``item_id`` is the one the provider
    returned. ``problem`` names the first missing required field.
    """
    exploded = responses.filter(is_successful()).select(
        "*", posexplode("accounts").alias("_index", "_account")
    )
    account_fields = ("account_id", "name", "official_name", "type", "subtype", "mask")
    entries = exploded.select(
        col("item_id").alias("requested_item_id"),
        "snapshot_seq",
        (col("_index") + 1).alias("position"),
        *response_columns,
        "item.item_id",
        *(f"_account.{name}" for name in account_fields),
        col("_account.balances.current").alias("current_balance"),
        col("_account.balances.available").alias("available_balance"),
        "_account.balances.iso_currency_code",
    )
    null_checks = {name: col(name).isNull() for name in ("item_id", "name", "type")}
    problem = first_failed_check(account_id=is_blank("account_id"), **null_checks)
    return entries.withColumn("problem", problem)
