"""Fixed schemas of the stored tables and landed inputs.

The ownership hierarchy is user -> bank link (also called an item) -> account -> transaction.
Timestamps are timezone-naive and represent UTC. A positive amount is an outflow. The first column
of a stored table is its key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)
WIDE_MONEY = DecimalType(28, 4)
CENTS = DecimalType(28, 2)
TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()

DEFAULT_CURRENCY = "USD"


def _required_field(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional_field(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type)


def _struct(*fields: StructField) -> StructType:
    return StructType(list(fields))


APP_USERS = _struct(
    _required_field("user_id"),
    _required_field("email"),
    _required_field("created_at", TIME),
)

USER_PROFILES = _struct(
    _required_field("user_id"),
    _optional_field("first_name"),
    _optional_field("last_name"),
    _optional_field("monthly_income", MONEY),
    _optional_field("savings_goal_amount", MONEY),
    _optional_field("savings_goal_date", DATE),
    _optional_field("debt_payoff_goal", MONEY),
    _required_field("preferred_currency"),
    _optional_field("profile_photo_url"),
    _required_field("updated_at", TIME),
)

BANK_LINKS = _struct(
    _required_field("item_id"), _required_field("id", LONG), _required_field("user_id")
)

BANK_ACCOUNTS = _struct(
    _required_field("account_id"),
    _required_field("id", LONG),
    _required_field("item_id"),
    _required_field("name"),
    _optional_field("official_name"),
    _required_field("type"),
    _optional_field("subtype"),
    _optional_field("mask"),
    _optional_field("current_balance", MONEY),
    _optional_field("available_balance", MONEY),
    _optional_field("iso_currency_code"),
)

BANK_TRANSACTIONS = _struct(
    _required_field("transaction_id"),
    _required_field("id", LONG),
    _required_field("account_id"),
    _required_field("name"),
    _optional_field("merchant_name"),
    _required_field("amount", MONEY),
    _required_field("date", DATE),
    _required_field("pending", FLAG),
    _optional_field("iso_currency_code"),
    _optional_field("unofficial_currency_code"),
)

SYNC_STATE = _struct(
    _required_field("item_id"),
    _optional_field("transactions_cursor"),
    _optional_field("last_page_seq", LONG),
)

CATEGORY_RULES = _struct(
    _required_field("user_id"), _required_field("merchant"), _required_field("category")
)

BUDGETS = _struct(
    _required_field("user_id"),
    _required_field("category"),
    _required_field("target", MONEY),
)

# Provider-supplied transaction and account fields, excluding the key columns.
TRANSACTION_FIELDS = tuple(BANK_TRANSACTIONS.names[2:])
ACCOUNT_FIELDS = tuple(BANK_ACCOUNTS.names[2:])

FEED_ENTRY = _struct(
    *(
        _optional_field(field.name, field.dataType)
        for field in BANK_TRANSACTIONS
        if field.name != "id"
    )
)

FEED_PAGES = _struct(
    _required_field("item_id"),
    _required_field("page_seq", LONG),
    _required_field("fetched_at", TIME),
    _required_field("landed_at", TIME),
    _optional_field("error_code"),
    _optional_field("request_cursor"),
    _optional_field("next_cursor"),
    _optional_field("has_more", FLAG),
    _optional_field("added", ArrayType(FEED_ENTRY)),
    _optional_field("modified", ArrayType(FEED_ENTRY)),
    _optional_field(
        "removed",
        ArrayType(
            _struct(_optional_field("transaction_id"), _optional_field("account_id"))
        ),
    ),
)

_BALANCES = _struct(
    _optional_field("current", MONEY),
    _optional_field("available", MONEY),
    _optional_field("iso_currency_code"),
)

_LISTED_ACCOUNT = _struct(
    _optional_field("account_id"),
    _optional_field("name"),
    _optional_field("official_name"),
    _optional_field("type"),
    _optional_field("subtype"),
    _optional_field("mask"),
    _optional_field("balances", _BALANCES),
)

ACCOUNT_RESPONSES = _struct(
    _required_field("item_id"),
    _required_field("snapshot_seq", LONG),
    _required_field("fetched_at", TIME),
    _optional_field("error_code"),
    _optional_field("item", _struct(_optional_field("item_id"))),
    _optional_field("accounts", ArrayType(_LISTED_ACCOUNT)),
)

_PROFILE_FORM = _struct(
    _optional_field("first_name"),
    _optional_field("last_name"),
    _optional_field("monthly_income"),
    _optional_field("savings_goal_amount"),
    _optional_field("savings_goal_date"),
    _optional_field("debt_payoff_goal"),
    _optional_field("preferred_currency"),
)

_VIEW_ARGS = _struct(
    _optional_field("start_date"),
    _optional_field("end_date"),
    _optional_field("include_pending"),
    _optional_field("max_rows", IntegerType()),
    _optional_field("merchants", ArrayType(TEXT)),
)

USER_REQUESTS = _struct(
    _required_field("request_id", LONG),
    _required_field("requested_at", TIME),
    _required_field("kind"),
    _optional_field("user_id"),
    _optional_field("email"),
    _optional_field("item_id"),
    _optional_field("reset_cursor", FLAG),
    _optional_field("profile_form", _PROFILE_FORM),
    _optional_field("view_args", _VIEW_ARGS),
)

LEGACY_ROWS = _struct(
    _required_field("line_id", LONG),
    _required_field("table_name"),
    _optional_field("record"),
)

CORE_TABLES = {
    "app_users": APP_USERS,
    "user_profiles": USER_PROFILES,
    "bank_links": BANK_LINKS,
    "bank_accounts": BANK_ACCOUNTS,
    "bank_transactions": BANK_TRANSACTIONS,
    "sync_state": SYNC_STATE,
}

TABLES = {
    **CORE_TABLES,
    "category_rules": CATEGORY_RULES,
    "budgets": BUDGETS,
    "feed_pages": FEED_PAGES,
    "account_responses": ACCOUNT_RESPONSES,
    "user_requests": USER_REQUESTS,
    "legacy_rows": LEGACY_ROWS,
}

# Logs of the changes that syncs have applied, so that no job reapplies or reverts another's work.
LOGS = {
    "applied_feed_entries": _struct(
        _required_field("transaction_id"),
        _required_field("item_id"),
        _required_field("page_seq", LONG),
        _required_field("entry_seq", IntegerType()),
    ),
    "applied_responses": _struct(
        _required_field("item_id"), _required_field("snapshot_seq", LONG)
    ),
    "applied_account_entries": _struct(
        _required_field("account_id"),
        _required_field("requested_item_id"),
        _required_field("snapshot_seq", LONG),
        _required_field("position", IntegerType()),
        *(BANK_ACCOUNTS[name] for name in ACCOUNT_FIELDS),
    ),
}


def get_primary_key(table: str) -> str:
    """Return the name of a core table's primary key column."""
    return CORE_TABLES[table].names[0]
