"""Batch-process user requests: sign-ups, profile forms, new bank links and deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    max_by,
    regexp_extract,
    struct,
    when,
)

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.money import parse_money
from ledgerloom.functions.text import (
    blank_to_null,
    first_failed_check,
    is_blank,
    normalize_email,
    strip,
)
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.keyed import last_per_key, union_all
from ledgerloom.operators.merge import (
    get_new_rows,
    append,
    delete,
    merge_with_surrogate_ids,
    upsert,
)
from ledgerloom.operators.sequence import with_row_number
from ledgerloom.schemas import DEFAULT_CURRENCY
from ledgerloom.scope import Users, filter_users
from ledgerloom.sources.ledger import Folder, Ledger, Source, open_ledger
from ledgerloom.sources.requests import (
    REQUEST_ORDER,
    get_requesting_users,
    get_requests,
)

# These tables can retain a deleted user's rows. Reusing the id would expose them to a new user.
_TABLES_WITH_USERS = (
    "app_users",
    "user_profiles",
    "bank_links",
    "category_rules",
    "budgets",
)
# The maximum decimal precision is 38 digits; one is reserved for a carry.
_ID_COUNTER_DIGITS = 37


def register_users(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Create a user for the first sign-up with each new email and return every request's outcome.

    Emails are trimmed and lowercased. The ``outcome`` is ``created`` (with the new ``user_id``),
    ``missing_email`` or ``already_registered``. New ids are greater than every id, of any length,
    that is still stored in a table or appears in a deletion request.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    email = normalize_email("email").alias("email")
    sign_ups = get_requests(ledger, "register", email).distinct()
    new_sign_ups = get_new_rows(
        ledger["app_users"].select(email),
        sign_ups.dropna(subset="email"),
        "email",
        REQUEST_ORDER,
    )
    new_users = with_row_number(new_sign_ups, REQUEST_ORDER).withColumns(
        {
            "user_id": _increment_id(_get_max_user_id(ledger), col("number")),
            "created_at": col("requested_at"),
        }
    )
    outcome = (
        when(col("user_id").isNotNull(), "created")
        .when(col("email").isNull(), "missing_email")
        .otherwise("already_registered")
    )
    outcomes = sign_ups.join(
        new_users.select("request_id", "user_id"), "request_id", "left"
    ).select("request_id", "email", outcome.alias("outcome"), "user_id")
    rejected = outcomes.filter(col("user_id").isNull())
    return ledger.publish(
        "sign-ups",
        app_users=append(ledger["app_users"], new_users, REQUEST_ORDER),
        sign_up_outcomes=outcomes,
        rejected_sign_ups=rejected.select(
            "request_id", "email", col("outcome").alias("reason")
        ),
    )["sign_up_outcomes"]


def clean_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return every submitted profile form after cleaning, as a preview of ``save_profiles``."""
    forms = get_requests(
        open_ledger(spark, source), "profile", "user_id", "profile_form"
    )
    return forms.distinct().select("request_id", "user_id", *_clean_form_columns())


def save_profiles(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Upsert each user's profile from their latest form, keeping the photo; return all profiles.

    Blank names and unparseable numbers or dates become null, and a blank currency falls back to
    the default. Forms from unknown users are rejected.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    users = ledger["app_users"]
    profiles = ledger["user_profiles"]
    forms = get_requests(ledger, "profile", "user_id", "profile_form")
    updates = (
        last_per_key(forms, ["user_id"], REQUEST_ORDER)
        .join(users, "user_id", "left_semi")
        .select(
            "user_id", *_clean_form_columns(), col("requested_at").alias("updated_at")
        )
        .join(profiles.select("user_id", "profile_photo_url"), "user_id", "left")
    )
    unmatched_forms = salted_lookup(forms, users, ["user_id"], "left_anti").distinct()
    return ledger.publish(
        "profiles",
        user_profiles=upsert(ledger.located("user_profiles"), updates, "user_id"),
        rejected_profile_forms=unmatched_forms.withColumn(
            "reason", lit("unknown_user")
        ),
    )["user_profiles"]


def register_bank_links(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Upsert requested bank links and return all links. The latest request sets a link's owner."""
    ledger = open_ledger(spark, source).writing_to(output_dir)
    reason = first_failed_check(
        missing_user_id=is_blank("user_id"), missing_item_id=is_blank("item_id")
    )
    requests = get_requests(
        ledger, "link", "user_id", "item_id", reason.alias("reason")
    )
    latest = last_per_key(
        requests.filter(col("reason").isNull()), ["item_id"], REQUEST_ORDER
    )
    return ledger.publish(
        "links",
        bank_links=merge_with_surrogate_ids(
            ledger.located("bank_links"), latest, "item_id", REQUEST_ORDER
        ),
        rejected_link_requests=requests.dropna(subset="reason").distinct(),
    )["bank_links"]


def delete_users_cascade(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    users: Users = None,
) -> DataFrame:
    """Delete users, cascading only to their profiles, and return both tables' remaining rows.

    ``users`` defaults to those who requested deletion.
    """
    ledger = open_ledger(spark, source).writing_to(output_dir)
    target_users = get_requesting_users(ledger, "delete") if users is None else users
    users_to_delete = filter_users(ledger["app_users"], target_users)
    tables = ("app_users", "user_profiles")
    ledger = ledger.publish(
        "deletions",
        **{
            name: delete(ledger.located(name), users_to_delete, "user_id")
            for name in tables
        },
    )
    remaining = union_all(
        ledger[name].withColumn("table_name", lit(name)) for name in tables
    )
    return remaining.select("table_name", "user_id", "email")


def _clean_form_columns() -> list[Column]:
    form = col("profile_form")
    currency = coalesce(
        blank_to_null(form["preferred_currency"]), lit(DEFAULT_CURRENCY)
    )

    def parse_amount(name: str) -> Column:
        return parse_money(strip(form[name])).alias(name)

    return [
        strip(form["first_name"]).alias("first_name"),
        strip(form["last_name"]).alias("last_name"),
        parse_amount("monthly_income"),
        parse_amount("savings_goal_amount"),
        parse_date(form["savings_goal_date"]).alias("savings_goal_date"),
        parse_amount("debt_payoff_goal"),
        currency.alias("preferred_currency"),
    ]


def _get_max_user_id(ledger: Ledger) -> str:
    """Return the largest numeric id in use without leading zeros, or an empty string if none."""
    stored_ids = [
        ledger[name].select("user_id") for name in _TABLES_WITH_USERS if name in ledger
    ]
    # Deletion requests persist after the user is deleted and would also apply to a reused id.
    used_ids = union_all([*stored_ids, get_requesting_users(ledger, "delete")])
    digits = regexp_extract("user_id", r"\A0*+([0-9]*+)\z", 1)
    return used_ids.agg(max_by(digits, struct(length(digits), digits))).first()[0] or ""


def _increment_id(base_id: str, increment: Column) -> Column:
    """Increment a numeric id of any length. A carry out of the suffix adds a digit to the id."""
    prefix = base_id[:-_ID_COUNTER_DIGITS]
    suffix = base_id[-_ID_COUNTER_DIGITS:]
    new_suffix = (lit(suffix or "0").cast("decimal(38,0)") + increment).cast("string")
    width = greatest(length(new_suffix), lit(len(suffix)))
    return concat(lit(prefix), lpad(new_suffix, width, "0"))
