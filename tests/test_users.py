"""Tests for user registration, profile updates, bank links and deletion, using synthetic data."""

import pytest

from ledgerloom import open_ledger
from ledgerloom.jobs import users
from tests.support.compare import collect_as_dict, rows
from tests.support.rows import NOON, make_base_tables, link, profile, request, user


def test_registration_is_idempotent_and_never_reuses_deleted_user_ids(
    spark, tables, out
):
    input_dir = tables(
        app_users=[user("1", "Ann@mail.example"), user("legacy")],
        bank_links=[link("i1", "99999999999999999999")],
        user_requests=[
            request(1, "register", email=" ann@MAIL.example"),
            request(2, "register", email="Bo@mail.example"),
            request(3, "register", email="bo@mail.example\u00a0", requested_at=NOON),
            request(4, "register", email="\t"),
        ],
    )
    assert rows(users.register_users(spark, input_dir, out)) == [
        (1, "ann@mail.example", "already_registered", None),
        (2, "bo@mail.example", "already_registered", None),
        (3, "bo@mail.example", "created", "100000000000000000000"),
        (4, None, "missing_email", None),
    ]
    assert rows(open_ledger(spark, out)["rejected_sign_ups"], "request_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert (
        users.register_users(spark, input_dir, out)
        .filter("outcome = 'created'")
        .isEmpty()
    )
    assert open_ledger(spark, out)["app_users"].count() == 3


@pytest.mark.parametrize(
    ("stored", "issued"),
    [
        (["000", "12x"], [1, 2]),
        (["9", "0" * 50 + "10"], [11, 12]),
        ([10**37], [10**37 + 1, 10**37 + 2]),
        ([10**38, 99], [10**38 + 1, 10**38 + 2]),
        (["9" * 5000 + "8"], ["9" * 5001, "9" * 4964 + str(10**37)]),
    ],
    ids=["zero", "padded", "38 digits", "39 digits", "carry"],
)
def test_new_user_ids_exceed_existing_ids_of_any_length(spark, tables, stored, issued):
    input_dir = tables(
        app_users=[user(str(user_id)) for user_id in stored],
        user_requests=[
            request(n, "register", email=f"new{n}@mail.example") for n in range(2)
        ],
    )
    created_ids = collect_as_dict(
        users.register_users(spark, input_dir), "request_id", "user_id"
    )
    assert created_ids == dict(enumerate(map(str, issued)))


def test_profile_form_overwrites_profile_but_preserves_photo(spark, tables, out):
    form = {"first_name": "  ", "monthly_income": "1,000", "debt_payoff_goal": " 0 "}
    input_dir = tables(
        **make_base_tables(),
        user_profiles=[
            profile(
                "1", first_name="Ann", preferred_currency="EUR", profile_photo_url="p"
            )
        ],
        user_requests=[
            request(1, "profile", "1", profile_form=form),
            request(2, "profile", "9"),
        ],
    )
    columns = ("first_name", "monthly_income", "debt_payoff_goal", "preferred_currency")
    profiles_df = users.save_profiles(spark, input_dir, out)
    assert rows(profiles_df, *columns, "profile_photo_url") == [
        (None, None, 0, "USD", "p")
    ]
    assert rows(open_ledger(spark, out)["rejected_profile_forms"], "request_id") == [
        (2,)
    ]


def test_links_keep_their_ids_when_registered_again(spark, tables, out):
    user_items = [("3", "i1"), ("3", "new"), ("", "other"), ("3", None)]
    requests = [
        request(n, "link", uid, item_id=item)
        for n, (uid, item) in enumerate(user_items)
    ]
    input_dir = tables(**make_base_tables(), user_requests=requests)
    for _ in range(2):
        links_df = users.register_bank_links(spark, input_dir, out)
        assert rows(links_df) == [("i1", 1, "3"), ("i2", 2, "2"), ("new", 3, "3")]
    rejected_df = open_ledger(spark, out)["rejected_link_requests"]
    assert collect_as_dict(rejected_df, "request_id", "reason") == {
        2: "missing_user_id",
        3: "missing_item_id",
    }


def test_user_deletion_cascades_only_to_profiles(spark, tables, out):
    input_dir = tables(**make_base_tables(), user_profiles=[profile("1"), profile("9")])
    remaining_df = users.delete_users_cascade(spark, input_dir, out, users=[1, 2, 9])
    assert rows(remaining_df, "table_name", "user_id") == [
        ("app_users", "3"),
        ("user_profiles", "9"),
    ]
    assert set(open_ledger(spark, out).published) == {"app_users", "user_profiles"}
