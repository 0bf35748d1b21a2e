"""Test column expressions and argument handling."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, explode, lit

from ledgerloom.functions import dates, money as money_functions, text
from ledgerloom.scope import Scope, positive_or_default, create_users_df
from tests.support.compare import rows
from tests.support.rows import money


@pytest.fixture
def applied(spark):
    """Return a helper that maps each input string to the result of a column function."""

    def apply(column_fn, inputs):
        input_df = spark.range(1).select(explode(lit(list(inputs))).alias("value"))
        return dict(input_df.select("value", column_fn(col("value"))).collect())

    return apply


def test_parse_money_preserves_precision_and_rounds_half_up(applied):
    cases = {
        "0": "0",
        "+5.": "5",
        ".00005": "0.0001",
        "-.00005": "-0.0001",
        "0.000049999": "0",
        "1.5E3": "1500",
        "12345678901234.56785": "12345678901234.5679",
        "99999999999999.99994": "99999999999999.9999",
        "0e99": "0",
        "1e-999999999": "0",
    }
    assert applied(money_functions.parse_money, cases) == {
        k: money(v) for k, v in cases.items()
    }


def test_parse_money_returns_null_for_invalid_input(applied):
    invalid = [
        "",
        ".",
        "1,000",
        "1_500",
        "nan",
        "inf",
        "12d",
        "0x10",
        "٣",
        " 1",
        "1\n",
        "1e14",
    ]
    invalid += ["99999999999999.99995", "1e999999999999", None]
    assert applied(money_functions.parse_money, invalid) == dict.fromkeys(invalid)


def test_cents_round_half_away_from_zero(applied):
    actual = applied(
        lambda value: money_functions.round_to_cents(value.cast("decimal(18,4)")),
        ["1.005", "1.0049", "-1.005", None],
    )
    assert list(actual.values()) == [money("1.01"), 1, money("-1.01"), 0]


def test_parses_only_complete_valid_dates_and_timestamps(applied):
    invalid = [
        "2026-05",
        "2026-5-1",
        "2026-02-30",
        "2026-05-01 ",
        "2026-05-01\n",
        "0000-01-01",
        "",
    ]
    assert applied(dates.parse_date, [*invalid, "2024-02-29"]) == {
        **dict.fromkeys(invalid),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2026-05-01",
        "2026-05-01T01:02:03",
        "2026-05-01 24:00:00",
        "2026-05-01 01:02:03.5",
    ]
    assert applied(dates.parse_time, [*invalid, "2026-05-01 01:02:03"]) == {
        **dict.fromkeys(invalid),
        "2026-05-01 01:02:03": datetime(2026, 5, 1, 1, 2, 3),
    }


def test_timezone_aware_datetime_is_converted_to_utc():
    aware_datetime = datetime(2026, 6, 1, 1, tzinfo=timezone(timedelta(hours=12)))
    assert dates.as_utc(aware_datetime) == datetime(2026, 5, 31, 13)


def test_normalize_email_trims_unicode_whitespace_and_lowercases(applied):
    # The email addresses are synthetic.
    cases = {
        "\u00a0\tÉ b@X.example\u3000\n": "é b@x.example",
        " \r\n": None,
        "": None,
        None: None,
    }
    assert applied(text.normalize_email, cases) == cases


def test_trigrams_are_built_from_code_points(applied):
    cases = {"ab": [], "aaaa": ["aaa"], "a😀\nb": ["a😀\n", "😀\nb"]}
    assert applied(text.trigrams, cases) == cases


def test_plain_words_drop_accents_digits_and_punctuation(applied):
    cases = {"TAP *José's Cafe\u0301 #12 商店": "tap joses cafe 商店", "123": ""}
    assert applied(text.plain_words, cases) == cases


@pytest.mark.parametrize("bound", ["2026-05", "20260501", "2026-02-30"])
def test_scope_rejects_invalid_dates(bound):
    with pytest.raises(ValueError):
        Scope(end_date=bound)


def test_limits_fall_back_to_the_default_or_one():
    assert [positive_or_default(value, 10) for value in (None, 0, -4, 3)] == [
        10,
        10,
        1,
        3,
    ]


def test_create_users_df_accepts_numeric_ids_and_rejects_bare_string(spark):
    assert rows(create_users_df(spark, [1, "1", "02"])) == [("02",), ("1",)]
    assert rows(create_users_df(spark, [])) == []
    with pytest.raises(TypeError):
        create_users_df(spark, "12")
