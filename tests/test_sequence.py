"""Test that sliced windows match native Spark windows, even when one group spans every slice."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, last, row_number

from ledgerloom.operators import sequence
from tests.support.compare import rows


@pytest.fixture(params=["spark", "spread_spark"])
def readings(request):
    """Return a DataFrame with one hot key, 20% null keys and long runs of null values."""
    return (
        request.getfixturevalue(request.param)
        .range(600, numPartitions=4)
        .selectExpr(
            "id",
            "CASE WHEN id % 5 = 0 THEN NULL WHEN id % 7 = 0 THEN id % 9 ELSE 4 END AS key",
            "hash(id) AS at",
            "IF(id % 97 < 2 OR id % 35 = 7, pmod(hash(id, 1), 50), NULL) AS value",
        )
    )


def test_running_measures_match_native_window_functions(readings):
    value = col("value")
    window = Window.partitionBy("key").orderBy(desc("at"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "position": (sequence.position(), row_number().over(window)),
        "least": (sequence.min_before(value), F.min(value).over(preceding_window)),
        "greatest": (sequence.max_before(value), F.max(value).over(preceding_window)),
        "previous": (
            sequence.previous(value),
            last(value, True).over(preceding_window),
        ),
        "following": (
            sequence.following(value),
            first(value, True).over(following_window),
        ),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    expected_df = readings.withColumns(
        {name: expr for name, (_, expr) in cases.items()}
    )
    result_df = sequence.with_running_measures(
        readings, ["key"], [desc("at")], **measures
    )
    assert rows(result_df) == rows(expected_df)


@pytest.mark.parametrize("limit", [None, 3, 5000])
def test_ranking_matches_row_number_for_any_limit(readings, limit):
    position = row_number().over(Window.partitionBy("key").orderBy("at"))
    expected_df = readings.withColumn("position", position).filter(
        col("position") <= (limit or 600)
    )
    assert rows(sequence.rank_within_groups(readings, ["key"], ["at"], limit)) == rows(
        expected_df
    )


def test_row_numbers_are_consecutive_when_sort_keys_tie(readings):
    result_rows = rows(
        sequence.with_row_number(readings.dropna(subset="key"), ["key"]),
        "number",
        "key",
    )
    assert [number for number, _ in result_rows] == list(range(1, 481))
    assert [key for _, key in result_rows] == sorted(key for _, key in result_rows)
