"""Helpers for collecting results as Python values and comparing them with SQL query results."""

from pathlib import Path

import duckdb
import pytest

from ledgerloom.schemas import TABLES


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_as_dict(df, key_col, value_col):
    """Collect two columns into a dict, asserting that ``key_col`` is unique."""
    pairs = rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def sort_rows(tuples):
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(tuples, key=sort_key)


def query_duckdb(folder, query):
    """Run a DuckDB query over the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(str(Path(folder) / f"{table}.parquet")).create_view(table)
        return conn.sql(query).to_arrow_table()


def query_rows(folder, query):
    return _to_sorted_tuples(query_duckdb(folder, query))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have equal columns, types and rows, within float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        approx_row = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_row)


def _to_sorted_tuples(table):
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )
