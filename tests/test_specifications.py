"""Test that every query with a SQL spec returns the same result as that spec in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.catalog import commands
from ledgerloom.spec import load_spec_sql, list_spec_names
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_table, query_duckdb
from tests.support.rows import write_tables

LEDGERS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def folders(sample, tmp_path_factory):
    return {
        "sample": sample,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, spread_spark, folders):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(ledger, name):
        session = spread_spark if ledger == "awkward" else spark
        return commands()[name](session, folders[ledger]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["ledger"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_spec_names())
@pytest.mark.parametrize("ledger", LEDGERS)
def test_query_matches_sql_spec(results, folders, ledger, name):
    assert_same_table(
        results[ledger, name].result(),
        query_duckdb(folders[ledger], load_spec_sql(name)),
    )
