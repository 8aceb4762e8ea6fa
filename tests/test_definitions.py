"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from wearcast.queries.catalog import get_all_queries
from wearcast.queries.definitions import list_sql_queries, load_sql_definition


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    generated_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    root = os.environ.get("TEST_DATA_DIR")
    return generated_dirs | {"sample": f"{root}/sf0.001"} if root else generated_dirs


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates on inputs this small."""

    def run_query(query_name: str, dataset: str):
        return get_all_queries()[query_name](spark, folders[dataset]).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases if case[1] in folders}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(name, data, results, folders):
    if data not in folders:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    assert_same_rows(
        results[name, data].result(), run_sql(folders[data], load_sql_definition(name))
    )
