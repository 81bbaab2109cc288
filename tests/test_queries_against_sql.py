"""Compare each named query with its reference SQL, where one exists, on three datasets."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.catalog import get_named_queries
from tests.compare import assert_matches_sql

QUERIES = get_named_queries()


def sql_of(name: str) -> str | None:
    """Return the SQL constant named after the query from its sibling `sql` module, or None."""
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="session")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    input_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    # Use a separate session because other tests run concurrently and some change their session config.
    isolated_session = spark.newSession()

    def compare(name: str, dataset: str) -> None:
        input_dir = input_dirs[dataset]
        assert_matches_sql(
            QUERIES[name](isolated_session, input_dir), sql_of(name), input_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(3)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
