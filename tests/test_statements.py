"""Test that every query with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparison import assert_matches_reference_sql
from tickloom.catalog import QUERIES
from tickloom.plain_sql import has_statement

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# Streaming jobs have separate tests for ordering, batching and restarts on the edge-case dataset.
BATCH_QUERIES = [name for name in QUERIES_WITH_SQL if not name.startswith("stream_")]


@pytest.fixture(scope="module")
def outcomes() -> dict[str, dict[str, Future]]:
    return {}


@pytest.fixture
def result_of(request, spark, outcomes):
    """Return a query result getter. A test's first case runs all its cases' queries concurrently to use idle cores."""

    def run_query(query_name: str, data_dir: str) -> pa.Table:
        return QUERIES[query_name](spark, data_dir).toArrow()

    def get_result(query_name: str, data_dir: str) -> pa.Table:
        test_name = request.node.originalname
        if test_name not in outcomes:
            query_names = [
                case.callspec.params["name"]
                for case in request.session.items
                if case.originalname == test_name
            ]
            with ThreadPoolExecutor(4) as pool:
                outcomes[test_name] = {
                    name: pool.submit(run_query, name, data_dir) for name in query_names
                }
        return outcomes[test_name][query_name].result()

    return get_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_smallest_dataset(result_of, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_reference_sql(result_of(name, data_dir), name, data_dir)
