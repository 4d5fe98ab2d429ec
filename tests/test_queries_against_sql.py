"""Tests that each query with reference SQL returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import TABLE_SCHEMAS, append_data_file
from tests.support import QUERIES, REFERENCE_SQL, assert_same_rows, run_duckdb_query

# The Spark query and the reference SQL use different distance formulas, which agree to 1 mm.
TOLERANCE_BY_QUERY = {"distance_travelled": 1e-6}


@pytest.fixture(scope="module")
def folders(odd_dir, sample_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        append_data_file(empty_dir, table, [])
    return {"odd": odd_dir, "sample": sample_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def running(spark, folders, request):
    """Yield futures for the selected queries, keyed by (query name, dataset).

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(name, tables):
        return QUERIES[name](spark.newSession(), folders[tables]).toArrow()

    selected_cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_query_matches_reference_sql(running, folders, name, tables):
    result = running[name, tables].result()
    assert_same_rows(
        result,
        run_duckdb_query(folders[tables], REFERENCE_SQL[name]),
        TOLERANCE_BY_QUERY.get(name, 1e-9),
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(running, name, tables):
    assert running[name, tables].result().num_rows == 0
