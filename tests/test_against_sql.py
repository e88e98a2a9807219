"""Check each query's results against its reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quarterlens import schemas
from quarterlens.catalog import QUERIES
from quarterlens.crosscheck import has_sql, sql_for
from tests.support import assert_same_table, run_sql, write_tables

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(samples, awkward, tmp_path_factory):
    empty_tables_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(schemas.TABLES, ())
    )
    return {"samples": samples, "awkward": awkward, "empty": empty_tables_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Provide a future per selected test. Queries run concurrently as small ones leave cores idle."""

    def run_query(dataset: str, query_name: str):
        return QUERIES[query_name](spark, folders[dataset]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["samples", "awkward", "empty"])
def test_query_matches_reference_sql(folders, results, tables, name):
    expected = run_sql(folders[tables], sql_for(QUERIES[name]))
    assert_same_table(results[tables, name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_sql_returns_no_rows_for_empty_input(results, tables, name):
    assert results[tables, name].result().num_rows == 0
