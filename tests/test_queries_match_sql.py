"""Check that each query with equivalent SQL exactly matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boutbook.queries.catalog import all_queries, load_equivalent_sql
from tests.support.compare import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if load_equivalent_sql(query)
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, small_dir, odd_dir):
    """Return a directory of the smallest standard tables combined with the edge-case rows."""
    output_dir = tmp_path_factory.mktemp("mixed_tables")
    for edge_case_path in Path(odd_dir).glob("*.parquet"):
        table = pq.read_table(Path(small_dir) / edge_case_path.name)
        if edge_case_path.stem != "round_orders":
            table = pa.concat_tables(
                [pq.read_table(edge_case_path), table], promote_options="permissive"
            )
        pq.write_table(table, output_dir / edge_case_path.name)
    return str(output_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each uses only one core on small tables."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=4)
    query_names = (item.callspec.params["name"] for item in selected_tests)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(results, data_dir, name):
    expected = run_sql(data_dir, load_equivalent_sql(QUERIES[name]))
    actual = results[name].result()

    assert expected.num_rows, "the tables should give every query something to return"
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
