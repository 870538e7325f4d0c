"""Compare each query with its reference SQL, where available, on a sample crawl plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow.parquet as pq
import pytest

from crawlgauge.queries import QUERIES
from tests.awkward_rows import build_edge_case_rows
from tests.builders import INPUT_TABLES, write_tables
from tests.comparison import assert_same_rows, query_duckdb, collect_rows


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def folder(spark, sample_data, tmp_path_factory):
    edge_case_rows = build_edge_case_rows()
    rows = {
        table.name: pq.read_table(
            sample_data / "sf0.001" / f"{table.name}.parquet"
        ).to_pylist()
        + edge_case_rows.get(table.name, [])
        for table in INPUT_TABLES
    }
    return write_tables(tmp_path_factory.mktemp("awkward"), rows)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. They run concurrently, as one query on so little data leaves cores idle."""
    selected = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: collect_rows(query(spark, folder)), QUERIES[name]
        )
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(folder, results, name):
    expected = query_duckdb(get_reference_sql(name), folder)
    assert expected
    assert_same_rows(results[name].result(), expected)
