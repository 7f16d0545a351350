"""Tests that each query with reference SQL matches it on both the sample and edge-case datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_reference_sql
from tillbook.plans import all_queries, sql

QUERIES = all_queries()

# These queries output their run timestamp, which the reference SQL omits.
TIME_DEPENDENT_QUERIES = ["payout_facts", "stream_payout_load"]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward):
    return awkward.folder if request.param == "awkward" else str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently ahead of their tests, since small jobs leave most cores idle."""
    selected = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in dict.fromkeys(selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_reference_sql(name, data_dir))


@pytest.mark.parametrize("name", TIME_DEPENDENT_QUERIES)
def test_time_dependent_query_matches_reference_sql(results, data_dir, name):
    result = results[name].result()
    assert result["extraction_timestamp"].null_count == 0
    assert_same_rows(
        result.drop_columns("extraction_timestamp"),
        run_reference_sql(f"untimed_{name}", data_dir),
    )
