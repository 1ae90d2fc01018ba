"""Compare each named query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from taplake.plans import discover_queries
from tests.support import bag, rows, run_sql

QUERIES = discover_queries()
ORDERED_QUERIES = {
    "coverage_by_type",
    "coverage_by_state",
    "ordered_groups",
    "type_distribution",
    "daily_history",
}

# These queries are tested separately: their results are approximate, model-based, timestamped or nondeterministic.
WITHOUT_SQL = {
    "approx_coverage_distincts",
    "bronze_file_stream",
    "bronze_to_silver",
    "closure_risk",
    "live_api_extract",
    "market_regions",
    "nearest_brewery",
    "page_latency_quantiles",
    "rolling_distinct_breweries",
    "state_imputation",
    "type_imputation",
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def dataset(request, spark):
    """Yield the dataset directory and a future per query. Small queries mostly sit idle, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in QUERIES
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(dataset, name):
    data_dir, futures = dataset
    result = futures[name].result()
    reference_sql = getattr(
        import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )
    assert (reference_sql is None) == (name in WITHOUT_SQL)
    if reference_sql:
        expected = run_sql(reference_sql, data_dir)
        assert result.column_names == expected.column_names
        normalize = rows if name in ORDERED_QUERIES else bag
        assert normalize(result) == normalize(expected)
