"""Tests that every query with reference SQL returns the same rows in Spark and DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from factorloom.plans.catalog import QUERIES
from tests.comparison import REFERENCE_SQL, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def comparisons(
    request, spark, small_market, odd_market
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, because planning dominates the runtime of small queries."""
    data_dirs = {"generated": small_market, "odd": odd_market}

    def compare(market: str, name: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, data_dirs[market]).toArrow(),
            run_sql(REFERENCE_SQL[name], data_dirs[market]),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["market"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("market", ["odd", "generated"])
def test_query_matches_reference_sql(comparisons, market, name):
    comparisons[market, name].result()
