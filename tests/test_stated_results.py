"""Test that every query with reference SQL matches it on typical and edge-case datasets."""

from concurrent.futures import Future

import pytest

from ordermart.registry import QUERIES
from ordermart.stated import get_expected_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]
QUALITY_GATED_QUERIES = ["daily_run", "backfill_run", "first_run", "cleansed_run"]

# Maps each dataset to its session fixture, its snapshot fixture and the queries to run on it.
SHOPS = {
    "sample": ("spark", "medium_snapshot", QUERIES_WITH_SQL),
    "awkward": ("spread_spark", "awkward_snapshot", QUERIES_WITH_SQL),
    "empty": ("spark", "empty_snapshot", QUERIES_WITH_SQL),
    "spotless": ("spark", "spotless_snapshot", QUALITY_GATED_QUERIES),
}
CASES = [(shop, name) for shop, (*_, names) in SHOPS.items() for name in names]


def compare(session, snapshot: str, name: str) -> None:
    query = QUERIES[name]
    assert_matches_sql(query(session, snapshot), snapshot, get_expected_sql(query))


@pytest.fixture(scope="module")
def comparisons(request, start):
    """Start all selected cases concurrently and return their futures, keyed by (shop, name)."""
    futures: dict[tuple[str, str], Future] = {}
    for item in request.session.items:
        if item.module is request.module:
            shop = item.callspec.params["shop"]
            name = item.callspec.params["name"]
            session, snapshot = map(request.getfixturevalue, SHOPS[shop][:2])
            futures[shop, name] = start(compare, session, snapshot, name)
    return futures


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_query_matches_reference_sql(comparisons, shop, name):
    comparisons[shop, name].result()
