"""Tests that every query with an exact result matches its reference SQL statement."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from listpulse.plans.catalogue import QUERIES
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    name: getattr(importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None)
    for name, plan in QUERIES.items()
}
EXACT_QUERIES = [name for name, statement in REFERENCE_SQL.items() if statement]


def test_only_estimates_and_timings_lack_reference_sql():
    assert {
        name
        for name in QUERIES
        if name not in EXACT_QUERIES and not name.startswith("approx_")
    } == {
        "bounce_risk_model",
        "list_profile_clusters",
        "scrape_duration_seconds",
    }


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one warehouse, concurrently because each mostly waits on Spark."""
    warehouse_dir = request.getfixturevalue(request.param)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, warehouse_dir), REFERENCE_SQL[name], warehouse_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_queries)}
