"""Test every query that can be expressed in plain SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.statements import STATEMENTS
from tests.support import assert_matches_sql
from tillscope.queries import (
    concentration,
    contribution,
    dashboards,
    loading,
    publishing,
    revisions,
    steps,
)
from tillscope.skew import MAX_TASK_ROWS_SETTING

# Queries that use a different plan for skewed markets or large join inputs.
ROUTED = [
    concentration.concentration_index,
    contribution.contribution_by_region,
    dashboards.dashboard_slice,
    dashboards.publish_dashboards,
    dashboards.risk_dashboard,
    dashboards.state_growth_map,
    loading.raw_file_manifest,
    publishing.marts_growth_contribution,
    publishing.marts_market_trends,
    publishing.materialize_sql_marts,
    revisions.rate_revision_history,
    revisions.rates_as_of,
    steps.state_rank,
]

CASES = [
    *[(query, "samples") for query in STATEMENTS],
    *[(query, "odd rows") for query in STATEMENTS],
    *[(query, "odd rows of hot markets") for query in ROUTED],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_folder):
    """Run the selected cases concurrently and yield their futures, since one small query leaves most cores idle."""
    skew_session = spark.newSession()
    skew_session.conf.set(MAX_TASK_ROWS_SETTING, 4)
    scenarios = {
        "samples": (spark, data_root / "sf0.001"),
        "odd rows": (spark, odd_folder),
        "odd rows of hot markets": (skew_session, odd_folder),
    }

    def compare(query, tables):
        session, data_dir = scenarios[tables]
        assert_matches_sql(query(session, str(data_dir)), STATEMENTS[query], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, tables", CASES)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
