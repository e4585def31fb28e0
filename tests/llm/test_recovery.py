"""Test that every operator returns the same rows after losing shuffle output in a host failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import assert_rows
from tillscope.llm import queries

QUERIES = [
    queries.packed_pieces,
    queries.stored_tokens,
    queries.repeated_passages,
    queries.exact_duplicate_groups,
    queries.benchmark_leaks,
    queries.near_duplicate_groups,
    queries.shard_placement,
    queries.token_counts,
    queries.quality_scores,
]


def simulate_host_failure(spark):
    """Make the scheduler unregister all shuffle output on the only host."""
    context = spark._jsc.sc()
    context.dagScheduler().workerRemoved(
        "worker", context.env().blockManager().blockManagerId().host(), "a test"
    )


def run_with_host_failures(spark, action):
    """Run an action and return its result, simulating one host failure for each active job observed."""
    tracker = spark.sparkContext.statusTracker()
    seen_job_ids = set()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.005).not_done:
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                simulate_host_failure(spark)
    return future.result()


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = query(spark, data_dir).collect()
    result_df = run_with_host_failures(spark, lambda: query(spark, data_dir))
    assert_rows(run_with_host_failures(spark, result_df.collect), expected)
    # A second action would reuse the completed shuffles, so this failure forces recomputation regardless of timing.
    simulate_host_failure(spark)
    assert_rows(result_df.collect(), expected)
