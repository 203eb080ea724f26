"""Check that every job is tested and documented."""

from pathlib import Path

from skylag.catalog import (
    SHARD_JOBS,
    TOPIC_JOBS,
    get_job_description,
    discover_table_jobs,
)
from tests import test_batch_results, test_streaming_results

# Approximate and ML jobs, which are covered by dedicated tests.
JOBS_WITHOUT_SQL = {
    "airport_importance",
    "approx_distinct_tokens",
    "approx_frequent_tokens",
    "approx_route_delay_quantiles",
    "itinerary_choice_backtest",
    "learn_airport_clusters",
    "learn_arrival_delay",
    "learn_delay_effects",
    "learn_itinerary_choice",
    "learn_late_risk",
    "sampled_carrier_delay",
}


def test_all_non_exempt_jobs_have_reference_sql():
    sql_by_job = test_batch_results.REFERENCE_SQL | test_streaming_results.SQL
    assert {
        name for name, job in discover_table_jobs().items() if job not in sql_by_job
    } == JOBS_WITHOUT_SQL


def test_job_docs_are_up_to_date():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    for name, job in (discover_table_jobs() | TOPIC_JOBS | SHARD_JOBS).items():
        assert f"`{name}`: {get_job_description(job)}" in job_docs
