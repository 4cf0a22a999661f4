"""Test that each job with a SQL equivalent matches it on the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, write_tables
from wearline.__main__ import discover_commands
from wearline.plans import sql

JOBS = {
    job.__name__: job
    for job in discover_commands().values()
    if job.__name__ in sql.names()
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since a single job on small tables leaves most cores idle."""

    def assert_parity(name, data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, sql.load_statement(name)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                assert_parity, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", ["fleet_triage", "batch_inference", "processed_csv_reload"]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []
