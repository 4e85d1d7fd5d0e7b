"""Check that every job expressible in SQL matches its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_dicts, run_reference_sql
from truecurve import cross_checks
from truecurve.catalog import JOBS
from truecurve.operators.ordered import HOT_GROUP_SETTING

JOBS_WITH_SQL = [name for name in JOBS if name in cross_checks.definitions()]

# Force many partitions and shuffle joins on the messy data to mimic a large dataset.
SETTINGS = {
    "sample_dir": {},
    "messy_dir": {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_GROUP_SETTING: "10",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, because small jobs spend most of their time waiting."""

    def run_job(name, data, data_dir):
        session = spark.newSession()
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        return collect_dicts(JOBS[name](session, data_dir))

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, data): pool.submit(
                run_job, name, data, request.getfixturevalue(data)
            )
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_job_matches_reference_sql(request, results, data, name):
    expected = run_reference_sql(name, request.getfixturevalue(data))
    assert expected, "the data should give the job something to find"
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_runs_on_empty_tables(results, empty_dir, data, name):
    actual = results[name, data].result()
    if name == "data_dictionary":
        assert [(row["row_count"], row["null_rows"]) for row in actual] == [(0, 0)] * 74
    else:
        assert_same_rows(
            actual, run_reference_sql(name, empty_dir) if name in JOBS_WITH_SQL else []
        )
